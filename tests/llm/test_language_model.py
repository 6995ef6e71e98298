"""The language model on small made-up texts: exact counts, chances that add up, and held-out gains."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tagcast.llm import language_model as module
from tagcast.llm.language_model import Model, score_texts


def test_counts_and_held_out_gain(spark, monkeypatch):
    monkeypatch.setattr(module, "KNOWN_WORDS", 40)
    draw = random.Random(3)
    tongues = [[a + b for a in first for b in last] for first, last in (("ba be bi bo du".split(), "ra ro ri lu la".split()),
                                                                        ("ka ke ki ko ty".split(), "sch st ng zt rk".split()))]
    rows = [(i, " ".join(draw.choice(tongues[i % 2]) + draw.choice(["", "", "x" + str(draw.randrange(30))]) for _ in range(draw.randrange(5, 120))))
            for i in range(2500)]
    rows += [(9000, None), (9001, ""), (None, "Bara\xa0x bara"), rows[0]]
    table = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, Score int").repartition(3)
    held_out = F.coalesce(F.col("doc_id") % 5 == 2, F.lit(False))
    out = score_texts(table, ~held_out).collect()

    split = lambda text: [*(text or "").encode().lower().split(), b""]
    counts = Counter(word for i, text in rows if i is None or i % 5 != 2 for word in split(text))
    size = sum(counts.values())
    base = lambda text: sum(math.log10((counts[word] + 1) / (size + len(counts) + 1)) for word in split(text))
    assert sorted((str(r["doc_id"]), r["text"] or "", r["n_tokens"], r["n_known"], r["train_tokens"]) for r in out) == sorted(
        (str(i), text or "", len(split(text)), sum(word in counts for word in split(text)), size) for i, text in rows)
    assert all(math.isclose(r["base_score"], base(r["text"]), rel_tol=1e-9) for r in out)
    unseen = [r for r in out if r["doc_id"] is not None and r["doc_id"] % 5 == 2 and r["n_tokens"] > 20]
    assert np.mean([r["score"] > r["base_score"] for r in unseen]) > 0.9
    assert score_texts(table.limit(0), ~held_out).count() == 0


def test_chances_of_all_outputs_add_up():
    draw = np.random.default_rng(1)
    own = (b"a", b"b", b"c")
    model = Model(own, draw.normal(size=(3, module.WIDTH)).astype(np.float32), draw.normal(size=(3, module.WIDTH + 1)).astype(np.float32))
    total = sum(np.exp(model.log_chances([[b"a", b"c", word]])[-1]) for word in own)
    assert math.isclose(total, 1, rel_tol=1e-5)


def test_context_tells_rare_words_of_one_ending_apart(spark):
    """500 words of the same ending, each always after a word of its own."""
    draw = random.Random(5)
    pairs = [(f"k{i}", f"w{i}ing") for i in range(500)]
    rows = [(i, " ".join(word for pair in draw.choices(pairs[i % 2::2], k=40) for word in pair)) for i in range(1500)]
    mixed = [(2000 + i, " ".join(word for _ in range(40) for word in (draw.choice(pairs[0::2])[0], draw.choice(pairs[1::2])[1]))) for i in range(50)]
    table = spark.createDataFrame(rows + mixed, "doc_id long, text string").coalesce(1)
    out = score_texts(table, F.col("doc_id") < 1400, rounds=2).where("doc_id >= 1400").collect()
    gain = lambda low, high: np.mean([(r["score"] - r["base_score"]) / r["n_tokens"] for r in out if low <= r["doc_id"] < high])
    assert gain(1400, 2000) > gain(2000, 3000) + 0.2
