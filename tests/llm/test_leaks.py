"""Benchmark leaks against a brute-force search over small made-up texts."""

import random
import re

from tagcast.llm import leaks
from tagcast.llm.leaks import find_leaks


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        wanted = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for start in range(len(own) - size + 1 if wanted else 0):
            if tuple(own[start:start + size]) in wanted:
                hit.update(range(start, start + size))
                found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(leaks, "BLOCK_WORDS", 7)
    draw = random.Random(5)
    vocabulary = ["the", "of", "A", "mill", "É", "é", "x1", "river", "stone", "bird"]
    text = lambda n: " ".join(draw.choice(vocabulary) + draw.choice(["", ",", "!"]) for _ in range(n))
    items = [(i, text(draw.choice([1, 2, 3, 6, 12]))) for i in range(8)] + [(3, "the of A mill river"), (3, None), (50, ""), (51, "absent words here")]
    documents = [(i, text(draw.randrange(60))) for i in range(60)]
    documents += [(100 + i, f"{text(4)} {items[i][1]} {text(5)} {items[i][1]}") for i in range(8)] + [(7, None), (7, ""), (None, items[5][1])]
    documents += documents[:3]
    table = spark.createDataFrame([(*row, 1) for row in documents], "doc_id long, text string, N_Hit int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    out = find_leaks(table, benchmark, window=4).collect()
    got = sorted((str(r["doc_id"]), str(r["text"]), r["n_words"], r["n_hit"], r["items"]) for r in out)
    assert got == sorted((str(i), str(t), *plain(t, items, 4)) for i, t in documents)
    assert find_leaks(table, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert find_leaks(table.limit(0), benchmark).count() == 0
