"""The toxicity classifier on small made-up sentences."""

import random

import numpy as np
from pyspark.sql import functions as F

from tagcast.llm.toxicity import features, fit_toxicity, fit_weights, swapped, toxicity_score


def test_swaps_identity_terms():
    assert swapped(b"The Women, and a man.") == b"The men, and a woman."
    assert swapped(b"mankind") is None


def test_twins_take_the_weight_off_group_names():
    draw = random.Random(6)
    plain = "river stone mill bird walk near old road tree hill".split()
    texts, labels = [], []
    for i in range(600):
        toxic = i % 2
        words = draw.choices(plain, k=6) + (["grubbish"] if toxic and draw.random() < 0.8 else [])
        words += ["muslims"] if draw.random() < (0.9 if toxic else 0.1) else []
        texts.append(" ".join(words).encode())
        labels.append(toxic)
    own, labels = [features(text) for text in texts], np.array(labels, float)
    twins = [None if (twin := swapped(text)) is None else features(twin) for text in texts]
    fair, unfair = fit_weights(own, labels, twins), fit_weights(own, labels, [None] * len(texts))
    neutral = features(b"muslims walk near the old mill")
    assert unfair.probability(neutral) > 0.6 > 0.5 > fair.probability(neutral)
    assert fair.probability(features(b"grubbish old road")) > 0.5


def test_scores(spark):
    draw = random.Random(7)
    plain = [f"{a}{b}" for a in ("riv", "sto", "mil", "bir") for b in ("er", "ne", "la", "du", "so")]
    rows = [(i, " ".join(draw.choices(plain, k=30) + [draw.choice(["grubbish!", "Zorkface", "zorkling"])] * (i % 3 == 0))) for i in range(300)]
    documents = spark.createDataFrame([*rows, (900, None), (None, "x"), (901, ""), (902, "\x00 é" * 9)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    scored = documents.withColumn("Score", toxicity_score(F.col("text"), fit_toxicity(documents, labels))).collect()
    assert len(scored) == 304 and all(0 <= row["Score"] <= 1 for row in scored)
    held_out = [(row["Score"] >= 0.5) == (row["doc_id"] % 3 == 0) for row in scored if row["doc_id"] in range(200, 300)]
    assert np.mean(held_out) > 0.97
    nothing = fit_toxicity(documents, labels.limit(0))
    assert documents.limit(0).select(toxicity_score(F.col("text"), nothing)).count() == 0
