"""Boosted trees and the quality classifier on small made-up tables."""

import numpy as np
from pyspark.sql import functions as F

from tagcast.llm.boosting import fit_boosted_trees
from tagcast.llm.quality import fit_quality, quality_score, statistics


def test_trees_learn_an_interaction_and_hold_out():
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(4000, 5))
    labels = ((rows[:, 1] > 0) ^ (rows[:, 3] > 0.5)).astype(float)
    model = fit_boosted_trees(rows[:3000], labels[:3000])
    assert ((model.probability(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_one_label_or_no_rows_give_the_share():
    assert np.allclose(fit_boosted_trees(np.empty((0, 2)), np.empty(0)).probability(np.zeros((2, 2))), 0.5)
    assert fit_boosted_trees(np.zeros((9, 2)), np.ones(9)).probability(np.zeros((1, 2)))[0] > 0.9


def test_statistics_of_odd_texts():
    assert len(statistics(b"")) == len(statistics("é\n\n x!".encode())) == len(statistics(b" " * 50))
    assert np.isfinite(statistics(b"\n")).all()


def test_scores(spark):
    good = [(i, f"The river {i} runs past the mill. It turns near stone {i * 7}.") for i in range(60)]
    bad = [(100 + i, "BUY!!! " * (5 + i)) for i in range(60)]
    documents = spark.createDataFrame([*good, *bad, (500, None), (None, "x"), (501, ""), (1, good[1][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i in [*range(50), *range(100, 150)]] + [(None, 1), (7, None)],
                                   "doc_id long, quality int")
    model = fit_quality(documents, labels)
    scored = documents.withColumn("SCORE", quality_score(F.col("text"), model)).collect()
    assert len(scored) == 124
    assert all((row["SCORE"] > 0.5) == (row["doc_id"] < 100) for row in scored if row["doc_id"] in {*range(50, 60), *range(150, 160)})
    assert all(0 <= row["SCORE"] <= 1 for row in scored)
    assert documents.limit(0).select(quality_score(F.col("text"), fit_quality(documents, labels.limit(0)))).count() == 0
