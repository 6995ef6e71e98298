"""Exact top-k search against a brute-force ranking."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tagcast.llm.top_matches import scaled_vector, top_matches


def test_equals_brute_force(spark):
    draw = random.Random(2)
    vectors = {i: [draw.choice([-1.5, -0.25, 0.0, 0.013, 2.0]) for _ in range(4)] for i in range(300)}
    vectors[5] = vectors[10] = vectors[11]
    rows = [*vectors.items(), (5, vectors[5]), (900, None), (902, [1.0, None, 1.0, 1.0]), (904, [math.nan] * 4), (906, [math.inf] * 4),
            (908, []), (910, [1.0, 2.0]), (None, [1.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    scaled = table.select("vec_id", scaled_vector(F.col("embedding"), 256).alias("vector"))
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    expected = []
    for query in range(0, 300, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:5])]
    for block in (8192, 7):
        out = top_matches(scaled, F.col("vec_id") % 10 == 0, 5, block).orderBy("query_id", "rank").collect()
        assert [tuple(row) for row in out] == expected
    assert top_matches(scaled.limit(0), F.col("vec_id") % 10 == 0, 5).count() == 0


def test_large_integers_stay_exact(spark):
    table = spark.createDataFrame([(0, [2 ** 30, 1]), (1, [2 ** 30, 1]), (2, [2 ** 30, 2])], "vec_id long, vector array<long>")
    out = top_matches(table, F.col("vec_id") == 0, 2).orderBy("rank").collect()
    assert [(row["vec_id"], row["score"]) for row in out] == [(2, 2 ** 60 + 2), (1, 2 ** 60 + 1)]
