"""Top-k search against all scores, with ties, repeated and odd vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from pagewise.llm.vectors import nearest


def test_matches_all_scores(spark):
    made = np.random.default_rng(4)
    rows = [(i, made.normal(size=5).astype(np.float32).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 400)]  # many ties
    rows += [(1000, None), (1010, []), (1020, [1.0, None, 1.0, 1.0, 1.0]), (1030, [math.nan] * 5), (1040, [math.inf] * 5), (None, [1.0] * 5), (20, rows[20][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(7)
    found = {}
    for r in nearest(table, F.col("vec_id") % 10 == 0, k=4).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and (i < 1000)]
    queries = {i: v for i, v in whole if i % 10 == 0}
    assert set(found) == set(queries)
    for query, vector in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in whole if i != query)
        assert sorted(found[query]) == [(n + 1, i, -score) for n, (score, i) in enumerate(scores[:4])]


def test_large_components_have_exact_scores(spark):
    rows = [(0, [3e9, 1.0, -2.5]), (1, [2e12, 0.5, 0.25]), (2, [2e12, 0.5, 0.2]), (3, [-1e300, 0.0, 0.0]), (4, [0.0, 0.0, 1e-3]), (5, [7.0, 7.0, 7.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [max(-(1 << 61), math.floor(1024 * x)) for x in v] for i, v in rows}
    long = lambda n: min(max(n, -(1 << 63)), (1 << 63) - 1)
    for query in whole:
        found = [(r.vec_id, r.score) for r in nearest(table, F.col("vec_id") == query).orderBy("rank").collect()]
        scores = {i: long(sum(a * b for a, b in zip(whole[query], v))) for i, v in whole.items() if i != query}
        assert found == sorted(scores.items(), key=lambda entry: (-entry[1], entry[0])), query


def test_fewer_candidates_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1024 * 2048)]
    assert nearest(table.where("false"), F.lit(True)).count() == 0
