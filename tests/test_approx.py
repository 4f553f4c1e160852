"""Approximate queries stay within their stated bounds of the exact values."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from conftest import data_dir
from pagewise.operators import search as S
from pagewise.plans import engagement, insights, search

SCALE = "sf0.01"


def test_distinct_terms_within_bounds(spark):
    folder = data_dir(SCALE)
    exact = {(r["app_id"], r["day"]): r["n"] for r in search.phrase_term_counts(spark, folder).groupBy("app_id", "day").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {(r["app_id"], r["day"]): r["distinct_terms"] for r in insights.approx_distinct_terms(spark, folder).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - n) / n for k, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_distinct_phrases_within_bounds(spark):
    folder = data_dir(SCALE)
    views = S.with_report_day(search.Inputs(spark, folder).pageviews).where(F.col("day").isNotNull())
    exact = {r["day"]: r["n"] for r in S.referer_phrases(views).groupBy("day").agg(F.countDistinct("phrase").alias("n")).collect()}
    got = {r["day"]: r["distinct_phrases"] for r in insights.approx_distinct_phrases(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert sum(abs(got[d] - n) <= 0.03 * n for d, n in exact.items()) >= 0.99 * len(exact)


def test_top_terms_meet_thresholds(spark):
    folder = data_dir(SCALE)
    phi = 0.005
    totals = defaultdict(int)
    for r in search.phrase_term_counts(spark, folder).collect():
        totals[r["term"]] += r["cnt"]
    n = sum(totals.values())
    got = {r["term"]: r["cnt"] for r in insights.approx_top_terms(spark, folder, phi).collect()}
    assert {t for t, c in totals.items() if c >= phi * n} <= got.keys()
    assert all(totals[t] >= 0.8 * phi * n and abs(c - totals[t]) <= 0.1 * phi * n for t, c in got.items())


def test_dwell_quantiles_rank_error(spark):
    folder = data_dir(SCALE)
    cells = defaultdict(list)
    from pagewise.operators import catalog as C
    from pagewise.operators import engagement as E

    inputs = search.Inputs(spark, folder)
    listed = E.listed_trace_lines(inputs.trace_lines, C.material_files(inputs.catalog))
    for r in E.with_parsed(listed).where(F.col("bad_cell") == 0).select("router", "page", "day", "dwell").collect():
        cells[r["router"], r["page"], r["day"]] += [v for v in r["dwell"] if v >= 0]
    got = {(r["router"], r["page"], r["day"]): r for r in engagement.approx_dwell_quantiles(spark, folder).collect()}
    assert got.keys() == {k for k, v in cells.items() if v}
    for key, r in got.items():
        values = sorted(cells[key])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1
