"""Streams resume from their checkpoints: a restart neither loses nor repeats rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pagewise.plans import agents, lines, search
from pagewise.streaming import jobs as SJ

SCALE = "sf0.001"


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def growing(spark, scratch):
    """A table folder whose page views and daily lines arrive in two parts."""
    source = data_dir(SCALE)
    target = os.path.join(scratch, "tables")
    for name in ("tenants", "dictionary"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(os.path.join(target, f"{name}.parquet"))
    views = spark.read.parquet(os.path.join(source, "pageviews.parquet"))
    ids = sorted(r["_id"] for r in views.select("_id").collect())
    cut = ids[len(ids) // 2]
    daily = spark.read.parquet(os.path.join(source, "daily_lines.parquet"))

    def add(part: int) -> None:
        keep = (F.col("_id") < cut) if part == 0 else (F.col("_id") >= cut)
        views.where(keep).write.mode("append").parquet(os.path.join(target, "pageviews.parquet"))
        half = F.abs(F.xxhash64("path", "line")) % 2 == part
        daily.where(half).write.mode("append").parquet(os.path.join(target, "daily_lines.parquet"))

    return target, add


def test_search_counts_resume(spark, scratch, growing):
    target, add = growing
    root = os.path.join(scratch, "stream")
    add(0)
    SJ.search_term_counts(spark, target, root).count()
    keys, measures = ["app_id", "day", "kind", "term"], ["cnt"]
    SJ.compact(spark, root, keys, measures, every=1)
    SJ.compact(spark, root, keys, measures, every=1)
    add(1)
    final = SJ.search_term_counts(spark, target, root)
    assert same(final, search.all_days_search_counts(spark, target))
    SJ.compact(spark, root, keys, measures, every=1)
    assert same(SJ.read_current(spark, root, keys, measures).select(*keys, "cnt"), final)


def test_landing_and_counts_resume(spark, scratch, growing):
    target, add = growing
    add(0)
    first = SJ.pageview_ingest(spark, target, os.path.join(scratch, "landing")).count()
    SJ.agent_token_counts(spark, target, os.path.join(scratch, "agents")).count()
    SJ.line_counts(spark, target, os.path.join(scratch, "lines")).count()
    add(1)
    landed = SJ.pageview_ingest(spark, target, os.path.join(scratch, "landing"))
    total = spark.read.parquet(os.path.join(target, "pageviews.parquet")).count()
    assert 0 < first < total and landed.count() == total
    assert landed.select("_id").distinct().count() == total
    assert same(SJ.agent_token_counts(spark, target, os.path.join(scratch, "agents")), agents.agent_token_counts(spark, target))
    assert same(SJ.line_counts(spark, target, os.path.join(scratch, "lines")), lines.line_counts(spark, target))


def test_many_files_make_few_batches(spark, scratch):
    source, tables = data_dir(SCALE), os.path.join(scratch, "tables")
    views = spark.read.parquet(os.path.join(source, "pageviews.parquet"))
    views.repartition(12).write.parquet(os.path.join(tables, "pageviews.parquet"))
    root = os.path.join(scratch, "stream")
    found = SJ.agent_token_counts(spark, tables, root)
    expected = agents.agent_token_counts(spark, source).select(*found.columns)
    assert same(found, expected)
    assert len([d for d in os.listdir(os.path.join(root, SJ.DELTAS)) if d.startswith("batch_id=")]) == 1


def test_engagement_stream_keeps_a_row_per_block_of_pages(spark, scratch):
    profiles = SJ.engagement(spark, data_dir("sf0.001"), scratch)
    blocks = profiles.selectExpr("sum(greatest(ceil(size(means) / 8), 1)) AS n").first()["n"]
    assert spark.read.parquet(os.path.join(scratch, SJ.DELTAS)).count() == blocks


def test_engagement_totals_are_shuffled_once(spark, scratch):
    profiles = SJ.engagement(spark, data_dir("sf0.001"), scratch)
    assert profiles._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
