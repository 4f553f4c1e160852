"""Readers: round trips through the files the jobs and services produce."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pagewise import jobs
from pagewise.functions.text import escaped_line, unescaped_line
from pagewise.operators import engagement as E
from pagewise.operators.tenants import TenantListUnavailable
from pagewise.sources import tables

SCALE = "sf0.001"


def write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_tenant_list_bodies(spark, scratch):
    write_text(os.path.join(scratch, "ok.json"), json.dumps(["app0", "app0", "app9"]))
    write_text(os.path.join(scratch, "failed.json"), "failed\n")
    rows = tables.read_tenant_list(spark, os.path.join(scratch, "ok.json")).collect()
    assert sorted(r["app_id"] for r in rows) == ["app0", "app0", "app9"]
    with pytest.raises(TenantListUnavailable):
        tables.read_tenant_list(spark, os.path.join(scratch, "failed.json"))


def test_catalog_envelopes(spark, scratch):
    ok = {"result": "success", "info": "ok", "urls": [{"router": "r-a", "page": "p-1"}, {"router": "r0", "page": None}]}
    write_text(os.path.join(scratch, "fetched_on=2024-03-01", "a.json"), json.dumps(ok, indent=2))
    write_text(os.path.join(scratch, "fetched_on=2024-03-02", "a.json"), json.dumps({"result": "failed", "info": "timeout"}))
    from pagewise.operators.catalog import catalog_materials, failed_fetches

    catalog = tables.read_catalog_response(spark, scratch)
    assert [tuple(r) for r in catalog_materials(catalog).select("router", "page").collect()] == [("r-a", "p-1")]
    assert [r["info"] for r in failed_fetches(catalog).collect()] == ["timeout"]


def test_trace_files_and_daily_tree(spark, scratch):
    # Made-up trace and crawl files for the test.
    write_text(os.path.join(scratch, "traces", "r-a-p+1-2024-03-01"), "数据\t3000\t-1\nx\t1.5\n")
    write_text(os.path.join(scratch, "crawl", "bbs", "b 1", "posts_2024-03-01_top"), "a\n\nA \n")
    write_text(os.path.join(scratch, "crawl", "posts_2024-03-01_top.count"), "3\ta\n")
    traces = tables.read_trace_files(spark, os.path.join(scratch, "traces"))
    parsed = E.with_parsed(traces).select("file_name", "bad_cell", "dwell").orderBy("bad_cell").collect()
    assert [(r["file_name"], r["bad_cell"], r["dwell"]) for r in parsed] == [
        ("r-a-p+1-2024-03-01", 0, [3000, -1]),
        ("r-a-p+1-2024-03-01", 1, None),
    ]
    tree = tables.read_text_tree(spark, os.path.join(scratch, "crawl")).collect()
    assert sorted((r["path"], r["line"]) for r in tree) == sorted(
        [("bbs/b 1/posts_2024-03-01_top", x) for x in ("a", "", "A ")]
    )


def test_scores_round_trip(spark, scratch):
    folder = data_dir(SCALE)
    written = jobs.run_trace_scoring(spark, folder, out=scratch)
    back = tables.read_scores(spark, os.path.join(scratch, "scores"))
    as_double = written.select("file_name", "sword", F.col("scores").cast("array<double>").alias("scores"))
    assert back.exceptAll(as_double).count() == 0 and as_double.exceptAll(back).count() == 0


def test_pageviews_as_json_lines(spark, scratch):
    folder = data_dir(SCALE)
    views = tables.read_table(spark, folder, "pageviews")
    views.write.json(os.path.join(scratch, "pv"))
    back = tables.read_pageviews(spark, os.path.join(scratch, "pv"), "json")
    assert back.schema == views.schema
    assert back.exceptAll(views).count() == 0 and views.exceptAll(back).count() == 0


def test_lines_with_breaks_read_back_unchanged(spark):
    texts = ["a\nb", "\\n", "\\", "\r\n", "\\\\n\n\\", "", "plain 好", "\\r\\\r"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("line", escaped_line(F.col("t")))
    found = rows.select("line", unescaped_line(F.col("line")).alias("back")).collect()
    assert [r["back"] for r in found] == texts and not any("\n" in r["line"] or "\r" in r["line"] for r in found)
