"""Results that follow a growing log, and landings that stop on the way."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pagewise import jobs
from pagewise.plans import search
from pagewise.plans.inputs import Inputs
from pagewise.sinks import growth
from pagewise.streaming import jobs as SJ

SCALE = "sf0.001"


@pytest.fixture()
def log(spark, scratch):
    """A folder with an empty log, and a function that adds views to it."""
    inputs, folder = Inputs(spark, data_dir(SCALE)), os.path.join(scratch, "tables")
    inputs.tenants.write.parquet(os.path.join(folder, "tenants.parquet"))
    inputs.dictionary.write.parquet(os.path.join(folder, "dictionary.parquet"))

    def add(condition, files=1):
        views = inputs.pageviews.where(condition).repartition(files)
        views.write.mode("append").parquet(os.path.join(folder, "pageviews.parquet"))

    return folder, add


def day_files(out):
    """Every result file with the time of its last change."""
    return {
        os.path.join(at, name): os.path.getmtime(os.path.join(at, name))
        for at, _, names in os.walk(out)
        for name in names
        if "/day=" in at and not name.startswith((".", "_"))
    }


def test_refresh_counts_late_views_and_leaves_other_days(spark, scratch, log, monkeypatch):
    folder, add = log
    out = os.path.join(scratch, "out")
    late = (F.col("created_at") < F.lit("2024-03-09").cast("timestamp_ntz")) & F.substring("_id", -1, 1).isin("0", "1", "2")
    add(~F.coalesce(late, F.lit(False)), files=3)
    first = {tuple(r[:4]): r["cnt"] for r in jobs.run_search_term_refresh(spark, folder, out).collect()}
    before = day_files(out)
    add(late)
    found = jobs.run_search_term_refresh(spark, folder, out).collect()
    whole = {tuple(r[:4]): r["cnt"] for r in search.all_days_search_counts(spark, folder).select(*jobs.REPORT_COLUMNS).collect()}
    assert {tuple(r[:4]): r["cnt"] for r in found} == whole and len(found) == len(whole)
    assert {tuple(r[:4]): r["old_cnt"] for r in found} == {key: first.get(key, 0) for key in whole}
    assert any(r["old_cnt"] < r["cnt"] for r in found)

    changed = {r["day"] for r in spark.read.parquet(os.path.join(out, "_refreshed")).orderBy(F.desc("at")).collect()}
    assert max(day for day in changed if day < dt.date(2024, 3, 10))
    untouched = {path: at for path, at in before.items() if path.split("/day=")[1][:10] > "2024-03-09"}
    assert untouched and untouched.items() <= day_files(out).items()

    def no_reading(*_):
        raise AssertionError("the log was read again")

    monkeypatch.setattr(jobs, "search_counts_for_days", no_reading)
    monkeypatch.setattr(jobs, "save_phrases_for_days", no_reading)
    monkeypatch.setattr(growth, "percent_decode_utf8", no_reading)  # used only where files are read
    state = day_files(out)
    again = jobs.run_search_term_refresh(spark, folder, out).collect()
    assert {tuple(r[:4]): (r["old_cnt"], r["cnt"]) for r in again} == {key: (cnt, cnt) for key, cnt in whole.items()}
    assert day_files(out) == state


def test_merged_files_change_no_day(spark, scratch):
    rows = spark.range(100).select(F.lit(dt.date(2024, 1, 1)).alias("day"), "id")
    path, seen = os.path.join(scratch, "a b%20c", "table"), os.path.join(scratch, "seen")
    read = lambda paths: spark.read.schema("day date, id long").parquet(*paths)
    known = lambda: growth.day_fingerprints(spark, path, read, F.col("day"), ["id"], seen)
    rows.repartition(5).write.parquet(path)
    first = known()
    rows.coalesce(1).write.mode("overwrite").parquet(path)
    assert known() == first and len(first) == 1
    spark.createDataFrame([(None, 1)], "day date, id long").write.mode("append").parquet(path)
    assert known() == first
    spark.createDataFrame([(dt.date(2024, 1, 1), 1)], "day date, id long").write.mode("append").parquet(path)
    assert known() != first


def test_a_stopped_landing_goes_on(spark, scratch, log):
    folder, add = log
    root, early = os.path.join(scratch, "landing"), F.col("_id") < "65fcca00"
    add(early, files=4)
    first = SJ.land_pageviews(spark, folder, root, batch_bytes=1)
    assert {r["run"] for r in first.select("run").distinct().collect()} == {1}
    commits = os.listdir(os.path.join(root, "_checkpoint_table", "commits"))
    assert len([name for name in commits if name.isdigit()]) == 4
    add(~early, files=2)
    landed = SJ.land_pageviews(spark, folder, root)
    assert landed.where((F.col("run") == 1) != early).count() == 0
    unbroken = SJ.pageview_ingest(spark, folder, os.path.join(scratch, "unbroken"))
    assert SJ.differing_rows(landed.drop("run"), unbroken).isEmpty()
    assert SJ.differing_rows(landed.drop("run"), jobs.run_pageview_ingest(spark, folder)).isEmpty()
    assert SJ.differing_rows(unbroken.limit(3), unbroken).count() == unbroken.count() - 3
    undated = spark.read.parquet(os.path.join(root, "quarantine"))
    assert undated.count() == landed.where("report_day is null").count() > 0


def test_differing_rows_on_days_and_without_a_day(spark):
    expected = spark.sql("select * from values ('a', date'2024-03-01'), ('b', date'2024-03-02'), ('c', null) as t(_id, report_day)")
    landed = expected.where("_id != 'c'").unionAll(expected.where("_id = 'b'"))
    found = SJ.differing_rows(landed, expected).collect()
    assert {(r["_id"], r["change"]) for r in found} == {("c", "lost"), ("b", "added")} and len(found) == 2
