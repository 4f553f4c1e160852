"""Written outputs: order of count files, whole-day replacement, resumable backfills."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pagewise import jobs
from pagewise.operators.search import referer_phrases
from pagewise.plans import engagement, search
from pagewise.sinks import files
from pagewise.sinks.backfill import completed_days, run_backfill

SCALE = "sf0.001"


def group_lines(folder: str) -> list[str]:
    """All lines of one group folder, files in name order."""
    out = []
    for name in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(name, encoding="utf-8") as f:
            out += f.read().split("\n")[:-1]
    return out


def test_count_files_are_ordered(spark, scratch):
    rows = [("t1", "b", 3), ("t1", "a", 3), ("t1", "c", 9), ("t1", "", 1), ("t2", "x", 1)]
    rows += [("t1", f"w{i:03d}", 2) for i in range(200)]
    counts = spark.createDataFrame(rows, "app_id string, term string, cnt bigint").repartition(7)
    files.write_count_files(counts, scratch, ["app_id"], "term")
    lines = group_lines(os.path.join(scratch, "app_id=t1"))
    assert lines[:3] == ["9\tc", "3\ta", "3\tb"]
    assert lines[3:203] == [f"2\tw{i:03d}" for i in range(200)]
    assert lines[203:] == ["1\t"]
    assert group_lines(os.path.join(scratch, "app_id=t2")) == ["1\tx"]


def test_replace_day_touches_only_that_day(spark, scratch):
    schema = "day date, v string"
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    files.replace_day(spark.createDataFrame([(d1, "a"), (d1, "b")], schema), scratch, d1)
    files.replace_day(spark.createDataFrame([(d2, "c")], schema), scratch, d2)
    files.replace_day(spark.createDataFrame([(d1, "z")], schema), scratch, d1)
    files.replace_day(spark.createDataFrame([(d1, "z")], schema), scratch, d1)
    got = sorted(tuple(r) for r in files.read_days(spark, scratch).select("day", "v").collect())
    assert got == [(d1, "z"), (d2, "c")]
    files.replace_day(spark.createDataFrame([], schema), scratch, d1)
    got = sorted(tuple(r) for r in files.read_days(spark, scratch).select("day", "v").collect())
    assert got == [(d2, "c")]


def test_backfill_resumes_after_a_stop(spark, scratch):
    days = [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(5)]
    computed = []

    def compute(batch):
        computed.append(list(batch))
        rows = [(d, f"row-{d.isoformat()}-{k}") for d in batch for k in range(2)]
        return spark.createDataFrame(rows, "day date, v string")

    run_backfill(spark, scratch, dict.fromkeys(days, "v1"), compute, days_per_batch=2, stop_after_batches=1)
    assert set(completed_days(spark, scratch)) == set(days[:2])
    table = run_backfill(spark, scratch, dict.fromkeys(days, "v1"), compute, days_per_batch=2)
    assert computed == [days[:2], days[2:4], days[4:]]
    assert table.count() == 10 and table.select("day").distinct().count() == 5
    rerun = run_backfill(spark, scratch, dict.fromkeys(days, "v1"), compute, days_per_batch=2, resume=False)
    assert rerun.count() == 10


def test_search_backfill_equals_all_days_plan(spark, scratch):
    folder = data_dir(SCALE)
    out = os.path.join(scratch, "backfill")
    first = jobs.run_search_term_backfill(spark, folder, out=out, days_per_batch=10)
    again = jobs.run_search_term_backfill(spark, folder, out=out, days_per_batch=10)
    plan = search.all_days_search_counts(spark, folder)
    for df in (first, again):
        assert df.exceptAll(plan).count() == 0 and plan.exceptAll(df).count() == 0


def test_backfills_follow_a_growing_log(spark, scratch):
    """Rows that arrive after a run are counted by the next one into the same folder."""
    source, grown = data_dir(SCALE), os.path.join(scratch, "tables")

    def land(share: int) -> None:
        for name in ("tenants", "dictionary", "catalog_snapshots", "pageviews", "trace_lines"):
            table = search.Inputs(spark, source).read(name)
            if name in ("pageviews", "trace_lines"):
                table = table.where(F.pmod(F.xxhash64(*table.columns[:2]), F.lit(10)) < share)
            if name == "catalog_snapshots" and share < 10:  # one fetch fails at first
                lost = F.dayofmonth("fetched_on") == 5
                table = table.withColumn("urls", F.when(~lost, F.col("urls")))
            table.write.mode("overwrite").parquet(os.path.join(grown, f"{name}.parquet"))

    outs = [os.path.join(scratch, name) for name in ("terms", "tags")]
    for share in (6, 10):
        land(share)
        terms = jobs.run_search_term_backfill(spark, grown, out=outs[0], days_per_batch=50)
        tags = jobs.run_engagement_backfill(spark, grown, out=outs[1], days_per_batch=50)
    for found, plan in ((terms, search.all_days_search_counts), (tags, engagement.all_days_engagement)):
        expected = sorted(map(str, plan(spark, source).select(*found.columns).collect()))
        assert sorted(map(str, found.collect())) == expected


def test_search_backfill_scans_the_log_once_for_all_batches(spark, scratch, monkeypatch):
    scans, phrases = [], jobs.SP.listed_day_phrases
    monkeypatch.setattr(jobs.SP, "listed_day_phrases", lambda *given: scans.append(1) or phrases(*given))
    found = jobs.run_search_term_backfill(spark, data_dir(SCALE), scratch, days_per_batch=20)
    assert found.select("day").distinct().count() > 20 and len(scans) == 1


def test_count_file_text_segments_phrases_once(spark, monkeypatch):
    calls, segmented = [], jobs.SP.with_segments
    monkeypatch.setattr(jobs.SP, "with_segments", lambda *given: calls.append(1) or segmented(*given))
    text = jobs.run_count_file_text(spark, data_dir(SCALE))
    assert text.select("day").distinct().count() > 7 and len(calls) == 1


def test_backfill_skips_days_with_the_same_input(spark, scratch):
    computed, first, second = [], dt.date(2024, 1, 1), dt.date(2024, 1, 2)

    def compute(batch):
        computed.append(list(batch))
        return spark.createDataFrame([(d, "row") for d in batch], "day date, v string")

    for days in ({first: "a", second: "a"}, {first: "a", second: "b"}, {first: "a", second: "a"}):
        assert run_backfill(spark, scratch, days, compute).count() == 2
    assert computed == [[first, second], [second], [second]]


def test_hot_line_is_written_by_several_tasks(spark, scratch):
    """A line that makes up nearly all of a group doesn't end up in one file."""
    rows = spark.range(200_000).select(F.lit("g").alias("g"), F.when(F.col("id") % 10 > 0, F.lit("hot" * 50)).otherwise(F.lit("a\nb")).alias("v"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "64k")
    files.write_lines(rows, scratch, "v", ["g"], mode="append")
    spark.conf.unset(size)
    parts = spark.read.text(scratch).groupBy("_metadata.file_name").count().collect()
    assert len(parts) > 2 and sum(r["count"] for r in parts) == 200_000


def test_jobs_on_an_empty_log(spark, scratch):
    for name in ("pageviews", "tenants", "dictionary"):
        table = search.Inputs(spark, data_dir(SCALE)).read(name)
        table.where(F.lit(name != "pageviews")).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    with pytest.raises(ValueError, match="no latest day"):
        jobs.run_search_term_report(spark, scratch, "latest")
    assert jobs.run_pageview_ingest(spark, scratch).count() == 0


def test_exact_parameter_leaves_passwords_out(spark):
    """Invented referers."""
    urls = ["http://s/?password=no", "http://s/?keyword=no", "http://s/?a=1&word=yes%20it&b", "http://s/?password=no&word=yes"]
    views = spark.createDataFrame([(u,) for u in urls], "referer string")
    assert [r.phrase for r in referer_phrases(views, exact=True).collect()] == ["yes it", "yes"]
    assert referer_phrases(views).count() == 4


def test_publish_day_twice_is_like_once(spark, scratch):
    folder = data_dir(SCALE)
    shared = os.path.join(scratch, "shared")
    other = dt.date(2000, 1, 1)
    files.replace_day(
        spark.createDataFrame([("t", other, "whole", "kept", 1)], "app_id string, day date, kind string, term string, cnt bigint"),
        shared,
        other,
    )
    once = sorted(tuple(r) for r in jobs.publish_day(spark, folder, shared, "latest").collect())
    n = len(once)
    twice = sorted(tuple(r) for r in jobs.publish_day(spark, folder, shared, "latest").collect())
    assert n > 0 and twice == once
    everything = files.read_days(spark, shared)
    assert everything.where(F.col("day") == F.lit(other)).count() == 1
    assert everything.count() == n + 1


def test_search_report_writes_both_count_files(spark, scratch):
    folder = data_dir(SCALE)
    rows = jobs.run_search_term_report(spark, folder, "latest", out=scratch)
    day = rows.first()["day"]
    root = os.path.join(scratch, "count_files", f"day={day.isoformat()}")
    for r in rows.select("app_id", "kind").distinct().collect():
        kind = "count" if r["kind"] == "segmented" else "fullcount"
        lines = group_lines(os.path.join(root, f"app_id={r['app_id']}", f"file={kind}"))
        expected = rows.where((F.col("app_id") == r["app_id"]) & (F.col("kind") == r["kind"]))
        ordered = sorted(expected.collect(), key=lambda x: (-x["cnt"], x["term"].encode("utf-8")))
        assert lines == [f"{x['cnt']}\t{x['term']}" for x in ordered]


def test_pageview_ingest_rerun_replaces(spark, scratch):
    folder = data_dir(SCALE)
    first = jobs.run_pageview_ingest(spark, folder, out=scratch).count()
    again = jobs.run_pageview_ingest(spark, folder, out=scratch)
    assert again.count() == first == spark.read.parquet(os.path.join(folder, "pageviews.parquet")).count()
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert quarantine.count() == again.where(F.col("report_day").isNull()).count()


def test_engagement_report_is_one_day_of_all_days(spark, scratch):
    folder = data_dir(SCALE)
    inputs = search.Inputs(spark, folder)
    catalog = inputs.catalog
    day = (
        catalog.where((F.col("result") == "success") & F.col("urls").isNotNull())
        .agg(F.max("fetched_on").alias("d"))
        .first()["d"]
    )
    from pagewise.plans import engagement

    report = jobs.run_engagement_report(spark, folder, day, out=scratch)
    everything = engagement.all_days_engagement(spark, folder).where(F.col("day") == F.lit(day))
    assert report.count() > 0
    assert report.exceptAll(everything).count() == 0 and everything.exceptAll(report).count() == 0
    for side in ("missing", "quarantine", "scores", "bytags"):
        assert os.path.isdir(os.path.join(scratch, side)), side


def test_daily_line_report_count_files(spark, scratch):
    folder = data_dir(SCALE)
    counts = jobs.run_daily_line_report(spark, folder, "latest", out=scratch)
    paths = [r["path"] for r in counts.select("path").distinct().collect()]
    assert paths and not any(p.endswith(".count") for p in paths)
    root = os.path.join(scratch, "counts")
    for path in paths:
        folder_name = "path=" + path.replace("/", "%2F")
        lines = group_lines(os.path.join(root, folder_name))
        rows = counts.where(F.col("path") == path).collect()
        ordered = sorted(rows, key=lambda x: (-x["cnt"], x["line"].encode("utf-8")))
        assert lines == [f"{x['cnt']}\t{x['line']}" for x in ordered]


def test_browser_report_files(spark, scratch):
    folder = data_dir(SCALE)
    sample = jobs.run_browser_report(spark, folder, out=scratch)
    rows = sorted(sample.collect(), key=lambda r: r["_id"])
    assert len(rows) == min(1000, agents_usable(spark, folder))
    assert group_lines(os.path.join(scratch, "tokens")) == [r["token"] for r in rows]
    mobile = {r["_id"] for r in spark.read.parquet(os.path.join(scratch, "mobile")).collect()}
    assert mobile == {r["_id"] for r in rows if r["token"] == "Mobile"}


def agents_usable(spark, folder) -> int:
    from pagewise.plans import agents

    return agents.usable_agents(spark, folder).count()


def test_trace_ingest_quarantine(spark, scratch):
    folder = data_dir(SCALE)
    parsed = jobs.run_trace_ingest(spark, folder, out=scratch)
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine"))
    total = spark.read.parquet(os.path.join(folder, "trace_lines.parquet")).count()
    assert parsed.count() + quarantine.count() == total
    assert spark.read.parquet(os.path.join(scratch, "parsed")).count() == parsed.count()
    assert quarantine.where(F.col("bad_cell") < 1).count() == 0


def test_search_phrase_extracts(spark, scratch):
    folder = data_dir(SCALE)
    rows = jobs.run_search_phrase_extract(spark, folder, "latest", out=scratch).collect()
    assert rows
    for kind, expected in (
        ("phrases", sorted(r["phrase"] for r in rows)),
        ("segments", sorted(s for r in rows for s in r["segments"])),
    ):
        written = sorted(line for path in glob.glob(os.path.join(scratch, kind, "*", "*")) for line in group_lines(path))
        assert written == expected, kind


def test_each_small_group_is_one_file_that_spark_reads_back(spark, scratch):
    names = ["a/b=1", "50% {x}", "r-1-p-2024-03-01", "_hidden", "", None]  # made up for the test
    rows = spark.createDataFrame([(name, f"line {i}") for name in names for i in range(3)], "g string, v string")
    for _ in range(2):  # a rerun replaces the files
        files.write_lines(rows, scratch, "v", ["g"])
    written = [name for _, _, found in os.walk(scratch) for name in found if "SUCCESS" not in name]
    assert len(written) == 5 and all(name.startswith("part-") for name in written)
    back = spark.read.text(scratch).groupBy("g").count().collect()
    assert {r["g"]: r["count"] for r in back} == {**{name: 3 for name in names[:4]}, None: 6}


def test_count_files_keep_null_and_empty_groups_together(spark, scratch):
    rows = [(a, b, "t", 1) for a in (None, "") for b in ("x", "y")]
    files.write_count_files(spark.createDataFrame(rows, "a string, b string, term string, cnt long"), scratch, ["a", "b"], "term")
    assert spark.read.text(scratch).count() == 4
