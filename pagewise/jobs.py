"""Report jobs: compute, write the report files, return the rows written.

Each ``run_*`` function takes ``(spark, folder)`` plus an optional output
folder; without one it writes under a fresh folder below the session's
``spark.checkpoint.dir``.  Results that are both written and returned are
checkpointed first, so the write and the returned rows come from one
computation and a lost executor recomputes from the checkpoint, not the scan.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions.text import escaped_line
from pagewise.functions.time import chosen_day, report_day, report_window
from pagewise.operators import agents as A
from pagewise.operators import catalog as C
from pagewise.operators import engagement as E
from pagewise.operators import lines as L
from pagewise.operators import search as S
from pagewise.operators.downloads import DownloadModel, download_chances, fit_downloads, log_loss
from pagewise.operators.tenants import listed_tenants
from pagewise.plans import agents as AP
from pagewise.plans import engagement as EP
from pagewise.plans import lines as LP
from pagewise.plans import search as SP
from pagewise.plans.inputs import Inputs
from pagewise.session import fresh_folder, join_path, stable
from pagewise.sinks import files
from pagewise.sinks.backfill import completed_days, fingerprint, pending_days, run_backfill
from pagewise.sinks.growth import day_fingerprints
from pagewise.sources.tables import PAGEVIEWS, TRACE_LINES, table_path

log = logging.getLogger(__name__)

REPORT_COLUMNS = ["app_id", "day", "kind", "term", "cnt"]
PROFILE_COLUMNS = ["router", "page", "day", "tag", "cnt", "means"]
COUNT_FILE = {SP.SEGMENTED: "count", SP.WHOLE: "fullcount"}


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return out or fresh_folder(spark, label)


# ------------------------------------------------------------- search terms


def write_search_report(counts: DataFrame, out: str, day: _dt.date) -> None:
    """Write the day's count (segmented) and fullcount (whole) files per tenant.

    The day's folder is replaced, never appended to.
    """
    named = counts.withColumn("file", F.when(F.col("kind") == SP.SEGMENTED, "count").otherwise("fullcount"))
    folder = files.day_folder(join_path(out, "count_files"), day)
    files.write_count_files(named.drop("day", "kind"), folder, ["app_id", "file"], "term")


def run_search_term_report(
    spark: SparkSession, folder: str, day=None, out: str | None = None, exact: bool = False
) -> DataFrame:
    """Daily search-term report: rows returned, count files written.

    With ``exact`` only the URL parameter ``word`` counts, so no text of
    ``password=`` or ``keyword=`` can reach the report.
    """
    inputs = Inputs(spark, folder)
    day = chosen_day(day, inputs.latest_report_day)
    rows = stable(SP.day_search_counts(inputs, day, exact=exact, save=True))
    write_search_report(rows, _out(spark, out, "search-report"), day)
    return rows.select(*REPORT_COLUMNS)


def run_latest_search_term_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily search-term report for the most recent report day in the log."""
    return run_search_term_report(spark, folder, "latest")


def report_days(spark: SparkSession, folder: str, root: str) -> dict[_dt.date, str]:
    """Every report day that has views, with a fingerprint of them (one small row per day).

    Reads only files of the log that no earlier run for ``root`` has read.
    """
    read = lambda paths: spark.read.schema(PAGEVIEWS).parquet(*paths)
    columns, seen = ["c1", "created_at", "referer"], join_path(root, "_files")
    return day_fingerprints(
        spark, table_path(folder, "pageviews"), read, report_day(F.col("created_at")), columns, seen
    )


def _with_shared(days: dict[_dt.date, str], *tables: DataFrame) -> dict[_dt.date, str]:
    """Fingerprints that also change with tables that all days depend on."""
    shared = [t.agg(fingerprint(*t.columns)).first()[0] for t in tables]
    return {day: " ".join([source, *shared]) for day, source in days.items()}


def save_phrases_for_days(inputs: Inputs, days: list[_dt.date], exact: bool = False) -> DataFrame:
    """Phrases of the given days with their views and segments, saved in a folder per day.

    The log is scanned once, bounded by the days' time span, and each phrase is
    segmented once, however many batches of days read the result.
    """
    tenants = listed_tenants(inputs.tenants)
    views = inputs.pageviews
    if days:
        start, _ = report_window(min(days))
        _, end = report_window(max(days))
        views = S.in_time_range(views, start, end)
    phrases = SP.listed_day_phrases(views, tenants, exact).where(F.col("day").isin(list(days)))
    found = SP.with_segments(stable(SP.phrase_weights(phrases)), inputs.lexicon)
    folder = fresh_folder(inputs.spark, "phrases")
    found.hint("rebalance", "day").write.partitionBy("day").parquet(folder)
    return files.read_days(inputs.spark, folder, schema=found.schema)


def search_counts_for_days(phrases: DataFrame, days: list[_dt.date]) -> DataFrame:
    """Report rows of the given days, from the phrases that :func:`save_phrases_for_days` has saved."""
    return SP.term_counts_of_segmented(phrases.where(F.col("day").isin(list(days))))


def _backfill_search_terms(
    inputs: Inputs, root: str, days: dict[_dt.date, str], days_per_batch: int, resume: bool = True, exact: bool = False
) -> DataFrame:
    saved = []

    def compute(batch: list[_dt.date]) -> DataFrame:
        return search_counts_for_days(saved[0], batch)

    def prepare(pending: list[_dt.date]) -> None:
        saved.append(save_phrases_for_days(inputs, pending, exact))

    return run_backfill(inputs.spark, root, days, compute, days_per_batch, resume, prepare=prepare)


def run_search_term_backfill(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    days_per_batch: int = 7,
    resume: bool = True,
    exact: bool = False,
) -> DataFrame:
    """Search-term report for every report day, one partition per day, resumable.

    A rerun recomputes the days whose views, or whose tenants or dictionary,
    have changed.  With ``exact`` only the URL parameter ``word`` counts.
    """
    inputs = Inputs(spark, folder)
    listed_tenants(inputs.tenants)
    root = _out(spark, out, "search-backfill")
    days = _with_shared(report_days(spark, folder, root), inputs.tenants, inputs.dictionary)
    table = _backfill_search_terms(inputs, root, days, days_per_batch, resume, exact)
    return table.select(*REPORT_COLUMNS)


def run_search_term_refresh(spark: SparkSession, folder: str, out: str, days_per_batch: int = 7) -> DataFrame:
    """Bring the backfilled results in ``out`` up to date, and compare them with what they were.

    Returns ``app_id, day, kind, term, old_cnt, cnt``; ``old_cnt`` is 0 for a
    term that was not there.  Only days whose views, late ones included, or
    whose tenants or dictionary have changed are computed again; they are
    logged and added to ``out/_refreshed``.  The files of other days stay as
    they are.
    """
    inputs = Inputs(spark, folder)
    listed_tenants(inputs.tenants)
    days = _with_shared(report_days(spark, folder, out), inputs.tenants, inputs.dictionary)
    done = completed_days(spark, out)
    changed = pending_days(days, done)
    keys = REPORT_COLUMNS[:-1]
    old = None
    if done:
        old = stable(files.read_days(spark, out).where(F.col("day").isin(changed)).select(*keys, F.col("cnt").alias("old_cnt")))
    table = _backfill_search_terms(inputs, out, days, days_per_batch)
    if changed:
        log.info("search terms computed again for %s", ", ".join(map(str, changed)))
        refreshed = spark.createDataFrame([(day,) for day in changed], "day date").withColumn("at", F.current_timestamp())
        refreshed.coalesce(1).write.mode("append").parquet(join_path(out, "_refreshed"))
    if old is None:
        return table.select(*keys, F.lit(0).cast("long").alias("old_cnt"), "cnt")
    before = F.when(F.col("day").isin(changed), F.coalesce("old_cnt", F.lit(0))).otherwise(F.col("cnt"))
    return table.join(old, keys, "left").select(*keys, before.cast("long").alias("old_cnt"), "cnt")


def run_exact_parameter_search_terms(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Search terms of every report day from the URL parameter ``word`` alone, with their count files.

    Texts of ``password=`` and other parameters never reach the rows or files.
    """
    root = _out(spark, out, "exact-terms")
    rows = run_search_term_backfill(spark, folder, join_path(root, "rows"), exact=True)
    named = rows.withColumn("file", F.when(F.col("kind") == SP.SEGMENTED, "count").otherwise("fullcount"))
    files.write_count_files(named.drop("kind"), join_path(root, "count_files"), ["day", "app_id", "file"], "term")
    return rows


def publish_day(spark: SparkSession, folder: str, shared: str, day=None) -> DataFrame:
    """Publish day ``day``'s report rows to ``shared``, replacing only that day."""
    inputs = Inputs(spark, folder)
    day = chosen_day(day, inputs.latest_report_day)
    files.replace_day(SP.day_search_counts(inputs, day, save=True), shared, day)
    return files.read_days(spark, shared).where(F.col("day") == F.lit(day)).select(*REPORT_COLUMNS)


def run_publish_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest report day to a fresh shared location; return that day's rows."""
    return publish_day(spark, folder, fresh_folder(spark, "published"), "latest")


def run_search_phrase_extract(spark: SparkSession, folder: str, day=None, out: str | None = None) -> DataFrame:
    """Phrase, segment and whole-term extracts per tenant for one report day.

    Phrases that hold line breaks are escaped, so that each stays one line;
    :func:`pagewise.functions.text.unescaped_line` reads them back unchanged.
    """
    rows = stable(SP.search_phrase_extract(spark, folder, day))
    root = _out(spark, out, "extracts")
    by = ["app_id", "day"]
    files.write_lines(rows.withColumn("phrase", escaped_line(F.col("phrase"))), join_path(root, "phrases"), "phrase", by)
    files.write_lines(rows.select(*by, F.explode("segments").alias("s")), join_path(root, "segments"), "s", by)
    terms = rows.select(*by, F.explode(S.whitespace_tokens(F.col("phrase"))).alias("t"))
    files.write_lines(terms, join_path(root, "whole"), "t", by)
    return rows


def run_latest_search_phrase_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extracts of the most recent report day in the log."""
    return run_search_phrase_extract(spark, folder, "latest")


def run_count_file_text(spark: SparkSession, folder: str) -> DataFrame:
    """Count-file lines of every tenant, day and kind, from the backfilled rows."""
    counts = run_search_term_backfill(spark, folder)
    return L.count_lines_text(counts, ["app_id", "day", "kind"], "term")


def run_pageview_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land the page-view log partitioned by report day; quarantine undated views.

    The landing folder is overwritten as a whole, so a rerun replaces it.
    """
    root = _out(spark, out, "pageviews")
    views = Inputs(spark, folder).pageviews.withColumn("report_day", report_day(F.col("created_at")))
    table = join_path(root, "table")
    views.hint("rebalance", "report_day").write.mode("overwrite").partitionBy("report_day").parquet(table)
    landed = files.read_days(spark, table, "report_day", schema=views.schema)
    undated = landed.where(F.col("report_day").isNull())
    undated.write.mode("overwrite").parquet(join_path(root, "quarantine"))
    return landed


# --------------------------------------------------------------- engagement


def report_failed_catalog(catalog: DataFrame) -> list:
    """Log failed fetches with their status text; returns them (one row per day)."""
    failed = C.failed_fetches(catalog).collect()
    for row in failed:
        log.warning("catalog fetch of %s failed: result=%s info=%s", row["fetched_on"], row["result"], row["info"])
    return failed


def run_catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog materials per successful day; failed fetches are reported."""
    catalog = Inputs(spark, folder).catalog
    report_failed_catalog(catalog)
    return C.catalog_materials(catalog)


def run_trace_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse trace lines into a table; malformed lines go to a quarantine."""
    root = _out(spark, out, "traces")
    lines = Inputs(spark, folder).trace_lines
    good = E.parse_traces(lines)
    good.write.mode("overwrite").parquet(join_path(root, "parsed"))
    E.malformed_lines(lines).write.mode("overwrite").parquet(join_path(root, "quarantine"))
    return spark.read.schema(good.schema).parquet(join_path(root, "parsed"))


def scores_text(scored: DataFrame) -> DataFrame:
    parts = F.concat(F.array(F.col("sword")), F.col("scores").cast("array<string>"))
    return scored.withColumn("text", F.array_join(parts, "\t"))


def run_trace_scoring(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Scores file per trace file, plus the quarantine of malformed lines."""
    root = _out(spark, out, "scores")
    lines = Inputs(spark, folder).trace_lines
    good = E.parse_traces(lines).select(
        "file_name", "sword", E.DEFAULT_MODEL.score_vector(F.col("dwell")).alias("scores")
    )
    files.write_lines(scores_text(good), join_path(root, "scores"), "text", ["file_name"])
    E.malformed_lines(lines).write.mode("overwrite").parquet(join_path(root, "quarantine"))
    return good


def run_tag_profiles_from_scores(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """By-tags file per scores file (all trace files, no catalog)."""
    profiles = stable(EP.tag_profiles_from_scores(spark, folder))
    text = EP.profile_text(profiles, ["file_name"])
    files.write_lines(text, join_path(_out(spark, out, "bytags"), "bytags"), "text", ["file_name"])
    return profiles


def run_engagement_report(spark: SparkSession, folder: str, day=None, out: str | None = None) -> DataFrame:
    """Daily engagement report with its side outputs.

    Reports a failed catalog for the day, lists listed materials without a
    trace file (and goes on), quarantines malformed lines, and writes the
    scores and by-tags files per material.
    """
    inputs = Inputs(spark, folder)
    day = chosen_day(day, inputs.latest_catalog_day)
    root = _out(spark, out, "engagement")
    report_failed_catalog(inputs.catalog.where(F.col("fetched_on") == F.lit(day)))
    day_files = EP.day_files(inputs, day)
    lines = inputs.trace_lines.where(F.col("file_name").endswith(f"-{day.isoformat()}"))
    listed = stable(E.listed_trace_lines(lines, day_files))
    present = listed.select("file_name").distinct()
    day_files.join(present, "file_name", "left_anti").write.mode("overwrite").parquet(join_path(root, "missing"))
    parsed = E.with_parsed(listed)
    parsed.where(F.col("bad_cell") > 0).select("file_name", "line", "bad_cell").write.mode("overwrite").parquet(
        join_path(root, "quarantine")
    )
    good = parsed.where(F.col("bad_cell") == 0).withColumn("scores", E.DEFAULT_MODEL.score_vector(F.col("dwell")))
    files.write_lines(scores_text(good), join_path(root, "scores"), "text", ["file_name"])
    scored = E.scored(E.weighted_lines(listed, EP.MATERIAL_DAY))
    profiles = stable(E.profiles_of_lines(scored, inputs.lexicon, EP.MATERIAL_DAY))
    text = EP.profile_text(profiles, EP.MATERIAL_DAY)
    files.write_lines(text, join_path(root, "bytags"), "text", EP.MATERIAL_DAY)
    return profiles.select(*PROFILE_COLUMNS)


def run_latest_engagement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement report of the most recent catalog day."""
    return run_engagement_report(spark, folder, "latest")


def profiles_for_days(inputs: Inputs, days: list[_dt.date]) -> DataFrame:
    catalog = inputs.catalog.where(F.col("fetched_on").isin(list(days)))
    lines = inputs.trace_lines
    if days:
        suffix = None
        for d in days:
            cond = F.col("file_name").endswith("-" + d.isoformat())
            suffix = cond if suffix is None else suffix | cond
        lines = lines.where(suffix)
    return EP.material_profiles(lines, C.material_files(catalog), inputs.lexicon)


def catalog_days(spark: SparkSession, folder: str, root: str) -> dict[_dt.date, str]:
    """Every catalog day with a fingerprint of its catalog and of its traces.

    Reads only trace files that no earlier run for ``root`` has read.
    """
    rows = Inputs(spark, folder).catalog.groupBy("fetched_on").agg(fingerprint("result", "urls").alias("listed")).collect()
    read = lambda paths: spark.read.schema(TRACE_LINES).parquet(*paths)
    day, seen = F.substring("file_name", -10, 10).try_cast("date"), join_path(root, "_files")
    traced = day_fingerprints(spark, table_path(folder, "trace_lines"), read, day, ["file_name", "line"], seen)
    return {r["fetched_on"]: f"{r['listed']} {traced.get(r['fetched_on'], '')}" for r in rows}


def run_engagement_backfill(
    spark: SparkSession, folder: str, out: str | None = None, days_per_batch: int = 7, resume: bool = True
) -> DataFrame:
    """Engagement report for every catalog day, one partition per day, resumable.

    A rerun recomputes the days whose catalog or traces, or whose dictionary,
    have changed.
    """
    inputs = Inputs(spark, folder)
    root = _out(spark, out, "engagement-backfill")
    days = _with_shared(catalog_days(spark, folder, root), inputs.dictionary)
    table = run_backfill(spark, root, days, lambda batch: profiles_for_days(inputs, batch), days_per_batch, resume)
    return table.select(*PROFILE_COLUMNS)


def run_download_prediction(
    spark: SparkSession, folder: str, day: _dt.date = _dt.date(2024, 4, 1), out: str | None = None
) -> DataFrame:
    """Chance of a download for every trace from ``day`` on, learnt from the days before.

    Returns ``file_name, line, copies, downloaded, chance``.  The model is saved
    in ``out/model``, and its log loss on the predicted days in ``out/quality``
    next to that of always predicting the learning days' share.
    """
    inputs, root = Inputs(spark, folder), _out(spark, out, "downloads")
    listed = C.material_files(inputs.catalog).select("file_name", "day").distinct()
    lines = E.weighted_lines(inputs.trace_lines, ["file_name"]).join(listed, "file_name")
    parsed = E.with_parsed(lines).where(F.col("bad_cell") == 0)
    # the day is the end of the name; what stands before names the material
    material = F.expr("substring(file_name, 1, length(file_name) - 11)")
    downloaded = F.array_contains("dwell", F.lit(-1).cast("long"))
    traces = stable(
        parsed.select("file_name", "line", "day", material.alias("material"), "sword", "n", downloaded.alias("downloaded"))
    )
    past = traces.where(F.col("day") < F.lit(day)).groupBy("material", "sword")
    past = past.agg(F.sum("n").alias("n"), F.sum(F.when(F.col("downloaded"), F.col("n")).otherwise(0)).alias("downloads"))
    fit_downloads(stable(past), inputs.lexicon).save(join_path(root, "model"))
    model = DownloadModel.load(spark, join_path(root, "model"))
    asked = traces.where(F.col("day") >= F.lit(day))
    found = asked.join(download_chances(asked, model, inputs.lexicon), ["material", "sword"])
    found = stable(found.select("file_name", "line", F.col("n").alias("copies"), "downloaded", "chance"))
    losses = (log_loss(found), log_loss(found.withColumn("share", F.lit(model.share)), "share"))
    log.info("log loss of download chances: %s, of the past share alone: %s", *losses)
    quality = spark.createDataFrame([losses], "log_loss double, share_log_loss double")
    quality.coalesce(1).write.mode("overwrite").parquet(join_path(root, "quality"))
    return found


# ------------------------------------------------------- lines and browsers


def run_daily_line_report(spark: SparkSession, folder: str, day=None, out: str | None = None) -> DataFrame:
    """Count file per selected daily file, cnt descending then line."""
    lines = Inputs(spark, folder).daily_lines
    day = chosen_day(day, lambda: LP.latest_crawl_day(lines))
    counts = stable(L.line_counts(L.selected_for_day(lines, day)))
    files.write_count_files(counts, join_path(_out(spark, out, "line-counts"), "counts"), ["path"], "line")
    return counts


def run_latest_daily_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Line-count report of the most recent crawl day."""
    return run_daily_line_report(spark, folder, "latest")


def run_browser_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Token file of the first 1,000 usable views; 'Mobile' views as a side list."""
    root = _out(spark, out, "browser")
    sample = stable(AP.sample_tokens(Inputs(spark, folder).pageviews))
    files.write_lines(sample.orderBy("_id"), join_path(root, "tokens"), "token")
    mobile = sample.where(F.col("is_mobile")).select("_id")
    mobile.write.mode("overwrite").parquet(join_path(root, "mobile"))
    return sample


def run_browser_family_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Family file and family count file of the first 1,000 usable views."""
    root = _out(spark, out, "browser-families")
    fams = stable(A.with_family(AP.sample_tokens(Inputs(spark, folder).pageviews)))
    files.write_lines(fams.orderBy("_id"), join_path(root, "families"), "family")
    counts = A.count_by(fams, "family")
    text = counts.orderBy(F.desc("cnt"), "family").select(
        F.concat(F.col("cnt").cast("string"), F.lit("\t"), F.col("family")).alias("text")
    )
    files.write_lines(text.coalesce(1), join_path(root, "count"), "text")
    return counts


# ---------------------------------------------------------------- streaming


def run_streaming_pageview_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.streaming import jobs as SJ

    return SJ.pageview_ingest(spark, folder, fresh_folder(spark, "stream-pageviews"))


def run_streaming_search_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.streaming import jobs as SJ

    return SJ.search_term_counts(spark, folder, fresh_folder(spark, "stream-search"))


def run_streaming_engagement(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.streaming import jobs as SJ

    return SJ.engagement(spark, folder, fresh_folder(spark, "stream-engagement"))


def run_streaming_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.streaming import jobs as SJ

    return SJ.line_counts(spark, folder, fresh_folder(spark, "stream-lines"))


def run_streaming_agent_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    from pagewise.streaming import jobs as SJ

    return SJ.agent_token_counts(spark, folder, fresh_folder(spark, "stream-agents"))
