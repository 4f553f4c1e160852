"""Structured Streaming versions of the landing and the running counts.

The log tables are read as file streams (``readStream``) and each query keeps
its progress in a checkpoint folder, so a restart resumes where it stopped.

* The page-view landing appends through Spark's file sink, whose metadata log
  makes every batch appear exactly once to readers, even after a restart.
* Running counts are kept as per-batch deltas: each micro-batch computes its
  counts with the batch plans and overwrites its own ``batch_id`` folder, so a
  batch replayed after a crash replaces its earlier attempt instead of adding
  to it.  The current counts are the latest snapshot plus the deltas after
  it; ``compact`` writes a new snapshot once enough deltas wait, so reading
  stays cheap however long the stream runs.  A late row updates the count of
  its own day, however late, because deltas are keyed by day rather than
  limited by a watermark.

Each query runs with the ``availableNow`` trigger: it processes everything
available and stops, which is how scheduled runs and tests drive the streams;
the next run resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions.time import report_day
from pagewise.operators import agents as A
from pagewise.operators import catalog as C
from pagewise.operators import engagement as E
from pagewise.operators import lines as L
from pagewise.operators.tenants import listed_tenants
from pagewise.plans import search as SP
from pagewise.plans.inputs import Inputs
from pagewise.session import join_path
from pagewise.sinks.backfill import fingerprint
from pagewise.sources.tables import SCHEMAS, table_path

DELTAS = "deltas"
SNAPSHOTS = "snapshots"
# Deltas waiting before a stream folds them into a new snapshot.
COMPACT_EVERY = 50


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, batch_bytes: int = 64 << 30) -> DataFrame:
    """Table ``name`` of ``folder`` read as a file stream with its declared schema.

    The table is either a folder of Parquet files (``<name>.parquet/part-*``,
    as Spark writes it, and new files are picked up as they land) or a single
    ``<name>.parquet`` file.  A batch takes as many files as fit in
    ``batch_bytes``, and one at least.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_deltas(
    source: DataFrame,
    root: str,
    per_batch: Callable[[DataFrame], DataFrame],
    name: str,
    keys: list[str],
    measures: list[str],
) -> None:
    """Write ``per_batch(batch)`` of every micro-batch to ``root/deltas/batch_id=N``.

    Waiting deltas are folded into a snapshot between batches, however long
    the stream runs.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = join_path(root, DELTAS, f"batch_id={batch_id}")
        per_batch(batch).write.mode("overwrite").parquet(out)
        compact(source.sparkSession, root, keys, measures, COMPACT_EVERY)

    query = (
        source.writeStream.queryName(name)
        .foreachBatch(write)
        .option("checkpointLocation", join_path(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    _await(query)


def _committed(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Numbers ``N`` of the committed ``column=N`` sub-folders of ``folder``, in order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if status.isDirectory() and name.startswith(column + "=") and fs.exists(done):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def rollup(deltas: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Current totals: the deltas summed per key."""
    return deltas.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def read_current(
    spark: SparkSession,
    root: str,
    keys: list[str],
    measures: list[str],
    through: int | None = None,
    by: list[str] | None = None,
) -> DataFrame:
    """Current totals: the latest compacted snapshot plus the deltas after it.

    ``through`` stops at that batch, so a compaction never folds in a batch
    that a running stream is still writing.  ``by`` names those of the keys by
    which the caller groups the totals; one shuffle then serves both groupings.
    """
    snapshots = _committed(spark, join_path(root, SNAPSHOTS), "upto")
    upto = snapshots[-1] if snapshots else -1
    deltas = spark.read.parquet(join_path(root, DELTAS)).where(F.col("batch_id") > upto)
    if through is not None:
        deltas = deltas.where(F.col("batch_id") <= through)
    parts = deltas.drop("batch_id")
    if snapshots:
        parts = spark.read.parquet(join_path(root, SNAPSHOTS, f"upto={upto}")).unionByName(parts)
    if by:
        parts = parts.repartition(*by)
    return rollup(parts, keys, measures)


def compact(spark: SparkSession, root: str, keys: list[str], measures: list[str], every: int = 1) -> None:
    """Fold the committed deltas into a new snapshot once ``every`` of them wait.

    A snapshot ``upto=N`` holds the totals of batches up to ``N``; readers take
    the latest committed one and the deltas after it, so compaction bounds the
    read cost without removing any earlier output.  Writing the same snapshot
    again gives the same rows.
    """
    batches = _committed(spark, join_path(root, DELTAS), "batch_id")
    snapshots = _committed(spark, join_path(root, SNAPSHOTS), "upto")
    upto = snapshots[-1] if snapshots else -1
    waiting = [b for b in batches if b > upto]
    if len(waiting) < every:
        return
    last = waiting[-1]
    current = read_current(spark, root, keys, measures, through=last)
    current.write.mode("overwrite").parquet(join_path(root, SNAPSHOTS, f"upto={last}"))


def current_totals(
    spark: SparkSession, root: str, keys: list[str], measures: list[str], every: int, by: list[str] | None = None
) -> DataFrame:
    compact(spark, root, keys, measures, every)
    return read_current(spark, root, keys, measures, by=by)


# --------------------------------------------------------------- queries


def land_pageviews(spark: SparkSession, folder: str, root: str, batch_bytes: int = 64 << 30) -> DataFrame:
    """Land page views continuously, partitioned by report day, exactly once.

    Returns all rows landed so far with their ``run``: 1 for the first call for
    ``root``, and one more for each later call, which lands only what is new.
    Views without a report day also go to ``root/quarantine``.
    """
    run = len(_committed(spark, join_path(root, "_runs"), "run")) + 1
    spark.range(1).write.parquet(join_path(root, "_runs", f"run={run}"))
    views = stream_table(spark, folder, "pageviews", batch_bytes)
    views = views.withColumn("run", F.lit(run)).withColumn("report_day", report_day(F.col("created_at")))
    table = (
        views.writeStream.queryName("pageview_landing")
        .format("parquet")
        .partitionBy("report_day")
        .option("checkpointLocation", join_path(root, "_checkpoint_table"))
        .trigger(availableNow=True)
        .start(join_path(root, "table"))
    )
    quarantine = (
        views.where(F.col("report_day").isNull())
        .writeStream.queryName("pageview_quarantine")
        .format("parquet")
        .option("checkpointLocation", join_path(root, "_checkpoint_quarantine"))
        .trigger(availableNow=True)
        .start(join_path(root, "quarantine"))
    )
    _await(table)
    _await(quarantine)
    landed = spark.read.schema(views.schema).parquet(join_path(root, "table"))
    return landed.select("_id", "c1", "created_at", "referer", "agent", "brand", "host", "report_day", "run")


def pageview_ingest(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """All page views landed by now, without the runs that landed them."""
    return land_pageviews(spark, folder, root).drop("run")


def differing_rows(landed: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows lost, repeated or changed by a landing: those of one side only.

    Report days are compared by fingerprint first, so that only the rows of
    days that differ are compared one by one.
    """
    day = F.col("report_day")
    marks = [
        {r["report_day"]: r["mark"] for r in rows.groupBy(day).agg(fingerprint(*expected.columns).alias("mark")).collect()}
        for rows in (landed, expected)
    ]
    differ = [d for d in {**marks[0], **marks[1]} if marks[0].get(d) != marks[1].get(d)]
    chosen = F.coalesce(day.isin([d for d in differ if d]), F.lit(None in differ))
    landed, expected = landed.where(chosen), expected.where(chosen)
    lost = expected.exceptAll(landed).withColumn("change", F.lit("lost"))
    return lost.unionAll(landed.exceptAll(expected).withColumn("change", F.lit("added")))


def search_term_counts(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Per-tenant daily search-term counts kept current from the view stream."""
    inputs = Inputs(spark, folder)
    tenants = listed_tenants(inputs.tenants)
    lexicon = inputs.lexicon

    def per_batch(batch: DataFrame) -> DataFrame:
        return SP.search_term_counts(SP.listed_day_phrases(batch, tenants), lexicon)

    run_deltas(stream_table(spark, folder, "pageviews"), root, per_batch, "search_term_counts", ["app_id", "day", "kind", "term"], ["cnt"])
    return current_totals(spark, root, ["app_id", "day", "kind", "term"], ["cnt"], COMPACT_EVERY).select(
        "app_id", "day", "kind", "term", "cnt"
    )


def engagement(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Per-material daily tag profiles kept current from the trace-line stream."""
    inputs = Inputs(spark, folder)
    files = C.material_files(inputs.catalog)
    lexicon = inputs.lexicon
    keys = ["router", "page", "day"]

    def write(batch: DataFrame, batch_id: int) -> None:
        listed = E.listed_trace_lines(batch, files)
        parsed = E.with_parsed(batch)
        parsed.where(F.col("bad_cell") > 0).select("file_name", "line", "bad_cell").write.mode("overwrite").parquet(
            join_path(root, "quarantine", f"batch_id={batch_id}")
        )
        scored = E.scored(E.weighted_lines(listed, keys))
        sums = E.tag_sums_from_phrases(E.sword_position_sums(scored, keys), lexicon, keys)
        sums.write.mode("overwrite").parquet(join_path(root, DELTAS, f"batch_id={batch_id}"))
        compact(spark, root, [*keys, "tag", "block"], E.MEASURES, COMPACT_EVERY)

    query = (
        stream_table(spark, folder, "trace_lines")
        .writeStream.queryName("engagement")
        .foreachBatch(write)
        .option("checkpointLocation", join_path(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    _await(query)
    sums = current_totals(spark, root, [*keys, "tag", "block"], E.MEASURES, COMPACT_EVERY, by=[*keys, "tag"])
    return E.profiles_from_sums(sums, keys).select("router", "page", "day", "tag", "cnt", "means")


def line_counts(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Identical-line counts per crawled file kept current from the line stream."""

    def per_batch(batch: DataFrame) -> DataFrame:
        return L.line_counts(L.with_file_day(batch), ("path", "day"))

    run_deltas(stream_table(spark, folder, "daily_lines"), root, per_batch, "line_counts", ["path", "line", "day"], ["cnt"])
    totals = current_totals(spark, root, ["path", "line", "day"], ["cnt"], COMPACT_EVERY)
    return totals.select("path", "line", "day", "cnt")


def agent_token_counts(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Positional agent-token counts kept current from the view stream."""

    def per_batch(batch: DataFrame) -> DataFrame:
        return A.count_by(A.agent_tokens(batch), "token")

    run_deltas(stream_table(spark, folder, "pageviews"), root, per_batch, "agent_token_counts", ["token"], ["cnt"])
    return current_totals(spark, root, ["token"], ["cnt"], COMPACT_EVERY)
