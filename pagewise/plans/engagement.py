"""Engagement queries: trace scores, search-tag profiles and catalog checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions.scoring import DEFAULT_MODEL
from pagewise.functions.time import as_date
from pagewise.operators import catalog as C
from pagewise.operators import engagement as E
from pagewise.plans.inputs import Inputs

MATERIAL_DAY = ["router", "page", "day"]


# ---------------------------------------------------------------- builders


def material_profiles(trace_lines: DataFrame, files: DataFrame, lexicon) -> DataFrame:
    """``router, page, day, tag, cnt, means`` of listed material files."""
    listed = E.listed_trace_lines(trace_lines, files)
    scored = E.scored(E.weighted_lines(listed, MATERIAL_DAY))
    return E.profiles_of_lines(scored, lexicon, MATERIAL_DAY)


def listed_tag_sums(inputs: Inputs) -> DataFrame:
    """Tag position sums of every listed material and day."""
    files = C.material_files(inputs.catalog)
    listed = E.listed_trace_lines(inputs.trace_lines, files)
    scored = E.scored(E.weighted_lines(listed, MATERIAL_DAY))
    return E.tag_sums_from_phrases(E.sword_position_sums(scored, MATERIAL_DAY), inputs.lexicon, MATERIAL_DAY)


def all_profiles(inputs: Inputs) -> DataFrame:
    return material_profiles(inputs.trace_lines, C.material_files(inputs.catalog), inputs.lexicon)


def day_files(inputs: Inputs, day) -> DataFrame:
    day = as_date(day)
    return C.material_files(inputs.catalog.where(F.col("fetched_on") == F.lit(day)))


def format_means(means) -> F.Column:
    """Each mean printed with exactly six digits after the point."""
    return F.transform(means, lambda m: F.format_string("%.6f", m))


def profile_text(profiles: DataFrame, keys: list[str]) -> DataFrame:
    """``*keys, tag, text`` where text is tag, count and six-decimal means, tab-joined."""
    parts = F.concat(F.array(F.col("tag"), F.col("cnt").cast("string")), format_means(F.col("means")))
    return profiles.select(*keys, "tag", F.array_join(parts, "\t").alias("text"))


# ------------------------------------------------------------ trace queries


def trace_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed trace rows parsed: ``file_name, sword, dwell``."""
    return E.parse_traces(Inputs(spark, folder).trace_lines)


def trace_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed trace row with its scores: ``file_name, sword, scores``."""
    parsed = E.parse_traces(Inputs(spark, folder).trace_lines)
    return parsed.select("file_name", "sword", DEFAULT_MODEL.score_vector(F.col("dwell")).alias("scores"))


def score_file_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each trace file's scores file: ``file_name, text``."""
    scored = trace_scoring(spark, folder)
    parts = F.concat(F.array(F.col("sword")), F.col("scores").cast("array<string>"))
    return scored.select("file_name", F.array_join(parts, "\t").alias("text"))


def malformed_trace_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct malformed lines with copies and first bad cell."""
    weighted = E.weighted_lines(Inputs(spark, folder).trace_lines, ["file_name"])
    bad = E.with_parsed(weighted).where(F.col("bad_cell") > 0)
    return bad.select("file_name", "line", F.col("n").alias("copies"), "bad_cell")


def dwell_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of every distinct well-formed line with its score and copies."""
    weighted = E.weighted_lines(Inputs(spark, folder).trace_lines, ["file_name"])
    scored = E.scored(weighted)
    return scored.select(
        "file_name",
        "line",
        F.posexplode(F.arrays_zip(F.col("dwell").alias("dwell"), F.col("scores").alias("score"))).alias("pos", "c"),
        F.col("n").alias("copies"),
    ).select("file_name", "line", F.col("pos").cast("int").alias("pos"), "c.dwell", "c.score", "copies")


def trace_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each tag of each distinct well-formed line with the line's score vector."""
    inputs = Inputs(spark, folder)
    scored = E.scored(E.weighted_lines(inputs.trace_lines, ["file_name"]))
    occ = E.tag_occurrences(scored, inputs.lexicon, keep=["file_name", "line", "scores", "n"])
    return occ.select("file_name", "line", "tag_pos", "tag", "scores", F.col("n").alias("copies"))


def tag_profiles_from_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace file (no catalog) and tag: ``cnt`` and ``means``."""
    inputs = Inputs(spark, folder)
    scored = E.scored(E.weighted_lines(inputs.trace_lines, ["file_name"]))
    return E.profiles_of_lines(scored, inputs.lexicon, ["file_name"])


def trace_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace file: lines, malformed, empty phrases, and whether it is listed."""
    inputs = Inputs(spark, folder)
    parsed = E.with_parsed(inputs.trace_lines)
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("bad_cell") > 0, 1)).alias("malformed"),
        F.count(F.when((F.col("bad_cell") == 0) & (F.col("sword") == ""), 1)).alias("empty_phrase"),
    )
    listed = C.material_files(inputs.catalog).select("file_name").distinct().withColumn("hit", F.lit(True))
    return per_file.join(listed, "file_name", "left").select(
        "file_name", "lines", "malformed", "empty_phrase", F.coalesce("hit", F.lit(False)).alias("listed")
    )


# ---------------------------------------------------------- catalog queries


def catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct materials of each successful snapshot: ``fetched_on, router, page``."""
    return C.catalog_materials(Inputs(spark, folder).catalog)


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Materials added and removed between successive successful snapshots."""
    return C.catalog_changes(Inputs(spark, folder).catalog)


def missing_trace_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listed materials without a trace file that day: ``day, router, page``."""
    inputs = Inputs(spark, folder)
    files = C.material_files(inputs.catalog)
    present = inputs.trace_lines.join(files.select("file_name"), "file_name", "left_semi")
    present = present.select("file_name").distinct()
    return files.join(present, "file_name", "left_anti").select("day", "router", "page")


def unmatched_trace_files(spark: SparkSession, folder: str) -> DataFrame:
    """Trace files no successful snapshot of their day names: ``file_name, lines``."""
    inputs = Inputs(spark, folder)
    names = C.material_files(inputs.catalog).select("file_name").distinct()
    unmatched = inputs.trace_lines.join(names, "file_name", "left_anti")
    return unmatched.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))


# ------------------------------------------------------- profile queries


def engagement_report(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Per listed material of day ``day``: each tag's count and per-page means."""
    inputs = Inputs(spark, folder)
    return material_profiles(inputs.trace_lines, day_files(inputs, day), inputs.lexicon)


def all_days_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement rows for every catalog day at once, without writing them."""
    return all_profiles(Inputs(spark, folder))


def tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each tag per listed material and day."""
    return all_profiles(Inputs(spark, folder)).select(*MATERIAL_DAY, "tag", "cnt")


def tag_page_means(spark: SparkSession, folder: str) -> DataFrame:
    """Long form of the profile means: ``router, page, day, tag, pos, mean``."""
    profiles = all_profiles(Inputs(spark, folder))
    return profiles.select(*MATERIAL_DAY, "tag", F.posexplode("means").alias("pos", "mean"))


def tag_profile_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the by-tags files: ``router, page, day, tag, text``."""
    return profile_text(all_profiles(Inputs(spark, folder)), MATERIAL_DAY)


def material_page_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed material, day and position: traces, mean score, downloads, skips."""
    inputs = Inputs(spark, folder)
    listed = E.listed_trace_lines(inputs.trace_lines, C.material_files(inputs.catalog))
    scored = E.scored(E.weighted_lines(listed, MATERIAL_DAY))
    cells = scored.select(
        *MATERIAL_DAY,
        "n",
        F.posexplode(F.arrays_zip(F.col("dwell").alias("dwell"), F.col("scores").alias("score"))).alias("pos", "c"),
    )
    n = F.col("n")
    return cells.groupBy(*MATERIAL_DAY, F.col("pos").cast("int").alias("pos")).agg(
        F.sum(n).alias("traces"),
        (F.sum(F.col("c.score") * n) / F.sum(n)).alias("mean_score"),
        F.coalesce(F.sum(F.when(F.col("c.dwell") == -1, n)), F.lit(0)).cast("bigint").alias("downloads"),
        F.coalesce(F.sum(F.when(F.col("c.dwell") == -2, n)), F.lit(0)).cast("bigint").alias("skips"),
    )


def tag_score_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag and day over all listed materials: occurrences, materials, mean score.

    Built from the tag position sums: occurrences are those of the first block
    of positions, cells and score sums those of all blocks.
    """
    sums = listed_tag_sums(Inputs(spark, folder))
    score_sum = sum((F.coalesce(F.col(name), F.lit(0)) for name in E.TOTALS), F.lit(0))
    per_material = sums.groupBy("tag", "day", "router", "page").agg(
        F.sum(F.when(F.col("block") == 0, F.col("occ"))).alias("occ"),
        F.sum("cells").alias("cells"),
        F.sum(score_sum).alias("score_sum"),
    )
    per_day = per_material.groupBy("tag", "day").agg(
        F.sum("occ").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("materials"),
        F.sum("cells").alias("cells"),
        F.sum("score_sum").alias("score_sum"),
    )
    mean = F.when(F.col("cells") > 0, F.col("score_sum").cast("double") / F.col("cells"))
    return per_day.select("tag", "day", "occurrences", "materials", mean.alias("mean_score"))


def approx_dwell_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of non-negative dwell per material and day.

    ``percentile_approx`` keeps a bounded sketch per group, so a dominant
    material costs no more memory than any other; the rank error is at most
    ``1/accuracy`` of the cell count.
    """
    inputs = Inputs(spark, folder)
    listed = E.listed_trace_lines(inputs.trace_lines, C.material_files(inputs.catalog))
    cells = E.with_parsed(listed).where(F.col("bad_cell") == 0).select(*MATERIAL_DAY, F.explode("dwell").alias("dwell"))
    q = F.percentile_approx(F.col("dwell"), [0.5, 0.9], accuracy)
    return (
        cells.where(F.col("dwell") >= 0)
        .groupBy(*MATERIAL_DAY)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(*MATERIAL_DAY, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )
