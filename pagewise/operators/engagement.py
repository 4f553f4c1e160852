"""Reading traces: parsing, scoring, search tags and tag profiles.

A trace line is TSV: the search phrase (``sword``), then one dwell value per
page read, in page order.  Lines are parsed with built-in expressions; a line
is malformed when any cell is not an optional ``-`` followed by ASCII digits
within the 64-bit range (empty cells included).  Malformed lines never reach
the scores; they are kept for the quarantine.

Identical lines of a file are combined first (``n`` = copies), so repeated
lines and a dominant material cost one row each before any shuffle of tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.functions.scoring import DEFAULT_MODEL, ScoreModel
from pagewise.operators import segmentation as seg
from pagewise.session import stable

_INTEGER = r"^-?[0-9]+\z"

#: Neighbouring page positions whose score sums share a row, and a column for each.
BLOCK = 8
TOTALS = [f"total_{i}" for i in range(BLOCK)]
#: The columns of position sums that add up.
MEASURES = ["occ", "cells", *TOTALS]


def _cells(line: Column) -> Column:
    fields = F.split(line, "\t", -1)
    return F.slice(fields, 2, F.size(fields) - 1)


def _bad_flags(line: Column) -> Column:
    return F.transform(
        _cells(line),
        lambda c: (~c.rlike(_INTEGER)) | c.try_cast("bigint").isNull(),
    )


def with_parsed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``sword``, ``bad_cell`` (0 when well-formed) and ``dwell``."""
    line = F.col(line_col)
    return (
        lines.withColumn("sword", F.split(line, "\t", 2).getItem(0))
        .withColumn("bad_cell", F.array_position(_bad_flags(line), True).cast("int"))
        .withColumn(
            "dwell",
            F.when(F.col("bad_cell") == 0, F.transform(_cells(line), lambda c: c.cast("bigint"))),
        )
    )


def parse_traces(lines: DataFrame) -> DataFrame:
    """Well-formed trace rows: ``file_name, sword, dwell`` (repeats kept)."""
    return with_parsed(lines).where(F.col("bad_cell") == 0).select("file_name", "sword", "dwell")


def parse_scores(lines: DataFrame) -> DataFrame:
    """``file_name, sword, scores`` from the lines of scores files: the phrase, then a score per page."""
    scores = F.transform(_cells(F.col("line")), lambda cell: cell.cast("bigint"))
    return lines.select("file_name", F.split("line", "\t", 2)[0].alias("sword"), scores.alias("scores"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Malformed rows with the position of their first bad cell."""
    return with_parsed(lines).where(F.col("bad_cell") > 0).select("file_name", "line", "bad_cell")


def weighted_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Identical lines combined per key: ``*keys, line, n``."""
    return lines.groupBy(*keys, "line").agg(F.count(F.lit(1)).alias("n"))


def scored(weighted: DataFrame, model: ScoreModel = DEFAULT_MODEL) -> DataFrame:
    """Well-formed weighted lines with ``sword``, ``dwell`` and ``scores``."""
    parsed = with_parsed(weighted).where(F.col("bad_cell") == 0).drop("bad_cell")
    return parsed.withColumn("scores", model.score_vector(F.col("dwell")))


def tag_occurrences(scored_lines: DataFrame, lexicon, keep: list[str]) -> DataFrame:
    """One row per tag occurrence: ``*keep, tag_pos, tag`` plus the line's columns.

    Tags are the best-path tokens of ``sword``; segmentation runs once per
    distinct phrase and is joined back by phrase.
    """
    tags = seg.best_path_arrays(scored_lines.select(F.col("sword").alias("phrase")), lexicon)
    joined = scored_lines.join(tags, scored_lines["sword"] == tags["phrase"])
    return joined.select(*keep, F.posexplode("tokens").alias("tag_pos", "tag"))


def _position_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``*keys, block, occ, cells`` and :data:`TOTALS` from rows of ``scores`` and their copies ``n``.

    A row stands for :data:`BLOCK` neighbouring positions, so that lines aren't
    spread into a row per cell.  Each line counts in block 0, even without cells.
    """
    size, start = F.greatest(F.size("scores"), F.lit(0)), F.col("block") * BLOCK
    last = F.greatest(F.floor((size - 1) / BLOCK).cast("int"), F.lit(0))
    blocks = rows.select(*keys, "n", "scores", F.explode(F.sequence(F.lit(0), last)).alias("block"))
    cells = F.least(size - start, F.lit(BLOCK)) * F.col("n")
    totals = [F.sum(F.get("scores", start + i) * F.col("n")).cast("bigint").alias(name) for i, name in enumerate(TOTALS)]
    return blocks.groupBy(*keys, "block").agg(
        F.sum("n").cast("bigint").alias("occ"), F.sum(cells).cast("bigint").alias("cells"), *totals
    )


def tag_position_sums(occurrences: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, tag and block of positions: occurrences, cells and score sums.

    A position that no occurrence reaches has a null sum.  Sums from separate
    batches of lines simply add up, which streams rely on.
    """
    return _position_sums(occurrences, [*keys, "tag"])


def profiles_from_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    """``cnt`` and ``means`` per key and tag from position sums.

    Each occurrence is counted in block 0, which gives the divisor; the per-tag
    arrays hold one small entry per block of positions.
    """
    block = F.struct("block", F.array(*TOTALS).alias("totals"))
    grouped = sums.groupBy(*keys, "tag").agg(
        F.sum(F.when(F.col("block") == 0, F.col("occ"))).cast("bigint").alias("cnt"),
        F.array_sort(F.collect_list(block)).alias("blocks"),
    )
    totals = F.filter(F.flatten(F.transform("blocks", lambda x: x["totals"])), lambda total: total.isNotNull())
    means = F.transform(totals, lambda total: total.cast("double") / F.col("cnt"))
    return grouped.select(*keys, "tag", "cnt", means.alias("means"))


def tag_profiles(occurrences: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and tag: ``cnt`` occurrences and element-wise ``means``.

    ``means[p]`` divides the sum of scores at ``p`` by all occurrences, so a
    shorter vector counts in the divisor; the length is the longest vector.
    Aggregates by blocks of positions first (map-side combined), then assembles
    the short per-tag arrays, so no tag's vectors are ever held in one list.
    """
    return profiles_from_sums(tag_position_sums(occurrences, keys), keys)


def sword_position_sums(scored_lines: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, phrase and block of positions: lines (``occ``), cells and score sums.

    Lines are combined per phrase before any tag is attached, so a phrase
    shared by a large share of lines becomes one row per key and block.
    """
    return _position_sums(scored_lines, [*keys, "sword"])


def tag_sums_from_phrases(phrase_sums: DataFrame, lexicon, keys: list[str], together: bool = False) -> DataFrame:
    """Tag position sums from phrase position sums.

    Each best-path token of a phrase is one occurrence of that tag in every
    line holding the phrase, so the phrase's sums add once per token.  The
    result has the shape of :func:`tag_position_sums`.  With ``together`` all
    blocks of a key and tag are in one partition, so that profiles are made
    from them without another shuffle.
    """
    phrase_sums = stable(phrase_sums)  # used twice: for the phrases to cut, and for their sums
    tags = seg.best_path_arrays(phrase_sums.select(F.col("sword").alias("phrase")), lexicon)
    joined = phrase_sums.join(tags, phrase_sums["sword"] == tags["phrase"])
    exploded = joined.select(*keys, "block", *MEASURES, F.explode("tokens").alias("tag"))
    if together:
        exploded = exploded.repartition(*keys, "tag")
    return exploded.groupBy(*keys, "tag", "block").agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])


def profiles_of_lines(scored_lines: DataFrame, lexicon, keys: list[str]) -> DataFrame:
    """``*keys, tag, cnt, means`` from scored, weighted lines."""
    sums = tag_sums_from_phrases(sword_position_sums(scored_lines, keys), lexicon, keys, together=True)
    return profiles_from_sums(sums, keys)


def listed_trace_lines(trace_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Trace rows of listed material files, keyed by ``router, page, day``."""
    
    return trace_lines.join(files, "file_name").select("router", "page", "day", "file_name", "line")
