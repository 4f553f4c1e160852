"""Crawled daily text files: selection by name and identical-line counts.

A file is selected for day D when the last component of its path, split on
``_``, has at least three parts, the second is D as ``YYYY-MM-DD``, and the
name does not end in ``.count`` (an earlier output).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _name(path: Column) -> Column:
    return F.element_at(F.split(path, "/", -1), -1)


def file_day(path: Column) -> Column:
    """Crawl day named by ``path``, or null when the file is not selectable."""
    name = _name(path)
    parts = F.split(name, "_", -1)
    text = F.get(parts, 1)
    day = F.try_to_date(text, "yyyy-MM-dd")
    ok = (F.size(parts) >= 3) & text.rlike(_ISO_DAY) & ~name.endswith(".count")
    return F.when(ok & (F.date_format(day, "yyyy-MM-dd") == text), day)


def selected_for_day(lines: DataFrame, day: _dt.date) -> DataFrame:
    """Lines of files selected for ``day``; the test is on the name only."""
    name = _name(F.col("path"))
    parts = F.split(name, "_", -1)
    ok = (F.size(parts) >= 3) & (F.get(parts, 1) == F.lit(day.isoformat())) & ~name.endswith(".count")
    return lines.where(ok)


def with_file_day(lines: DataFrame) -> DataFrame:
    """Lines of selectable files with their ``day``."""
    return lines.withColumn("day", file_day(F.col("path"))).where(F.col("day").isNotNull())


def line_counts(lines: DataFrame, keys=("path",)) -> DataFrame:
    """Rows per key and exact line: ``*keys, line, cnt`` (no trimming)."""
    return lines.groupBy(*keys, "line").agg(F.count(F.lit(1)).alias("cnt"))


def repeated_across_files(dated: DataFrame) -> DataFrame:
    """Non-empty lines found in at least two files of a day.

    Counts per (day, line, path) first, so a line repeated in one hot file
    collapses before the second grouping spreads lines by (day, line).
    """
    per_file = dated.where(F.col("line") != "").groupBy("day", "line", "path").agg(F.count(F.lit(1)).alias("c"))
    per_line = per_file.groupBy("day", "line").agg(
        F.count(F.lit(1)).alias("files"), F.sum("c").cast("bigint").alias("cnt")
    )
    return per_line.where(F.col("files") >= 2)


def count_lines_text(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Render ``cnt<TAB>value`` lines, largest count first, numbered from 1.

    A group may hold far more distinct values than one task should sort, so
    the numbering never gathers a group in one place.  The rows are range
    partitioned by (group, cnt descending, value) and checkpointed, which
    fixes each row's partition; each row's number is its rank within its
    (group, partition) slice plus the sizes of the group's slices in earlier
    partitions, taken from a small per-slice count.
    """
    from pyspark.sql import Window

    order = [F.desc("cnt"), F.col(value)]
    from pagewise.session import stable

    placed = stable(counts.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()))
    local = placed.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order)))
    sizes = placed.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    numbered = local.join(offsets, [*keys, "_part"])
    text = F.concat(F.col("cnt").cast("string"), F.lit("\t"), F.col(value))
    return numbered.select(*keys, (F.col("_off") + F.col("_r")).cast("int").alias("line_no"), text.alias("text"))
