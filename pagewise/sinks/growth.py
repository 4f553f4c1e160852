"""The days of a growing table, without reading again what an earlier run has read.

A run lists the table's files and reads only those that are new or have changed.
What each file holds, as a number of rows and a sum of their hashes for each day,
is kept in a small table.  These add up over files, so a day's fingerprint
changes with its rows, but not when files are merely merged or split.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions.text import percent_decode_utf8
from pagewise.sources.raw import list_files

_FILE = ["file", "bytes", "modified"]
_SEEN = "file string, bytes long, modified long, day date, n long, total decimal(38, 0)"


def _plain(uri: Column) -> Column:
    """A file's path without scheme and host."""
    return F.regexp_replace(uri, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(?=/)", "")


def day_fingerprints(
    spark: SparkSession, path: str, read: Callable[[list[str]], DataFrame], day: Column, columns: list[str], seen: str
) -> dict[_dt.date, str]:
    """Each ``day`` of the table at ``path`` with a fingerprint of its rows' ``columns``.

    ``read`` gives the rows of some of its files, and ``seen`` is where this
    function keeps what it has learnt.  Without new files no row is read.
    """
    listed = [entry for entry in list_files(spark, path) if entry[0].rsplit("/", 1)[1][0] not in "_."]
    present = spark.createDataFrame(listed, "uri string, bytes long, modified long")
    present = present.withColumn("file", _plain(F.col("uri")))
    known = spark.read.schema(_SEEN).parquet(seen) if list_files(spark, seen) else spark.createDataFrame([], _SEEN)
    new = present.join(known, _FILE, "left_anti")
    paths = [row["uri"] for row in new.select("uri").collect()]
    if paths:
        rows = read([path] if len(paths) == len(listed) else paths)
        # sums of half hashes fit in a long
        mark, path = F.xxhash64(*columns), F.col("_metadata.file_path").alias("path")
        halves = F.sum(F.shiftright(mark, 32)).alias("high"), F.sum(mark.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")
        sums = rows.groupBy(path, day.alias("day")).agg(F.count("*").alias("n"), *halves)
        # explode has Spark decode a path once per file and day; as a join key it would be tested for null in each row
        file = F.explode(F.array(percent_decode_utf8(_plain(F.col("path"))))).alias("file")
        total = F.expr("cast(cast(high as decimal(20, 0)) * 4294967296 + low as decimal(38, 0))").alias("total")
        counted = sums.select(file, "day", "n", total)
        new.join(counted, "file", "left").select(*_FILE, "day", "n", "total").write.mode("append").parquet(seen)
        known = spark.read.schema(_SEEN).parquet(seen)
    days = known.join(present, _FILE, "left_semi").where("day is not null").groupBy("day")
    sums = days.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    return {row["day"]: f"{row['n']}:{row['total']}" for row in sums}
