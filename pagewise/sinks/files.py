"""Writers for the report files and for rerun-safe, day-partitioned tables.

* Count files: ``count<TAB>key`` lines, largest count first, one folder per
  group (tenant/day/kind, or crawled file).  Groups are many and small, so the
  tasks write their files themselves, without a job-wide commit of each.
* Day partitions: a day is always replaced wholly, never appended to, so a
  rerun or a restart cannot double rows.  Replacing one day writes straight
  into that day's folder with Spark's overwrite mode, which also empties a day
  that has no rows any more; other days are untouched.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.session import join_path
from pagewise.session import stable as checkpointed
from pagewise.sources.raw import file_system, qualified

#: Characters that Spark writes as ``%XX`` in the name of a partition folder.
_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def group_folder(by: list[str], values: tuple[str, ...]) -> str:
    """The partition folder of a group, named as Spark names and reads it."""
    escaped = [_ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", value) or "__HIVE_DEFAULT_PARTITION__" for value in values]
    return "/".join(f"{name}={value}" for name, value in zip(by, escaped))


def write_grouped(lines: DataFrame, root: str, by: list[str], place: Callable[[tuple[str, ...], int], str]) -> None:
    """Write the column ``value``, a line feed after each row, to a file per group of ``by``.

    The rows of a group follow one another within a task, and
    ``place(values, task)`` names the task's file below ``root``.  A file gets
    its name when it is whole, so a repeated task replaces it.
    """
    folder = qualified(lines.sparkSession, root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = file_system(folder)
        context = TaskContext.get()
        group, file, name, begun = None, None, "", ""

        def finish() -> None:
            if file:
                file.close()
                system.move(begun, name)

        for batch in batches:
            if not batch.num_rows:
                continue
            *keys, text = batch.columns
            new = [pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False) for key in keys]
            starts = [0, *(np.flatnonzero(np.logical_or.reduce(new)) + 1).tolist()]
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                values = tuple(key[start].as_py() for key in keys)
                if values != group:
                    finish()
                    group, name = values, f"{top}/{place(values, context.partitionId())}"
                    parent, _, last = name.rpartition("/")
                    system.create_dir(parent, recursive=True)
                    begun = f"{parent}/.{context.taskAttemptId()}-{last}"
                    file = system.open_output_stream(begun)
                file.write(b"\n".join([*text[start:end].to_pylist(), b""]))
        finish()
        yield pa.RecordBatch.from_pydict({"done": pa.array([], pa.int32())})

    value = F.coalesce("value", F.lit("")).cast("binary").alias("value")
    lines.select(*by, value).mapInArrow(write, "done int").count()


def _write_partitions(lines: DataFrame, path: str, by: list[str], mode: str) -> None:
    """Text files in a partition folder for each group of ``by``; ``_SUCCESS`` marks the end."""
    empty = lines.sparkSession.createDataFrame([], lines.schema).write.partitionBy(*by)
    empty.mode(mode).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(path)
    run = uuid.uuid4().hex
    write_grouped(lines, path, by, lambda values, task: f"{group_folder(by, values)}/part-{task:05d}-{run}.txt")
    empty.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").text(path)


def _named_groups(by: list[str]) -> list[F.Column]:
    """The group columns as text; null and empty are one group, as in any partitioned table."""
    return [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in by]


def write_count_files(counts: DataFrame, path: str, by: list[str], key: str, mode: str = "overwrite") -> None:
    """Write ``cnt<TAB>key`` lines per group, ordered by cnt descending, then key.

    A global sort range-partitions the rows by (group, cnt, key), so a group
    too large for one task is split over several; its folder then holds
    several files whose name order is the row order.
    """
    text = F.concat(F.col("cnt").cast("string"), F.lit("\t"), F.col("_key")).alias("value")
    ordered = counts.select(*_named_groups(by), "cnt", F.col(key).alias("_key")).orderBy(*by, F.desc("cnt"), "_key")
    _write_partitions(ordered.select(*by, text), path, by, mode)


def write_lines(df: DataFrame, path: str, column: str, by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write one text line per row from ``column``, optionally one folder per group.

    With groups, rows are rebalanced by group, so each task writes a few whole
    groups (one file per folder), and a group too large for one task spreads
    over several even if its lines are all the same.  A line break inside a
    value becomes a space, so that every row stays one line.
    """
    by = by or []
    out = df.select(*_named_groups(by), F.regexp_replace(column, r"[\r\n]+", " ").alias("value"))
    if by:
        _write_partitions(out.hint("rebalance", *by).sortWithinPartitions(*by), path, by, mode)
    else:
        out.write.mode(mode).text(path)


def day_folder(root: str, day: _dt.date, column: str = "day") -> str:
    return join_path(root, f"{column}={day.isoformat()}")


def replace_day(df: DataFrame, root: str, day: _dt.date, column: str = "day", fmt: str = "parquet") -> None:
    """Replace the ``column=day`` partition of ``root`` with ``df``'s rows of that day.

    Writes into the day's own folder with overwrite mode, so the day holds
    exactly these rows afterwards (none, when there are none) and every other
    day is left as it was.  Publishing twice gives the same state as once.
    """
    rows = df.where(F.col(column) == F.lit(day)).drop(column)
    rows.write.mode("overwrite").format(fmt).save(day_folder(root, day, column))


def replace_days(df: DataFrame, root: str, days: list[_dt.date], column: str = "day", fmt: str = "parquet") -> None:
    """Replace several day partitions in one job.

    Days that have rows are written in one pass with dynamic partition
    overwrite; days of ``days`` without rows are then emptied one by one, so
    no earlier copy of a recomputed day survives.
    """
    in_range = df.where(F.col(column).isin(list(days)))
    stable = checkpointed(in_range)
    present = {r[column] for r in stable.select(column).distinct().collect()}
    (
        stable.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .format(fmt)
        .save(root)
    )
    for day in days:
        if day not in present:
            replace_day(stable.limit(0), root, day, column, fmt)


def read_days(spark, root: str, column: str = "day", fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a day-partitioned table back, the day as a date column.

    Pass the ``schema`` if the table may be empty.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.format(fmt).option("basePath", root).load(root).withColumn(column, F.col(column).cast("date"))
