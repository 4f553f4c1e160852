"""Restartable, rerun-safe backfills over report days.

A backfill computes its output for batches of days.  Each batch replaces its
day partitions wholly and then records the days in a progress table
(``_progress`` beside the partitions, which readers skip), together with a
fingerprint of the input that they were computed from.  A later run computes
only days that are new or whose fingerprint has changed, so rows that arrive
late are counted, a stop between two batches loses nothing and doubles
nothing, and a stop inside a batch redoes that batch, whose days are replaced
rather than appended to.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewise.session import join_path
from pagewise.sinks.files import read_days, replace_days

PROGRESS = "_progress"
_PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


def fingerprint(*columns: str | Column) -> Column:
    """An aggregate that changes with any row: their number and the sum of their hashes."""
    total = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    return F.concat_ws(":", F.count(F.lit(1)), F.coalesce(total, F.lit(0)))


def completed_days(spark: SparkSession, root: str) -> dict[_dt.date, str]:
    """Days recorded as complete under ``root``, each with its latest fingerprint."""
    try:
        rows = spark.read.schema(_PROGRESS_SCHEMA).parquet(join_path(root, PROGRESS)).collect()
    except Exception as err:  # a first run has no progress table yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return {}
        raise
    return {r["day"]: r["source"] for r in sorted(rows, key=lambda r: r["recorded_at"])}


def pending_days(days: dict[_dt.date, str], done: dict[_dt.date, str]) -> list[_dt.date]:
    """Days whose input is new, has changed or is gone since they were recorded."""
    return sorted(d for d in {*days, *done} if d not in done or done[d] != days.get(d, ""))


def record_days(spark: SparkSession, root: str, days: dict[_dt.date, str]) -> None:
    now = _dt.datetime.now(_dt.timezone.utc)
    rows = [(d, source, now) for d, source in days.items()]
    spark.createDataFrame(rows, _PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(join_path(root, PROGRESS))


def run_backfill(
    spark: SparkSession,
    root: str,
    days: dict[_dt.date, str],
    compute: Callable[[list[_dt.date]], DataFrame],
    days_per_batch: int = 7,
    resume: bool = True,
    stop_after_batches: int | None = None,
    prepare: Callable[[list[_dt.date]], None] | None = None,
) -> DataFrame:
    """Compute ``compute(batch_days)`` for every pending day and return the table.

    ``days`` maps each day to a fingerprint of its input.  ``compute`` must
    return rows with a ``day`` column for the given days only.  With
    ``resume`` (the default) days recorded with the same fingerprint are
    skipped, and recorded days that have no input any more are emptied;
    without it every day is recomputed and replaced.  ``stop_after_batches`` stops early, as a
    crash would, so restarts can be exercised.  ``prepare`` is called once,
    with all pending days, before the first ``compute``, so that work which
    batches share needn't be done for each.
    """
    done = completed_days(spark, root) if resume else {}
    pending = pending_days(days, done)
    batches = [pending[i : i + days_per_batch] for i in range(0, len(pending), days_per_batch)]
    if prepare and (batches or not done):
        prepare(pending)
    for number, batch in enumerate(batches):
        if stop_after_batches is not None and number >= stop_after_batches:
            break
        replace_days(compute(batch), root, batch)
        record_days(spark, root, {d: days.get(d, "") for d in batch})
    if not (done or batches):
        return compute([])
    return read_days(spark, root)
