"""Report-day arithmetic.

Report day D holds the views strictly after ``cutoff`` o'clock on D-1 and
strictly before ``cutoff`` o'clock on D.  A view stamped exactly at the cutoff
belongs to no day; times carry no zone and compare as written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CUTOFF_HOUR = 14


def report_day(ts: Column, cutoff_hour: int = DEFAULT_CUTOFF_HOUR) -> Column:
    """Date of the report day holding ``ts``; null at the cutoff or for null."""
    shifted = ts + F.expr(f"INTERVAL {24 - cutoff_hour} HOURS")
    day = F.to_date(shifted)
    return F.when(shifted != day.cast("timestamp_ntz"), day)


def report_window(day: _dt.date, cutoff_hour: int = DEFAULT_CUTOFF_HOUR):
    """Exclusive bounds ``(start, end)`` of report day ``day``."""
    end = _dt.datetime(day.year, day.month, day.day, cutoff_hour)
    return end - _dt.timedelta(days=1), end


def in_open_window(ts: Column, start: _dt.datetime, end: _dt.datetime) -> Column:
    """``start < ts < end``; both ends exclusive, zone-free literals."""
    return (ts > ntz_literal(start)) & (ts < ntz_literal(end))


def ntz_literal(value: _dt.datetime) -> Column:
    """A zone-free timestamp literal, independent of any session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def yesterday() -> _dt.date:
    """The default run day: the day before today on the local clock."""
    return _dt.date.today() - _dt.timedelta(days=1)


def as_date(day) -> _dt.date:
    """Accept a date or an ISO ``YYYY-MM-DD`` string."""
    if day is None:
        return yesterday()
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day))


def id_insert_time(doc_id: Column) -> Column:
    """Insertion time encoded in a 24-hex document id, as zone-free UTC time.

    The first eight hex digits are the insertion time in epoch seconds.
    """
    secs = F.conv(F.substring(doc_id, 1, 8), 16, 10).cast("bigint")
    epoch = ntz_literal(_dt.datetime(1970, 1, 1))
    return F.timestamp_add("SECOND", secs, epoch)


def chosen_day(day, latest) -> _dt.date:
    """The given day, or for ``"latest"`` the one that the function ``latest`` finds."""
    found = latest() if isinstance(day, str) and day == "latest" else as_date(day)
    if found is None:
        raise ValueError("there is no latest day: the input has no dated rows")
    return found
