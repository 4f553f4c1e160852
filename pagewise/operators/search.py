"""Search referrals: phrases in referer URLs, their terms and term counts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions.text import percent_decode_utf8, text_after_marker, whitespace_tokens, whole_parameter
from pagewise.functions.time import DEFAULT_CUTOFF_HOUR, in_open_window, report_day

MARKER = "word="


def for_tenant(views: DataFrame, app_id: str) -> DataFrame:
    """One tenant's views, ``c1`` compared exactly."""
    return views.where(F.col("c1") == F.lit(app_id))


def in_time_range(views: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Views with ``start < created_at < end``; both bounds exclusive."""
    return views.where(in_open_window(F.col("created_at"), start, end))


def with_report_day(views: DataFrame, cutoff_hour: int = DEFAULT_CUTOFF_HOUR, name: str = "day") -> DataFrame:
    """Add the report day (14:00 to 14:00 by default); null at the cutoff."""
    return views.withColumn(name, report_day(F.col("created_at"), cutoff_hour))


def search_referrals(views: DataFrame, marker: str = MARKER, exact: bool = False) -> DataFrame:
    """Views whose referer contains the case-sensitive ``marker``.

    ``word=`` also matches inside ``keyword=`` or ``password=``; the check is a
    plain substring test that the Parquet scan can evaluate.  With ``exact``
    the marker must be a whole URL parameter.
    """
    found = views.where(F.col("referer").contains(marker) & (F.col("referer") != ""))
    return found.where(whole_parameter(F.col("referer"), marker).isNotNull()) if exact else found


def with_raw_phrase(views: DataFrame, marker: str = MARKER, exact: bool = False) -> DataFrame:
    """Add ``raw``: the text after the first marker, up to ``&`` or the next marker."""
    value = whole_parameter if exact else text_after_marker
    return views.withColumn("raw", value(F.col("referer"), marker))


def with_phrase(views: DataFrame, marker: str = MARKER, exact: bool = False) -> DataFrame:
    """Add ``raw`` and the percent-decoded ``phrase`` (null when not UTF-8)."""
    return with_raw_phrase(search_referrals(views, marker, exact), marker, exact).withColumn(
        "phrase", percent_decode_utf8(F.col("raw"))
    )


def referer_phrases(views: DataFrame, marker: str = MARKER, exact: bool = False) -> DataFrame:
    """Search views with a decodable phrase; an empty phrase is a row.

    The phrase comes from ``explode``, which drops null; a filter would have
    Spark decode every phrase once more to test it.
    """
    found = with_raw_phrase(search_referrals(views, marker, exact), marker, exact)
    decoded = F.array_compact(F.array(percent_decode_utf8(F.col("raw"))))
    return found.withColumn("phrase", F.explode(decoded))


def undecodable_phrases(views: DataFrame, marker: str = MARKER) -> DataFrame:
    """Search views whose decoded phrase is not valid UTF-8."""
    return with_phrase(views, marker).where(F.col("phrase").isNull())


def phrase_terms(df: DataFrame, col: str = "phrase", keep: tuple[str, ...] = ("_id",)) -> DataFrame:
    """One row per whitespace-separated term: ``*keep, pos, term``."""
    return df.select(*keep, F.posexplode(whitespace_tokens(F.col(col))).alias("pos", "term"))


def count_terms(df: DataFrame, keys: list[str], term: str = "term", weight: str | None = None) -> DataFrame:
    """Occurrences per ``keys`` and term; ``weight`` counts pre-aggregated rows."""
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*keys, term).agg(measure.cast("bigint").alias("cnt"))
