"""Line-count queries over the crawled daily text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions.time import as_date, chosen_day
from pagewise.operators import lines as L
from pagewise.plans.inputs import Inputs


def latest_crawl_day(lines: DataFrame):
    """The most recent day any selectable file names, or None."""
    return L.with_file_day(lines.select("path")).agg(F.max("day").alias("d")).first()["d"]


def line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Identical lines per selected file, all crawl days: ``path, line, day, cnt``."""
    dated = L.with_file_day(Inputs(spark, folder).daily_lines)
    return L.line_counts(dated, ("path", "day")).select("path", "line", "day", "cnt")


def daily_line_report(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Identical lines per file selected for one day (default: yesterday)."""
    chosen = L.selected_for_day(Inputs(spark, folder).daily_lines, as_date(day))
    return L.line_counts(chosen)


def daily_file_selection(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Files selected for one day with their line counts: ``path, lines``."""
    lines = Inputs(spark, folder).daily_lines
    day = chosen_day(day, lambda: latest_crawl_day(lines))
    chosen = L.selected_for_day(lines, day)
    return chosen.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))


def latest_daily_file_selection(spark: SparkSession, folder: str) -> DataFrame:
    """File selection of the most recent crawl day."""
    return daily_file_selection(spark, folder, "latest")


def cross_file_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeated across selected files of a day: ``day, line, files, cnt``."""
    return L.repeated_across_files(L.with_file_day(Inputs(spark, folder).daily_lines))


def line_count_file_text(spark: SparkSession, folder: str) -> DataFrame:
    """Count-file lines of each selected file: ``path, line_no, text``."""
    return L.count_lines_text(line_counts(spark, folder), ["path"], "line")
