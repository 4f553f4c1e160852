"""Lazy table access for the named queries: ``Inputs(spark, folder)``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.sources import tables


class Inputs:
    """The service's tables under one folder, each read with its schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.folder, name)

    @property
    def pageviews(self) -> DataFrame:
        return self.read("pageviews")

    @property
    def tenants(self) -> DataFrame:
        """The tenant list; an absent list is an error, never an empty report."""
        from pyspark.errors import AnalysisException

        from pagewise.operators.tenants import TenantListUnavailable

        try:
            return self.read("tenants")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                raise TenantListUnavailable(f"no tenant list under {self.folder}") from err
            raise

    @property
    def catalog(self) -> DataFrame:
        return self.read("catalog_snapshots")

    @property
    def trace_lines(self) -> DataFrame:
        return self.read("trace_lines")

    @property
    def daily_lines(self) -> DataFrame:
        return self.read("daily_lines")

    @property
    def dictionary(self) -> DataFrame:
        return self.read("dictionary")

    @cached_property
    def lexicon(self):
        from pagewise.operators.segmentation import lexicon

        return lexicon(self.dictionary)

    def latest_report_day(self):
        """The most recent report day holding a view, or None for an empty log."""
        from pagewise.functions.time import report_day

        row = self.pageviews.agg(F.max(report_day(F.col("created_at"))).alias("d")).first()
        return row["d"]

    def latest_catalog_day(self):
        """The most recent fetch day of the catalog, or None."""
        return self.catalog.agg(F.max("fetched_on").alias("d")).first()["d"]
