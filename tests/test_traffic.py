"""Traffic sources on made-up views, and against the referral shares."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import data_dir
from pagewise import jobs
from pagewise.plans import insights, search
from pagewise.sources.tables import PAGEVIEWS


def test_kinds_of_referers(spark, scratch):
    referers = [None, "", "x", "https://", "http://A.b:80/c", "app://own?x", "//no", "a\nhttp://OTHER#x://z"]
    at = dt.datetime(2024, 3, 5, 10)
    rows = [(str(i), "t", at, r, None, None, ["OWN"] if i < 7 else None) for i, r in enumerate(referers)]
    spark.createDataFrame(rows, PAGEVIEWS).write.parquet(os.path.join(scratch, "pageviews.parquet"))
    spark.createDataFrame([("t",)], "app_id string").write.parquet(os.path.join(scratch, "tenants.parquet"))
    found = {(r.kind, r.source): r.views for r in insights.traffic_sources(spark, scratch).collect()}
    assert found == {("direct", None): 2, ("unknown", None): 3, ("external", "a.b"): 1, ("internal", "own"): 1, ("external", "other"): 1}


def test_sources_add_up_to_all_views(spark):
    folder, keys = data_dir("sf0.001"), ["app_id", "day"]
    found = insights.traffic_sources(spark, folder).groupBy(*keys).agg(F.sum("views").alias("views"))
    shares = insights.search_referral_share(spark, folder).select(*keys, "views")
    assert found.count() > 0 and found.exceptAll(shares).count() == 0 and shares.exceptAll(found).count() == 0


def test_exact_terms_are_part_of_all_terms(spark, scratch):
    folder, keys = data_dir("sf0.001"), ["app_id", "day", "kind", "term"]
    exact = jobs.run_exact_parameter_search_terms(spark, folder, scratch)
    every = search.all_days_search_counts(spark, folder).withColumnRenamed("cnt", "most")
    assert 0 < exact.count() < every.count()
    assert exact.where("kind = 'whole'").join(every, keys, "left").where("most is null or cnt > most").count() == 0
