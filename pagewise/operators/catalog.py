"""The material catalog: daily snapshots of listed (router, page) materials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUCCESS = "success"


def successful(catalog: DataFrame) -> DataFrame:
    return catalog.where((F.col("result") == SUCCESS) & F.col("urls").isNotNull())


def failed_fetches(catalog: DataFrame) -> DataFrame:
    """Snapshots that give no materials, with their status text."""
    ok = F.coalesce((F.col("result") == SUCCESS) & F.col("urls").isNotNull(), F.lit(False))
    return catalog.where(~ok).select("fetched_on", "result", "info")


def catalog_materials(catalog: DataFrame) -> DataFrame:
    """Distinct ``fetched_on, router, page`` of successful snapshots.

    Entries with a null router or page are skipped; a pair listed twice in
    one snapshot gives one row.
    """
    pairs = successful(catalog).select("fetched_on", F.inline("urls"))
    return (
        pairs.where(F.col("router").isNotNull() & F.col("page").isNotNull())
        .select("fetched_on", "router", "page")
        .distinct()
    )


def file_name_of(router, page, day) -> F.Column:
    """``<router>-<page>-<YYYY-MM-DD>``: built, never split, since names hold ``-``."""
    return F.concat_ws("-", router, page, F.date_format(day, "yyyy-MM-dd"))


def material_files(catalog: DataFrame) -> DataFrame:
    """``router, page, day, file_name`` for every listed material and day."""
    mats = catalog_materials(catalog)
    return mats.select(
        "router",
        "page",
        F.col("fetched_on").alias("day"),
        file_name_of(F.col("router"), F.col("page"), F.col("fetched_on")).alias("file_name"),
    )


def catalog_changes(catalog: DataFrame) -> DataFrame:
    """Materials added or removed between successive successful snapshots.

    Each snapshot is paired with the previous successful one through a window
    over the (small, one row per day) snapshot list; the material sets are then
    compared with two anti-joins on ``(day, router, page)``.
    """
    from pyspark.sql import Window

    days = successful(catalog).select("fetched_on").distinct()
    prev = days.withColumn("prev", F.lag("fetched_on").over(Window.orderBy("fetched_on")))
    pairs = prev.where(F.col("prev").isNotNull())
    mats = catalog_materials(catalog)
    cur = pairs.join(mats, "fetched_on").select(F.col("fetched_on").alias("day"), "prev", "router", "page")
    before = pairs.join(mats.withColumnRenamed("fetched_on", "prev"), "prev").select(
        F.col("fetched_on").alias("day"), "prev", "router", "page"
    )
    keys = ["day", "router", "page"]
    added = cur.join(before, keys, "left_anti").select(*keys, F.lit("added").alias("change"))
    removed = before.join(cur, keys, "left_anti").select(*keys, F.lit("removed").alias("change"))
    return added.unionByName(removed)
