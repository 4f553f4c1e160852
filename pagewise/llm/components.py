"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.session import fresh_folder


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once as a table under the checkpoint folder, and read from there.

    Unlike a checkpoint, a table has a known size and its small files are read
    together, so later steps over few rows take few tasks.
    """
    path = fresh_folder(df.sparkSession, "graph")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of the links ``a, b``; the component is its smallest id.

    Two steps alternate until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    The number of links never grows, and after about log(nodes) turns each
    component is a star around its smallest id.  A link with a null end is
    ignored.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(smaller.unionAll(least.select("a", F.col("m").alias("b"))).distinct())
    ends = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.unionAll(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
