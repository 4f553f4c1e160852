"""User agents: usable agents, the positional browser token and its family."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions.text import whitespace_tokens

MIN_TOKENS = 3
MOBILE = "Mobile"


def usable_agents(views: DataFrame) -> DataFrame:
    """Views whose agent has at least three whitespace tokens; adds ``n_tokens``."""
    tokens = whitespace_tokens(F.col("agent"))
    return views.withColumn("n_tokens", F.size(tokens).cast("int")).where(F.col("n_tokens") >= MIN_TOKENS)


def with_token(views: DataFrame) -> DataFrame:
    """Add ``token``: the third whitespace token from the end, as written."""
    return views.withColumn("token", F.element_at(whitespace_tokens(F.col("agent")), -3))


def with_family(views: DataFrame) -> DataFrame:
    """Add ``family``: the token's text before its first ``/`` (may be empty)."""
    return views.withColumn("family", F.substring_index(F.col("token"), "/", 1))


def agent_tokens(views: DataFrame) -> DataFrame:
    """Usable views with their positional token."""
    return with_token(usable_agents(views))


def first_agents(views: DataFrame, n: int | None = 1000, order_by: str = "_id") -> DataFrame:
    """The ``n`` usable views with the smallest ``order_by``; all when ``n`` is None.

    A top-n by key: each task keeps its own ``n`` best rows before one merge.
    """
    usable = usable_agents(views)
    return usable if n is None else usable.orderBy(order_by).limit(n)


def mobile_token_agents(views: DataFrame) -> DataFrame:
    """Usable views whose positional token is exactly ``Mobile``."""
    return agent_tokens(views).where(F.col("token") == MOBILE)


def count_by(df: DataFrame, key: str, drop_empty: bool = False) -> DataFrame:
    """Rows per distinct ``key``: ``key, cnt``."""
    if drop_empty:
        df = df.where(F.col(key) != "")
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
