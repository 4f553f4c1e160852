"""Browser queries over the user agents of the page-view log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.operators import agents as A
from pagewise.operators.search import with_report_day
from pagewise.operators.tenants import for_listed_tenants, listed_tenants
from pagewise.plans.inputs import Inputs

SAMPLE = 1000


def usable_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Views whose agent has at least three tokens: ``_id, n_tokens``."""
    return A.usable_agents(Inputs(spark, folder).pageviews).select("_id", "n_tokens")


def agent_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Positional token of every usable agent: ``_id, token``."""
    return A.agent_tokens(Inputs(spark, folder).pageviews).select("_id", "token")


def mobile_token_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Usable views whose token is exactly ``Mobile``: ``_id, agent``."""
    return A.mobile_token_agents(Inputs(spark, folder).pageviews).select("_id", "agent")


def first_agents(spark: SparkSession, folder: str, n: int = SAMPLE) -> DataFrame:
    """The first ``n`` usable views by document id: ``_id, agent``."""
    return A.first_agents(Inputs(spark, folder).pageviews, n).select("_id", "agent")


def browser_families(spark: SparkSession, folder: str) -> DataFrame:
    """Token and family of every usable view: ``_id, token, family``."""
    return A.with_family(A.agent_tokens(Inputs(spark, folder).pageviews)).select("_id", "token", "family")


def browser_family_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Views per non-empty family over all usable views: ``family, cnt``."""
    fams = A.with_family(A.agent_tokens(Inputs(spark, folder).pageviews))
    return A.count_by(fams, "family", drop_empty=True)


def agent_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Views per positional token over all usable views: ``token, cnt``."""
    return A.count_by(A.agent_tokens(Inputs(spark, folder).pageviews), "token")


def sample_tokens(views: DataFrame, n: int = SAMPLE) -> DataFrame:
    """Token and mobile flag of the first ``n`` usable views."""
    first = A.with_token(A.first_agents(views, n))
    return first.select("_id", "token", (F.col("token") == A.MOBILE).alias("is_mobile"))


def browser_report(spark: SparkSession, folder: str) -> DataFrame:
    """Browser dump of the first 1,000 usable views: ``_id, token, is_mobile``."""
    return sample_tokens(Inputs(spark, folder).pageviews)


def browser_family_report(spark: SparkSession, folder: str) -> DataFrame:
    """Families of the first 1,000 usable views counted, empty family kept."""
    fams = A.with_family(sample_tokens(Inputs(spark, folder).pageviews))
    return A.count_by(fams, "family")


def tenant_browser_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Usable views per listed tenant, report day and family."""
    inputs = Inputs(spark, folder)
    listed = for_listed_tenants(inputs.pageviews, listed_tenants(inputs.tenants))
    dated = with_report_day(listed).where(F.col("day").isNotNull())
    fams = A.with_family(A.agent_tokens(dated))
    return fams.groupBy(F.col("c1").alias("app_id"), "day", "family").agg(F.count(F.lit(1)).alias("cnt"))
