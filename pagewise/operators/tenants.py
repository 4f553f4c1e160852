"""The tenant dimension and the restriction of views to listed tenants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



class TenantListUnavailable(RuntimeError):
    """The account service answered ``failed`` or listed no tenant."""


def listed_tenants(tenants: DataFrame, check: bool = True) -> DataFrame:
    """Each listed ``app_id`` once, compared exactly.

    With ``check``, an empty list, or one whose only entry is ``failed``,
    raises :class:`TenantListUnavailable` instead of silently reporting nothing.
    """
    distinct = tenants.select("app_id").where(F.col("app_id").isNotNull()).distinct()
    if check:
        probe = [r["app_id"] for r in distinct.limit(2).collect()]
        if not probe:
            raise TenantListUnavailable("the tenant list is empty")
        if probe == ["failed"]:
            raise TenantListUnavailable("the tenant list answered 'failed'")
    return distinct


def for_listed_tenants(views: DataFrame, tenants: DataFrame) -> DataFrame:
    """Views whose ``c1`` equals a listed tenant exactly; each tenant once.

    A left-semi join never multiplies rows, so a tenant listed twice does not
    double its views.  The list is a dimension and is broadcast when small.
    """
    listed = tenants.select(F.col("app_id")).distinct()
    return views.join(listed, views["c1"] == listed["app_id"], "left_semi")


def unlisted(views: DataFrame, tenants: DataFrame) -> DataFrame:
    """Views whose ``c1`` is not listed, null and empty values included."""
    listed = tenants.select(F.col("app_id")).distinct()
    return views.join(listed, views["c1"] == listed["app_id"], "left_anti")
