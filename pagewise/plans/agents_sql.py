"""DuckDB statements of what the browser queries return (see ``common_sql``)."""

from __future__ import annotations

from pagewise.plans.common_sql import DATED, WS, with_ctes

# Usable views: at least three whitespace tokens; token = third from the end.
_USABLE = (
    "tok AS (SELECT *, list_filter(regexp_split_to_array(agent, "
    + WS
    + "), lambda x: x <> '') AS t FROM pageviews)",
    "usable AS (SELECT *, t[-3] AS token, split_part(t[-3], '/', 1) AS family FROM tok WHERE len(t) >= 3)",
)

_FIRST = "first AS (SELECT * FROM usable ORDER BY _id LIMIT 1000)"

USABLE_AGENTS = with_ctes(*_USABLE, "SELECT _id, CAST(len(t) AS INTEGER) AS n_tokens FROM usable")

AGENT_TOKENS = with_ctes(*_USABLE, "SELECT _id, token FROM usable")

MOBILE_TOKEN_AGENTS = with_ctes(*_USABLE, "SELECT _id, agent FROM usable WHERE token = 'Mobile'")

FIRST_AGENTS = with_ctes(*_USABLE, _FIRST, "SELECT _id, agent FROM first")

BROWSER_FAMILIES = with_ctes(*_USABLE, "SELECT _id, token, family FROM usable")

BROWSER_FAMILY_COUNTS = with_ctes(
    *_USABLE, "SELECT family, count(*) AS cnt FROM usable WHERE family <> '' GROUP BY family"
)

BROWSER_FAMILY_REPORT = with_ctes(*_USABLE, _FIRST, "SELECT family, count(*) AS cnt FROM first GROUP BY family")

AGENT_TOKEN_COUNTS = with_ctes(*_USABLE, "SELECT token, count(*) AS cnt FROM usable GROUP BY token")

STREAMING_AGENT_TOKEN_COUNTS = AGENT_TOKEN_COUNTS

BROWSER_REPORT = with_ctes(*_USABLE, _FIRST, "SELECT _id, token, token = 'Mobile' AS is_mobile FROM first")

TENANT_BROWSER_MIX = with_ctes(
    DATED,
    "tok AS (SELECT *, list_filter(regexp_split_to_array(agent, "
    + WS
    + "), lambda x: x <> '') AS t FROM dated WHERE day IS NOT NULL AND c1 IN (SELECT app_id FROM tenants))",
    """SELECT c1 AS app_id, day, split_part(t[-3], '/', 1) AS family, count(*) AS cnt
FROM tok WHERE len(t) >= 3 GROUP BY ALL""",
)
