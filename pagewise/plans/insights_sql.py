"""DuckDB statements of what the search analyses return (see ``common_sql``)."""

from __future__ import annotations

from pagewise.plans.common_sql import DATED, LISTED, LISTED_PHRASES, PHRASES, WHOLE_COUNTS, with_ctes

_WHOLE = (DATED, LISTED, PHRASES, LISTED_PHRASES, WHOLE_COUNTS)

SEARCH_REFERRAL_SHARE = with_ctes(
    DATED,
    LISTED,
    PHRASES,
    """agg AS (
  SELECT c1 AS app_id, day, count(*) AS views,
         count(*) FILTER (WHERE _id IN (SELECT _id FROM phr WHERE phrase IS NOT NULL)) AS search_views
  FROM dated WHERE day IS NOT NULL AND c1 IN (SELECT app_id FROM listed) GROUP BY ALL)""",
    "SELECT app_id, day, views, search_views, search_views / views AS share FROM agg",
)

TERM_DAILY_TREND = with_ctes(
    *_WHOLE, "SELECT term, day, sum(cnt)::BIGINT AS cnt, count(*) AS tenants FROM whole GROUP BY term, day"
)

RISING_SEARCH_TERMS = with_ctes(
    *_WHOLE,
    "daily AS (SELECT day, term, sum(cnt)::BIGINT AS cnt FROM whole GROUP BY ALL)",
    "totals AS (SELECT day, sum(cnt)::BIGINT AS n FROM daily GROUP BY day)",
    """weeks AS (
  SELECT t.day, t.n, sum(b.n)::BIGINT AS b FROM totals t JOIN totals b ON b.day BETWEEN t.day - 7 AND t.day - 1
  WHERE t.day >= (SELECT min(day) FROM totals) + 7 GROUP BY ALL)""",
    """used AS (
  SELECT d.day, d.term, d.cnt, coalesce(sum(p.cnt), 0)::BIGINT AS before
  FROM daily d LEFT JOIN daily p ON p.term = d.term AND p.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY ALL)""",
    "scaled AS (SELECT day, term, cnt, before * n / b AS expected FROM used JOIN weeks USING (day))",
    "risen AS (SELECT *, round((cnt - expected) / sqrt(expected + 1), 9) AS rise FROM scaled)",
    """ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, term COLLATE "binary") AS INTEGER) AS rank,
         term, cnt, expected, rise
  FROM risen WHERE rise > 0)""",
    "SELECT * FROM ranked WHERE rank <= 20",
)

TOP_TERMS_PER_TENANT = with_ctes(
    *_WHOLE,
    "totals AS (SELECT app_id, term, sum(cnt)::BIGINT AS cnt FROM whole GROUP BY ALL)",
    """ranked AS (
  SELECT app_id, CAST(row_number() OVER (PARTITION BY app_id ORDER BY cnt DESC, term COLLATE "binary") AS INTEGER)
         AS rank, term, cnt
  FROM totals)""",
    "SELECT * FROM ranked WHERE rank <= 10",
)

NEW_TERMS_BY_DAY = with_ctes(
    *_WHOLE,
    """SELECT app_id, term, min(day) AS first_day, arg_min(cnt, day) AS cnt, sum(cnt)::BIGINT AS total
FROM whole GROUP BY app_id, term""",
)

IDLE_TENANTS_BY_DAY = with_ctes(
    *_WHOLE,
    "days AS (SELECT DISTINCT day FROM dated WHERE day IS NOT NULL)",
    """views AS (
  SELECT c1 AS app_id, day, count(*) AS views FROM dated
  WHERE day IS NOT NULL AND c1 IN (SELECT app_id FROM listed) GROUP BY ALL)""",
    """SELECT d.day, l.app_id, coalesce(v.views, 0) AS views
FROM days d CROSS JOIN listed l
LEFT JOIN views v ON v.app_id = l.app_id AND v.day = d.day
WHERE NOT EXISTS (SELECT 1 FROM whole w WHERE w.app_id = l.app_id AND w.day = d.day)""",
)

UNLISTED_TENANT_TRAFFIC = with_ctes(
    DATED,
    LISTED,
    """SELECT day, c1, count(*) AS views FROM dated
WHERE day IS NOT NULL AND (c1 IS NULL OR c1 NOT IN (SELECT app_id FROM listed)) GROUP BY day, c1""",
)

RETRIED_VIEW_GROUPS = """SELECT min(_id) AS first_id, count(*) AS copies FROM pageviews
GROUP BY c1, created_at, referer, agent, brand, host HAVING count(*) >= 2"""
