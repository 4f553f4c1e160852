"""DuckDB statements of what the search-term queries return (see ``common_sql``)."""

from __future__ import annotations

from pagewise.plans.common_sql import (
    ALL_WORDS,
    DATED,
    LISTED,
    LISTED_PHRASES,
    PHRASES,
    WHOLE_COUNTS,
    WS,
    with_ctes,
)

REFERER_PHRASES = with_ctes(DATED, PHRASES, "SELECT _id, c1, raw, phrase FROM phr WHERE phrase IS NOT NULL")

UNDECODABLE_SEARCH_VIEWS = with_ctes(DATED, PHRASES, "SELECT _id, c1, raw FROM phr WHERE phrase IS NULL")

SEARCH_REFERRALS = """SELECT _id, referer FROM pageviews
WHERE referer IS NOT NULL AND referer <> '' AND strpos(referer, 'word=') > 0"""

REPORT_DAY_ASSIGNMENT = with_ctes(DATED, "SELECT _id, created_at, day AS report_day FROM dated")

LISTED_TENANT_VIEWS = "SELECT _id, c1 FROM pageviews WHERE c1 IN (SELECT app_id FROM tenants)"

TENANT_LIST_LOAD = "SELECT DISTINCT app_id FROM tenants"

PHRASE_TERMS = with_ctes(
    DATED,
    PHRASES,
    "t AS (SELECT _id, list_filter(regexp_split_to_array(phrase, " + WS + "), lambda x: x <> '') AS t "
    "FROM phr WHERE phrase IS NOT NULL)",
    "SELECT _id, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS term FROM t",
)

PHRASE_TERM_COUNTS = with_ctes(DATED, LISTED, PHRASES, LISTED_PHRASES, WHOLE_COUNTS, "SELECT * FROM whole")

REPORT_DAY_VIEWS = with_ctes(
    DATED,
    """SELECT day, count(*) AS views,
       count(*) FILTER (WHERE make_timestamp(CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) * 1000000)
                              >= CAST(day AS TIMESTAMP) + INTERVAL 14 HOUR) AS late
FROM dated WHERE day IS NOT NULL GROUP BY day""",
)

SEGMENT_ALL_WORDS = with_ctes(
    DATED, PHRASES, "seg_src AS (SELECT phrase FROM phr)", ALL_WORDS, "SELECT phrase, pos, token FROM segs"
)

SEGMENTED_TERM_COUNTS = with_ctes(
    DATED,
    LISTED,
    PHRASES,
    LISTED_PHRASES,
    "seg_src AS (SELECT phrase FROM lp)",
    ALL_WORDS,
    """SELECT lp.app_id, lp.day, segs.token AS term, count(*) AS cnt
FROM lp JOIN segs ON lp.phrase = segs.phrase GROUP BY ALL""",
)

# Both kinds of counts for every report day.
_ALL_DAYS_REPORT = (
    DATED,
    LISTED,
    PHRASES,
    LISTED_PHRASES,
    WHOLE_COUNTS,
    "seg_src AS (SELECT phrase FROM lp)",
    ALL_WORDS,
    """segmented AS (
  SELECT lp.app_id, lp.day, segs.token AS term, count(*) AS cnt
  FROM lp JOIN segs ON lp.phrase = segs.phrase GROUP BY ALL)""",
    """report AS (
  SELECT app_id, day, 'whole' AS kind, term, cnt FROM whole
  UNION ALL SELECT app_id, day, 'segmented' AS kind, term, cnt FROM segmented)""",
)

SEARCH_TERM_BACKFILL = with_ctes(*_ALL_DAYS_REPORT, "SELECT * FROM report")

SEARCH_TERMS_ALL_DAYS = SEARCH_TERM_BACKFILL

# The registered daily report and its publication run on the latest report day.
_LATEST = "SELECT max(day) FROM dated"

SEARCH_TERM_REPORT = with_ctes(*_ALL_DAYS_REPORT, f"SELECT * FROM report WHERE day = ({_LATEST})")

PUBLISH_DAY = SEARCH_TERM_REPORT

COUNT_FILE_TEXT = with_ctes(
    *_ALL_DAYS_REPORT,
    """SELECT app_id, day, kind,
       CAST(row_number() OVER (PARTITION BY app_id, day, kind ORDER BY cnt DESC, term COLLATE "binary") AS INTEGER)
         AS line_no,
       CAST(cnt AS VARCHAR) || chr(9) || term AS text
FROM report""",
)

SEARCH_PHRASE_EXTRACT = with_ctes(
    DATED,
    LISTED,
    PHRASES,
    LISTED_PHRASES,
    f"day_lp AS (SELECT * FROM lp WHERE day = ({_LATEST}))",
    "seg_src AS (SELECT phrase FROM day_lp)",
    ALL_WORDS,
    """SELECT _id, app_id, day, day_lp.phrase,
       coalesce((SELECT list(token ORDER BY pos) FROM segs WHERE segs.phrase = day_lp.phrase), []) AS segments
FROM day_lp""",
)

STREAMING_SEARCH_TERM_COUNTS = SEARCH_TERM_BACKFILL

PAGEVIEW_INGEST = with_ctes(
    DATED, "SELECT _id, c1, created_at, referer, agent, brand, host, day AS report_day FROM dated"
)

STREAMING_PAGEVIEW_INGEST = PAGEVIEW_INGEST

TENANT_WINDOW_VIEWS = with_ctes(
    DATED,
    """top AS (
  SELECT c1 FROM pageviews WHERE c1 IN (SELECT app_id FROM tenants)
  GROUP BY c1 ORDER BY count(*) DESC, c1 LIMIT 1)""",
    "latest AS (SELECT max(day) AS d FROM dated)",
    """SELECT _id, c1, created_at, referer, agent FROM pageviews
WHERE c1 = (SELECT c1 FROM top)
  AND created_at > CAST((SELECT d FROM latest) AS TIMESTAMP) - INTERVAL 10 HOUR
  AND created_at < CAST((SELECT d FROM latest) AS TIMESTAMP) + INTERVAL 14 HOUR""",
)
