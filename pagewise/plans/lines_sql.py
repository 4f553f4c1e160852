"""DuckDB statements of what the line-count queries return (see ``common_sql``)."""

from __future__ import annotations

from pagewise.plans.common_sql import with_ctes

# A file is selected for day D when its name, split on '_', has at least three
# parts, the second is D as YYYY-MM-DD, and the name does not end in '.count'.
_SELECTED = (
    """named AS (
  SELECT path, line, string_split(string_split(path, '/')[-1], '_') AS parts, string_split(path, '/')[-1] AS name
  FROM daily_lines)""",
    """dated AS (
  SELECT path, line, CAST(try_strptime(parts[2], '%Y-%m-%d') AS DATE) AS day FROM named
  WHERE len(parts) >= 3 AND NOT suffix(name, '.count') AND regexp_full_match(parts[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND strftime(try_strptime(parts[2], '%Y-%m-%d'), '%Y-%m-%d') = parts[2])""",
)

_COUNTS = "counts AS (SELECT path, line, day, count(*) AS cnt FROM dated GROUP BY ALL)"

LINE_COUNTS = with_ctes(*_SELECTED, _COUNTS, "SELECT path, line, day, cnt FROM counts")

STREAMING_LINE_COUNTS = LINE_COUNTS

# The registered daily queries run on the most recent crawl day.
_LATEST = "latest AS (SELECT * FROM dated WHERE day = (SELECT max(day) FROM dated))"

DAILY_LINE_REPORT = with_ctes(*_SELECTED, _LATEST, "SELECT path, line, count(*) AS cnt FROM latest GROUP BY ALL")

DAILY_FILE_SELECTION = with_ctes(*_SELECTED, _LATEST, "SELECT path, count(*) AS lines FROM latest GROUP BY path")

CROSS_FILE_REPEATED_LINES = with_ctes(
    *_SELECTED,
    """SELECT day, line, count(DISTINCT path) AS files, count(*) AS cnt
FROM dated WHERE line <> '' GROUP BY day, line HAVING count(DISTINCT path) >= 2""",
)

LINE_COUNT_FILE_TEXT = with_ctes(
    *_SELECTED,
    _COUNTS,
    """SELECT path,
       CAST(row_number() OVER (PARTITION BY path ORDER BY cnt DESC, line COLLATE "binary") AS INTEGER) AS line_no,
       CAST(cnt AS VARCHAR) || chr(9) || line AS text
FROM counts""",
)
