"""DuckDB statements of what the trace and catalog queries return (see ``common_sql``)."""

from __future__ import annotations

from pagewise.plans.common_sql import with_ctes

# A trace line is the phrase, then one dwell cell per page; a cell must be an
# optional '-' and ASCII digits within the 64-bit range.
_PARSED = (
    """split AS (SELECT file_name, line, string_split(line, chr(9)) AS f FROM trace_lines)""",
    """parsed AS (
  SELECT file_name, line, f[1] AS sword, f[2:] AS cells,
         coalesce(list_position(list_transform(f[2:],
             lambda c: NOT regexp_full_match(c, '-?[0-9]+') OR try_cast(c AS BIGINT) IS NULL), true), 0) AS bad_cell
  FROM split)""",
    """good AS (
  SELECT file_name, line, sword, list_transform(cells, lambda c: CAST(c AS BIGINT)) AS dwell
  FROM parsed WHERE bad_cell = 0)""",
    """scored AS (
  SELECT *, list_transform(dwell, lambda v: CAST(CASE WHEN v = -1 THEN 5 WHEN v = -2 THEN -1
      WHEN v BETWEEN 0 AND 999 THEN 0 WHEN v BETWEEN 1000 AND 2999 THEN 1 WHEN v >= 3000 THEN 2
      ELSE 0 END AS INTEGER)) AS scores
  FROM good)""",
)

# Distinct materials of successful snapshots and their trace file names.
_MATERIALS = (
    """mats AS (
  SELECT DISTINCT fetched_on, u.router AS router, u.page AS page
  FROM (SELECT fetched_on, unnest(urls) AS u FROM catalog_snapshots WHERE result = 'success' AND urls IS NOT NULL)
  WHERE u.router IS NOT NULL AND u.page IS NOT NULL)""",
    """files AS (
  SELECT router, page, fetched_on AS day, router || '-' || page || '-' || strftime(fetched_on, '%Y-%m-%d') AS file_name
  FROM mats)""",
)

TRACE_INGEST = with_ctes(*_PARSED, "SELECT file_name, sword, dwell FROM good")

TRACE_SCORING = with_ctes(*_PARSED, "SELECT file_name, sword, scores FROM scored")

SCORE_FILE_TEXT = with_ctes(
    *_PARSED,
    """SELECT file_name,
       array_to_string(list_prepend(sword, list_transform(scores, lambda s: CAST(s AS VARCHAR))), chr(9)) AS text
FROM scored""",
)

DWELL_SCORES = with_ctes(
    *_PARSED,
    """distinct_lines AS (
  SELECT file_name, line, any_value(dwell) AS dwell, any_value(scores) AS scores, count(*) AS copies
  FROM scored GROUP BY file_name, line)""",
    """cells AS (
  SELECT file_name, line, dwell, scores, copies, unnest(range(len(dwell))) AS i FROM distinct_lines)""",
    """SELECT file_name, line, CAST(i AS INTEGER) AS pos, dwell[i + 1] AS dwell, scores[i + 1] AS score, copies
FROM cells""",
)

MALFORMED_TRACE_LINES = with_ctes(
    *_PARSED,
    """SELECT file_name, line, count(*) AS copies, CAST(any_value(bad_cell) AS INTEGER) AS bad_cell
FROM parsed WHERE bad_cell > 0 GROUP BY file_name, line""",
)

CATALOG_LOAD = with_ctes(_MATERIALS[0], "SELECT fetched_on, router, page FROM mats")

CATALOG_CHANGES = with_ctes(
    _MATERIALS[0],
    """snaps AS (
  SELECT fetched_on, lag(fetched_on) OVER (ORDER BY fetched_on) AS prev
  FROM catalog_snapshots WHERE result = 'success' AND urls IS NOT NULL)""",
    """SELECT s.fetched_on AS day, m.router, m.page, 'added' AS change
FROM snaps s JOIN mats m ON m.fetched_on = s.fetched_on
WHERE s.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM mats p WHERE p.fetched_on = s.prev AND p.router = m.router AND p.page = m.page)
UNION ALL
SELECT s.fetched_on AS day, p.router, p.page, 'removed' AS change
FROM snaps s JOIN mats p ON p.fetched_on = s.prev
WHERE NOT EXISTS (
  SELECT 1 FROM mats m WHERE m.fetched_on = s.fetched_on AND m.router = p.router AND m.page = p.page)""",
)

MISSING_TRACE_FILES = with_ctes(
    *_MATERIALS,
    """SELECT day, router, page FROM files
WHERE file_name NOT IN (SELECT DISTINCT file_name FROM trace_lines)""",
)

UNMATCHED_TRACE_FILES = with_ctes(
    *_MATERIALS,
    """SELECT file_name, count(*) AS lines FROM trace_lines
WHERE file_name NOT IN (SELECT file_name FROM files) GROUP BY file_name""",
)

TRACE_FILE_SUMMARY = with_ctes(
    *_PARSED,
    *_MATERIALS,
    """SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE bad_cell > 0) AS malformed,
       count(*) FILTER (WHERE bad_cell = 0 AND sword = '') AS empty_phrase,
       file_name IN (SELECT file_name FROM files) AS listed
FROM parsed GROUP BY file_name""",
)

MATERIAL_PAGE_SCORES = with_ctes(
    *_PARSED,
    *_MATERIALS,
    """listed AS (
  SELECT f.router, f.page, f.day, s.dwell, s.scores FROM scored s JOIN files f ON f.file_name = s.file_name)""",
    "cells AS (SELECT router, page, day, dwell, scores, unnest(range(len(dwell))) AS i FROM listed)",
    """SELECT router, page, day, CAST(i AS INTEGER) AS pos, count(*) AS traces, avg(scores[i + 1]) AS mean_score,
       count(*) FILTER (WHERE dwell[i + 1] = -1) AS downloads, count(*) FILTER (WHERE dwell[i + 1] = -2) AS skips
FROM cells GROUP BY router, page, day, i""",
)
