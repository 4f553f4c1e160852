"""Shared pieces of the DuckDB statements that state what the queries return.

Each query module has a sibling ``*_sql`` module whose constants are plain
DuckDB SQL over the service's tables, registered as views under their table
names.  They are written independently of the Spark plans, straight from the
definitions, so the tests can compare the two engines row by row.
"""

from __future__ import annotations

# Whitespace: U+0009-U+000D, U+001C-U+001F, U+0085 and the Unicode separators.
WS = r"'[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]+'"

# Report day: strictly after 14:00 on D-1 and strictly before 14:00 on D.
DATED = r"""dated AS (
  SELECT *,
         CASE WHEN created_at + INTERVAL 10 HOUR <> date_trunc('day', created_at + INTERVAL 10 HOUR)
              THEN CAST(created_at + INTERVAL 10 HOUR AS DATE) END AS day
  FROM pageviews)"""

LISTED = "listed AS (SELECT DISTINCT app_id FROM tenants)"

# Text after the first 'word=', cut at the next '&' or 'word=', decoded once.
PHRASES = r"""raws AS (
  SELECT *, split_part(split_part(substr(referer, strpos(referer, 'word=') + 5), '&', 1), 'word=', 1) AS raw
  FROM dated
  WHERE referer IS NOT NULL AND referer <> '' AND strpos(referer, 'word=') > 0),
phr AS (SELECT *, try(url_decode(raw)) AS phrase FROM raws)"""

# Listed tenants' views with a day and a decodable phrase.
LISTED_PHRASES = r"""lp AS (
  SELECT _id, c1 AS app_id, day, phrase FROM phr
  WHERE phrase IS NOT NULL AND day IS NOT NULL AND c1 IN (SELECT app_id FROM listed))"""

WHOLE_COUNTS = (
    r"""wt AS (
  SELECT app_id, day, unnest(list_filter(regexp_split_to_array(phrase, """
    + WS
    + r"""), lambda x: x <> '')) AS term
  FROM lp),
whole AS (SELECT app_id, day, term, count(*) AS cnt FROM wt GROUP BY ALL)"""
)

# All-words segmentation of the distinct phrases of ``seg_src(phrase)``.
RUN_PATTERN = r"'(?s)\p{Han}+|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+|.'"
ALL_WORDS = (
    r"""words AS (SELECT word, max(freq) AS freq FROM dictionary WHERE freq > 0 GROUP BY word),
runs0 AS (SELECT phrase, regexp_extract_all(phrase, """
    + RUN_PATTERN
    + r""") AS r FROM (SELECT DISTINCT phrase FROM seg_src WHERE phrase IS NOT NULL)),
runs1 AS (SELECT phrase, r, unnest(range(len(r))) AS i FROM runs0),
runs AS (
  SELECT phrase, r[i + 1] AS run,
         coalesce(list_sum(list_transform(r[1:i], lambda x: length(x))), 0) AS s
  FROM runs1),
han AS (SELECT * FROM runs WHERE regexp_full_match(run, '\p{Han}+')),
starts AS (SELECT phrase, run, s, unnest(range(length(run))) AS a FROM han),
subs AS (SELECT phrase, run, s, a, unnest(range(2, length(run) - a + 1)) AS l FROM starts),
hits AS (
  SELECT phrase, s + a AS st, l, substr(run, a + 1, l) AS token
  FROM subs JOIN words ON words.word = substr(run, a + 1, l)),
singles AS (
  SELECT c.phrase, c.s + c.a AS st, 1 AS l, substr(c.run, c.a + 1, 1) AS token FROM starts c
  WHERE NOT EXISTS (
    SELECT 1 FROM hits h WHERE h.phrase = c.phrase AND h.st <= c.s + c.a AND c.s + c.a < h.st + h.l)),
letters AS (
  SELECT phrase, s AS st, length(run) AS l, run AS token FROM runs
  WHERE regexp_full_match(run, '(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+')),
toks AS (SELECT * FROM hits UNION ALL SELECT * FROM singles UNION ALL SELECT * FROM letters),
segs AS (
  SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY st, l) - 1 AS INTEGER) AS pos, token
  FROM toks)"""
)


def with_ctes(*parts: str) -> str:
    """``WITH a, b, ... SELECT ...``: every part but the last is a CTE."""
    *ctes, select = parts
    return "WITH " + ",\n".join(ctes) + "\n" + select
