"""Readers for the service's tables, each with an explicit schema.

Paths are arguments; ``table_path`` builds ``<folder>/<name>.parquet``.
Readers stay lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGEVIEWS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("c1", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("referer", T.StringType()),
        T.StructField("agent", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("host", T.ArrayType(T.StringType())),
    ]
)

TENANTS = T.StructType([T.StructField("app_id", T.StringType())])

MATERIAL = T.StructType([T.StructField("router", T.StringType()), T.StructField("page", T.StringType())])

CATALOG_SNAPSHOTS = T.StructType(
    [
        T.StructField("fetched_on", T.DateType()),
        T.StructField("result", T.StringType()),
        T.StructField("info", T.StringType()),
        T.StructField("urls", T.ArrayType(MATERIAL)),
    ]
)

TRACE_LINES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line", T.StringType())])

DAILY_LINES = T.StructType([T.StructField("path", T.StringType()), T.StructField("line", T.StringType())])

DICTIONARY = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("freq", T.LongType()),
        T.StructField("tag", T.StringType()),
    ]
)

SEGMENTED_TEXT = T.StructType([T.StructField("line", T.StringType())])

SCHEMAS = {
    "pageviews": PAGEVIEWS,
    "tenants": TENANTS,
    "catalog_snapshots": CATALOG_SNAPSHOTS,
    "trace_lines": TRACE_LINES,
    "daily_lines": DAILY_LINES,
    "dictionary": DICTIONARY,
    "segmented_text": SEGMENTED_TEXT,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    path = table_path(folder, name) if fmt == "parquet" else f"{folder.rstrip('/')}/{name}.{fmt}"
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


def read_pageviews(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the page-view log (Parquet or JSON lines) with its declared schema."""
    return spark.read.schema(PAGEVIEWS).format(fmt).load(path)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DICTIONARY).parquet(path)


def read_trace_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRACE_LINES).parquet(path)


def read_daily_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_LINES).parquet(path)


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Catalog snapshots: one row per fetch day (Parquet, or one JSON envelope per line)."""
    return spark.read.schema(CATALOG_SNAPSHOTS).format(fmt).load(path)


def _decoded_path(col: str) -> F.Column:
    """A file URI from ``_metadata`` as a plain path: percent escapes decoded, ``+`` kept."""
    from pagewise.functions.text import percent_decode_utf8

    return percent_decode_utf8(F.regexp_replace(F.col(col), r"^file:(//)?", ""))


def read_text_tree(spark: SparkSession, root: str, column: str = "path") -> DataFrame:
    """Read every text file under ``root``, one row per line.

    ``column`` holds the file's path relative to ``root``; earlier ``.count``
    outputs are never read.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root)
        .select(F.col("_metadata.file_path").alias("_full"), F.col("value").alias("line"))
        .where(~F.col("_full").endswith(".count"))
    )
    plain_root = (root.rstrip("/") + "/").replace("file://", "").replace("file:", "")
    rel = _decoded_path("_full")
    return lines.select(
        F.when(rel.startswith(plain_root), F.substring(rel, len(plain_root) + 1, 1 << 30))
        .otherwise(rel)
        .alias(column),
        "line",
    )


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text files, one row per line: ``file_name`` (the base name) and ``line``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    text = spark.read.text(paths)
    name = F.element_at(F.split(_decoded_path("_metadata.file_path"), "/"), -1)
    return text.select(name.alias("file_name"), F.col("value").alias("line"))


def read_trace_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw trace files named ``<router>-<page>-<YYYY-MM-DD>``: ``file_name, line``.

    The same shape as the ``trace_lines`` table, so every trace operator
    accepts either.  Lines are headerless, ragged TSV and are parsed later.
    """
    return read_lines(spark, paths)


def read_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores files written by the scoring job: ``file_name, sword, scores``.

    The files sit in ``file_name=<name>`` folders under ``root``; each line
    is the phrase and its integer scores, tab-separated, read back as doubles
    so tag profiles can be rebuilt from the files alone.
    """
    from pagewise.functions.text import percent_decode_utf8

    text = spark.read.option("recursiveFileLookup", "true").text(root)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"file_name=([^/]*)/[^/]*$", 1)
    fields = F.split(F.col("value"), "\t", -1)
    return text.select(
        percent_decode_utf8(folder).alias("file_name"),
        F.get(fields, 0).alias("sword"),
        F.transform(F.slice(fields, 2, F.size(fields) - 1), lambda c: c.try_cast("double")).alias("scores"),
    )


def read_tenant_list(spark: SparkSession, path: str) -> DataFrame:
    """The account service's tenant list: a JSON array of app ids, or ``failed``.

    Raises :class:`~pagewise.operators.tenants.TenantListUnavailable` when the
    body is ``failed`` or the path holds no list.
    """
    from pagewise.operators.tenants import TenantListUnavailable

    body = spark.read.text(path, wholetext=True).select(F.col("value").alias("body"))
    bodies = [r["body"].strip() for r in body.limit(2).collect()]
    if not bodies or bodies == ["failed"]:
        raise TenantListUnavailable(f"the tenant list at {path} is {'failed' if bodies else 'empty'}")
    ids = body.select(F.explode(F.from_json(F.col("body"), "array<string>")).alias("app_id"))
    return ids.where(F.col("app_id").isNotNull())


def read_catalog_response(spark: SparkSession, path: str) -> DataFrame:
    """The catalog service's JSON envelopes (``result``, ``info``, ``urls``), one per day file.

    Each file holds one (possibly multi-line) envelope; the fetch day comes
    from a ``fetched_on=<YYYY-MM-DD>`` folder.
    """
    envelope = T.StructType([f for f in CATALOG_SNAPSHOTS.fields if f.name != "fetched_on"])
    raw = spark.read.schema(envelope).option("multiLine", "true").option("recursiveFileLookup", "true").json(path)
    day = F.regexp_extract(F.col("_metadata.file_path"), r"fetched_on=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return raw.select(F.to_date(day).alias("fetched_on"), "result", "info", "urls")
