"""Load the raw files that the service leaves behind and account for each of them.

The raw folder holds ``tenants`` (the tenant list, a JSON array), ``catalog``
(a response per day in ``fetched_on=<day>`` folders), ``traces`` and ``scores``
(a file per material and day) and ``text`` (crawled files at any depth).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.jobs import report_failed_catalog
from pagewise.operators import catalog as C
from pagewise.operators import engagement as E
from pagewise.operators import lines as L
from pagewise.operators.segmentation import lexicon
from pagewise.operators.tenants import listed_tenants
from pagewise.plans.engagement import profile_text
from pagewise.session import fresh_folder, join_path
from pagewise.sinks import files
from pagewise.sources.raw import raw_files, raw_lines
from pagewise.sources.tables import read_catalog_response, read_table, read_tenant_list, table_path

#: The table and key column for each kind of file that is read by lines.
LINE_TABLES = {"traces": ("trace_lines", "file_name"), "text": ("daily_lines", "path"), "scores": ("scores", "file_name")}


def load_raw_files(spark: SparkSession, raw: str, folder: str) -> None:
    """Write each kind of raw file to its table in ``folder``; every report runs on that folder.

    The files themselves are listed in ``<kind>_files`` tables beside them.
    A rerun replaces the tables.  Failed catalog responses are logged with
    their status text, and kept in their table.
    """

    def save(table: DataFrame, name: str) -> None:
        table.write.mode("overwrite").parquet(table_path(folder, name))

    save(read_tenant_list(spark, join_path(raw, "tenants")), "tenants")
    save(read_catalog_response(spark, join_path(raw, "catalog")), "catalog_snapshots")
    report_failed_catalog(read_table(spark, folder, "catalog_snapshots"))
    for kind, (name, key) in LINE_TABLES.items():
        save(raw_files(spark, join_path(raw, kind)), f"{kind}_files")
        save(raw_lines(spark.read.parquet(table_path(folder, f"{kind}_files"))).withColumnRenamed("name", key), name)


def profiles_from_score_lines(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``file_name, tag, cnt, means`` from the lines of scores files alone."""
    scored = E.parse_scores(lines).withColumn("n", F.lit(1))
    return E.profiles_of_lines(scored, lexicon(dictionary), ["file_name"])


def file_account(spark: SparkSession, folder: str) -> DataFrame:
    """``kind, name, records, rejected`` for every raw file, those without records included."""
    catalog = read_table(spark, folder, "catalog_snapshots")
    broken = F.filter("urls", lambda url: url.isNull() | url["router"].isNull() | url["page"].isNull())
    rejected = C.successful(catalog).select("fetched_on", F.size(broken).alias("rejected"))
    listed = C.catalog_materials(catalog).groupBy("fetched_on").agg(F.count("*").alias("records"))
    days = catalog.select("fetched_on").join(listed, "fetched_on", "left").join(rejected, "fetched_on", "left")
    tenants = listed_tenants(read_table(spark, folder, "tenants")).agg(F.count("*").alias("records"))
    traces = E.with_parsed(read_table(spark, folder, "trace_lines")).groupBy(F.col("file_name").alias("name"))
    lines = {
        "traces": traces.agg(F.count_if(F.col("bad_cell") == 0).alias("records"), F.count_if(F.col("bad_cell") > 0).alias("rejected")),
        "scores": _per_file(spark.read.parquet(table_path(folder, "scores")), "file_name"),
        "text": _per_file(read_table(spark, folder, "daily_lines"), "path"),
    }
    parts = [
        tenants.select(F.lit("tenants").alias("kind"), F.lit("tenants").alias("name"), "records", F.lit(0).alias("rejected")),
        days.select(F.lit("catalog"), F.date_format("fetched_on", "yyyy-MM-dd"), "records", "rejected"),
    ]
    for kind, counted in lines.items():
        present = spark.read.parquet(table_path(folder, f"{kind}_files")).select("name")
        parts.append(present.join(counted, "name", "left").select(F.lit(kind), "name", "records", "rejected"))
    account = parts[0]
    for part in parts[1:]:
        account = account.unionAll(part)
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return account.select("kind", "name", zero("records"), zero("rejected"))


def _per_file(lines: DataFrame, name: str) -> DataFrame:
    return lines.groupBy(F.col(name).alias("name")).agg(F.count("*").alias("records"), F.lit(0).alias("rejected"))


def run_raw_files_intake(spark: SparkSession, raw: str, dictionary: DataFrame, out: str | None = None) -> DataFrame:
    """Load all raw files, write the reports that follow from them, and account for every file.

    Below ``out``: ``tables``, ``quarantine`` (malformed trace lines), ``bytags``
    (tag profiles from the scores files alone) and ``counts`` (identical lines
    of the crawled files that name a day).
    """
    out = out or fresh_folder(spark, "raw-intake")
    folder = join_path(out, "tables")
    load_raw_files(spark, raw, folder)
    malformed = E.malformed_lines(read_table(spark, folder, "trace_lines"))
    malformed.write.mode("overwrite").parquet(join_path(out, "quarantine"))
    profiles = profiles_from_score_lines(spark.read.parquet(table_path(folder, "scores")), dictionary)
    files.write_lines(profile_text(profiles, ["file_name"]), join_path(out, "bytags"), "text", ["file_name"])
    counts = L.line_counts(L.with_file_day(read_table(spark, folder, "daily_lines")))
    files.write_count_files(counts, join_path(out, "counts"), ["path"], "line")
    return file_account(spark, folder)
