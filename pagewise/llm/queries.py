"""The corpus operators over whole tables: functions of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.llm import personal_data
from pagewise.llm import secrets as secret_scan
from pagewise.llm.decontamination import with_contamination
from pagewise.llm.filter_audit import filter_audit, with_failures
from pagewise.llm.fingerprints import with_near_fingerprints
from pagewise.llm.html import with_main_text
from pagewise.llm.language import fit_text_model, with_language
from pagewise.llm.mixing import with_curriculum, word_count
from pagewise.llm.near_duplicates import with_components
from pagewise.llm.quality import fit_quality, with_quality
from pagewise.llm.vectors import nearest


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _listed(spans: Column | str) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(docs: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Per document: a count for each kind, a digest of their spans, and all spans."""

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    of_kinds = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return docs.select(
        "doc_id", *map(count, kinds), F.sha2(_listed(of_kinds), 256).alias("base_sha256"), _listed(spans).alias("spans")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten-word passages of test items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = F.col("contamination")
    return with_contamination(docs, _table(spark, folder, "benchmark")).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        (found["n_hit"] > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return _span_report(secret_scan.with_secrets(docs), "secrets", ("assign", "access", "hex"))


def repeating_schedules(docs: DataFrame) -> DataFrame:
    """Schedules for the sources in code-point order: weights 5, 2 and 1, repeating.

    Heavy sources fade over training, light ones grow; the means stay as given.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ramps = F.array(
        *[
            F.array(*[F.struct(F.lit(at).alias("at"), F.lit(weight).alias("weight")) for at, weight in knots])
            for knots in [((0.0, 6.0), (1.0, 4.0)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 0.5), (1.0, 1.5))]
        ]
    )
    return docs.select("source").distinct().select("source", F.get(ramps, place % 3).alias("knots"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes, and when.

    Sorted by ``position``, the point in training (0 to 1) at which the first
    pass reads the document; documents that are left out come last, without one.
    ``passes`` lists every pass.
    """
    docs = _table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    planned = with_curriculum(sized, repeating_schedules(docs))
    first = F.array_min(F.transform("passes", lambda p: p["position"])).alias("position")
    return planned.select("doc_id", "size", "source_size", "target", "taken", first, "passes").orderBy(
        F.col("position").asc_nulls_last(), "doc_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return with_components(_table(spark, folder, "documents"), shingle=2)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in every order they may run in.

    A: under 200 words; B: under half of the words distinct; C: over 3 % capital
    letters; D: symbols of markup or code; E: the text of an earlier document.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    filters = {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    docs = _table(spark, folder, "documents").withColumn("part", F.coalesce("lang", F.lit("")))
    labels = _table(spark, folder, "labels").groupBy("doc_id")
    labels = labels.agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    failed = with_failures(docs, filters, "E", ["part"]).join(labels, "doc_id", "left")
    return filter_audit(failed, [*filters, "E"], "part", ["good", "toxic"])


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of word triples differ in at most three bits."""
    found = with_near_fingerprints(_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data, and words that give it away, in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return _span_report(personal_data.with_personal_data(docs), "personal", tuple(personal_data.PATTERNS))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    pages = with_main_text(_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality."""
    docs = _table(spark, folder, "documents")
    model = fit_quality(docs, _table(spark, folder, "labels"))
    return with_quality(docs, model).select("doc_id", "text_score", "side_score", "quality")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, from its text, markup and address."""
    pages = _table(spark, folder, "pages")
    text = F.regexp_replace("html", r"(?is)<(script|style|nav|footer)\b.*?</\1>|<[^>]*>", " ")
    declared = F.nullif(F.regexp_extract("html", r"""(?i)<html[^>]*\slang=["']?([a-z]+)""", 1), F.lit(""))
    host = F.try_parse_url("url", F.lit("HOST"))
    model = fit_text_model(pages, text, declared)
    found = with_language(pages, model, text, declared, host, F.element_at(F.split(host, r"\."), -1))
    return found.select("page_id", "url", "language", "confidence")
