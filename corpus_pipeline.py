"""Turn raw documents into a training mix, one saved stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm.decontamination import with_contamination
from pagewise.llm.language import fit_text_model, has_letters, with_language
from pagewise.llm.mixing import in_training_order, with_curriculum, word_count
from pagewise.llm.near_duplicates import with_components
from pagewise.llm.queries import repeating_schedules
from pagewise.llm.secrets import redacted, with_secrets
from pagewise.session import fresh_folder


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language; those without any letters go.

    Too few declared languages to learn from tell nothing against a text.
    """
    text, declared = F.col("text"), F.col("lang")
    model = fit_text_model(docs, text, declared)
    if not model.languages:
        return docs.where(has_letters(text))
    found = with_language(docs, model, text, declared, F.col("source"), F.lit(None))
    return found.where("language is not null").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares four fifths of its five-word passages."""
    others = with_components(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten-word passage with a test item."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    found = with_contamination(docs, items, into="_found")
    return found.where(F.col("_found.n_hit") == 0).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    found = with_secrets(docs, into="_found").withColumn("text", redacted("text", "_found"))
    length = F.when(F.size("_found") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return found.withColumn("n_chars", length).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training order: a row for each pass over a document, by position."""
    sized = docs.withColumn("size", word_count("text"))
    return in_training_order(with_curriculum(sized, repeating_schedules(docs)))


STAGES = [
    ("language", in_known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", decontaminated),
    ("secret scans", without_secrets),
    ("source mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each is saved before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        saved = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(saved)
        docs = spark.read.parquet(saved)
    return docs
