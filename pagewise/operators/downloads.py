"""How likely a visitor is to download from a material, learnt from past traces.

A material's own share of downloads, drawn to the overall share while it has
few traces, gives the odds.  The words of the visitor's search phrase shift
them: a word whose searchers download more than their materials would suggest
raises the odds.  Both are grouped sums, so training is one pass of Spark
aggregates whose results are small tables, saved for later predictions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.operators import segmentation as seg
from pagewise.session import join_path

#: A material, or a word, needs about so many traces to count as much as what is known without it.
MATERIAL_TRACES, WORD_TRACES = 15.0, 60.0


@dataclass(frozen=True)
class DownloadModel:
    """``material, rate`` and ``word, shift`` (of the log-odds), with the overall ``share`` of downloads."""

    materials: DataFrame
    words: DataFrame
    share: float

    def save(self, path: str) -> None:
        self.materials.write.mode("overwrite").parquet(join_path(path, "materials"))
        self.words.write.mode("overwrite").parquet(join_path(path, "words"))
        overall = self.materials.sparkSession.createDataFrame([(self.share,)], "share double")
        overall.coalesce(1).write.mode("overwrite").parquet(join_path(path, "overall"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DownloadModel:
        tables = [spark.read.parquet(join_path(path, name)) for name in ("materials", "words", "overall")]
        return cls(tables[0], tables[1], tables[2].first()["share"])


def _with_words(traces: DataFrame, lexicon, *keep: str) -> DataFrame:
    """A row for each different word of the phrase of each row."""
    tokens = seg.best_path_arrays(traces.select(F.col("sword").alias("phrase")), lexicon)
    found = traces.join(tokens, traces["sword"] == tokens["phrase"])
    return found.select(*keep, F.explode(F.array_distinct("tokens")).alias("word"))


def fit_downloads(traces: DataFrame, lexicon) -> DownloadModel:
    """Learn from ``material, sword, n, downloads``: traces and downloads by material and phrase."""
    overall = traces.agg(F.sum("n").alias("n"), F.sum("downloads").alias("downloads")).first()
    share = ((overall["downloads"] or 0) + 1) / ((overall["n"] or 0) + 2)
    rate = (F.sum("downloads") + MATERIAL_TRACES * share) / (F.sum("n") + MATERIAL_TRACES)
    materials = traces.groupBy("material").agg(rate.alias("rate"))
    expected = traces.join(materials, "material").withColumn("expected", F.col("n") * F.col("rate"))
    known = WORD_TRACES * share
    shift = F.ln((F.sum("downloads") + known) / (F.sum("expected") + known))
    words = _with_words(expected, lexicon, "downloads", "expected").groupBy("word").agg(shift.alias("shift"))
    return DownloadModel(materials, words, share)


def download_chances(asked: DataFrame, model: DownloadModel, lexicon) -> DataFrame:
    """``material, sword, chance`` for each different pair of ``asked``.

    Materials and words that the model has not seen change nothing.
    """
    asked = asked.select("material", "sword").distinct()
    words = _with_words(asked.select("sword").distinct(), lexicon, "sword").join(model.words, "word", "left")
    shifts = words.groupBy("sword").agg(F.avg(F.coalesce("shift", F.lit(0.0))).alias("shift"))
    rate = F.coalesce("rate", F.lit(model.share))
    odds = rate / (1 - rate) * F.exp(F.coalesce("shift", F.lit(0.0)))
    known = asked.join(model.materials, "material", "left").join(shifts, "sword", "left")
    return known.select("material", "sword", (odds / (1 + odds)).alias("chance"))


def log_loss(predicted: DataFrame, chance: str = "chance") -> float | None:
    """Mean log loss of ``chance`` for ``downloaded``, each row counted ``copies`` times; None without rows."""
    right = F.when(F.col("downloaded"), F.col(chance)).otherwise(1 - F.col(chance))
    return predicted.agg((F.sum(-F.ln(right) * F.col("copies")) / F.sum("copies")).alias("loss")).first()["loss"]
