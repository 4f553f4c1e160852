"""Document quality by co-training.

Two classifiers see different sides of a document: one its text, the other what
is known about it (source, language, length).  In each round both label all
documents without a label, and the labels that one is sure of become training
examples of the other.  Only sums over these examples leave the tasks.  At the
end a held-out part of the labels calibrates and weighs the two, and the
combination scores every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm.texts import plain_words
from pagewise.session import stable

WORD_SLOTS, SIDE_SLOTS = 256, 64
ROUNDS, SURE = 4, 0.9


def text_features(text: bytes) -> np.ndarray:
    """Shares of words by hash, and of characters by kind."""
    words = plain_words(text)
    slots = np.bincount([crc32(w) % WORD_SLOTS for w in words], minlength=WORD_SLOTS) if words else np.zeros(WORD_SLOTS)
    raw = np.frombuffer(text, np.uint8)
    kinds = np.bincount(_KIND[raw], minlength=8) / max(1, len(raw))
    lengths = [np.log1p(len(words)), np.log1p(len(raw)), len(set(words)) / max(1, len(words)), len(raw) / max(1, len(words)) / 10]
    return np.concatenate((np.sqrt(slots / max(1, len(words))), np.sqrt(kinds), lengths, [1.0]))


#: Lower case, upper case, digits, white space, sentence marks, line breaks, other ASCII, other characters.
_KIND = np.array(
    [7 if b > 127 else 0 if chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 5 if b == 10 else 3 if chr(b).isspace() else 4 if chr(b) in ".,;:!?'\"" else 6 for b in range(256)],
    np.int64,
)


def side_features(source: str | None, lang: str | None, length: int | None) -> np.ndarray:
    """Source, language and length of a document as indicators."""
    out = np.zeros(SIDE_SLOTS + 1)
    size = "none" if length is None else str(int(2 * np.log1p(max(0, length))))
    for name in (f"source={source}", f"lang={lang}", f"size={size}"):
        out[crc32(name.encode()) % SIDE_SLOTS] = 1
    out[-1] = 1
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights of both views, and of their outputs in the combination."""

    text: np.ndarray
    side: np.ndarray
    mix: np.ndarray

    def score(self, text: np.ndarray, side: np.ndarray) -> np.ndarray:
        """The probability of good quality from both views: columns text, side, combined."""
        views = np.stack([text @ self.text, side @ self.side, np.ones(len(text))], 1)
        return _chance(np.concatenate((views[:, :2], (views @ self.mix)[:, None]), 1))


def fit_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 6000) -> QualityModel:
    """Train on about ``most_labelled`` labelled documents and all without a label.

    ``docs`` has ``doc_id, text, source, lang, n_chars`` and ``labels`` has
    ``doc_id, quality`` (0 or 1).  The labelled sample is picked by a hash of
    the id and is bounded, so that it fits in memory at any size of the table.
    Labels that are null or of missing documents are ignored.  Without labels
    every score is one half.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, most_labelled / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    views = docs.select("doc_id", _features(F.col("text"), F.col("source"), F.col("lang"), F.col("n_chars")).alias("f"))
    views = stable(views.join(known, "doc_id", "left").select("doc_id", "f", "quality", (place < share).alias("picked")))
    sample = views.where("quality is not null and picked").select("doc_id", "f", "quality").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("f", "ascending")])  # reruns see the rows in one order
    if not len(sample):
        return QualityModel(np.zeros(_TEXT_WIDTH), np.zeros(SIDE_SLOTS + 1), np.zeros(3))
    features = _unpacked(sample["f"])
    quality = np.array([float(q > 0) for q in sample["quality"].to_pylist()])
    unlabelled = views.where("quality is null").select("f")
    return _co_train(features[:, :_TEXT_WIDTH], features[:, _TEXT_WIDTH:], quality, lambda models: _sure_sums(unlabelled, models))


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``text_score``, ``side_score`` and ``quality``: chances of good quality, 0 to 1.

    Null and empty texts are scored like any other.  Rows stay as they are;
    columns of these names are replaced.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            both = _unpacked(batch)
            scores = model.score(both[:, :_TEXT_WIDTH], both[:, _TEXT_WIDTH:])
            yield pa.StructArray.from_arrays([pa.array(scores[:, i]) for i in range(3)], names=["text_score", "side_score", "quality"])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    scored = F.arrow_udf(run, "text_score double, side_score double, quality double")
    found = docs.withColumn("_scores", scored(_features(F.col("text"), F.col("source"), F.col("lang"), F.col("n_chars"))))
    return found.withColumns({n: F.col(f"_scores.{n}") for n in ("text_score", "side_score", "quality")}).drop("_scores")


_TEXT_WIDTH = len(text_features(b""))


def _unpacked(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = [np.frombuffer(f, np.float32) for f in packed.to_pylist()]
    return np.stack(rows).astype(np.float64) if rows else np.zeros((0, _TEXT_WIDTH + SIDE_SLOTS + 1))


def _features(text: Column, source: Column, lang: Column, length: Column) -> Column:
    """Both views of a document as packed 32-bit floats."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows = zip(*(c.to_pylist() for c in columns))
            yield pa.array([np.concatenate((text_features(t or b""), side_features(*side))).astype(np.float32).tobytes() for t, *side in rows], pa.binary())

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "binary")(text.cast("binary"), source.cast("string"), lang.cast("string"), length.cast("long"))


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _fit(rows: np.ndarray, wanted: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(12):
        chance = _chance(rows @ weights)
        slope = rows.T @ (wanted - chance) - ridge * weights
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + ridge * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def _sure_sums(rows: DataFrame, models: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """For each view, sums over all rows that the other view is sure of: products of features, slopes, rows."""
    widths = [len(m) for m in models]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(w * w + w + 1 for w in widths))
        for batch in batches:
            both = _unpacked(batch["f"])
            views = both[:, : widths[0]], both[:, widths[0] :]
            chances = [_chance(view @ model) for view, model in zip(views, models)]
            parts = []
            for view, own, other in zip(views, chances, reversed(chances)):
                sure = np.maximum(other, 1 - other) >= SURE
                some = view[sure]
                parts += [(some.T @ some).ravel(), some.T @ ((other[sure] > 0.5) - own[sure]), [len(some)]]
            total += np.concatenate(parts)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(s, np.float64) for batch in batches for s in batch["sums"].to_pylist())
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

    sums = rows.mapInArrow(scan, "sums binary")
    fewer = sums.repartition(1 + isqrt(rows.rdd.getNumPartitions())).mapInArrow(add, "sums binary")
    total = sum((np.frombuffer(r["sums"], np.float64) for r in fewer.collect()), np.zeros(sum(w * w + w + 1 for w in widths)))
    out = []
    for w in widths:
        out.append((total[: w * w].reshape(w, w), total[w * w : w * w + w], total[w * w + w]))
        total = total[w * w + w + 1 :]
    return out


def _co_train(text: np.ndarray, side: np.ndarray, quality: np.ndarray, sure_sums: Callable) -> QualityModel:
    """Exchange sure labels between the views, then weigh them on held-out labels.

    Each round takes a step of logistic regression with the largest curvature
    that it can have, which never overshoots.  True labels weigh as much as all
    exchanged ones together, or more.
    """
    held = np.arange(len(quality)) % 4 == 0
    views = [text[~held], side[~held]]
    taught = quality[~held]
    models = [_fit(v, taught) for v in views]
    for _ in range(ROUNDS if len(taught) else 0):
        moved = []
        for view, model, (products, slope, many) in zip(views, models, sure_sums(models)):
            weight = max(1.0, many / len(taught))
            slope = slope + weight * view.T @ (taught - _chance(view @ model)) - model
            bend = (products + weight * view.T @ view) / 4 + np.eye(len(model))
            moved.append(model + np.linalg.solve(bend, slope))
        models = moved
    outputs = np.stack([text[held] @ models[0], side[held] @ models[1], np.ones(held.sum())], 1)
    return QualityModel(*models, _fit(outputs, quality[held], ridge=0.1))
