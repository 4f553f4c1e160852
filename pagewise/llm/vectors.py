"""Exact top-k search by inner product with vector-approximation files.

Vectors are packed in blocks.  In a block every component is rounded down to a
coarse cell; one scan of the cells bounds each vector's score from above.  The
exact vectors are then read in the order of their bounds until the k-th best
score is certain.  Only the best k of each block leave its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells per dimension, and queries that are compared with a block at once.
CELLS, QUERY_BLOCK = 64, 1024

_LONGS = -(1 << 63), (1 << 63) - 1
_PACK = "ids binary, vectors binary, width int"


def nearest(vectors: DataFrame, queries: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row.

    Components count as ``floor(scale * x)``.  ``queries`` is a condition that
    selects the query rows; every other row is a candidate.  Returns
    ``query_id, rank`` (from 1)``, vec_id, score``, ties by smaller id; a
    query has fewer results if there are fewer candidates.

    Rows without an id, and vectors that are null, empty or hold nulls or
    values that aren't finite, take no part.  Only vectors of equal length are
    compared.  Rows that repeat an id are candidates of their own, but no row
    answers a query with its id.  Scores are exact for components up to 2^61
    (larger ones count as that) and end at the largest or smallest long.
    """
    most = float(1 << 61)
    kept = lambda x: F.greatest(F.lit(-most), F.least(F.lit(most), x.cast("double") * scale))
    whole = F.transform(vector, lambda x: F.floor(kept(x)).cast("long"))
    sound = F.size(vector) > 0
    sound &= F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    known = vectors.where(F.col(vec_id).isNotNull() & F.coalesce(sound, F.lit(False)))
    asked = known.where(queries).select(F.col(vec_id).alias("id"), whole.alias("v")).dropDuplicates(["id"])
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.repartition(blocks).mapInArrow(_packed, _PACK).toDF("query_ids", "queries", "query_width")
    packs = known.select(F.col(vec_id).alias("id"), whole.alias("v")).mapInArrow(_packed, _PACK)
    # each block of the table with each block of queries; a row is a whole block, and the table's blocks are dealt to salts
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    packs = packs.withColumn("salt", F.pmod(F.xxhash64("ids"), F.lit(tasks)))
    asked = asked.withColumn("query_salt", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    compared = packs.join(asked, (F.col("width") == F.col("query_width")) & (F.col("salt") == F.col("query_salt")))
    found = compared.mapInArrow(_searcher(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the vectors of each batch that have the same length."""
    for batch in batches:
        widths = batch["v"].value_lengths().to_numpy()
        for width in np.unique(widths):
            rows = batch.filter(pa.array(widths == width))
            ids = rows["id"].to_numpy().astype(np.int64)
            values = rows["v"].flatten().to_numpy().astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids.tobytes()]), pa.array([values.tobytes()]), pa.array([int(width)], pa.int32())], names=["ids", "vectors", "width"]
            )


def _searcher(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shape = (-1, row["width"])
                ids, asked = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                found = _block(
                    ids, np.frombuffer(row["vectors"], np.int64).reshape(shape), asked, np.frombuffer(row["queries"], np.int64).reshape(shape), k
                )
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["query_id", "vec_id", "score"])

    return search


def _block(ids: np.ndarray, vectors: np.ndarray, asked: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """The best ``k`` of a block for each query, as columns."""
    least = vectors.min(0)
    step = (vectors.max(0) - least) // CELLS + 1
    cells = ((vectors - least) // step).astype(np.uint8)
    corners = (cells * step + least).astype(np.float64)
    largest = np.abs(vectors).max() * float(vectors.shape[1])
    out: list[list[np.ndarray]] = [[], [], []]
    for start in range(0, len(asked), 128):  # bounds the memory of the score table
        some = queries[start : start + 128]
        bounds = some.astype(np.float64) @ corners.T + (np.maximum(some, 0) * (step - 1)).sum(1, dtype=np.float64)[:, None]
        most = np.abs(some).max(1) * largest  # no score is larger
        bounds += most[:, None] * 2.0**-40  # sums of doubles are not exact
        for query, vector, bound, limit in zip(asked[start : start + 128], some, bounds, most):
            order = np.argsort(-bound, kind="stable")
            read, rows, scores = 0, order[:0], vector[:0]
            if limit >= 2.0**62:  # these scores need whole numbers of any size
                rows = np.flatnonzero(ids != query)
                scores = np.clip(vectors[rows].astype(object) @ vector.astype(object), *_LONGS).astype(np.int64)
                read = len(order)
            while read < len(order):
                last = np.partition(scores, -k)[-k] if len(scores) >= k else None
                if last is not None and bound[order[read]] < last:
                    break
                more = order[read : 2 * read + 4 * k]
                read += len(more)
                more = more[ids[more] != query]
                rows, scores = np.concatenate((rows, more)), np.concatenate((scores, vectors[more] @ vector))
            best = np.lexsort((ids[rows], ~scores))[:k]
            for column, values in zip(out, (np.full(len(best), query), ids[rows[best]], scores[best])):
                column.append(values)
    return [np.concatenate(c) if c else np.empty(0, np.int64) for c in out]
