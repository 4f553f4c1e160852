"""Near-duplicate documents by MinHash with tensored banding.

Plain banding computes fresh minhashes for every table.  Here a few small
collections of minhashes are computed, and every pair of one left and one
right collection forms a table key, so the number of minhashes grows with the
square root of the number of tables.  ``GROUPS`` independent groups of
``HALVES`` x ``HALVES`` tables with ``2 * ROWS`` minhashes each miss a pair of
similarity 0.8 about twice in 100,000 cases.

Candidates are confirmed on whole shingle sets.  Documents with equal sets are
one class and enter the tables once.  Within a bucket not all pairs are
compared: members are first compared with a few common centres.  What is then
still apart from its bucket is compared with the whole bucket by bit sketches of
the sets, whose difference is a lower bound of the sets' own, and only pairs
that the bound leaves open are compared in full.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pagewise.llm.components import components, saved
from pagewise.llm.texts import lower, per_text

GROUPS, HALVES, ROWS = 5, 4, 3
#: Bit masks that give other orders of ids, and so other centres.
_MASKS = [0, *(random.Random(7).getrandbits(62) for _ in range(2))]

SKETCH_BITS = 4096
#: A sketch folded to so many 64-bit words rejects most pairs at a fraction of the cost.
FOLDED = 16

#: Two odd factors for each minhash.
_FIRST, _SECOND = np.random.default_rng(20240229).integers(0, 1 << 32, (2, GROUPS * 2 * HALVES * ROWS), np.uint32) | 1


def with_components(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A document's set holds its distinct sequences of ``shingle``
    words, or its whole text if that is shorter.  Documents are linked if they
    share at least ``percent`` of all shingles of both; ``component_id`` is the
    smallest id that links reach, and ``kept`` marks that document.

    Documents without words are linked with nothing.  Rows that repeat an id
    are one document.  A row without an id gets the component of its copies.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    signed = saved(docs.select("doc_id", per_text(lambda: _signer(shingle), _SIGNATURE)(F.col("text")).alias("s")))
    signed = signed.select("doc_id", "s.*")
    classes = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id"))
    first = signed.join(classes.where("id is not null"), "digest").where("doc_id = id").select("id", "halves")
    reached = _linked(first, docs, shingle, percent)
    found = signed.join(classes.join(reached, "id", "left"), "digest", "left")
    component = F.coalesce("component", "id", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept")
    )


def _linked(first: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``id, component`` of the classes that have links to others."""
    keys = first.select("id", F.explode(_table_keys(F.col("halves"))).alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    buckets = saved(keys.join(shared.select("key"), "key").distinct())
    texts = saved(docs.join(buckets.select(F.col("id").alias("doc_id")).distinct(), "doc_id").distinct())

    def confirmed(pairs: DataFrame) -> DataFrame:
        a = texts.select(F.col("doc_id").alias("a"), F.col("text").cast("binary").alias("text_a"))
        b = texts.select(F.col("doc_id").alias("b"), F.col("text").cast("binary").alias("text_b"))
        compared = pairs.join(b, "b").join(a, "a")
        return compared.where(_similar(shingle, percent)(F.col("text_a"), F.col("text_b"))).select("a", "b")

    def sketched(placed: DataFrame) -> DataFrame:
        """The members of buckets that hold several components, with their sketches."""
        mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        apart = placed.join(mixed.where("low < high").select("key"), "key")
        sketch = texts.join(apart.select(F.col("id").alias("doc_id")).distinct(), "doc_id").select(
            F.col("doc_id").alias("id"), per_text(lambda: _sketcher(shingle), _SKETCH)(F.col("text")).alias("s")
        )
        return apart.join(sketch, "id").select("key", "id", "component", "s.*")

    near = components(confirmed(saved(_to_centres(buckets))))
    placed = saved(buckets.join(near, "id", "left").withColumn("component", F.coalesce("component", "id")))
    across = confirmed(saved(_across(sketched(placed), percent)))
    return components(near.select(F.col("id").alias("a"), F.col("component").alias("b")).unionAll(across))


def _to_centres(buckets: DataFrame) -> DataFrame:
    """Each member with one centre of its buckets for every mask."""
    orders = [F.col("id").bitwiseXOR(F.lit(mask)) for mask in _MASKS]
    least = [F.struct(F.lit(mask).alias("mask"), F.min(order).alias("order")) for mask, order in zip(_MASKS, orders)]
    near = buckets.join(buckets.groupBy("key").agg(F.array(*least).alias("centres")), "key").select("id", F.inline("centres"))
    nearest = near.groupBy("id", "mask").agg(F.min("order").alias("order"))
    return _pairs(nearest.select(F.col("id").alias("a"), F.col("order").bitwiseXOR(F.col("mask")).alias("b")))


def _pairs(found: DataFrame) -> DataFrame:
    """Distinct pairs of different ids, the smaller one first."""
    return found.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _across(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of a bucket that are in different components and may be similar.

    Pairs inside the main component of a bucket are never formed.
    """
    parts = members.groupBy("key", "component").count()
    main = parts.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    rest = members.join(main, "key").where("component <> main").drop("main")
    a, b = rest.alias("a"), members.alias("b")
    # similarity s and sizes a and b allow for (1 - s) / (1 + s) * (a + b) shingles of only one set
    most = (F.col("a.size") + F.col("b.size")) * (100 - percent)
    folded = reduce(Column.__add__, [F.bit_count(F.col(f"a.f{i}").bitwiseXOR(F.col(f"b.f{i}"))) for i in range(FOLDED)])
    whole = F.aggregate(
        F.zip_with("a.bits", "b.bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
    )
    open_ = (folded * (100 + percent) <= most) & (whole * (100 + percent) <= most)
    apart = (F.col("a.key") == F.col("b.key")) & (F.col("a.component") != F.col("b.component"))
    return _pairs(a.join(b, apart & open_).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))


def _sketcher(size: int):
    """The size of a text's set, a bitmap with a bit for each shingle, and its folded words.

    Folding joins bits by exclusive or, so it never adds to the difference of two bitmaps.
    """

    def sketch(text: bytes) -> tuple:
        found = shingles(text, size)
        bits = np.zeros(SKETCH_BITS, np.uint8)
        bits[found % np.uint64(SKETCH_BITS)] = 1
        words = np.packbits(bits).view(np.int64)
        return len(found), words.tolist(), *np.bitwise_xor.reduce(words.reshape(-1, FOLDED)).tolist()

    return sketch


def _table_keys(halves: Column) -> Column:
    """A key for each table: the group, one left and one right half."""
    group = lambda n: F.floor(n / F.lit(HALVES * HALVES)).cast("int")
    left = lambda n: F.floor(n / F.lit(HALVES)).cast("int") % HALVES
    start = lambda n: group(n) * (2 * HALVES)
    return F.transform(
        F.sequence(F.lit(0), F.lit(GROUPS * HALVES * HALVES - 1)),
        lambda n: F.xxhash64(n, F.get(halves, start(n) + left(n)), F.get(halves, start(n) + HALVES + n % HALVES)),
    )


_SKETCH = ", ".join(["size long", "bits array<long>", *(f"f{i} long" for i in range(FOLDED))])
_SIGNATURE = "n_shingles long, digest binary, halves array<long>"


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word sequences."""
    words = lower(text).split()
    if not words:
        return np.empty(0, np.uint64)
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(size, len(words))
    hashes = [xxh3_64_intdigest(line[a:b]) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())]
    return np.unique(np.array(hashes, np.uint64))


def _signer(size: int):
    def sign(text: bytes) -> tuple:
        found = shingles(text, size)
        if not len(found):
            return 0, None, None
        short = (found >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(_FIRST), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(short), 4096):  # bounds memory for very long texts
            block = short[at : at + 4096, None] * _FIRST
            block ^= block >> np.uint32(15)
            np.minimum(least, (block * _SECOND).min(0), out=least)
        rows = least.reshape(-1, ROWS)
        halves = [xxh3_64_intdigest(row.tobytes()) for row in rows]
        return len(found), md5(found.tobytes()).digest(), np.array(halves, np.uint64).view(np.int64).tolist()

    return sign


@lru_cache(maxsize=32)
def _recent(text: bytes, size: int) -> np.ndarray:
    """The shingles of a text; the centres of large groups come again and again."""
    return shingles(text, size)


def _similar(size: int, percent: int):
    """A condition on two texts: do their sets overlap enough?"""
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            same = []
            for a, b in zip(left, right):
                a, b = _recent(a.as_py(), size), _recent(b.as_py(), size)
                both = len(np.intersect1d(a, b, assume_unique=True))
                same.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.array(same, pa.bool_())

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "boolean")
