"""Near-duplicate documents by SimHash fingerprints within three differing bits.

A fingerprint is cut into two segments.  Of three differing bits, one segment
holds at most one, so two near fingerprints agree in a segment once the right
bit of it is left out.  Every fingerprint is indexed under each such variant,
an equality join finds the candidates, and their full distance is checked.

A bucket that many fingerprints share is not compared pair by pair: the rest of
its fingerprints, which may still differ in three bits, is cut and indexed in
the same way.  After three cuts no bucket can hold more than 2,048 fingerprints.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pagewise.llm.components import components, saved
from pagewise.llm.texts import lower, per_text

BITS = 3
#: Buckets up to this size are compared at once, larger ones are cut further.
SMALL_BUCKET = 64
#: Two segments of so many bits are left to index when cutting ends.
LEAST_WIDTH = 16

SEED = 42
#: So many hashes are counted at once: a byte holds a count up to 255.
_BLOCK = 255
_LOW_BITS = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """A 64-bit hash for each sequence of ``size`` words, repeats included."""
    words = lower(text).split()
    line = b" ".join(words)
    if len(words) <= size:
        return np.array([xxh64_intdigest(line, SEED)] if words else [], np.uint64)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    return np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in spans), np.uint64, len(words) - size + 1)


def fingerprint(hashes: np.ndarray) -> int:
    """The 64 bits that more than half of the hashes have set, as a signed number."""
    counts = np.zeros((8, 8), np.int64)  # by bit of a byte, by byte
    blocks = np.arange(0, len(hashes), _BLOCK)
    for bit in range(8 if len(hashes) else 0):
        packed = np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BITS, blocks)
        counts[bit] = packed.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    bits = (2 * counts > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, axis=0, bitorder="little").view("<i8")[0, 0])


def with_near_fingerprints(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, small: int = SMALL_BUCKET
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A bit of the fingerprint (a long) is set if more than half of
    a text's sequences of ``shingle`` words have it set in their hash; a text
    with fewer words is one sequence.  A null text counts as empty; texts
    without words have fingerprint zero and are linked like any other.

    Fingerprints that differ in at most three bits are linked;
    ``component_id`` is the smallest id that links reach.  Rows that repeat an
    id stand for themselves.  A row without an id gets the smallest id of its
    component, or null if no row there has one.
    """
    sign = per_text(lambda: lambda text: (fingerprint(shingle_hashes(text, shingle)),), "fingerprint long")
    docs = docs.select(F.col(doc_id).alias("doc_id"), sign(F.col(text))["fingerprint"].alias("fingerprint"))
    docs = saved(docs)
    classes = saved(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    linked = components(near_pairs(classes.select("fingerprint"), small)).withColumnRenamed("id", "fingerprint")
    placed = classes.join(linked, "fingerprint", "left")
    least = placed.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    reached = placed.join(least, "component", "left").select("fingerprint", F.coalesce("least", "id").alias("component_id"))
    return docs.join(reached, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_pairs(fingerprints: DataFrame, small: int = SMALL_BUCKET) -> DataFrame:
    """Pairs ``a, b`` of the distinct longs ``fingerprint`` that differ in at most three bits."""
    members = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("key"), F.lit(0).alias("start"))
    width, found = 64, None
    while True:
        members = saved(_variants(members, width))
        last = width == LEAST_WIDTH
        pairs = _compared(members if last else members.where(F.col("size") <= small))
        found = pairs if found is None else found.unionAll(pairs)
        members, width = members.where(F.col("size") > small), width // 2
        if last or members.isEmpty():
            return found.distinct()


def _variants(members: DataFrame, width: int) -> DataFrame:
    """Members by the variants of both halves of their ``width`` bits from ``start``, if others share them.

    Each half is indexed whole, and without each of its bits in turn.  ``side``
    is the bit left out: only fingerprints on different sides are compared
    there, since equal halves meet under the whole one.  ``start`` moves to
    the half that the variant leaves open.
    """
    half = width // 2
    places = [(low, bit) for low in (0, half) for bit in (None, *range(low, low + half))]
    masks = [((1 << half) - 1 << low) & ~(0 if bit is None else 1 << bit) for low, bit in places]
    variants = F.array(
        *[
            F.struct(_long(mask).alias("mask"), F.lit(half - low).alias("rest"), F.lit(bit).cast("int").alias("bit"))
            for mask, (low, bit) in zip(masks, places)
        ]
    )

    def variant(v: Column) -> Column:
        kept = F.call_function("shiftleft", v["mask"], F.col("start"))
        return F.struct(
            F.xxhash64("key", kept, F.col("fingerprint").bitwiseAND(kept)).alias("key"),
            (F.col("start") + v["rest"]).alias("start"),
            F.getbit("fingerprint", F.col("start") + v["bit"]).alias("side"),
        )

    keyed = members.select("fingerprint", F.inline(F.transform(variants, variant)))
    bucket = Window.partitionBy("key")
    sized = keyed.withColumns({"size": F.count("*").over(bucket), "sides": F.sum("side").over(bucket)})
    return sized.where("size > 1 and (side is null or sides between 1 and size - 1)").drop("sides")


def _long(bits: int) -> Column:
    """64 bits as a signed number."""
    return F.lit(bits - (bits >> 63 << 64)).cast("long")


def _compared(buckets: DataFrame) -> DataFrame:
    """Near pairs of each bucket, the smaller fingerprint first."""
    a, b = buckets.alias("a"), buckets.alias("b").hint("merge")
    apart = F.when(F.col("a.side").isNull(), F.col("a.fingerprint") < F.col("b.fingerprint")).otherwise(
        F.col("a.side") < F.col("b.side")
    )
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= BITS
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & apart & near)
    return pairs.select(F.least("a.fingerprint", "b.fingerprint").alias("a"), F.greatest("a.fingerprint", "b.fingerprint").alias("b"))
