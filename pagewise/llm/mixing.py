"""Mix sources to target weights that change over the course of training.

Every source has a weight schedule over training time, from 0 to 1.  The
integral of a schedule is the source's share of all words.  Documents are laid
end to end in a shuffled but repeatable order, once for each pass over the
source, and the point at which the schedule's cumulative demand reaches a
document is its training position.  Sorting by position gives the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A source's documents are dealt to this many slices, so that running totals
#: need no more than one slice in a task, however large the source is.
SLICES_BITS = 12


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, schedules: DataFrame, max_passes: int = 3) -> DataFrame:
    """Words to take from each source: ``_group, source_size, target, _segments``.

    ``sizes`` has ``_group, source_size``; ``schedules`` has ``_group`` and
    ``knots``.  All sizes together are shared by weight.  A source gives at
    most ``max_passes`` times its size; what it can't give is shared among the
    others by weight.  A source without a schedule, or with a zero one, gives
    nothing.  There is one row for each source here, not for each document.
    """
    segments = _segments(F.col("knots"))
    known = sizes.join(schedules.select("_group", segments.alias("_segments")), "_group", "left")
    last = F.get("_segments", F.size("_segments") - 1)
    weight = F.coalesce(last["before"] + last["area"], F.lit(0.0))
    known = known.withColumn("_weight", weight).withColumn("_cap", F.lit(float(max_passes)) * F.col("source_size"))
    # Sources fill up in the order of cap per weight.  The water level is what
    # is left after the full ones, shared by the weights of the rest.
    fills = F.when(F.col("_weight") > 0, F.col("_cap") / F.col("_weight"))
    order = Window.orderBy(fills.asc_nulls_last(), "_group")
    full = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    level = F.when(F.col("_weight") > 0, (everything - full) / rest)
    known = known.withColumn("_level", F.when(fills > level, level))
    level = F.first("_level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.when(F.col("_weight") > 0, F.least("_cap", F.coalesce(F.col("_weight") * level, "_cap")))
    return known.select("_group", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"), "_segments")


def with_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "size",
    max_passes: int = 3,
) -> DataFrame:
    """``docs`` with ``source_size, target, taken`` and ``passes``.

    ``schedules`` has one row for each source: the ``source`` (null for
    documents without one) and ``knots``, an array of ``at`` (0 to 1, rising)
    and ``weight``, joined by straight lines.

    ``taken`` is the number of words that the mix takes from the document over
    all passes.  ``passes`` lists them: ``position`` in training time from 0
    to 1, and ``words``.  The last pass over a source ends at its target, so
    one document may be taken in part.  Documents without words, or of sources
    without weight, have no passes.  Columns of these names are replaced.
    Reruns agree; rows that repeat an id and a size are interchangeable.
    """
    group = F.coalesce(F.concat(F.lit("="), source), F.lit(""))
    mixed = F.xxhash64(doc_id)
    docs = docs.withColumns({"_group": group, "_mixed": mixed, "_slice": F.shiftrightunsigned(mixed, 64 - SLICES_BITS)})
    slices = docs.groupBy("_group", "_slice").agg(F.sum(size).alias("_words"))
    running = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = slices.groupBy("_group").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, schedules.select(group.alias("_group"), "knots"), max_passes)
    starts = slices.select(
        "_group", "_slice", F.coalesce(F.sum("_words").over(running), F.lit(0)).alias("_start")
    ).join(targets, "_group")

    within = Window.partitionBy("_group", "_slice").orderBy("_mixed", size).rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.drop("source_size", "target", "taken", "passes").join(starts, ["_group", "_slice"])
    offset = F.col("_start") + F.coalesce(F.sum(size).over(within), F.lit(0))
    quota = F.round("target").cast("long")

    def one_pass(number: Column) -> Column:
        begin = number * F.col("source_size") + F.col("_offset")
        words = F.greatest(F.lit(0), F.least(F.col(size), quota - begin))
        return F.struct(_position(begin / F.col("target"), F.col("_segments")).alias("position"), words.alias("words"))

    passes = F.transform(F.array(*[F.lit(n).cast("long") for n in range(max_passes)]), one_pass)
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda sum_, p: sum_ + p["words"])
    return (
        placed.withColumn("_offset", offset)
        .withColumn("passes", F.filter(F.when(F.col("target") > 0, passes).otherwise(F.array()), lambda p: p["words"] > 0))
        .withColumn("taken", taken)
        .drop("_group", "_slice", "_mixed", "_start", "_offset", "_segments")
    )


def in_training_order(planned: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One row for each pass over a document, range-sorted by ``position``.

    ``words`` is how many of the document's words this pass takes.
    """
    each = planned.withColumn("_pass", F.explode("passes")).drop("position", "words", "passes")
    return each.select("*", "_pass.position", "_pass.words").drop("_pass").orderBy("position", doc_id)


def _segments(knots: Column) -> Column:
    """Each straight piece of a schedule with the area before it and its own."""
    pieces = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(knots) - 2, F.lit(0))),
        lambda i: F.struct(
            F.get(knots, i)["at"].cast("double").alias("at"),
            F.get(knots, i)["weight"].cast("double").alias("weight"),
            ((F.get(knots, i + 1)["weight"] - F.get(knots, i)["weight"]) / (F.get(knots, i + 1)["at"] - F.get(knots, i)["at"]))
            .cast("double")
            .alias("slope"),
            (
                (F.get(knots, i + 1)["at"] - F.get(knots, i)["at"])
                * (F.get(knots, i + 1)["weight"] + F.get(knots, i)["weight"])
                / 2
            )
            .cast("double")
            .alias("area"),
        ),
    )
    return F.transform(
        pieces,
        lambda piece, i: piece.withField(
            "before", F.aggregate(F.slice(pieces, 1, i), F.lit(0.0), lambda total, p: total + p["area"])
        ),
    )


def _position(share: Column, segments: Column) -> Column:
    """The time at which a schedule has asked for ``share`` of its whole demand."""
    last = F.get(segments, F.size(segments) - 1)
    demand = share * (last["before"] + last["area"])
    reached = F.filter(segments, lambda s: s["before"] <= demand)
    piece = F.get(reached, F.size(reached) - 1)
    area = demand - piece["before"]
    # weight * t + slope * t^2 / 2 = area, solved in the form that is stable for small slopes
    root = F.sqrt(F.greatest(F.lit(0.0), piece["weight"] * piece["weight"] + 2 * piece["slope"] * area))
    return piece["at"] + F.when(area > 0, 2 * area / (piece["weight"] + root)).otherwise(0.0)
