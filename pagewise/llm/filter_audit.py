"""What each of several document filters removes, in every order they may run in.

A document that fails some filters is removed by the first of them, so what a
filter removes depends on which filters ran before it, not on their order.
The sets of filters that have run form a lattice, and running one more filter is
an edge of it.  Documents are counted once by the set of filters they fail;
from these few counts follows what every edge removes.  An order is a path
through the lattice, and the number of paths over an edge is that of the
orders that reach its start times that of the orders that leave its end.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm.components import saved


def with_failures(
    docs: DataFrame, filters: dict[str, Column], repeated: str, keep: list[str], doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, the columns ``keep`` and ``failed`` for every row of ``docs``.

    ``filters`` maps names to conditions that are true for documents to remove;
    null counts as false.  One more filter, named ``repeated``, removes texts
    that are identical to that of a smaller id; a null text counts as empty.  A
    row without an id repeats nothing, and nothing repeats it.  ``failed`` has
    the bit of each filter that removes the document, the first filter's lowest
    and that of ``repeated`` highest.  Texts are read once; only the small
    columns are saved and shuffled.
    """
    bits = [F.when(condition, 1 << n).otherwise(0) for n, condition in enumerate(filters.values())]
    digest = F.unhex(F.md5(F.coalesce(text, F.lit(""))))
    failed = reduce(Column.__add__, bits, F.lit(0))
    checked = saved(docs.select(F.col(doc_id).alias("doc_id"), *keep, failed.alias("failed"), digest.alias("_digest")))
    first = checked.groupBy("_digest").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    repeats = F.col("_first").isNull() & F.col("doc_id").isNotNull()
    found = checked.join(first, ["doc_id", "_digest"], "left")
    return found.select("doc_id", *keep, (F.col("failed") + F.when(repeats, 1 << len(filters)).otherwise(0)).alias("failed"))


def filter_audit(docs: DataFrame, names: list[str], part: str, marks: list[str]) -> DataFrame:
    """One row for each ``part``, order of the filters and step of that order.

    ``docs`` has the bits ``failed`` of the filters ``names``, the column
    ``part`` and boolean columns ``marks`` (null counts as false).  An order is
    written as its names in a row.  Counts of the part's documents:

    ``kept`` after this step, ``removed`` by it, ``redundant`` (fail its filter
    but were removed earlier), ``unique_fails`` (fail this filter only),
    ``<mark>_lost`` (removed by it and marked), and ``shapley``, what its filter
    removes summed over all orders.  Parts without documents give no rows.

    The result has n * n! rows for each part, so this suits up to about six filters.
    """
    marked = [F.count_if(F.col(mark)).alias(mark) for mark in marks]
    counts = docs.groupBy(part, "failed").agg(F.count("*").alias("n"), *marked)
    at = counts.select(part, "failed", "n", *marks, F.inline(_edges(len(names))))
    ran, fails = F.col("failed").bitwiseAND(F.col("before")) > 0, F.col("failed").bitwiseAND(F.col("filter")) > 0

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    edges = at.groupBy(part, "before", "filter", "paths").agg(
        total("n", ~ran & ~fails).alias("kept"),
        total("n", ~ran & fails).alias("removed"),
        total("n", ran & fails).alias("redundant"),
        total("n", F.col("failed") == F.col("filter")).alias("unique_fails"),
        *[total(mark, ~ran & fails).alias(f"{mark}_lost") for mark in marks],
    )
    shares = edges.groupBy(part, "filter").agg(F.sum(F.col("removed") * F.col("paths")).alias("shapley"))
    shares = shares.withColumnRenamed(part, "_part")
    weighed = edges.join(shares, edges[part].eqNullSafe(shares["_part"]) & (edges["filter"] == shares["filter"]))
    lost = [f"{mark}_lost" for mark in marks]
    steps = weighed.select(edges["*"], "shapley").join(_steps(docs, names), ["before", "filter"])
    return steps.select(part, "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley")


def _edges(n: int) -> Column:
    """All ``before, filter, paths``: the filters that ran, the next one, and the orders that take this edge."""
    everything = (1 << n) - 1
    bits = [1 << place for place in range(n)]
    reaching, leaving = {0: 1}, {everything: 1}
    for state in range(1, everything + 1):
        reaching[state] = sum(reaching[state - bit] for bit in bits if state & bit)
    for state in reversed(range(everything)):
        leaving[state] = sum(leaving[state + bit] for bit in bits if not state & bit)
    return F.array(
        *[
            F.struct(
                F.lit(state).alias("before"),
                F.lit(bit).alias("filter"),
                F.lit(reaching[state] * leaving[state + bit]).cast("long").alias("paths"),
            )
            for state in range(everything)
            for bit in bits
            if not state & bit
        ]
    )


def _steps(docs: DataFrame, names: list[str]) -> DataFrame:
    """The edges that each order takes: ``filter_order, step, before, filter``."""
    rows = []
    for order in permutations(range(len(names))):
        before = 0
        for step, place in enumerate(order, 1):
            rows.append(("".join(names[p] for p in order), step, before, 1 << place))
            before |= 1 << place
    return docs.sparkSession.createDataFrame(rows, "filter_order string, step int, before int, filter int")
