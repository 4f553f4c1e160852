"""Replace marked passages of texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The type of a column of passages: character offsets, end exclusive.
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


def replaced(text: str, spans: str, by: Callable[[Column, Column], Column]) -> Column:
    """``text`` with its spans, ordered by start, replaced.

    ``by`` gives the replacement from a span and its passage.  A span that
    starts inside an earlier one is part of that one.  A text without spans is
    unchanged.
    """
    whole = F.col(text)

    def between(start: Column, end: Column) -> Column:
        return F.substring(whole, (start + 1).cast("int"), (end - start).cast("int"))

    def step(done: Column, span: Column) -> Column:
        inside = F.struct(done["out"].alias("out"), F.greatest(done["at"], span["end"]).alias("at"))
        new = F.concat(done["out"], between(done["at"], span["start"]), by(span, between(span["start"], span["end"])))
        return F.when(span["start"] < done["at"], inside).otherwise(F.struct(new.alias("out"), span["end"].alias("at")))

    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    cut = F.aggregate(spans, start, step, lambda done: F.concat(done["out"], between(done["at"], F.length(whole))))
    return F.when(F.size(spans) > 0, cut).otherwise(whole)
