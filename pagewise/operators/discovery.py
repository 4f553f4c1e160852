"""Find strings in running text that behave like words.

The parts of a word occur together more often than by chance (cohesion), and
the word stands next to many different characters (freedom).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.functions.text import HAN_RUN
from pagewise.session import stable

#: Stands for a line's start and end; no line holds it.
EDGE = "\n"


def han_contexts(lines: DataFrame, longest: int = 4) -> DataFrame:
    """``head, term, before, after, n``: all strings of up to ``longest`` Han characters of the column ``line``.

    ``before`` and ``after`` are the characters around them, ``n`` counts their
    occurrences.  Each distinct run of Han characters is cut once.

    All strings that begin at a character travel as one text, to the task of its
    ``head``: the first three characters.  So the contexts of a string of three
    characters or more are in one partition, and a grouping by ``head`` and more
    needs no shuffle.  A shorter string has a head for each text that follows it;
    pairs of characters are too uneven to send all texts of one to one task.
    """
    padded = F.concat(F.lit(EDGE), F.col("line"), F.lit(EDGE))
    run = F.regexp_extract_all(padded, F.lit(r"\P{IsHan}\p{IsHan}+"), F.lit(0))
    after = F.regexp_extract_all(padded, F.lit(r"\p{IsHan}+(\P{IsHan})"), F.lit(1))
    runs = lines.select(F.explode(F.zip_with(run, after, lambda left, right: F.concat(left, right))).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    starts = runs.select("run", "n", F.explode(F.sequence(F.lit(2), F.length("run") - 1)).alias("at"))
    texts = starts.select(F.substring("run", F.col("at") - 1, F.lit(longest + 2)).alias("text"), "n")
    head = F.substring("text", 2, 3)
    texts = texts.repartition(head).withColumn("head", head)
    strings = F.transform(
        F.sequence(F.lit(1), F.length("text") - 2),
        lambda size: F.struct(
            F.substring("text", F.lit(2), size).alias("term"),
            F.substring("text", 1, 1).alias("before"),
            F.substring("text", size + 2, F.lit(1)).alias("after"),
        ),
    )
    return texts.select("head", "n", F.inline(strings))


def _freedom(beside: DataFrame, *keys: str) -> DataFrame:
    """``term, cnt, freedom`` from the characters ``next`` to each term, ``n`` times on a ``side``."""
    share = F.sum("n") / F.col("cnt")
    shares = beside.groupBy(*keys, "cnt", "side", "next").agg(share.alias("p"))
    entropies = [F.abs(F.sum(F.when(F.col("side") == side, F.col("p") * F.ln("p")))) for side in ("before", "after")]
    return shares.groupBy(*keys, "cnt").agg(F.least(*entropies).alias("freedom")).select("term", "cnt", "freedom")


def word_candidates(lines: DataFrame, known: DataFrame, least_count: int = 5, longest: int = 4) -> DataFrame:
    """``term, cnt, cohesion, freedom`` of strings of two characters or more that are no ``known.word``.

    With ``cnt`` occurrences of a term among H Han characters, cohesion is the
    least ``cnt * H / (a * b)`` over all ways to cut it in two parts that occur
    a and b times.  Freedom is the entropy of the characters before it or of
    those after it, whichever is less.
    """
    contexts, frequent = han_contexts(lines, longest), F.col("cnt") >= least_count
    side = lambda term, side, char: F.struct(term.alias("term"), F.lit(side).alias("side"), char.alias("next"))
    term, before, after = F.col("term"), F.col("before"), F.col("after")

    long = contexts.where(F.length("term") > 2).withColumn("cnt", F.sum("n").over(Window.partitionBy("head", "term")))
    sides = F.array(side(term, "before", before), side(term, "after", after))
    long = long.where(frequent).select("head", "cnt", "n", F.inline(sides))

    # three characters in a row tell what follows the first two and what precedes the last two
    last_two = F.concat(F.substring("term", 2, 1), "after")
    sides = F.array(
        side(term, "after", after),
        F.when(after.rlike(HAN_RUN), side(last_two, "before", F.substring("term", 1, 1))),
        F.when(~before.rlike(HAN_RUN), side(term, "before", before)),
    )
    pairs = contexts.where(F.length("term") == 2).select("head", "n", F.inline(F.array_compact(sides)))
    pairs = pairs.groupBy("head", "term", "side", "next").agg(F.sum("n").alias("n"))
    followed = F.sum(F.when(F.col("side") == "after", F.col("n")))
    pairs = pairs.select("term", "side", "next", "n", followed.over(Window.partitionBy("term")).alias("cnt")).where(frequent)

    single = contexts.where(F.length("term") == 1).groupBy("term").agg(F.sum("n").alias("cnt"))
    longer = _freedom(long, "head", "term").unionByName(_freedom(pairs, "term"))
    found = stable(longer.unionByName(single, allowMissingColumns=True))
    han = found.where(F.length("term") == 1).agg(F.sum("cnt")).first()[0] or 0
    terms = found.where(frequent).select("term", "cnt")
    new = found.where(F.length("term") > 1).join(known.select(F.col("word").alias("term")), "term", "left_anti")
    at = F.explode(F.sequence(F.lit(1), F.length("term") - 1)).alias("at")
    cuts = new.select("term", "cnt", "freedom", at).withColumns(
        {"left": F.substring("term", F.lit(1), F.col("at")), "right": F.substring("term", F.col("at") + 1, F.length("term"))}
    )
    # a part occurs at least as often as the whole, so it is among the terms
    cuts = cuts.join(terms.select(F.col("term").alias("left"), F.col("cnt").alias("a")), "left")
    cuts = cuts.join(terms.select(F.col("term").alias("right"), F.col("cnt").alias("b")), "right")
    together = F.col("cnt").cast("double") * F.lit(han) / (F.col("a").cast("double") * F.col("b"))
    return cuts.groupBy("term", "cnt").agg(F.min(together).alias("cohesion"), F.first("freedom").alias("freedom"))
