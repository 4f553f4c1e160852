"""Dictionary segmentation of Chinese phrases as Spark jobs.

Two modes over a dictionary table ``(word, freq)``:

* **all words** lists every dictionary word of two or more characters inside a
  Han run (overlaps and repeats included), every Han character that no such
  word covers, and every run of other letters and digits;
* **best path** splits each Han run into its least-cost word sequence under a
  unigram model, where a piece costs ``round(1e6 * ln(total / freq))`` and an
  unknown character has frequency 1.  Among equal costs the longer final piece
  wins.  Every other run, and every other single character, is one token.

A phrase is first cut into runs (one row per run).  Han runs are segmented
independently of one another, so each *distinct* Han run is segmented once,
however many phrases hold it: each of its positions is joined to the dictionary
words that begin with the same two characters, the words found are regrouped
by run, and the path search runs in the JVM as higher-order array functions over that one short run.  The tokens
of a phrase are then reassembled from its runs in order.  Callers join the
token arrays back to their rows by phrase, after pre-aggregating their rows
per phrase.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.functions.text import HAN_RUN, RUN_PATTERN, WORD_RUN

_HAN_WORD = r"^\p{IsHan}+$"


@dataclass(frozen=True)
class Lexicon:
    """Dictionary words with their frequencies and two scalar statistics."""

    words: DataFrame  # word, freq (one row per word, freq > 0)
    max_len: int  # longest all-Han word, at least 1
    total: int  # sum of word frequencies


def lexicon(dictionary: DataFrame) -> Lexicon:
    """Words with some entry ``freq > 0``; a word's frequency is its largest."""
    words = (
        dictionary.where(F.col("word").isNotNull() & (F.col("freq") > 0))
        .groupBy("word")
        .agg(F.max("freq").alias("freq"))
    )
    stats = words.agg(
        F.max(F.when(F.col("word").rlike(_HAN_WORD), F.length("word"))).alias("max_len"),
        F.sum("freq").alias("total"),
    ).first()
    max_len = int(stats["max_len"] or 1)
    total = int(stats["total"] or 0)
    return Lexicon(words=words, max_len=max(max_len, 1), total=total)


def _runs(phrases: DataFrame, col: str) -> DataFrame:
    """``phrase, i, run, kind``: one row per run of each distinct phrase."""
    distinct = phrases.select(F.col(col).alias("phrase")).where(F.col("phrase").isNotNull()).distinct()
    runs = distinct.select("phrase", F.posexplode(F.regexp_extract_all("phrase", F.lit(RUN_PATTERN), 1)).alias("i", "run"))
    kind = (
        F.when(F.col("run").rlike(HAN_RUN), F.lit("han"))
        .when(F.col("run").rlike(WORD_RUN), F.lit("word"))
        .otherwise(F.lit("other"))
    )
    return runs.withColumn("kind", kind)


def _run_pieces(runs: DataFrame, lex: Lexicon, min_len: int) -> DataFrame:
    """``run, pieces`` for each distinct Han run of ``runs``.

    ``pieces`` = array of ``struct(s, len, freq)``: dictionary words of at
    least ``min_len`` characters, plus (when ``min_len`` is 1) every single
    character, with a null ``freq`` when it is no word.  A run meets the words
    that begin with the same two characters, once per position.
    """
    distinct = runs.where(F.col("kind") == "han").select("run").distinct()
    starts = F.explode(F.sequence(F.lit(0), F.length("run") - 1)).alias("s")
    rest = F.substring("run", F.col("s") + 1, F.lit(lex.max_len))
    at = distinct.select("run", starts).withColumn("head", F.substring("run", F.col("s") + 1, F.lit(2)))
    words = lex.words.where(F.length("word") > 1).groupBy(F.substring("word", 1, 2).alias("head"))
    words = words.agg(F.collect_list(F.struct("word", "freq")).alias("words"))
    here = F.filter("words", lambda w: F.startswith(rest, w["word"]))
    piece = lambda s, size, freq: F.struct(s.alias("s"), size.cast("int").alias("len"), freq.cast("long").alias("freq"))
    found = F.coalesce(F.transform(here, lambda w: piece(F.col("s"), F.length(w["word"]), w["freq"])), F.array())
    if min_len == 1:
        # at most one row for each character of the script, however large the dictionary
        single = F.broadcast(lex.words.where(F.length("word") == 1).select(F.col("word").alias("char"), "freq"))
        at = at.join(single, F.substring("head", 1, 1) == F.col("char"), "left")
        alone = F.when(F.col("freq").isNotNull(), F.array(piece(F.col("s"), F.lit(1), F.col("freq"))))
        found = F.concat(found, F.coalesce(alone, F.array()))
    joined = at.join(words, "head", "left").select("run", "s", found.alias("found"))
    # a run's first position stays, so that runs without any word are kept
    kept = joined.where((F.size("found") > 0) | (F.col("s") == 0))
    pieces = kept.groupBy("run").agg(F.flatten(F.collect_list("found")).alias("pieces"))
    if min_len > 1:
        return pieces
    known = F.transform(F.filter("pieces", lambda p: p["len"] == 1), lambda p: p["s"])
    unknown = F.array_except(F.sequence(F.lit(0), F.length("run") - 1), known)
    singles = F.transform(unknown, lambda s: piece(s, F.lit(1), F.lit(None)))
    return pieces.select("run", F.concat("pieces", singles).alias("pieces"))


def all_words_spans(run: Column, pieces: Column) -> Column:
    """All-words pieces of one Han run as ``struct(s, len)``, by offset then length."""
    words = F.filter(pieces, lambda p: p["len"] >= 2)

    def single(i):
        covered = F.exists(words, lambda w: (w["s"] <= i) & (i < w["s"] + w["len"]))
        return F.when(~covered, F.struct(i.alias("s"), F.lit(1).alias("len")))

    singles = F.filter(F.transform(F.sequence(F.lit(0), F.length(run) - 1), single), lambda x: x.isNotNull())
    word_spans = F.transform(words, lambda w: F.struct(w["s"].alias("s"), w["len"].alias("len")))
    return F.array_sort(F.concat(word_spans, singles))


def best_path_spans(run: Column, pieces: Column, total: int) -> Column:
    """Least-cost cover of one Han run as ``struct(s, len, known)``, in order.

    ``best[e]`` holds the cost of the best cover of the first ``e`` characters
    and the negated length of its last piece, so that ``least`` prefers the
    lower cost and, on a tie, the longer last piece.  Edges are relaxed in
    order of their end; every position is reachable by a single character.
    """
    unknown_cost = F.lit(int(round(1e6 * math.log(total))) if total > 1 else 0).cast("bigint")
    edges = F.array_sort(
        F.transform(
            pieces,
            lambda p: F.struct(
                (p["s"] + p["len"]).alias("e"),
                p["len"].alias("len"),
                F.coalesce(
                    F.round(F.lit(1e6) * F.log(F.lit(float(total)) / p["freq"].cast("double"))).cast("bigint"),
                    unknown_cost,
                ).alias("cost"),
                p["freq"].isNotNull().alias("known"),
            ),
        )
    )
    start = F.array(F.struct(F.lit(0).cast("bigint").alias("c"), F.lit(0).alias("nl"), F.lit(True).alias("k")))

    def relax(best, x):
        cand = F.struct(
            (F.get(best, x["e"] - x["len"])["c"] + x["cost"]).alias("c"),
            (-x["len"]).alias("nl"),
            x["known"].alias("k"),
        )
        improved = F.concat(F.slice(best, 1, x["e"]), F.array(F.least(F.get(best, x["e"]), cand)))
        return F.when(F.size(best) > x["e"], improved).otherwise(F.array_append(best, cand))

    n_chars = F.length(run)
    span_type = "array<struct<s:int,len:int,known:boolean>>"

    def backtrack(best):
        def back(acc, _):
            last = F.get(best, acc["p"])
            step = -last["nl"]
            piece = F.struct((acc["p"] - step).alias("s"), step.alias("len"), last["k"].alias("known"))
            return F.when(
                acc["p"] > 0,
                F.struct((acc["p"] - step).alias("p"), F.array_prepend(acc["t"], piece).alias("t")),
            ).otherwise(acc)

        init = F.struct(n_chars.alias("p"), F.array().cast(span_type).alias("t"))
        return F.aggregate(F.sequence(F.lit(1), n_chars), init, back)["t"]

    return F.aggregate(edges, start, relax, backtrack)


def _pieces_text(run: Column, spans: Column) -> Column:
    return F.transform(spans, lambda x: F.substring(run, x["s"] + 1, x["len"]))


def _assemble(runs: DataFrame, han_tokens: DataFrame, keep_other: bool, extra: dict | None = None) -> DataFrame:
    """Reassemble ``phrase, tokens`` (plus summed ``extra`` columns) from run rows."""
    extra = extra or {}
    han = runs.where(F.col("kind") == "han").join(han_tokens, "run")
    rest = runs.where(F.col("kind") != "han")
    kept = F.lit(True) if keep_other else (F.col("kind") == "word")
    rest = rest.withColumn("tokens", F.when(kept, F.array(F.col("run"))).otherwise(F.array().cast("array<string>")))
    for name in extra:
        rest = rest.withColumn(name, F.lit(0).cast("bigint"))
    cols = ["phrase", "i", "tokens", *extra]
    parts = han.select(*cols).unionByName(rest.select(*cols))
    grouped = parts.groupBy("phrase").agg(
        F.array_sort(F.collect_list(F.struct("i", "tokens"))).alias("parts"),
        *[F.sum(name).cast("bigint").alias(name) for name in extra],
    )
    tokens = F.flatten(F.transform(F.col("parts"), lambda x: x["tokens"]))
    return grouped.select("phrase", tokens.alias("tokens"), *extra)


def _with_empty(phrases: DataFrame, col: str, arrays: DataFrame, extra: dict | None = None) -> DataFrame:
    """Add phrases that have no runs at all (the empty phrase)."""
    extra = extra or {}
    empty = phrases.select(F.col(col).alias("phrase")).where(F.col("phrase") == "").distinct()
    filler = [F.lit(0).cast("bigint").alias(name) for name in extra]
    return arrays.unionByName(empty.select("phrase", F.array().cast("array<string>").alias("tokens"), *filler))


def all_words_arrays(phrases: DataFrame, dictionary: DataFrame | Lexicon, col: str = "phrase") -> DataFrame:
    """``phrase, tokens`` (all-words mode), one row per distinct phrase."""
    lex = dictionary if isinstance(dictionary, Lexicon) else lexicon(dictionary)
    runs = _runs(phrases, col)
    pieces = _run_pieces(runs, lex, min_len=2)
    run_tokens = pieces.select(
        "run", _pieces_text(F.col("run"), all_words_spans(F.col("run"), F.col("pieces"))).alias("tokens")
    )
    return _with_empty(phrases, col, _assemble(runs, run_tokens, keep_other=False))


def best_path_arrays(phrases: DataFrame, dictionary: DataFrame | Lexicon, col: str = "phrase") -> DataFrame:
    """``phrase, tokens`` (best-path mode), one row per distinct phrase."""
    lex = dictionary if isinstance(dictionary, Lexicon) else lexicon(dictionary)
    runs = _runs(phrases, col)
    pieces = _run_pieces(runs, lex, min_len=1)
    run_tokens = pieces.select(
        "run", _pieces_text(F.col("run"), best_path_spans(F.col("run"), F.col("pieces"), lex.total)).alias("tokens")
    )
    return _with_empty(phrases, col, _assemble(runs, run_tokens, keep_other=True))


def best_path_coverage(phrases: DataFrame, dictionary: DataFrame | Lexicon, col: str = "phrase") -> DataFrame:
    """``phrase, han_chars, unknown_chars`` per distinct phrase (best-path mode).

    ``unknown_chars`` counts one-character pieces of the path that are no
    dictionary word.
    """
    lex = dictionary if isinstance(dictionary, Lexicon) else lexicon(dictionary)
    runs = _runs(phrases, col)
    pieces = _run_pieces(runs, lex, min_len=1)
    spans = best_path_spans(F.col("run"), F.col("pieces"), lex.total)
    run_stats = pieces.select(
        "run",
        F.array().cast("array<string>").alias("tokens"),
        F.length("run").cast("bigint").alias("han_chars"),
        F.size(F.filter(spans, lambda x: (x["len"] == 1) & ~x["known"])).cast("bigint").alias("unknown_chars"),
    )
    extra = {"han_chars": None, "unknown_chars": None}
    stats = _with_empty(phrases, col, _assemble(runs, run_stats, keep_other=False, extra=extra), extra)
    return stats.select("phrase", "han_chars", "unknown_chars")


def long_form(arrays: DataFrame, token_col: str = "token") -> DataFrame:
    """``phrase, pos, token`` rows from ``phrase, tokens`` arrays."""
    return arrays.select("phrase", F.posexplode("tokens").alias("pos", token_col))


def segment_all_words(phrases: DataFrame, dictionary: DataFrame, col: str = "phrase") -> DataFrame:
    """Every dictionary word in each distinct phrase: ``phrase, pos, token``."""
    return long_form(all_words_arrays(phrases, dictionary, col))


def segment_best_path(phrases: DataFrame, dictionary: DataFrame, col: str = "phrase") -> DataFrame:
    """Most probable word sequence of each distinct phrase: ``phrase, pos, token``."""
    return long_form(best_path_arrays(phrases, dictionary, col))
