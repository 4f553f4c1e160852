"""Precise segmentation that also discovers words missing from the dictionary.

The best path (see ``segmentation``) leaves a word the dictionary lacks as a
row of single characters.  Here consecutive single Han characters that are no
dictionary word are joined into blocks, and every block of two or more
characters is cut again by a four-state character model with the Viterbi
algorithm.  The states are B (begins a word), M (inside a word), E (ends a
word) and S (a one-character word).

The model is estimated from the dictionary table itself, as Spark
aggregations: a word of frequency f adds f to the emission count of each of
its characters in its state, and f to each transition inside it; a word
boundary moves to B or S in the proportion of longer and one-character word
frequency.  Emissions use add-one smoothing over the characters seen.  The
emission table has one row per distinct dictionary character, so it is
broadcast after a size check; the few transition values are scalars.

Blocks are deduplicated before the search, and the search itself runs in the
JVM as a fold over the block's characters.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.operators import segmentation as seg

STATES = ("B", "M", "E", "S")
_NEVER = -1e18
_CHAR = r"(?s)."


@dataclass(frozen=True)
class CharModel:
    """Log-probabilities of the four-state character model."""

    emissions: DataFrame  # ch, B, M, E, S (log-probabilities, null when unseen in a state)
    unseen: dict  # state -> log-probability of a character never seen in it
    start: dict  # state -> log-probability of the first state
    trans: dict  # (from, to) -> log-probability


def _log(num: float, den: float) -> float:
    return math.log(num / den) if num > 0 and den > 0 else _NEVER


def char_model(lex: seg.Lexicon) -> CharModel:
    """Estimate the character model from the dictionary's Han words."""
    words = lex.words.where(F.col("word").rlike(r"^\p{IsHan}+$"))
    chars = words.select(
        "freq",
        F.length("word").alias("n"),
        F.posexplode(F.regexp_extract_all("word", F.lit(_CHAR), 0)).alias("i", "ch"),
    )
    state = (
        F.when(F.col("n") == 1, "S")
        .when(F.col("i") == 0, "B")
        .when(F.col("i") == F.col("n") - 1, "E")
        .otherwise("M")
    )
    counts = chars.groupBy("ch", state.alias("state")).agg(F.sum("freq").alias("c"))
    stats = words.agg(
        F.sum(F.when(F.length("word") == 1, F.col("freq"))).alias("single"),
        F.sum(F.when(F.length("word") >= 2, F.col("freq"))).alias("multi"),
        F.sum(F.when(F.length("word") == 2, F.col("freq"))).alias("b_e"),
        F.sum(F.when(F.length("word") >= 3, F.col("freq"))).alias("b_m"),
        F.sum(F.when(F.length("word") >= 3, F.col("freq") * (F.length("word") - 3))).alias("m_m"),
        F.sum(F.when(F.length("word") >= 3, F.col("freq"))).alias("m_e"),
    ).first()
    totals = {r["state"]: r["t"] for r in counts.groupBy("state").agg(F.sum("c").alias("t")).collect()}
    vocab = counts.select("ch").distinct().count()
    single, multi = float(stats["single"] or 0), float(stats["multi"] or 0)
    b_e, b_m = float(stats["b_e"] or 0), float(stats["b_m"] or 0)
    m_m, m_e = float(stats["m_m"] or 0), float(stats["m_e"] or 0)
    boundary = {"B": _log(multi, single + multi), "S": _log(single, single + multi)}
    trans = {
        ("B", "M"): _log(b_m, b_m + b_e),
        ("B", "E"): _log(b_e, b_m + b_e),
        ("M", "M"): _log(m_m, m_m + m_e),
        ("M", "E"): _log(m_e, m_m + m_e),
    }
    for prev in ("E", "S"):
        for nxt in ("B", "S"):
            trans[prev, nxt] = boundary[nxt]
    denom = {s: float(totals.get(s, 0)) + vocab + 1 for s in STATES}
    logp = F.log((F.col("c") + F.lit(1)) / F.col("d"))
    denoms = F.create_map(*[x for s in STATES for x in (F.lit(s), F.lit(denom[s]))])
    emissions = (
        counts.withColumn("d", denoms[F.col("state")])
        .groupBy("ch")
        .pivot("state", list(STATES))
        .agg(F.first(logp))
    )
    for s in STATES:
        if s not in emissions.columns:
            emissions = emissions.withColumn(s, F.lit(None).cast("double"))
    unseen = {s: math.log(1.0 / denom[s]) for s in STATES}
    return CharModel(emissions.select("ch", *STATES), unseen, boundary, trans)


def _viterbi(cells: Column, model: CharModel) -> Column:
    """State string of the most probable path over ``cells`` (array of emission structs)."""

    def emit(e, s):
        return F.coalesce(e[s], F.lit(model.unseen[s]))

    def step(acc, e):
        def best(to, froms):
            options = [
                (acc[f]["p"] + F.lit(model.trans.get((f, to), _NEVER)), acc[f]["path"]) for f in froms
            ]
            (p1, path1), (p2, path2) = options
            take_first = p1 >= p2
            return F.struct(
                (F.when(take_first, p1).otherwise(p2) + emit(e, to)).alias("p"),
                F.concat(F.when(take_first, path1).otherwise(path2), F.lit(to)).alias("path"),
            )

        return F.struct(
            best("B", ("E", "S")).alias("B"),
            best("M", ("B", "M")).alias("M"),
            best("E", ("B", "M")).alias("E"),
            best("S", ("E", "S")).alias("S"),
        )

    first = F.get(cells, 0)

    def init(s):
        p = F.lit(model.start[s]) + emit(first, s) if s in model.start else F.lit(_NEVER)
        return F.struct(p.cast("double").alias("p"), F.lit(s).alias("path")).alias(s)

    start = F.struct(*[init(s) for s in STATES])
    rest = F.slice(cells, 2, F.greatest(F.size(cells) - 1, F.lit(0)))
    final = F.aggregate(rest, start, step)
    return F.when(final["E"]["p"] >= final["S"]["p"], final["E"]["path"]).otherwise(final["S"]["path"])


def _cut(block: Column, states: Column) -> Column:
    """Words of ``block`` from its state string: each B M* E or S is one word."""
    lengths = F.transform(F.regexp_extract_all(states, F.lit("BM*E|BM*|S|M+E?|E"), 0), lambda w: F.length(w))
    return F.transform(
        lengths,
        lambda n, i: F.substring(block, F.aggregate(F.slice(lengths, 1, i), F.lit(0), lambda a, x: a + x) + 1, n),
    )


def discover_blocks(blocks: DataFrame, model: CharModel) -> DataFrame:
    """``block, words``: the Viterbi cut of each distinct block."""
    distinct = blocks.select("block").distinct()
    chars = distinct.select("block", F.posexplode(F.regexp_extract_all("block", F.lit(_CHAR), 0)).alias("i", "ch"))
    emitted = chars.join(model.emissions, "ch", "left")
    cells = emitted.groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("i", *STATES))).alias("cells")
    )
    states = _viterbi(F.col("cells"), model)
    return cells.select("block", _cut(F.col("block"), states).alias("words"))


def _merge_unknown(run: Column, spans: Column) -> Column:
    """Best-path pieces of a run with consecutive unknown single characters joined."""
    item_type = "array<struct<t:string,blk:boolean>>"

    def add(acc, x):
        piece = F.substring(run, x["s"] + 1, x["len"])
        unknown = (x["len"] == 1) & ~x["known"]
        last = F.get(acc, F.size(acc) - 1)
        extend = unknown & (F.size(acc) > 0) & F.coalesce(last["blk"], F.lit(False))
        joined = F.array_append(
            F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))),
            F.struct(F.concat(last["t"], piece).alias("t"), F.lit(True).alias("blk")),
        )
        return F.when(extend, joined).otherwise(F.array_append(acc, F.struct(piece.alias("t"), unknown.alias("blk"))))

    return F.aggregate(spans, F.array().cast(item_type), add)


def new_word_arrays(phrases: DataFrame, dictionary, col: str = "phrase", model: CharModel | None = None) -> DataFrame:
    """``phrase, tokens``: best path with unknown-character blocks re-cut by the model."""
    lex = dictionary if isinstance(dictionary, seg.Lexicon) else seg.lexicon(dictionary)
    model = model or char_model(lex)
    runs = seg._runs(phrases, col)
    pieces = seg._run_pieces(runs, lex, min_len=1)
    merged = pieces.select(
        "run",
        F.posexplode(_merge_unknown(F.col("run"), seg.best_path_spans(F.col("run"), F.col("pieces"), lex.total))).alias(
            "k", "item"
        ),
    ).select("run", "k", F.col("item.t").alias("block"), F.col("item.blk").alias("blk"))
    long_block = F.col("blk") & (F.length("block") >= 2)
    to_cut = merged.where(long_block)
    cut = to_cut.join(discover_blocks(to_cut, model), "block").select("run", "k", "words")
    kept = merged.where(~long_block).select("run", "k", F.array(F.col("block")).alias("words"))
    rejoined = cut.unionByName(kept)
    run_tokens = rejoined.groupBy("run").agg(F.array_sort(F.collect_list(F.struct("k", "words"))).alias("parts"))
    run_tokens = run_tokens.select("run", F.flatten(F.transform("parts", lambda x: x["words"])).alias("tokens"))
    return seg._with_empty(phrases, col, seg._assemble(runs, run_tokens, keep_other=True))
