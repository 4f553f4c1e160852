"""Language identification that weighs the text against what surrounds it.

The text gives a likelihood for each language from letter trigrams.  Two more
kinds of evidence come from the data by grouped aggregation: how often each
declared language goes with each text language, and which languages a host
serves.  A host with few rows leans on its address suffix, and a suffix with
few rows on the whole table.  The posterior combines all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm.components import saved
from pagewise.llm.texts import per_text

SLOTS = 8192
#: Neighbouring trigrams aren't independent: a text counts as this many at most.
MOST_EVIDENCE = 40
#: Rows of the level above that count towards each host and suffix.
PRIOR_ROWS = 10.0
#: A label needs so many texts in the training sample to become a language.
LEAST_TEXTS = 5

_LETTERS = bytes((b | 32 if chr(b).isalpha() else 32) if b < 128 else b for b in range(256))


def trigram_slots(text: bytes) -> np.ndarray:
    """A slot for each trigram whose middle is a letter."""
    b = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
    slots = (b[:-2] * 7919 + b[1:-1] * 104_729 + b[2:] * 31) % SLOTS
    return slots[b[1:-1] != 32]


def has_letters(text: Column) -> Column:
    """Does the text have a trigram slot?"""
    return F.coalesce(text.rlike(r"[A-Za-z]|[^\x00-\x7F]"), F.lit(False))


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of trigram slots: a row for each slot, a column for each language."""

    languages: tuple[str, ...]
    weights: np.ndarray


def fit_text_model(rows: DataFrame, text: Column, label: Column, texts_per_language: int = 2000) -> TextModel:
    """Learn the languages that ``label`` names from about ``texts_per_language`` texts of each.

    The sample is bounded so that training doesn't grow with the table; texts
    are picked by a hash.  A label needs five texts to count as a language; there
    is no limit on the number of languages.  Labels are compared in lower case.  Rows without a
    text or label are left out.
    """
    known = rows.select(text.alias("text"), F.lower(label).alias("label")).where("text is not null and label is not null")
    shares = known.groupBy("label").count().where(F.col("count") >= LEAST_TEXTS)
    picked = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.floor(F.col("count") / texts_per_language))) == 0
    slots = per_text(lambda: lambda text: (trigram_slots(text).astype(np.int32),), "slots array<int>")
    sample = known.join(saved(shares), "label").where(picked)
    counts = sample.select("label", F.explode(slots(F.col("text"))["slots"]).alias("slot")).groupBy("label", "slot").count()
    found = counts.collect()  # at most SLOTS rows for each language
    languages = tuple(sorted({r["label"] for r in found}))
    table = np.full((SLOTS, len(languages)), 0.5)
    for r in found:
        table[r["slot"], languages.index(r["label"])] += r["count"]
    return TextModel(languages, np.log(table / table.sum(0)).astype(np.float32) if languages else table)


def with_language(
    rows: DataFrame, model: TextModel, text: Column, declared: Column, host: Column, suffix: Column
) -> DataFrame:
    """``rows`` with the columns ``language`` and ``confidence`` (0 to 1).

    ``declared``, ``host`` and ``suffix`` may be null: a null declaration says
    nothing, and rows without a host or suffix share one.  A text without
    letters (null and empty ones too) has no language and no confidence.
    Equal posteriors go to the first language by name.  Columns named
    ``language`` or ``confidence`` are replaced.
    """
    if not model.languages:
        return rows.withColumns({"language": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")})
    many = len(model.languages)
    scored = rows.withColumns(
        {
            "_text": per_text(lambda: _scorer(model.weights), "scores array<double>")(text)["scores"],
            "_declared": F.coalesce(F.lower(declared), F.lit("")),
            "_suffix": F.coalesce(suffix, F.lit("")),
            "_host": F.coalesce(host, F.lit("")),
        }
    )
    best = F.array_position("_text", F.array_max("_text"))
    votes = F.array(*[F.count(F.when(best == i + 1, 1)).cast("double") for i in range(many)])
    seen = scored.where("_text is not null").groupBy("_suffix", "_host", "_declared").agg(votes.alias("votes"))
    seen = saved(seen)

    def total(*keys: str) -> DataFrame:
        return seen.groupBy(*keys).agg(F.array(*[F.sum(F.get("votes", F.lit(i))) for i in range(many)]).alias("votes"))

    everything = total().select(F.coalesce("votes", F.array(*[F.lit(0.0)] * many)).alias("all"))
    everything = F.broadcast(everything)  # one row
    suffixes = total("_suffix").crossJoin(everything).select("_suffix", _shares("votes", _shares("all", None)).alias("above"))
    hosts = total("_suffix", "_host").join(suffixes, "_suffix").select("_suffix", "_host", _shares("votes", F.col("above")).alias("_prior"))
    # how likely each language's rows are to carry this declaration
    claims = total("_declared").where("_declared <> ''").crossJoin(everything)
    claims = claims.select("_declared", F.zip_with("votes", "all", lambda n, of: (n + 0.1) / (of + 1)).alias("_claim"))

    # as saved tables of known size they are broadcast if they are small, and the texts stay where they are
    known = scored.join(saved(hosts), ["_suffix", "_host"], "left").join(saved(claims), "_declared", "left")
    none = F.array(*[F.lit(1.0)] * many)
    prior = F.zip_with(F.coalesce("_prior", none), F.coalesce("_claim", none), lambda p, c: F.ln(p) + F.ln(c))
    known = known.withColumn("_posterior", F.zip_with("_text", prior, lambda t, p: t + p))
    top = F.array_max("_posterior")
    names = F.array(*map(F.lit, model.languages))
    spread = F.aggregate("_posterior", F.lit(0.0), lambda sum_, p: sum_ + F.exp(p - top))
    return known.withColumns(
        {"language": F.get(names, (F.array_position("_posterior", top) - 1).cast("int")), "confidence": 1 / spread}
    ).drop("_text", "_declared", "_suffix", "_host", "_prior", "_claim", "_posterior")


def _shares(votes: str, above: Column | None) -> Column:
    """Shares of the votes, smoothed with the shares of the level above or evenly."""
    total = F.aggregate(votes, F.lit(0.0), lambda sum_, n: sum_ + n)
    if above is None:
        return F.transform(votes, lambda n: (n + 1) / (total + F.size(votes)))
    return F.zip_with(votes, above, lambda n, share: (n + PRIOR_ROWS * share) / (total + PRIOR_ROWS))


def _scorer(weights: np.ndarray):
    def score(text: bytes) -> tuple:
        slots = trigram_slots(text)
        if not len(slots):
            return (None,)
        total = np.bincount(slots, minlength=SLOTS) @ weights
        return ((total * (min(len(slots), MOST_EVIDENCE) / len(slots))).tolist(),)

    return score
