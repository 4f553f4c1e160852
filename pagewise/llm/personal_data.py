"""Find and sanitise personal data and the words that give it away.

Email and IP addresses, card and phone numbers are found by their form.  Hiding
them is not enough if a word is used in texts with one of them only: it still
tells whom the text is about.  The corpus shows how much a word discloses: the
pointwise mutual information of the word and the entity over whole texts, as a
share of the entity's own information content.  It is 1 if every text with the
word names the entity, and 0 if the two are unrelated.  Words that disclose much
are removed, those that disclose less are generalised to their first letter.
A log-likelihood ratio test tells both from chance, and one text alone is no
evidence: word and entity must meet in at least two different texts.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm.spans import replaced
from pagewise.session import stable

#: Possessive quantifiers and look-behinds keep these linear on long runs; they match what the plain forms match.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "generalise", "remove")
#: What a text must contain before its pattern is tried.
_HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_WORD = r"\p{L}{3,}+"
#: The log-likelihood ratio that unrelated words and entities exceed once in 10,000 cases.
SIGNIFICANT = 15.14
#: Word and entity must meet in so many different texts: a single one tells nothing, however large the table.
LEAST_TEXTS = 2
#: Bound on the size of the filter for words of other texts, and the bits of one of its bitmaps.
MOST_PLACES, _BITMAP = 1 << 22, 1 << 15


def with_personal_data(
    docs: DataFrame, text: str = "text", into: str = "personal", generalise: float = 0.8, remove: float = 0.95
) -> DataFrame:
    """``docs`` with an array column ``into`` of spans: ``kind, start, end`` (characters, end exclusive).

    Spans are ordered by start, then by kind as in ``KINDS``.  Spans of a kind
    don't overlap.  Both limits are shares of an entity's information.  Every
    use of a disclosing word is marked in the texts that name the entity, and
    in all others if most texts with the word name it.  All counts cover all of
    ``docs``; copies of a text that names an entity count once.

    Null and empty texts have no spans.  Rows and other columns stay as they
    are; a column already named ``into`` is replaced.
    """
    docs = docs.withColumn("_forms", _forms(F.coalesce(text, F.lit("")))).withColumn("_key", F.md5(text))
    words = _disclosing(docs.select("_key", F.col(text).alias("_text"), "_forms"), generalise, remove)
    both = F.concat("_forms", *[_uses(F.col(text), f"_{kind}", KINDS.index(kind)) for kind in ("generalise", "remove")])
    ordered = F.transform(F.array_sort(both), lambda s: F.struct(_name(s["kind"]).alias("kind"), s["start"], s["end"]))
    return docs.join(words, "_key", "left").withColumn(into, ordered).drop("_key", "_forms", "_generalise", "_remove")


def sanitised(text: str, spans: str) -> Column:
    """``text`` with entities and removed words as ``[kind]``, generalised ones as their first letter."""
    return replaced(
        text, spans, lambda s, whole: F.when(s["kind"] == "generalise", F.concat(F.substring(whole, 1, 1), F.lit("*"))).otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
    )


#: Spans in the form that sorts: the kind is its place in ``KINDS``.
_SORTED = "array<struct<start: bigint, kind: int, end: bigint>>"


def _name(number: Column) -> Column:
    return F.get(F.array(*map(F.lit, KINDS)), number)


def _matches(text: Column, pattern: str, kind: int, valid: Callable[[Column], Column]) -> Column:
    """Matches of a pattern that are valid, with their places: the texts between them add up."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("found"), F.split(text, pattern, -1).alias("gap"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))).cast(_SORTED)
        keep = F.coalesce(valid(pair["found"]), F.lit(False))  # the last text has no match after it
        return F.struct(end.alias("at"), F.when(keep, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SORTED).alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, step, lambda done: done["spans"])).otherwise(F.array().cast(_SORTED))


def _forms(text: Column) -> Column:
    """Spans of all entities that are known by their form."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    valid = {
        "email": lambda found: found.isNotNull(),
        "ip": lambda found: found.rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": lambda found: F.length(_digits(found)).between(12, 19) & _luhn(_digits(found)),
        "phone": lambda found: F.length(_digits(found)).between(9, 15),
    }
    each = [
        F.when(F.contains(text, F.lit(_HINTS[kind])), _matches(text, pattern, number, valid[kind])).otherwise(F.array().cast(_SORTED))
        for number, (kind, pattern) in enumerate(PATTERNS.items())
    ]
    return F.concat(*each)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """From the right, every second digit counts twice, by the sum of its own digits."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.try_cast("int")).otherwise(2 * d.try_cast("int")))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(F.when(d > 9, d - 9).otherwise(d), F.lit(0))) % 10 == 0


def _words(text: str) -> Column:
    """The different words of a text in lower case."""
    return F.array_distinct(F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))), F.lower))


def _uses(text: Column, words: str, kind: int) -> Column:
    """Spans of all uses of some words outside entities."""
    found = _matches(text, _WORD, kind, lambda word: F.array_contains(words, F.lower(word)))
    outside = F.filter(found, lambda w: ~F.exists("_forms", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    return F.when(F.size(words) > 0, outside).otherwise(F.array().cast(_SORTED))


def _disclosing(docs: DataFrame, generalise: float, remove: float) -> DataFrame:
    """``_key, _generalise, _remove``: the disclosing words of each text that has some."""
    entity = lambda s: F.lower(F.substring("_text", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    naming = stable(
        docs.where(F.size("_forms") > 0).select("_key", F.array_distinct(F.transform("_forms", entity)).alias("entities"), _words("_text").alias("terms"))
    )
    copies = naming.groupBy("_key").agg((F.count("*") - 1).alias("more"))
    total = docs.agg(F.count("_text").alias("n")).crossJoin(copies.agg(F.coalesce(F.sum("more"), F.lit(0)).alias("more")))
    total = F.broadcast(total.select((F.col("n") - F.col("more")).cast("double").alias("total")))  # one row

    named = naming.select("_key", F.explode("entities").alias("entity")).distinct()
    naming_texts = named.groupBy("entity").agg(F.count("*").alias("naming")).where(F.col("naming") >= LEAST_TEXTS)
    named = named.join(naming_texts, "entity")

    terms = naming.select("_key", F.explode("terms").alias("term")).groupBy("_key", "term").agg((F.count("*") - 1).alias("more"))
    everywhere = docs.select(F.explode(_words("_text")).alias("term")).groupBy("term").agg(F.count("*").alias("texts"))
    used = terms.groupBy("term").agg(F.sum("more").alias("more")).join(everywhere, "term")
    used = used.select("term", (F.col("texts") - F.col("more")).alias("using")).crossJoin(total)
    # a word in more texts than this discloses too little even if all texts with the entity use it
    most = F.col("total") * F.pow(F.col("naming") / F.col("total"), F.lit(generalise)) * (1 + 1e-9)
    pairs = stable(terms.select("_key", "term").join(used, "term").join(named, "_key").where(F.col("using") <= most))

    together = pairs.groupBy("entity", "term").agg(F.count("*").alias("both"), *[F.first(c).alias(c) for c in ("naming", "using", "total")])
    share = 1 + F.ln(F.col("both") / F.col("using")) / F.ln(F.col("total") / F.col("naming"))
    kind = F.when(share >= remove, KINDS.index("remove")).when(share >= generalise, KINDS.index("generalise"))
    certain = (F.col("both") >= LEAST_TEXTS) & (_likelihood_ratio() >= SIGNIFICANT)
    telling = together.where((F.col("total") > F.col("naming")) & certain)
    telling = stable(telling.select("entity", "term", "both", "using", kind.alias("kind")).where("kind is not null"))

    here = pairs.select("_key", "entity", "term").join(telling, ["entity", "term"]).select("_key", "term", "kind")
    anywhere = telling.where("both < using and 2 * both > using").groupBy("term").agg(F.max("kind").alias("kind"))
    # words of other texts meet these only if their hash does; the rest never leaves its task
    taken = _taken_places(anywhere)
    hit = lambda word: F.substring(F.lit(taken), _place(word, len(taken)) + 1, F.lit(1)) == F.lit(bytearray([1]))
    maybe = F.filter(_words("_text"), hit)
    others = docs.select("_key", F.explode(maybe).alias("term")).join(anywhere, "term").select("_key", "term", "kind")
    # a word that discloses two entities is treated as the one that it discloses more asks for
    marked = here.unionAll(others).groupBy("_key", "term").agg(F.max("kind").alias("kind"))
    of_kind = lambda name: F.collect_list(F.when(F.col("kind") == KINDS.index(name), F.col("term"))).alias(f"_{name}")
    return marked.groupBy("_key").agg(of_kind("generalise"), of_kind("remove"))


def _place(term: Column, places: int) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(places)).cast("int")


def _taken_places(words: DataFrame) -> bytearray:
    """A byte for each place, 1 if the hash of a ``term`` leads there.

    There are 64 places or more for each word, so that few others pass.
    Beyond ``MOST_PLACES`` more of them pass, and the join removes those.
    """
    places = min(MOST_PLACES, max(_BITMAP, 1 << (64 * words.count()).bit_length()))
    place = _place(F.col("term"), places) + 1
    parts = words.groupBy(F.bitmap_bucket_number(place).alias("part"))
    taken = bytearray(places)
    for part, bits in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))).collect():
        start = (part - 1) * _BITMAP
        taken[start : start + _BITMAP] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").tobytes()
    return taken


def _likelihood_ratio() -> Column:
    """How unlikely it is that word and entity meet in ``both`` texts by chance."""
    part = lambda n: F.when(n > 0, n * F.ln(n)).otherwise(0.0)
    both, naming, using, total = map(F.col, ("both", "naming", "using", "total"))
    cells = part(both) + part(naming - both) + part(using - both) + part(total - naming - using + both)
    return 2 * (cells + part(total) - part(naming) - part(total - naming) - part(using) - part(total - using))
