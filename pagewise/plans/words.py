"""Queries about words: candidates for the dictionary, and words across searches, traces and texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.functions.text import whitespace_tokens
from pagewise.operators import catalog as C
from pagewise.operators import engagement as E
from pagewise.operators import lines as L
from pagewise.operators import search as S
from pagewise.operators import segmentation as seg
from pagewise.operators.discovery import word_candidates
from pagewise.operators.tenants import for_listed_tenants, listed_tenants
from pagewise.plans.inputs import Inputs
from pagewise.plans.search import listed_day_phrases, phrase_weights, segmented_term_counts_from
from pagewise.session import stable

#: A word, unlike a punctuation mark, holds a letter or digit.
WORDLIKE = r"[\p{L}\p{N}]"

#: Neighbouring tenants whose sums with another tenant share a row.
BLOCK = 16


def dictionary_candidates(spark: SparkSession, folder: str, least_count: int = 5) -> DataFrame:
    """Strings of the crawled texts that behave like words but are missing from the dictionary."""
    inputs = Inputs(spark, folder)
    lines = L.with_file_day(inputs.daily_lines).select("line").distinct()
    return word_candidates(lines, inputs.dictionary, least_count)


def _listed_search_words(inputs: Inputs) -> DataFrame:
    """``words, n``: the distinct words of each phrase that listed tenants' visitors searched for, and its views."""
    views = for_listed_tenants(inputs.pageviews, listed_tenants(inputs.tenants))
    phrases = stable(phrase_weights(S.referer_phrases(views), keys=()))
    tokens = seg.best_path_arrays(phrases, inputs.lexicon)
    words = F.array_distinct(F.filter("tokens", lambda token: token.rlike(WORDLIKE)))
    return phrases.join(tokens, "phrase").select(words.alias("words"), "n").where(F.size("words") > 0)


def related_search_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that people search for together, and how much more often than by chance.

    Phrases are counted before their words are paired, so a phrase or word in
    very many views costs no more than a rare one.
    """
    phrases = stable(_listed_search_words(Inputs(spark, folder)))
    total = phrases.agg(F.sum("n")).first()[0] or 0
    single = phrases.select("n", F.explode("words").alias("word")).groupBy("word").agg(F.sum("n").alias("views"))
    single = stable(single)
    pairs = phrases.select("n", "words", F.explode("words").alias("a")).select("n", "a", F.explode("words").alias("b"))
    pairs = pairs.where("a < b").groupBy("a", "b").agg(F.sum("n").alias("views"))
    for end in ("a", "b"):
        pairs = pairs.join(single.select(F.col("word").alias(end), F.col("views").alias(f"{end}_views")), end)
    lift = F.col("views").cast("double") * F.lit(total) / (F.col("a_views").cast("double") * F.col("b_views"))
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("related")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("related")),
    )
    return pairs.select(F.inline(both), "views", lift.alias("lift"))


def _common_counts(profiles: DataFrame) -> DataFrame:
    """``a, b, common``: the sum of ``cnt`` times ``cnt`` over the terms that the tenants ``a < b`` share.

    ``profiles`` has ``number, term, cnt``.  Most tenants share some word, so each
    task has sums for nearly all pairs; therefore a row holds a tenant's sums
    with :data:`BLOCK` others that have neighbouring numbers.
    """
    profiles = profiles.repartition("term")
    number, columns = F.col("number"), range(BLOCK)
    counts = [F.sum(F.when(number % BLOCK == i, F.col("cnt"))).alias(f"cnt_{i}") for i in columns]
    others = profiles.groupBy("term", F.floor(number / BLOCK).alias("block")).agg(*counts)
    met = profiles.join(others, "term").where(number < (F.col("block") + 1) * BLOCK)
    sums = met.groupBy("number", "block").agg(*[F.sum(F.col("cnt") * F.col(f"cnt_{i}")).alias(f"common_{i}") for i in columns])
    each = F.posexplode(F.array(*[f"common_{i}" for i in columns])).alias("i", "common")
    pairs = sums.select(number.alias("a"), "block", each).where(F.col("common").isNotNull())
    return pairs.select("a", (F.col("block") * BLOCK + F.col("i")).alias("b"), "common").where("a < b")


def tenant_lookalikes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each listed tenant, the ``k`` others whose visitors search for the most similar words.

    Similarity is the cosine of the tenants' counts by word.  Only tenants that
    share a word meet, and products are summed before they leave a task.  Until
    the ranks are known, a number stands for each tenant.
    """
    inputs = Inputs(spark, folder)
    weights = phrase_weights(listed_day_phrases(inputs.pageviews, listed_tenants(inputs.tenants)), ["app_id"])
    profiles = stable(segmented_term_counts_from(stable(weights), inputs.lexicon, ["app_id"]))
    lengths = profiles.groupBy("app_id").agg(F.sqrt(F.sum(F.col("cnt") * F.col("cnt"))).alias("length"))
    # numbered in the order of app_id, so that numbers break ties as the ids would
    tenants = stable(lengths.orderBy("app_id").withColumn("number", F.monotonically_increasing_id()))
    common = _common_counts(profiles.join(tenants, "app_id").select("number", "term", "cnt"))
    for end in "ab":
        common = common.join(tenants.select(F.col("number").alias(end), F.col("length").alias(f"{end}_length")), end)
    cosine = F.least(F.lit(1.0), F.round(F.col("common") / (F.col("a_length") * F.col("b_length")), 9))
    both = F.array(
        F.struct(F.col("a").alias("number"), F.col("b").alias("similar")),
        F.struct(F.col("b").alias("number"), F.col("a").alias("similar")),
    )
    found = common.select(F.inline(both), cosine.alias("similarity")).where("similarity > 0")
    best = Window.partitionBy("number").orderBy(F.desc("similarity"), "similar")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    ranked = ranked.join(tenants.select("number", "app_id"), "number")
    ranked = ranked.join(tenants.select(F.col("number").alias("similar"), F.col("app_id").alias("similar_app_id")), "similar")
    return ranked.select("app_id", "rank", "similar_app_id", "similarity")


def search_and_forum_words(spark: SparkSession, folder: str) -> DataFrame:
    """How often each word is searched for, and mentioned in the crawled texts, day by day."""
    inputs = Inputs(spark, folder)
    phrases = listed_day_phrases(inputs.pageviews, listed_tenants(inputs.tenants))
    searched = stable(phrase_weights(phrases, ["day"]))
    written = stable(phrase_weights(L.with_file_day(inputs.daily_lines).withColumnRenamed("line", "phrase"), ["day"]))
    searches = segmented_term_counts_from(searched, inputs.lexicon, ["day"]).withColumnRenamed("cnt", "searches")
    mentions = segmented_term_counts_from(written, inputs.lexicon, ["day"]).withColumnRenamed("cnt", "mentions")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("searches", "mentions")]
    return searches.join(mentions, ["day", "term"], "full").select("day", "term", *counts)


def materials_for_search_terms(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` materials whose readers with the same search word were most engaged."""
    inputs = Inputs(spark, folder)
    lines = E.listed_trace_lines(inputs.trace_lines, C.material_files(inputs.catalog))
    scored = E.scored(E.weighted_lines(lines, ["router", "page"]))
    score = F.aggregate("scores", F.lit(0).cast("long"), lambda total, score: total + score)
    phrases = scored.groupBy("router", "page", F.col("sword").alias("phrase"))
    phrases = stable(phrases.agg(F.sum("n").alias("n"), F.sum(score * F.col("n")).alias("total")))
    tags = phrases.join(seg.best_path_arrays(phrases, inputs.lexicon), "phrase")
    tags = tags.select("router", "page", "n", "total", F.explode("tokens").alias("term"))
    searched = _listed_search_words(inputs).select(F.explode("words").alias("term")).distinct()
    found = tags.join(searched, "term", "left_semi").groupBy("term", "router", "page")
    found = found.agg(F.sum("n").alias("occurrences"), (F.sum("total") / F.sum("n")).alias("mean_score"))
    best = Window.partitionBy("term").orderBy(F.desc("mean_score"), F.desc("occurrences"), "router", "page")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("term", "rank", "router", "page", "occurrences", "mean_score")


def _spans(pieces: F.Column) -> F.Column:
    """Start and length of each piece in the pieces joined together."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<at: int, size: int>>").alias("spans"))
    return F.aggregate(
        pieces,
        start,
        lambda done, piece: F.struct(
            (done["at"] + F.length(piece)).alias("at"),
            F.concat(done["spans"], F.array(F.struct(done["at"].alias("at"), F.length(piece).alias("size")))).alias("spans"),
        ),
        lambda done: done["spans"],
    )


def segmentation_check(spark: SparkSession, folder: str) -> DataFrame:
    """How often the segmenter finds each word of the texts that were cut by hand."""
    inputs = Inputs(spark, folder)
    lines = inputs.read("segmented_text").groupBy("line").agg(F.count("*").alias("n"))
    cut = stable(lines.select("n", whitespace_tokens(F.col("line")).alias("words")).where(F.size("words") > 0))
    cut = cut.withColumn("phrase", F.array_join("words", ""))
    both = cut.join(seg.best_path_arrays(cut, inputs.lexicon), "phrase")
    aligned = both.select("n", "words", _spans(F.col("words")).alias("at"), _spans(F.col("tokens")).alias("tokens"))
    found = F.zip_with(
        "words", "at", lambda word, at: F.struct(word.alias("word"), F.array_contains("tokens", at).cast("int").alias("found"))
    )
    words = aligned.select("n", F.inline(found)).groupBy("word")
    words = words.agg(F.sum("n").alias("occurrences"), F.sum(F.col("n") * F.col("found")).alias("found"))
    known = inputs.lexicon.words.select("word", F.lit(True).alias("known"))
    return words.join(known, "word", "left").select("word", "occurrences", "found", F.coalesce("known", F.lit(False)).alias("known"))
