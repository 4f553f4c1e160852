"""Search-term queries over the page-view log.

Each public function of ``(spark, folder)`` returns a DataFrame; the builders
below them take DataFrames, so the same plans serve batch jobs, backfills and
streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions.time import as_date, chosen_day, report_day, report_window
from pagewise.functions.text import whitespace_tokens
from pagewise.operators import search as S
from pagewise.operators import segmentation as seg
from pagewise.operators.tenants import for_listed_tenants, listed_tenants
from pagewise.plans.inputs import Inputs
from pagewise.session import stable

WHOLE = "whole"
SEGMENTED = "segmented"


# ---------------------------------------------------------------- builders


def listed_day_phrases(views: DataFrame, tenants: DataFrame, exact: bool = False) -> DataFrame:
    """``_id, app_id, day, phrase`` for every listed tenant's search view with a day.

    With ``exact`` only the parameter ``word`` counts, not ``keyword`` or ``password``.
    """
    listed = for_listed_tenants(views, tenants)
    dated = S.with_report_day(listed).where(F.col("day").isNotNull())
    return S.referer_phrases(dated, exact=exact).select("_id", F.col("c1").alias("app_id"), "day", "phrase")


def phrase_weights(phrases: DataFrame, keys=("app_id", "day")) -> DataFrame:
    """Views per key and phrase: a hot phrase becomes one row per key."""
    return phrases.groupBy(*keys, "phrase").agg(F.count(F.lit(1)).alias("n"))


def whole_term_counts(weights: DataFrame, keys=("app_id", "day")) -> DataFrame:
    """Whitespace terms counted from phrase weights: ``*keys, term, cnt``."""
    terms = weights.select(*keys, "n", F.explode(whitespace_tokens(F.col("phrase"))).alias("term"))
    return S.count_terms(terms, list(keys), weight="n")


def with_segments(weights: DataFrame, lexicon) -> DataFrame:
    """Phrase weights with the all-words ``segments`` of each phrase."""
    tokens = seg.all_words_arrays(weights.select("phrase"), lexicon)
    return weights.join(tokens, "phrase", "left").withColumnRenamed("tokens", "segments")


def segment_counts(segmented: DataFrame, keys=("app_id", "day")) -> DataFrame:
    """Segments counted from the rows of :func:`with_segments`: ``*keys, term, cnt``."""
    return S.count_terms(segmented.select(*keys, "n", F.explode("segments").alias("term")), list(keys), weight="n")


def segmented_term_counts_from(weights: DataFrame, lexicon, keys=("app_id", "day")) -> DataFrame:
    """All-words segments counted from phrase weights: ``*keys, term, cnt``."""
    return segment_counts(with_segments(weights, lexicon), keys)


def _both_kinds(whole: DataFrame, segmented: DataFrame) -> DataFrame:
    cols = ["app_id", "day", "kind", "term", "cnt"]
    whole, segmented = whole.withColumn("kind", F.lit(WHOLE)), segmented.withColumn("kind", F.lit(SEGMENTED))
    return whole.select(*cols).unionByName(segmented.select(*cols))


def term_counts_of_segmented(segmented: DataFrame) -> DataFrame:
    """Both kinds of term counts from the rows of :func:`with_segments`."""
    return _both_kinds(whole_term_counts(segmented), segment_counts(segmented))


def search_term_counts(phrases: DataFrame, lexicon, save: bool = False) -> DataFrame:
    """Both kinds of term counts: ``app_id, day, kind, term, cnt``.

    Both start from the phrase weights; ``save`` keeps those in the checkpoint
    folder, so that a large log is scanned and decoded once.
    """
    weights = stable(phrase_weights(phrases)) if save else phrase_weights(phrases)
    return _both_kinds(whole_term_counts(weights), segmented_term_counts_from(weights, lexicon))


def day_search_counts(
    inputs: Inputs, day, check_tenants: bool = True, exact: bool = False, save: bool = False
) -> DataFrame:
    """Report rows of one report day; scans only that day's views, and once with ``save``."""
    day = as_date(day)
    start, end = report_window(day)
    tenants = listed_tenants(inputs.tenants, check=check_tenants)
    views = S.in_time_range(inputs.pageviews, start, end)
    return search_term_counts(listed_day_phrases(views, tenants, exact), inputs.lexicon, save)


# ------------------------------------------------------------ view queries


def referer_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded search phrase of every search view: ``_id, c1, raw, phrase``."""
    return S.referer_phrases(Inputs(spark, folder).pageviews).select("_id", "c1", "raw", "phrase")


def undecodable_search_views(spark: SparkSession, folder: str) -> DataFrame:
    """Search views dropped because their phrase is not UTF-8: ``_id, c1, raw``."""
    return S.undecodable_phrases(Inputs(spark, folder).pageviews).select("_id", "c1", "raw")


def search_referrals(spark: SparkSession, folder: str) -> DataFrame:
    """Views whose referer carries the ``word=`` marker: ``_id, referer``."""
    return S.search_referrals(Inputs(spark, folder).pageviews).select("_id", "referer")


def report_day_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every view with its report day: ``_id, created_at, report_day``."""
    views = Inputs(spark, folder).pageviews
    return views.select("_id", "created_at", report_day(F.col("created_at")).alias("report_day"))


def listed_tenant_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views of listed tenants, each tenant once: ``_id, c1``."""
    inputs = Inputs(spark, folder)
    return for_listed_tenants(inputs.pageviews, listed_tenants(inputs.tenants)).select("_id", "c1")


def tenant_list_load(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed tenant once; fails clearly on an empty or failed list."""
    return listed_tenants(Inputs(spark, folder).tenants)


def tenant_window_views(spark: SparkSession, folder: str, app_id: str | None = None, start=None, end=None) -> DataFrame:
    """One tenant's views strictly inside ``(start, end)``.

    Without arguments: the listed tenant with the most views, over the latest
    report day's window.
    """
    inputs = Inputs(spark, folder)
    if app_id is None:
        views = for_listed_tenants(inputs.pageviews, listed_tenants(inputs.tenants))
        most = views.groupBy("c1").count().orderBy(F.desc("count"), "c1").first()
        app_id = most["c1"] if most else ""
    if start is None or end is None:
        start, end = report_window(chosen_day("latest", inputs.latest_report_day))
    views = S.in_time_range(S.for_tenant(inputs.pageviews, app_id), start, end)
    return views.select("_id", "c1", "created_at", "referer", "agent")


def phrase_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace terms of every decoded phrase: ``_id, pos, term``."""
    phrases = S.referer_phrases(Inputs(spark, folder).pageviews)
    return S.phrase_terms(phrases, keep=("_id",))


def report_day_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views per report day and how many were inserted after its cutoff."""
    from pagewise.functions.time import DEFAULT_CUTOFF_HOUR, id_insert_time

    views = S.with_report_day(Inputs(spark, folder).pageviews).where(F.col("day").isNotNull())
    cutoff = F.col("day").cast("timestamp_ntz") + F.expr(f"INTERVAL {DEFAULT_CUTOFF_HOUR} HOURS")
    late = id_insert_time(F.col("_id")) >= cutoff
    return views.groupBy("day").agg(
        F.count(F.lit(1)).alias("views"), F.count(F.when(late, 1)).alias("late")
    )


# ------------------------------------------------------------ term queries


def _listed_phrases(inputs: Inputs) -> DataFrame:
    return listed_day_phrases(inputs.pageviews, listed_tenants(inputs.tenants))


def phrase_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Whole terms per listed tenant and report day: ``app_id, day, term, cnt``."""
    return whole_term_counts(phrase_weights(_listed_phrases(Inputs(spark, folder))))


def segmented_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All-words segments per listed tenant and report day: ``app_id, day, term, cnt``."""
    inputs = Inputs(spark, folder)
    return segmented_term_counts_from(phrase_weights(_listed_phrases(inputs)), inputs.lexicon)


def segment_all_words(spark: SparkSession, folder: str) -> DataFrame:
    """All-words segmentation of each distinct phrase: ``phrase, pos, token``."""
    inputs = Inputs(spark, folder)
    return seg.segment_all_words(S.referer_phrases(inputs.pageviews), inputs.lexicon)


def segment_best_path(spark: SparkSession, folder: str) -> DataFrame:
    """Best-path segmentation of each distinct search phrase and trace phrase."""
    from pagewise.operators.engagement import parse_traces

    inputs = Inputs(spark, folder)
    phrases = S.referer_phrases(inputs.pageviews).select("phrase")
    swords = parse_traces(inputs.trace_lines).select(F.col("sword").alias("phrase"))
    return seg.segment_best_path(phrases.unionByName(swords), inputs.lexicon)


def new_word_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Best-path segmentation that re-cuts unknown characters into new words.

    Covers the distinct search phrases and trace phrases, like
    :func:`segment_best_path`: ``phrase, pos, token``.
    """
    from pagewise.operators.engagement import parse_traces
    from pagewise.operators.newwords import new_word_arrays

    inputs = Inputs(spark, folder)
    phrases = S.referer_phrases(inputs.pageviews).select("phrase")
    swords = parse_traces(inputs.trace_lines).select(F.col("sword").alias("phrase"))
    return seg.long_form(new_word_arrays(phrases.unionByName(swords), inputs.lexicon))


def search_term_report(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """One report day's term counts, both kinds (default day: yesterday)."""
    return day_search_counts(Inputs(spark, folder), day)


def all_days_search_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows for every report day at once, without writing them."""
    inputs = Inputs(spark, folder)
    return search_term_counts(_listed_phrases(inputs), inputs.lexicon, save=True)


def search_phrase_extract(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Per search view of a report day: phrase and its all-words segments."""
    inputs = Inputs(spark, folder)
    day = chosen_day(day, inputs.latest_report_day)
    start, end = report_window(day)
    views = S.in_time_range(inputs.pageviews, start, end)
    phrases = listed_day_phrases(views, listed_tenants(inputs.tenants))
    tokens = seg.all_words_arrays(phrases.select("phrase"), inputs.lexicon)
    return phrases.join(tokens, "phrase").select(
        "_id", "app_id", "day", "phrase", F.col("tokens").alias("segments")
    )
