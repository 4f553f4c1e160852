"""Analyses built on the search-term counts: shares, trends, top terms, gaps.

Scalars every row needs (a grand total, the set of report days) are scalar
subqueries: Spark computes them once and ships the value with the plan, so
no row is paired with every other and nothing passes through Python.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewise.functions.text import percent_decode_utf8, text_after_marker, whitespace_tokens
from pagewise.operators import search as S
from pagewise.operators import segmentation as seg
from pagewise.operators.tenants import for_listed_tenants, listed_tenants, unlisted
from pagewise.plans import engagement as EP
from pagewise.plans import search as SP
from pagewise.plans.inputs import Inputs

# Salt buckets for the first, per-bucket stage of a per-tenant top-k.
TOP_K_BUCKETS = 64


def _term_counts(inputs: Inputs) -> DataFrame:
    return SP.whole_term_counts(SP.phrase_weights(SP._listed_phrases(inputs)))


def _listed_dated_views(inputs: Inputs) -> DataFrame:
    listed = for_listed_tenants(inputs.pageviews, listed_tenants(inputs.tenants))
    return S.with_report_day(listed).where(F.col("day").isNotNull())


def search_referral_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed tenant and day: views, views with a decodable phrase, share."""
    views = _listed_dated_views(Inputs(spark, folder))
    ref = F.col("referer")
    has_phrase = ref.contains(S.MARKER) & (ref != "") & percent_decode_utf8(text_after_marker(ref, S.MARKER)).isNotNull()
    agg = views.groupBy(F.col("c1").alias("app_id"), "day").agg(
        F.count(F.lit(1)).alias("views"), F.count(F.when(has_phrase, 1)).alias("search_views")
    )
    return agg.withColumn("share", F.col("search_views") / F.col("views"))


def term_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per whole term and day: occurrences over listed tenants and tenant count."""
    counts = _term_counts(Inputs(spark, folder))
    return counts.groupBy("term", "day").agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.count(F.lit(1)).alias("tenants")
    )


def top_terms(totals: DataFrame, key: str, k: int) -> DataFrame:
    """Exact top ``k`` terms per ``key`` by ``cnt`` desc, then term.

    The first ranking runs per (key, salt bucket of the term), so a tenant
    with most of the terms is spread over many tasks; only each bucket's
    ``k`` best survive to the final ranking per key.
    """
    order = [F.desc("cnt"), F.col("term")]
    salted = totals.withColumn("bucket", F.abs(F.xxhash64("term")) % TOP_K_BUCKETS)
    local = salted.withColumn("r", F.row_number().over(Window.partitionBy(key, "bucket").orderBy(*order)))
    best = local.where(F.col("r") <= k)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k).select(key, "rank", "term", "cnt")


def rising_search_terms(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Per day, the ``k`` terms whose use rose most above the seven days before.

    ``expected`` is the term's count of those days, scaled to the day's total,
    and ``rise`` the excess over it in units of its spread.  The first seven
    days with terms, and days after a week without any, have no rows.
    """
    counts = term_daily_trend(spark, folder).select("day", "term", "cnt", F.unix_date("day").alias("_n"))
    week = lambda window: window.orderBy("_n").rangeBetween(-7, -1)
    # one row per calendar day, so a single window over them stays small
    days = counts.groupBy("_n").agg(F.sum("cnt").alias("_total"))
    days = days.select("_n", "_total", F.sum("_total").over(week(Window)).alias("_week"), F.min("_n").over(Window.partitionBy()).alias("_first"))
    days = days.where("_week > 0 and _n >= _first + 7")
    before = F.coalesce(F.sum("cnt").over(week(Window.partitionBy("term"))), F.lit(0))
    known = counts.withColumn("_before", before).join(days, "_n")
    known = known.withColumn("expected", F.col("_before") * F.col("_total") / F.col("_week"))
    known = known.withColumn("rise", F.round((F.col("cnt") - F.col("expected")) / F.sqrt(F.col("expected") + 1), 9))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rise"), "term"))
    ranked = known.where("rise > 0").withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "term", "cnt", "expected", "rise")


def search_phrase_slips(spark: SparkSession, folder: str, factor: float = 10) -> DataFrame:
    """Phrases that one edit turns into a phrase with ``factor`` times the views or more."""
    inputs = Inputs(spark, folder)
    views = for_listed_tenants(inputs.pageviews, listed_tenants(inputs.tenants))
    return likely_slips(S.referer_phrases(views).groupBy("phrase").agg(F.count(F.lit(1)).alias("views")), factor)


def likely_slips(phrases: DataFrame, factor: float = 10) -> DataFrame:
    """``phrase, views, suggestion, suggestion_views`` from distinct ``phrase, views``.

    An edit inserts, deletes or replaces a character, or swaps two neighbours;
    it never touches a digit.  Phrases under four characters take no part.
    Every edit is an equality of shortened or swapped phrases.  Of the phrases
    that share a shortened form only the most viewed one is kept before the
    join, so no pairs within such a group arise.  That one can't be a slip of
    the others as long as ``factor`` is above 1, which it must be.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1")
    phrases = phrases.where(F.char_length("phrase") >= 4)
    at = phrases.select("phrase", "views", F.explode(F.sequence(F.lit(1), F.char_length("phrase"))).alias("at"))
    here, following = F.substring("phrase", F.col("at"), F.lit(1)), F.substring("phrase", F.col("at") + 1, F.lit(1))
    head = F.substring("phrase", F.lit(1), F.col("at") - 1)
    tail = lambda skipped: F.substring("phrase", F.col("at") + skipped, F.char_length("phrase"))
    free = lambda char: ~char.between("0", "9")
    shorter = at.where(free(here)).select("phrase", "views", "at", F.concat(head, tail(1)).alias("form"))
    swapped = at.where(free(here) & free(following) & (following != "")).select(
        "phrase", "views", F.concat(head, following, here, tail(2)).alias("form")
    )
    best = lambda: _most_viewed(F.col("phrase"), F.col("views")).alias("best")
    known = phrases.select(F.col("phrase").alias("form"), F.struct("phrase", "views").alias("best"))
    inserted = shorter.groupBy("form").agg(best()).join(phrases.select("phrase", "views", F.col("phrase").alias("form")), "form")
    replaced = shorter.join(shorter.groupBy("form", "at").agg(best()), ["form", "at"])
    found = [inserted, replaced, shorter.join(known, "form"), swapped.join(known, "form")]
    each = [f.select("phrase", "views", "best.*").toDF("phrase", "views", "other", "other_views") for f in found]
    pairs = each[0].unionAll(each[1]).unionAll(each[2]).unionAll(each[3])
    pairs = pairs.where((F.col("other") != F.col("phrase")) & (F.col("other_views") >= factor * F.col("views")))
    chosen = pairs.groupBy("phrase", "views").agg(_most_viewed(F.col("other"), F.col("other_views")).alias("best"))
    return chosen.select("phrase", "views", F.col("best.phrase").alias("suggestion"), F.col("best.views").alias("suggestion_views"))


def _most_viewed(phrase: Column, views: Column) -> Column:
    """The phrase with the most views, among equals the first in code-point order."""
    return F.min_by(F.struct(phrase.alias("phrase"), views.alias("views")), F.struct(-views, phrase))


def top_terms_per_tenant(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent whole terms of each listed tenant."""
    counts = _term_counts(Inputs(spark, folder))
    totals = counts.groupBy("app_id", "term").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    return top_terms(totals, "app_id", k)


def new_terms_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed tenant and term: first day seen, its count then, and its total."""
    counts = _term_counts(Inputs(spark, folder))
    return counts.groupBy("app_id", "term").agg(
        F.min("day").alias("first_day"),
        F.min_by("cnt", "day").alias("cnt"),
        F.sum("cnt").cast("bigint").alias("total"),
    )


def idle_tenants_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per report day, the listed tenants without any search term, with their views.

    The report days form a scalar array (one per day in the log), so every
    listed tenant is expanded over it without a join.
    """
    inputs = Inputs(spark, folder)
    dated = S.with_report_day(inputs.pageviews).where(F.col("day").isNotNull())
    days = dated.agg(F.array_sort(F.collect_set("day")).alias("days")).scalar()
    tenants = listed_tenants(inputs.tenants)
    grid = tenants.select("app_id", F.explode(days).alias("day"))
    active = _term_counts(inputs).select("app_id", "day").distinct()
    idle = grid.join(active, ["app_id", "day"], "left_anti")
    views = _listed_dated_views(inputs).groupBy(F.col("c1").alias("app_id"), "day").agg(F.count(F.lit(1)).alias("views"))
    return idle.join(views, ["app_id", "day"], "left").select(
        "day", "app_id", F.coalesce("views", F.lit(0)).cast("bigint").alias("views")
    )


def unlisted_tenant_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Views per report day and unlisted ``c1`` value, null and empty included."""
    inputs = Inputs(spark, folder)
    dated = S.with_report_day(inputs.pageviews).where(F.col("day").isNotNull())
    rest = unlisted(dated, listed_tenants(inputs.tenants))
    return rest.groupBy("day", "c1").agg(F.count(F.lit(1)).alias("views"))


def retried_view_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of views equal in every field but the id: ``first_id, copies``."""
    views = Inputs(spark, folder).pageviews
    fields = ["c1", "created_at", "referer", "agent", "brand", "host"]
    groups = views.groupBy(*fields).agg(F.min("_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("first_id", "copies")


def segment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed tenant and day: Han characters and those the dictionary misses."""
    inputs = Inputs(spark, folder)
    weights = SP.phrase_weights(SP._listed_phrases(inputs))
    cover = seg.best_path_coverage(weights.select("phrase"), inputs.lexicon)
    joined = weights.join(cover, "phrase")
    agg = joined.groupBy("app_id", "day").agg(
        F.sum(F.col("han_chars") * F.col("n")).cast("bigint").alias("han_chars"),
        F.sum(F.col("unknown_chars") * F.col("n")).cast("bigint").alias("unknown_chars"),
    )
    share = F.when(F.col("han_chars") > 0, F.col("unknown_chars") / F.col("han_chars"))
    return agg.withColumn("unknown_share", share)


def search_engagement_join(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and term: segmented search count beside the tag's engagement."""
    inputs = Inputs(spark, folder)
    weights = SP.phrase_weights(SP._listed_phrases(inputs))
    searched = SP.segmented_term_counts_from(weights, inputs.lexicon)
    per_day = searched.groupBy("day", "term").agg(F.sum("cnt").cast("bigint").alias("search_cnt"))
    engaged = EP.tag_score_by_day(spark, folder).withColumnRenamed("tag", "term")
    return per_day.join(engaged, ["day", "term"]).select("day", "term", "search_cnt", "occurrences", "mean_score")


def approx_distinct_terms(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct whole terms per listed tenant and day."""
    phrases = SP._listed_phrases(Inputs(spark, folder))
    terms = phrases.select("app_id", "day", F.explode(whitespace_tokens(F.col("phrase"))).alias("term"))
    return terms.groupBy("app_id", "day").agg(F.approx_count_distinct("term", rsd).alias("distinct_terms"))


def approx_distinct_phrases(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct decoded phrases per report day, all tenants."""
    views = S.with_report_day(Inputs(spark, folder).pageviews).where(F.col("day").isNotNull())
    phrases = S.referer_phrases(views)
    return phrases.groupBy("day").agg(F.approx_count_distinct("phrase", rsd).alias("distinct_phrases"))


def approx_top_terms(spark: SparkSession, folder: str, phi: float = 0.005) -> DataFrame:
    """Terms holding at least ``phi`` of all whole-term occurrences, with counts.

    Counts are exact (a map-side combined aggregate); the grand total is a
    scalar subquery, so the threshold needs no second pass through Python.
    """
    counts = _term_counts(Inputs(spark, folder))
    totals = counts.groupBy("term").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    grand = counts.agg(F.sum("cnt")).scalar()
    return totals.where(F.col("cnt") >= F.lit(phi) * grand)


def traffic_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Where visitors come from: views per tenant, day and referring host.

    Direct views have no referer; internal ones come from a host of the viewed
    site.  A referer without a host is of unknown source.
    """
    views = _listed_dated_views(Inputs(spark, folder))
    lower = lambda text: F.translate(text, ascii_uppercase, ascii_lowercase)
    source = F.nullif(lower(F.regexp_extract("referer", r"^(?s:.*?)://([^/?#:]*)", 1)), F.lit(""))
    own = F.exists("host", lambda host: lower(host) == F.col("source"))
    kind = (
        F.when(F.coalesce("referer", F.lit("")) == "", "direct")
        .when(F.col("source").isNull(), "unknown")
        .when(own, "internal")
        .otherwise("external")
    )
    known = views.withColumn("source", source).withColumn("kind", kind)
    return known.groupBy(F.col("c1").alias("app_id"), "day", "kind", "source").agg(F.count(F.lit(1)).alias("views"))
