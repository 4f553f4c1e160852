"""Word queries against plain-Python counts over the whole tables."""

from __future__ import annotations

import datetime
import math
from collections import Counter, defaultdict

import pytest
import regex

import model
from conftest import data_dir
from pagewise.operators import segmentation as seg
from pagewise.operators.discovery import han_contexts, word_candidates
from pagewise.operators.lines import with_file_day
from pagewise.plans import engagement, search, words
from pagewise.plans.inputs import Inputs

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, data_dir(SCALE))


@pytest.fixture(scope="module")
def lexicon(inputs):
    return model.lexicon((r["word"], r["freq"]) for r in inputs.dictionary.collect())


@pytest.fixture(scope="module")
def searched(spark, inputs, lexicon):
    """The distinct words of each search view of a listed tenant."""
    listed = {r["app_id"] for r in inputs.tenants.collect()}
    views = [r["phrase"] for r in search.referer_phrases(spark, data_dir(SCALE)).collect() if r["c1"] in listed]
    found = [{t for t in model.best_path(phrase, lexicon) if regex.search(r"[\p{L}\p{N}]", t)} for phrase in views]
    return [tokens for tokens in found if tokens]


def plain_candidates(lines, known, least):
    counts, before, after, han = Counter(), defaultdict(Counter), defaultdict(Counter), 0
    for line in set(lines):
        for i in range(len(line)):
            for j in range(i + 1, min(i + 4, len(line)) + 1):
                term = line[i:j]
                if not regex.fullmatch(r"\p{Han}+", term):
                    break
                counts[term] += 1
                han += j - i == 1
                before[term][line[i - 1] if i else None] += 1
                after[term][line[j] if j < len(line) else None] += 1
    entropy = lambda near, n: -sum(c / n * math.log(c / n) for c in near.values())
    return {
        t: (
            n,
            min(n * han / (counts[t[:k]] * counts[t[k:]]) for k in range(1, len(t))),
            min(entropy(before[t], n), entropy(after[t], n)),
        )
        for t, n in counts.items()
        if len(t) > 1 and n >= least and t not in known
    }


def assert_close(found, wanted):
    assert found.keys() == wanted.keys() and found
    for key, row in wanted.items():
        assert found[key] == pytest.approx(row, rel=1e-9, abs=1e-12), key


def test_dictionary_candidates(spark, inputs):
    found = {r[0]: tuple(r[1:]) for r in words.dictionary_candidates(spark, data_dir(SCALE)).collect()}
    lines = [r["line"] for r in with_file_day(inputs.daily_lines).collect()]
    assert_close(found, plain_candidates(lines, {r["word"] for r in inputs.dictionary.collect()}, 5))


def test_candidates_at_edges_and_beside_single_characters(spark):
    lines = ["好人", "好人a好人", "a好人　好人", "𠀀𠀁x𠀀𠀁", "", "好", "人人人人人", " 好人好人 "]
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    known = spark.createDataFrame([("人人", 0)], "word string, freq long")
    found = {r[0]: tuple(r[1:]) for r in word_candidates(table, known, least_count=2).collect()}
    assert_close(found, plain_candidates(lines, {"人人"}, 2))
    assert word_candidates(table.limit(0), known).count() == 0


def test_candidates_of_repeated_and_missing_lines(spark):
    lines = ["好人好", "好人好", "大好人", None, "", "大好人大", None, "大好人"]
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    known = spark.createDataFrame([(None,), ("大好",), ("大好",)], "word string")
    found = {r["term"]: (r["cnt"], r["cohesion"]) for r in word_candidates(table, known, least_count=2).collect()}
    part = pytest.approx(2 * 16 / (5 * 7))
    assert found == {"好人": (5, pytest.approx(5 * 16 / (7 * 5))), "大好人": (3, pytest.approx(2.4)), "好人好": (2, part), "人好": (2, part)}


def test_contexts_of_a_string_share_a_partition(spark):
    """The strings that begin at a character are shuffled together, once, and then counted in place."""
    table = spark.createDataFrame([("大好人a大好人",)], "line string")
    counts = han_contexts(table).groupBy("head", "term").count()
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.index("HashAggregate") < plan.index("Generate") < plan.index("Exchange"), plan
    assert {(r["term"], r["count"]) for r in counts.where("length(term) > 2").collect()} == {("大好人", 2)}


def test_related_search_words(spark, searched):
    single = Counter(word for view in searched for word in view)
    pairs = Counter((a, b) for view in searched for a in view for b in view if a != b)
    wanted = {(a, b): (n, n * len(searched) / (single[a] * single[b])) for (a, b), n in pairs.items()}
    found = words.related_search_words(spark, data_dir(SCALE)).collect()
    assert_close({(r["word"], r["related"]): (r["views"], r["lift"]) for r in found}, wanted)
    assert len(found) == len(wanted)


def test_tenant_lookalikes(spark):
    profiles = defaultdict(Counter)
    for r in search.segmented_term_counts(spark, data_dir(SCALE)).collect():
        profiles[r["app_id"]][r["term"]] += r["cnt"]
    length = {a: math.sqrt(sum(n * n for n in p.values())) for a, p in profiles.items()}
    wanted = {}
    for a, mine in profiles.items():
        common = {b: sum(n * other[t] for t, n in mine.items()) for b, other in profiles.items() if b != a}
        near = sorted((-round(n / (length[a] * length[b]), 9), b) for b, n in common.items() if n)
        wanted |= {(a, rank): (b, pytest.approx(-s, abs=2e-9)) for rank, (s, b) in enumerate(near[:5], 1)}
    found = words.tenant_lookalikes(spark, data_dir(SCALE)).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == wanted and wanted


def test_common_counts_of_tenants(spark):
    """Sums with neighbouring tenants share a row, across blocks and gaps in the numbers too."""
    counts = {(n, t): n % 5 + t for n in [*range(40), 1 << 33, (1 << 33) + 17] for t in range(4) if (n + t) % 3}
    profiles = spark.createDataFrame([(n, str(t), c) for (n, t), c in counts.items()], "number long, term string, cnt long")
    wanted = Counter()
    for (a, t), c in counts.items():
        for (b, u), d in counts.items():
            if a < b and t == u:
                wanted[a, b] += c * d
    common = words._common_counts(profiles)
    assert sorted((r["a"], r["b"], r["common"]) for r in common.collect()) == sorted((*pair, n) for pair, n in wanted.items())
    plan = common._jdf.queryExecution().optimizedPlan().toString()
    assert f"common_{words.BLOCK - 1}" in plan


def test_tenant_lookalikes_of_odd_lists(spark, tmp_path):
    """A tenant listed twice counts once; one without searches has no row; ties go by app_id."""
    view = "_id string, c1 string, created_at timestamp_ntz, referer string, agent string, brand string, host array<string>"
    at = datetime.datetime(2024, 3, 1, 9)
    searched = [("c", "好人"), ("a", "好人"), ("b", "好人"), ("b", "好人"), ("d", "x"), ("f", ""), ("unlisted", "好人"), (None, "好人")]
    rows = [(str(i), tenant, at, f"https://s.example/?word={phrase}", None, None, None) for i, (tenant, phrase) in enumerate(searched)]
    rows += [("no day", "d", None, "https://s.example/?word=好人", None, None, None), ("no referer", "e", at, None, None, None, None)]
    spark.createDataFrame(rows, view).write.parquet(f"{tmp_path}/pageviews.parquet")
    spark.createDataFrame([(t,) for t in "abbcdef"], "app_id string").write.parquet(f"{tmp_path}/tenants.parquet")
    spark.createDataFrame([("好人", 3, "n")], "word string, freq long, tag string").write.parquet(f"{tmp_path}/dictionary.parquet")
    found = sorted(tuple(r) for r in words.tenant_lookalikes(spark, str(tmp_path), k=2).collect())
    near = {"a": "bc", "b": "ac", "c": "ab"}
    assert found == [(t, rank, other, 1.0) for t, others in near.items() for rank, other in enumerate(others, 1)]


def test_search_and_forum_words(spark, inputs, lexicon):
    wanted = defaultdict(lambda: [0, 0])
    for r in search.segmented_term_counts(spark, data_dir(SCALE)).collect():
        wanted[r["day"], r["term"]][0] += r["cnt"]
    for r in with_file_day(inputs.daily_lines).collect():
        for token in model.all_words(r["line"], lexicon):
            wanted[r["day"], token][1] += 1
    found = words.search_and_forum_words(spark, data_dir(SCALE)).collect()
    assert {(r["day"], r["term"]): [r["searches"], r["mentions"]] for r in found} == wanted and len(found) == len(wanted)


def test_materials_for_search_terms(spark, inputs, lexicon, searched):
    files = defaultdict(list)
    for r in engagement.catalog_load(spark, data_dir(SCALE)).collect():
        files[f"{r['router']}-{r['page']}-{r['fetched_on']}"].append((r["router"], r["page"]))
    sums = defaultdict(lambda: [0, 0])
    for r in inputs.trace_lines.collect():
        sword, dwell = model.parse(r["line"])
        for material in files.get(r["file_name"], ()) if sword is not None else ():
            for tag in model.best_path(sword, lexicon):
                sums[tag, material][0] += 1
                sums[tag, material][1] += sum(map(model.score, dwell))
    ranked = defaultdict(list)
    for (tag, material), (n, total) in sums.items():
        if any(tag in view for view in searched):
            ranked[tag].append((-total / n, -n, *material))
    wanted = {
        (tag, rank): (router, page, -n, -mean)
        for tag, rows in ranked.items()
        for rank, (mean, n, router, page) in enumerate(sorted(rows)[:3], 1)
    }
    found = words.materials_for_search_terms(spark, data_dir(SCALE)).collect()
    assert {(r[0], r[1]): (r[2], r[3], r[4], pytest.approx(r[5])) for r in found} == wanted and wanted


def test_segmentation_check(spark, inputs, lexicon):
    wanted = defaultdict(lambda: [0, 0])
    spans = lambda pieces: [(sum(map(len, pieces[:i])), len(piece)) for i, piece in enumerate(pieces)]
    for r in inputs.read("segmented_text").collect():
        pieces = model.split_ws(r["line"])
        tokens = set(spans(model.best_path("".join(pieces), lexicon)))
        for piece, span in zip(pieces, spans(pieces)):
            wanted[piece][0] += 1
            wanted[piece][1] += span in tokens
    found = words.segmentation_check(spark, data_dir(SCALE)).collect()
    assert {r["word"]: [r["occurrences"], r["found"]] for r in found} == wanted
    assert all(r["known"] == (r["word"] in lexicon) for r in found) and len(found) == len(wanted)


def test_words_of_a_run_are_found_by_their_first_two_characters(spark):
    # made up for the test: words that share a beginning, overlap, or are one character
    dictionary = spark.createDataFrame([("人民", 9), ("人民币", 5), ("民币", 2), ("币", 3), ("人民大会堂", 4)], "word string, freq long")
    runs = ["人民币", "人民大会", "堂币", "水"]
    phrases = spark.createDataFrame([(run,) for run in runs], "phrase string")
    every = {r["phrase"]: r["tokens"] for r in seg.all_words_arrays(phrases, dictionary).collect()}
    assert every == {"人民币": ["人民", "人民币", "民币"], "人民大会": ["人民", "大", "会"], "堂币": ["堂", "币"], "水": ["水"]}
    best = {r["phrase"]: r["tokens"] for r in seg.best_path_arrays(phrases, dictionary).collect()}
    assert best == {"人民币": ["人民币"], "人民大会": ["人民", "大", "会"], "堂币": ["堂", "币"], "水": ["水"]}
