"""Best-path segmentation and tag profiles against the plain-Python model."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import model
from conftest import data_dir
from pagewise import jobs
from pagewise.plans import engagement as EP
from pagewise.plans import insights, search

SCALE = "sf0.01"


def rows(name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir(SCALE), f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def words():
    return model.lexicon((r["word"], r["freq"]) for r in rows("dictionary"))


@pytest.fixture(scope="module")
def material_lines():
    """``((router, page, day), line)`` for every trace line of a listed material file."""
    files = defaultdict(set)
    for snap in rows("catalog_snapshots"):
        if snap["result"] == "success" and snap["urls"] is not None:
            for u in snap["urls"]:
                if u and u["router"] is not None and u["page"] is not None:
                    day = snap["fetched_on"]
                    files[f"{u['router']}-{u['page']}-{day.isoformat()}"].add((u["router"], u["page"], day))
    return [(key, r["line"]) for r in rows("trace_lines") for key in files.get(r["file_name"], ())]


def close(a: float, b: float) -> bool:
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def assert_profiles(got: dict, expected: dict) -> None:
    assert got.keys() == expected.keys()
    for key, (cnt, means) in expected.items():
        g_cnt, g_means = got[key]
        assert g_cnt == cnt, key
        assert len(g_means) == len(means) and all(close(x, y) for x, y in zip(g_means, means)), key


def test_best_path_matches_model(spark, words):
    df = search.segment_best_path(spark, data_dir(SCALE))
    got = defaultdict(list)
    for r in df.collect():
        got[r["phrase"]].append((r["pos"], r["token"]))
    assert got, "no phrases"
    for phrase, toks in got.items():
        toks.sort()
        assert [p for p, _ in toks] == list(range(len(toks)))
        tokens = [t for _, t in toks]
        assert "".join(tokens) == phrase
        assert tokens == model.best_path(phrase, words), phrase


def test_all_words_matches_model(spark, words):
    df = search.segment_all_words(spark, data_dir(SCALE))
    got = defaultdict(list)
    for r in df.collect():
        got[r["phrase"]].append((r["pos"], r["token"]))
    for phrase, toks in got.items():
        assert [t for _, t in sorted(toks)] == model.all_words(phrase, words), phrase


def test_engagement_backfill_matches_model(spark, words, material_lines):
    df = jobs.run_engagement_backfill(spark, data_dir(SCALE))
    got = {((r["router"], r["page"], r["day"]), r["tag"]): (r["cnt"], r["means"]) for r in df.collect()}
    assert_profiles(got, model.profiles(material_lines, words))


def test_profiles_ignore_line_order(spark, words, material_lines):
    assert model.profiles(list(reversed(material_lines)), words).keys() == model.profiles(material_lines, words).keys()
    df = EP.all_days_engagement(spark, data_dir(SCALE))
    flipped = EP.material_profiles(
        spark.read.parquet(os.path.join(data_dir(SCALE), "trace_lines.parquet")).orderBy("line", ascending=False),
        EP.C.material_files(spark.read.parquet(os.path.join(data_dir(SCALE), "catalog_snapshots.parquet"))),
        EP.Inputs(spark, data_dir(SCALE)).lexicon,
    )
    assert df.exceptAll(flipped).count() == 0 and flipped.exceptAll(df).count() == 0


def test_tag_profiles_from_scores_matches_model(spark, words):
    df = jobs.run_tag_profiles_from_scores(spark, data_dir(SCALE))
    got = {(r["file_name"], r["tag"]): (r["cnt"], r["means"]) for r in df.collect()}
    lines = [(r["file_name"], r["line"]) for r in rows("trace_lines")]
    assert_profiles(got, model.profiles(lines, words))


def test_long_forms_agree_with_profiles(spark, words, material_lines):
    expected = model.profiles(material_lines, words)
    counts = {((r["router"], r["page"], r["day"]), r["tag"]): r["cnt"] for r in EP.tag_counts(spark, data_dir(SCALE)).collect()}
    assert counts == {k: c for k, (c, _) in expected.items()}
    means = {
        ((r["router"], r["page"], r["day"]), r["tag"], r["pos"]): r["mean"]
        for r in EP.tag_page_means(spark, data_dir(SCALE)).collect()
    }
    flat = {(k, t, p): m for (k, t), (_, ms) in expected.items() for p, m in enumerate(ms)}
    assert means.keys() == flat.keys()
    assert all(close(means[k], v) for k, v in flat.items())


def test_profile_text_has_six_decimals(spark, words, material_lines):
    expected = model.profiles(material_lines, words)
    for r in EP.tag_profile_text(spark, data_dir(SCALE)).collect():
        cnt, means = expected[(r["router"], r["page"], r["day"]), r["tag"]]
        fields = r["text"].split("\t")
        assert fields[0] == r["tag"] and fields[1] == str(cnt)
        assert len(fields) == 2 + len(means)
        for text, m in zip(fields[2:], means):
            assert text == f"{m:.6f}" or abs(float(text) - m) <= 0.5e-6 + 1e-12


def test_trace_tags_matches_model(spark, words):
    copies = defaultdict(int)
    for r in rows("trace_lines"):
        copies[r["file_name"], r["line"]] += 1
    expected = {}
    for (f, line), n in copies.items():
        sword, dwell = model.parse(line)
        if sword is None:
            continue
        scores = [model.score(v) for v in dwell]
        for i, tag in enumerate(model.best_path(sword, words)):
            expected[f, line, i] = (tag, scores, n)
    got = {(r["file_name"], r["line"], r["tag_pos"]): (r["tag"], r["scores"], r["copies"]) for r in EP.trace_tags(spark, data_dir(SCALE)).collect()}
    assert got == expected


def test_tag_score_by_day_matches_model(spark, words, material_lines):
    occ = defaultdict(int)
    mats = defaultdict(set)
    cells = defaultdict(int)
    total = defaultdict(int)
    for (router, page, day), line in material_lines:
        sword, dwell = model.parse(line)
        if sword is None:
            continue
        scores = [model.score(v) for v in dwell]
        for tag in model.best_path(sword, words):
            occ[tag, day] += 1
            mats[tag, day].add((router, page))
            cells[tag, day] += len(scores)
            total[tag, day] += sum(scores)
    got = {(r["tag"], r["day"]): r for r in EP.tag_score_by_day(spark, data_dir(SCALE)).collect()}
    assert got.keys() == occ.keys()
    for k, r in got.items():
        assert r["occurrences"] == occ[k] and r["materials"] == len(mats[k])
        if cells[k] == 0:
            assert r["mean_score"] is None
        else:
            assert close(r["mean_score"], total[k] / cells[k])


def test_segment_coverage_matches_model(spark, words):
    inputs = search.Inputs(spark, data_dir(SCALE))
    views = search.listed_day_phrases(inputs.pageviews, inputs.tenants)
    han = defaultdict(int)
    unknown = defaultdict(int)
    for r in views.collect():
        key = (r["app_id"], r["day"])
        han[key] += len(model.HAN.findall(r["phrase"]))
        unknown[key] += sum(
            1 for t in model.best_path(r["phrase"], words) if len(t) == 1 and model.HAN.match(t) and t not in words
        )
    got = {(r["app_id"], r["day"]): r for r in insights.segment_coverage(spark, data_dir(SCALE)).collect()}
    assert got.keys() == han.keys()
    for k, r in got.items():
        assert (r["han_chars"], r["unknown_chars"]) == (han[k], unknown[k])
        assert r["unknown_share"] == (None if han[k] == 0 else pytest.approx(unknown[k] / han[k]))


def test_streaming_engagement_equals_backfill(spark):
    streamed = jobs.run_streaming_engagement(spark, data_dir(SCALE))
    batch = EP.all_days_engagement(spark, data_dir(SCALE))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_new_word_segmentation_matches_model(spark, words):
    df = search.new_word_segmentation(spark, data_dir(SCALE))
    chars = model.char_model(words)
    got = defaultdict(list)
    for r in df.collect():
        got[r["phrase"]].append((r["pos"], r["token"]))
    changed = 0
    for phrase, toks in got.items():
        tokens = [t for _, t in sorted(toks)]
        assert "".join(tokens) == phrase
        assert tokens == model.new_words(phrase, words, chars), phrase
        changed += tokens != model.best_path(phrase, words)
    assert changed > 0


def test_search_engagement_join_relates_checked_parts(spark):
    folder = data_dir(SCALE)
    searched = defaultdict(int)
    for r in search.all_days_search_counts(spark, folder).where("kind = 'segmented'").collect():
        searched[r["day"], r["term"]] += r["cnt"]
    engaged = {(r["day"], r["tag"]): r for r in EP.tag_score_by_day(spark, folder).collect()}
    expected = {k: (c, engaged[k]["occurrences"], engaged[k]["mean_score"]) for k, c in searched.items() if k in engaged}
    got = {
        (r["day"], r["term"]): (r["search_cnt"], r["occurrences"], r["mean_score"])
        for r in insights.search_engagement_join(spark, folder).collect()
    }
    assert got == expected and got


def test_long_traces_share_rows_of_sums(spark):
    lines = [("m", "book\t" + "\t".join(["5000"] * 19)), ("m", "book\t500"), ("m", "book")]
    scored = EP.E.scored(EP.E.weighted_lines(spark.createDataFrame(lines, "file_name string, line string"), ["file_name"]))
    sums = EP.E.sword_position_sums(scored, ["file_name"])
    assert sums.count() == 3, "a row per cell makes profiles of long traces slow"
    by_tag = sums.withColumnRenamed("sword", "tag")
    (row,) = EP.E.profiles_from_sums(by_tag, ["file_name"]).collect()
    assert row["cnt"] == sum(r["occ"] for r in sums.where("block = 0").collect())
    assert len(row["means"]) == 19 and row["means"][1:] == [2 / row["cnt"]] * 18


def test_profiles_are_made_where_their_sums_are(spark):
    """One shuffle by file and tag serves the sums and the profiles, with repeated, malformed and missing lines."""
    rows = [("m", "书 书\t1000\t5000")] * 2 + [("m", "\t100"), ("m", "书\tx"), ("m", None), ("n", "书"), (None, "书\t-1")]
    dictionary = spark.createDataFrame([("书", 3, "n")], "word string, freq long, tag string")
    scored = EP.E.scored(EP.E.weighted_lines(spark.createDataFrame(rows, "file_name string, line string"), ["file_name"]))
    profiles = EP.E.profiles_of_lines(scored, dictionary, ["file_name"])
    found = {(r["file_name"], r["tag"]): (r["cnt"], r["means"]) for r in profiles.collect()}
    assert found == {("m", "书"): (4, [1, 2]), ("m", " "): (2, [1, 2]), ("n", "书"): (1, []), (None, "书"): (1, [5])}
    plan = profiles._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum(occ" in plan[: plan.index("Exchange")], plan
