"""Small hand-made cases for each operator, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewise.functions.scoring import DEFAULT_MODEL
from pagewise.functions.time import report_day
from pagewise.operators import agents as A
from pagewise.operators import catalog as C
from pagewise.operators import engagement as E
from pagewise.operators import lines as L
from pagewise.operators import search as S
from pagewise.operators import segmentation as seg
from pagewise.operators.tenants import TenantListUnavailable, for_listed_tenants, listed_tenants
from pagewise.plans import engagement as EP
from pagewise.sources.tables import CATALOG_SNAPSHOTS, DICTIONARY, PAGEVIEWS

DICT = {"北京": 100, "大学": 80, "北京大学": 60, "学生": 70, "大学生": 40, "招聘": 50, "数据": 90, "分析": 60, "生": 10}


def views(spark, rows):
    full = [(r.get("_id"), r.get("c1"), r.get("created_at"), r.get("referer"), r.get("agent"), None, None) for r in rows]
    return spark.createDataFrame(full, PAGEVIEWS)


def dictionary(spark, words=DICT):
    return spark.createDataFrame([(w, f, None) for w, f in words.items()], DICTIONARY)


def test_referer_phrases(spark):
    # Made-up referers for the test, including invalid UTF-8 escapes.
    cases = [
        ("http://s.example/?word=spark&p=2", "spark"),
        ("http://s.example/?word=%E5%8C%97%E4%BA%AC", "北京"),
        ("http://s.example/?word=北京", "北京"),
        ("http://s.example/?word=big%20data", "big data"),
        ("http://s.example/?word=big+data", "big+data"),
        ("http://s.example/?word=big%E3%80%80data", "big　data"),
        ("http://s.example/?keyword=spark", "spark"),
        ("http://s.example/?word=a&word=b", "a"),
        ("http://s.example/?word=keyword=x", "key"),
        ("http://s.example/?word=a#top", "a#top"),
        ("http://s.example/?word=100%", "100%"),
        ("http://s.example/?word=%2520", "%20"),
        ("http://s.example/?word=&p=1", ""),
        ("http://s.example/?word=%D6%D0", None),
        ("http://s.example/?WORD=x", None),
        ("http://s.example/?q=x", None),
        ("", None),
        (None, None),
    ]
    df = views(spark, [{"_id": str(i), "referer": r} for i, (r, _) in enumerate(cases)])
    got = {r["_id"]: r["phrase"] for r in S.referer_phrases(df).collect()}
    assert got == {str(i): p for i, (_, p) in enumerate(cases) if p is not None}
    bad = {r["_id"]: r["raw"] for r in S.undecodable_phrases(df).collect()}
    assert bad == {"13": "%D6%D0"}
    terms = S.count_terms(S.phrase_terms(S.referer_phrases(df), keep=("_id",)), [])
    assert sorted((r["cnt"], r["term"]) for r in terms.collect()) == sorted(
        [(2, "big"), (2, "data"), (2, "spark"), (2, "北京"), (1, "%20"), (1, "100%"),
         (1, "a"), (1, "a#top"), (1, "big+data"), (1, "key")]
    )


def test_report_day_boundaries(spark):
    cases = [
        ("2016-05-28 13:59:59.999", dt.date(2016, 5, 28)),
        ("2016-05-28 14:00:00.000", None),
        ("2016-05-28 14:00:00.001", dt.date(2016, 5, 29)),
        ("2016-05-29 00:00:00.000", dt.date(2016, 5, 29)),
        ("2016-05-29 13:59:59.999", dt.date(2016, 5, 29)),
        (None, None),
    ]
    rows = [(dt.datetime.fromisoformat(t) if t else None,) for t, _ in cases]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = [r["d"] for r in df.select(report_day(F.col("ts")).alias("d")).collect()]
    assert got == [d for _, d in cases]


SEGMENT_CASES = [
    ("北京大学生招聘", ["北京", "北京大学", "大学", "大学生", "学生", "招聘"], ["北京", "大学生", "招聘"]),
    ("北京大学", ["北京", "北京大学", "大学"], ["北京大学"]),
    ("数据的分析", ["数据", "的", "分析"], ["数据", "的", "分析"]),
    ("spark 数据+数据", ["spark", "数据", "数据"], ["spark", " ", "数据", "+", "数据"]),
    ("2016招聘", ["2016", "招聘"], ["2016", "招聘"]),
    ("++", [], ["+", "+"]),
    ("", [], []),
]


def test_segmentation_modes(spark):
    phrases = spark.createDataFrame([(p,) for p, _, _ in SEGMENT_CASES] + [(None,)], "phrase string")
    lex = seg.lexicon(dictionary(spark))
    all_words = {r["phrase"]: r["tokens"] for r in seg.all_words_arrays(phrases, lex).collect()}
    best = {r["phrase"]: r["tokens"] for r in seg.best_path_arrays(phrases, lex).collect()}
    for phrase, expected_all, expected_best in SEGMENT_CASES:
        assert all_words[phrase] == expected_all, phrase
        assert best[phrase] == expected_best, phrase
        assert "".join(best[phrase]) == phrase
    assert None not in all_words and None not in best


def test_dictionary_rules(spark):
    rows = [("北京", 5, "ns"), ("北京", 100, None), ("大学", 0, None), ("大学", 0, None), (None, 3, None), ("学生", None, None)]
    lex = seg.lexicon(spark.createDataFrame(rows, DICTIONARY))
    assert {r["word"]: r["freq"] for r in lex.words.collect()} == {"北京": 100}
    assert (lex.total, lex.max_len) == (100, 2)


def test_score_model_boundaries(spark):
    dwell = [-3, -2, -1, 0, 999, 1000, 2999, 3000, 99999]
    df = spark.createDataFrame([(dwell,)], "dwell array<bigint>")
    got = df.select(DEFAULT_MODEL.score_vector(F.col("dwell")).alias("s")).first()["s"]
    assert got == [0, -1, 5, 0, 0, 1, 1, 2, 2]


def test_trace_file_to_profile(spark):
    traces = ["数据分析\t3000\t-1\t-2", "数据数据\t1000\t0", "分析", "\t-1", "招聘"]
    lex = seg.lexicon(dictionary(spark))
    for order in (traces, list(reversed(traces))):
        lines = spark.createDataFrame([("f", t) for t in order], "file_name string, line string")
        scored = E.scored(E.weighted_lines(lines, ["file_name"]))
        text = {r["sword"]: r for r in scored.select("sword", "scores").collect()}
        assert text["数据分析"]["scores"] == [2, 5, -1] and text[""]["scores"] == [5]
        occ = E.tag_occurrences(scored, lex, keep=["file_name", "n", "scores"])
        profiles = E.tag_profiles(occ, ["file_name"])
        lines_out = sorted(r["text"] for r in EP.profile_text(profiles, ["file_name"]).collect())
        assert lines_out == sorted(
            ["分析\t2\t1.000000\t2.500000\t-0.500000", "招聘\t1", "数据\t3\t1.333333\t1.666667\t-0.333333"]
        )


# Made-up trace lines for the test, several deliberately malformed.
@pytest.mark.parametrize(
    "line,bad",
    [("a\t1.5", 1), ("a\tx", 1), ("a\t1\t", 2), ("a\t 12", 1), ("a\t+7", 1), ("a\t2e3", 1), ("a\t１２", 1),
     ("a\t9223372036854775808", 1), ("a\t-9223372036854775808", 0), ("a", 0), ("", 0), ("a\t-0\t007", 0)],
)
def test_malformed_cells(spark, line, bad):
    df = spark.createDataFrame([("f", line)], "file_name string, line string")
    assert E.with_parsed(df).first()["bad_cell"] == bad


def test_agent_tokens(spark):
    # Made-up user agents for the test.
    cases = [
        ("Mozilla/5.0 (Linux; Android 5.1) Chrome/50.0 Mobile Safari/537.36", "Chrome/50.0", "Chrome"),
        ("Mozilla/5.0 (Linux) Mobile Safari/537.36 App/6.3", "Mobile", "Mobile"),
        ("Mozilla/5.0 (iPhone) Mobile/13E238 App/6.3 NetType/WIFI", "Mobile/13E238", "Mobile"),
        ("Mozilla/5.0 (KHTML, like Gecko) Chrome/50.0 Safari/537.36", "Gecko)", "Gecko)"),
        ("  a/1/2   b  c ", "a/1/2", "a"),
        ("/x b c", "/x", ""),
        ("a　b\u0085c", "a", "a"),
        ("Wget/1.17 (linux)", None, None),
        ("curl/7.47", None, None),
        ("", None, None),
        (None, None, None),
    ]
    df = views(spark, [{"_id": str(i), "agent": a} for i, (a, _, _) in enumerate(cases)])
    got = {r["_id"]: (r["token"], r["family"]) for r in A.with_family(A.agent_tokens(df)).collect()}
    assert got == {str(i): (t, f) for i, (_, t, f) in enumerate(cases) if t is not None}
    assert [r["_id"] for r in A.mobile_token_agents(df).collect()] == ["1"]
    assert [r["_id"] for r in A.first_agents(df, 2).collect()] == ["0", "1"]


def test_daily_file_selection(spark):
    rows = [
        ("a_2016-05-29_x", "x"), ("a_2016-05-29_x", "x"), ("a_2016-05-29_x", "x "), ("a_2016-05-29_x", "X"),
        ("a_2016-05-29_x", ""), ("a_2016-05-29_x", "x y"),
        ("a_2016-05-28_x", "x"), ("a_2016-05-29", "x"), ("sub/b_2016-05-29_y", "x"),
        ("a_2016-05-29_x.count", "x"), ("a_20160529_x", "x"), ("a-2016-05-29-x", "x"), ("a_2016-05-29_x_y", "x"),
    ]
    lines = spark.createDataFrame(rows, "path string, line string")
    chosen = L.selected_for_day(lines, dt.date(2016, 5, 29))
    assert {r["path"] for r in chosen.collect()} == {"a_2016-05-29_x", "sub/b_2016-05-29_y", "a_2016-05-29_x_y"}
    counts = L.line_counts(chosen.where(F.col("path") == "a_2016-05-29_x"))
    assert sorted((r["cnt"], r["line"]) for r in counts.collect()) == sorted(
        [(2, "x"), (1, ""), (1, "X"), (1, "x "), (1, "x y")]
    )
    text = [r["text"] for r in L.count_lines_text(counts, ["path"], "line").orderBy("line_no").collect()]
    assert text == ["2\tx", "1\t", "1\tX", "1\tx ", "1\tx y"]
    dated = {r["path"]: r["day"] for r in L.with_file_day(lines).select("path", "day").distinct().collect()}
    assert dated["a_2016-05-28_x"] == dt.date(2016, 5, 28) and "a_20160529_x" not in dated


def test_tenant_dimension(spark):
    tenants = spark.createDataFrame([("app0",), ("app0",), ("app9",)], "app_id string")
    df = views(spark, [{"_id": "1", "c1": "app0"}, {"_id": "2", "c1": "app1"}, {"_id": "3", "c1": "APP0"}, {"_id": "4"}])
    assert [r["_id"] for r in for_listed_tenants(df, listed_tenants(tenants)).collect()] == ["1"]
    with pytest.raises(TenantListUnavailable):
        listed_tenants(spark.createDataFrame([("failed",)], "app_id string"))
    with pytest.raises(TenantListUnavailable):
        listed_tenants(spark.createDataFrame([], "app_id string"))


def test_catalog_files(spark):
    day = dt.date(2016, 5, 29)
    snaps = [
        (day, "success", None, [("r0", "p0"), ("r-a", "p-1"), ("r0", "p0"), ("r1", None)]),
        (dt.date(2016, 5, 30), "failed", "timeout", None),
        (dt.date(2016, 5, 31), "Success", None, [("r9", "p9")]),
    ]
    catalog = spark.createDataFrame(snaps, CATALOG_SNAPSHOTS)
    files = {r["file_name"] for r in C.material_files(catalog).collect()}
    assert files == {"r0-p0-2016-05-29", "r-a-p-1-2016-05-29"}
    assert [r["fetched_on"] for r in C.failed_fetches(catalog).orderBy("fetched_on").collect()] == [
        dt.date(2016, 5, 30), dt.date(2016, 5, 31)
    ]
    traces = spark.createDataFrame([("r0-p0-2016-05-29", "a\t1"), ("r1-p0-2016-05-29", "a\t1")], "file_name string, line string")
    listed = E.listed_trace_lines(traces, C.material_files(catalog))
    assert [(r["router"], r["page"]) for r in listed.collect()] == [("r0", "p0")]


def test_catalog_changes(spark):
    snaps = [
        (dt.date(2024, 3, 1), "success", None, [("a", "1"), ("b", "1")]),
        (dt.date(2024, 3, 2), "failed", None, None),
        (dt.date(2024, 3, 3), "success", None, [("b", "1"), ("c", "1"), ("c", "1")]),
        (dt.date(2024, 3, 4), "success", None, []),
    ]
    catalog = spark.createDataFrame(snaps, CATALOG_SNAPSHOTS)
    got = sorted(tuple(r) for r in C.catalog_changes(catalog).collect())
    assert got == [
        (dt.date(2024, 3, 3), "a", "1", "removed"),
        (dt.date(2024, 3, 3), "c", "1", "added"),
        (dt.date(2024, 3, 4), "b", "1", "removed"),
        (dt.date(2024, 3, 4), "c", "1", "removed"),
    ]


def test_no_python_in_plans(spark):
    lex = seg.lexicon(dictionary(spark))
    phrases = spark.createDataFrame([("北京大学生",)], "phrase string")
    plan = seg.best_path_arrays(phrases, lex)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert T.StringType() == seg.best_path_arrays(phrases, lex).schema["tokens"].dataType.elementType


def test_numbering_spans_partitions(spark):
    rows = [("k", f"v{i:04d}", i % 7) for i in range(3000)] + [("j", "only", 1)]
    counts = spark.createDataFrame(rows, "path string, line string, cnt bigint")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = L.count_lines_text(counts, ["path"], "line").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    ordered = sorted(rows, key=lambda r: (r[0], -r[2], r[1]))
    expected = {}
    for path in ("k", "j"):
        mine = [r for r in ordered if r[0] == path]
        expected.update({(path, i): f"{r[2]}\t{r[1]}" for i, r in enumerate(mine, start=1)})
    assert {(r["path"], r["line_no"]): r["text"] for r in got} == expected


def test_absent_tenant_list_fails_clearly(spark, scratch):
    from pagewise.plans.inputs import Inputs

    with pytest.raises(TenantListUnavailable):
        Inputs(spark, scratch).tenants
