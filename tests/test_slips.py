"""Typing slips of search phrases against a comparison of all pairs."""

from __future__ import annotations

import pytest

from conftest import data_dir
from pagewise.operators import search as S
from pagewise.operators.tenants import for_listed_tenants, listed_tenants
from pagewise.plans import insights
from pagewise.plans.inputs import Inputs


def one_edit(a: str, b: str) -> bool:
    """Whether one edit that touches no digit turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    digit = lambda text: any("0" <= c <= "9" for c in text)
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        swap = len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]
        return (len(at) == 1 or swap) and not digit("".join(a[i] + b[i] for i in at))
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:i] + long[i + 1 :] == short and not digit(long[i]) for i in range(len(long)))


def expected(views: dict[str, int], factor: int) -> set[tuple]:
    rows = set()
    for p, n in views.items():
        others = [(-m, q) for q, m in views.items() if m >= factor * n and min(len(p), len(q)) >= 4 and one_edit(p, q)]
        if others:
            m, q = min(others)
            rows.add((p, n, q, -m))
    return rows


def test_every_kind_of_edit(spark):
    views = {
        "word": 100, "wrod": 3, "wor": 1, "words": 10, "wordz": 1, "ward": 10, "wurd": 11, "Word": 2, "wo rd": 1,
        "year 2023": 90, "year 2024": 1, "year 203": 1, "yaer 2023": 9, "year2023": 8, "aaaa": 50, "aaaaa": 5, "aaaaaa": 1,
        "\u5317\u4eac\u5927\u5b66": 40, "\u5317\u4eac\u5927\U00020000": 4, "\u5317\u4eac\u5b66\u5927": 2, "tied": 1, "tiedb": 10, "tieda": 10, "": 1,
    }
    table = spark.createDataFrame(list(views.items()), "phrase string, views long")
    for factor in (1.01, 2, 10):
        found = [tuple(r) for r in insights.likely_slips(table, factor).collect()]
        assert len(found) == len(set(found)) and set(found) == expected(views, factor)
    with pytest.raises(ValueError):
        insights.likely_slips(table, 1)


def test_phrases_of_the_log(spark):
    folder = data_dir("sf0.001")
    inputs = Inputs(spark, folder)
    phrases = S.referer_phrases(for_listed_tenants(inputs.pageviews, listed_tenants(inputs.tenants)))
    views = {r.phrase: r["count"] for r in phrases.groupBy("phrase").count().collect()}
    found = [tuple(r) for r in insights.search_phrase_slips(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(views, 10)
