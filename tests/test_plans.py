"""Physical plans: filters reach the scan, dimensions are broadcast, no Python runs."""

from __future__ import annotations

import pytest

from conftest import data_dir
from pagewise.plans import agents, engagement, insights, lines, search

SCALE = "sf0.001"


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        search.phrase_term_counts,
        search.all_days_search_counts,
        search.segment_best_path,
        engagement.all_days_engagement,
        engagement.material_page_scores,
        lines.line_counts,
        agents.tenant_browser_mix,
        insights.top_terms_per_tenant,
    ],
)
def test_no_python_evaluation(spark, query):
    text = plan_text(query(spark, data_dir(SCALE)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_search_filters_reach_the_scan(spark):
    df = search.phrase_term_counts(spark, data_dir(SCALE))
    text = plan_text(df)
    assert "StringContains(referer,word=)" in text
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "ReadSchema: struct<c1:string,created_at:timestamp_ntz,referer:string>" in text


def test_daily_report_prunes_by_time(spark):
    df = search.search_term_report(spark, data_dir(SCALE), "2024-04-01")
    text = plan_text(df)
    assert "GreaterThan(created_at,2024-03-31T14:00)" in text and "LessThan(cr" in text


def test_trace_files_join_catalog_by_broadcast(spark):
    text = plan_text(engagement.material_page_scores(spark, data_dir(SCALE)))
    assert "BroadcastHashJoin" in text


def test_phrases_are_decoded_once(spark):
    df = search.phrase_term_counts(spark, data_dir(SCALE))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("unhex(") == 1
