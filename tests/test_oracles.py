"""Every query with a DuckDB statement gives the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from conftest import data_dir, data_root
from pagewise import jobs
from pagewise.plans import (
    agents,
    agents_sql,
    engagement,
    engagement_sql,
    insights,
    insights_sql,
    lines,
    lines_sql,
    search,
    search_sql,
)

CASES = [
    ("usable_agents", agents.usable_agents, agents_sql.USABLE_AGENTS),
    ("agent_tokens", agents.agent_tokens, agents_sql.AGENT_TOKENS),
    ("mobile_token_agents", agents.mobile_token_agents, agents_sql.MOBILE_TOKEN_AGENTS),
    ("first_agents", agents.first_agents, agents_sql.FIRST_AGENTS),
    ("browser_families", agents.browser_families, agents_sql.BROWSER_FAMILIES),
    ("browser_family_counts", agents.browser_family_counts, agents_sql.BROWSER_FAMILY_COUNTS),
    ("browser_family_report", jobs.run_browser_family_report, agents_sql.BROWSER_FAMILY_REPORT),
    ("agent_token_counts", agents.agent_token_counts, agents_sql.AGENT_TOKEN_COUNTS),
    ("streaming_agent_token_counts", jobs.run_streaming_agent_token_counts, agents_sql.STREAMING_AGENT_TOKEN_COUNTS),
    ("browser_report", jobs.run_browser_report, agents_sql.BROWSER_REPORT),
    ("tenant_browser_mix", agents.tenant_browser_mix, agents_sql.TENANT_BROWSER_MIX),
    ("line_counts", lines.line_counts, lines_sql.LINE_COUNTS),
    ("streaming_line_counts", jobs.run_streaming_line_counts, lines_sql.STREAMING_LINE_COUNTS),
    ("daily_line_report", jobs.run_latest_daily_line_report, lines_sql.DAILY_LINE_REPORT),
    ("daily_file_selection", lines.latest_daily_file_selection, lines_sql.DAILY_FILE_SELECTION),
    ("cross_file_repeated_lines", lines.cross_file_repeated_lines, lines_sql.CROSS_FILE_REPEATED_LINES),
    ("line_count_file_text", lines.line_count_file_text, lines_sql.LINE_COUNT_FILE_TEXT),
    ("trace_ingest", jobs.run_trace_ingest, engagement_sql.TRACE_INGEST),
    ("trace_scoring", jobs.run_trace_scoring, engagement_sql.TRACE_SCORING),
    ("score_file_text", engagement.score_file_text, engagement_sql.SCORE_FILE_TEXT),
    ("dwell_scores", engagement.dwell_scores, engagement_sql.DWELL_SCORES),
    ("malformed_trace_lines", engagement.malformed_trace_lines, engagement_sql.MALFORMED_TRACE_LINES),
    ("catalog_load", jobs.run_catalog_load, engagement_sql.CATALOG_LOAD),
    ("catalog_changes", engagement.catalog_changes, engagement_sql.CATALOG_CHANGES),
    ("missing_trace_files", engagement.missing_trace_files, engagement_sql.MISSING_TRACE_FILES),
    ("unmatched_trace_files", engagement.unmatched_trace_files, engagement_sql.UNMATCHED_TRACE_FILES),
    ("trace_file_summary", engagement.trace_file_summary, engagement_sql.TRACE_FILE_SUMMARY),
    ("material_page_scores", engagement.material_page_scores, engagement_sql.MATERIAL_PAGE_SCORES),
    ("search_referral_share", insights.search_referral_share, insights_sql.SEARCH_REFERRAL_SHARE),
    ("term_daily_trend", insights.term_daily_trend, insights_sql.TERM_DAILY_TREND),
    ("rising_search_terms", insights.rising_search_terms, insights_sql.RISING_SEARCH_TERMS),
    ("top_terms_per_tenant", insights.top_terms_per_tenant, insights_sql.TOP_TERMS_PER_TENANT),
    ("new_terms_by_day", insights.new_terms_by_day, insights_sql.NEW_TERMS_BY_DAY),
    ("idle_tenants_by_day", insights.idle_tenants_by_day, insights_sql.IDLE_TENANTS_BY_DAY),
    ("unlisted_tenant_traffic", insights.unlisted_tenant_traffic, insights_sql.UNLISTED_TENANT_TRAFFIC),
    ("retried_view_groups", insights.retried_view_groups, insights_sql.RETRIED_VIEW_GROUPS),
    ("referer_phrases", search.referer_phrases, search_sql.REFERER_PHRASES),
    ("undecodable_search_views", search.undecodable_search_views, search_sql.UNDECODABLE_SEARCH_VIEWS),
    ("search_referrals", search.search_referrals, search_sql.SEARCH_REFERRALS),
    ("report_day_assignment", search.report_day_assignment, search_sql.REPORT_DAY_ASSIGNMENT),
    ("listed_tenant_views", search.listed_tenant_views, search_sql.LISTED_TENANT_VIEWS),
    ("tenant_list_load", search.tenant_list_load, search_sql.TENANT_LIST_LOAD),
    ("phrase_terms", search.phrase_terms, search_sql.PHRASE_TERMS),
    ("phrase_term_counts", search.phrase_term_counts, search_sql.PHRASE_TERM_COUNTS),
    ("report_day_views", search.report_day_views, search_sql.REPORT_DAY_VIEWS),
    ("segment_all_words", search.segment_all_words, search_sql.SEGMENT_ALL_WORDS),
    ("segmented_term_counts", search.segmented_term_counts, search_sql.SEGMENTED_TERM_COUNTS),
    ("search_term_backfill", jobs.run_search_term_backfill, search_sql.SEARCH_TERM_BACKFILL),
    ("search_terms_all_days", search.all_days_search_counts, search_sql.SEARCH_TERMS_ALL_DAYS),
    ("search_term_report", jobs.run_latest_search_term_report, search_sql.SEARCH_TERM_REPORT),
    ("publish_day", jobs.run_publish_latest_day, search_sql.PUBLISH_DAY),
    ("count_file_text", jobs.run_count_file_text, search_sql.COUNT_FILE_TEXT),
    ("search_phrase_extract", jobs.run_latest_search_phrase_extract, search_sql.SEARCH_PHRASE_EXTRACT),
    ("streaming_search_term_counts", jobs.run_streaming_search_term_counts, search_sql.STREAMING_SEARCH_TERM_COUNTS),
    ("pageview_ingest", jobs.run_pageview_ingest, search_sql.PAGEVIEW_INGEST),
    ("streaming_pageview_ingest", jobs.run_streaming_pageview_ingest, search_sql.STREAMING_PAGEVIEW_INGEST),
    ("tenant_window_views", search.tenant_window_views, search_sql.TENANT_WINDOW_VIEWS),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables under {data_root()}/{request.param}")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_same_rows_as_sql(spark, folder, con, name, query, sql):
    assert_same(query(spark, folder), con, sql, name)
