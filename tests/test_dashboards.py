"""KPI, chart and finding jobs against their result SQL; sampled charts by their properties."""

from __future__ import annotations

import json

import pytest

from ledgerlens.plans import dashboards as jobs
from tests.compare import assert_same, duckdb_over, sql_rows

PAIRS = [
    (jobs.order_kpis, jobs.ORDER_KPIS_SQL),
    (jobs.order_profit_margin, jobs.ORDER_PROFIT_MARGIN_SQL),
    (jobs.category_revenue_chart, jobs.CATEGORY_REVENUE_CHART_SQL),
    (jobs.monthly_revenue_chart, jobs.MONTHLY_REVENUE_CHART_SQL),
    (jobs.category_count_chart, jobs.CATEGORY_COUNT_CHART_SQL),
    (jobs.region_revenue_chart, jobs.REGION_REVENUE_CHART_SQL),
    (jobs.revenue_vs_profit_chart, jobs.REVENUE_VS_PROFIT_CHART_SQL),
    (jobs.region_leader_finding, jobs.REGION_LEADER_FINDING_SQL),
    (jobs.top_category_finding, jobs.TOP_CATEGORY_FINDING_SQL),
    (jobs.concentration_finding, jobs.CONCENTRATION_FINDING_SQL),
    (jobs.weak_region_finding, jobs.WEAK_REGION_FINDING_SQL),
    (jobs.margin_finding, jobs.MARGIN_FINDING_SQL),
    (jobs.quality_finding, jobs.QUALITY_FINDING_SQL),
    (jobs.region_uplift_finding, jobs.REGION_UPLIFT_FINDING_SQL),
    (jobs.skew_finding, jobs.SKEW_FINDING_SQL),
    (jobs.order_executive_summary, jobs.ORDER_EXECUTIVE_SUMMARY_SQL),
    (jobs.order_recommendations, jobs.ORDER_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duckdb_over(folder), sql)


def test_scatter_is_a_repeatable_sample_of_complete_pairs(spark, folder):
    first = sorted(tuple(r) for r in jobs.scatter_chart(spark, folder).collect())
    again = sorted(tuple(r) for r in jobs.scatter_chart(spark, folder).collect())
    assert first == again
    con = duckdb_over(folder)
    pairs = sql_rows(
        con,
        "SELECT round_even(sales_amount, 4), round_even(profit, 4) FROM retail_orders "
        "WHERE sales_amount IS NOT NULL AND NOT isnan(sales_amount) AND profit IS NOT NULL AND NOT isnan(profit)",
    )
    assert len(first) == min(600, len(pairs))
    available = {}
    for p in pairs:
        available[p] = available.get(p, 0) + 1
    for p in first:
        assert available.get(p, 0) > 0
        available[p] -= 1


def test_dashboard_lists_charts_in_order(spark, folder):
    rows = jobs.order_dashboard(spark, folder).select("chart_pos", "chart_id").distinct().orderBy("chart_pos").collect()
    ids = [r["chart_id"] for r in rows]
    assert ids[:5] == ["category_revenue", "monthly_revenue", "category_counts", "category_share", "region_revenue"]
    assert ids[-1] == "scatter"


def test_digest_has_one_row_with_first_columns(spark, folder):
    rows = jobs.order_digest(spark, folder).collect()
    assert len(rows) == 1
    assert len(rows[0]["columns"]) == 14
    assert len(json.loads(rows[0]["sample"])) == 3
