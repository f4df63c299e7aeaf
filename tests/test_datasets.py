"""Per-dataset jobs against their result SQL."""

from __future__ import annotations

import pytest

from ledgerlens.plans import datasets as jobs
from tests.compare import assert_same, duckdb_over

PAIRS = [
    (jobs.kpis_by_dataset, jobs.KPIS_BY_DATASET_SQL),
    (jobs.monthly_revenue_by_region, jobs.MONTHLY_REVENUE_BY_REGION_SQL),
    (jobs.dataset_roles, jobs.DATASET_ROLES_SQL),
    (jobs.forecast_by_dataset, jobs.FORECAST_BY_DATASET_SQL),
    (jobs.answer_trend, jobs.ANSWER_TREND_SQL),
    (jobs.answer_profit, jobs.ANSWER_PROFIT_SQL),
    (jobs.answer_quality, jobs.ANSWER_QUALITY_SQL),
    (jobs.answer_averages, jobs.ANSWER_AVERAGES_SQL),
    (jobs.answer_correlation, jobs.ANSWER_CORRELATION_SQL),
    (jobs.answer_revenue, jobs.ANSWER_REVENUE_SQL),
    (jobs.answer_summary, jobs.ANSWER_SUMMARY_SQL),
    (jobs.customer_concentration, jobs.CUSTOMER_CONCENTRATION_SQL),
    (jobs.returns_by_category, jobs.RETURNS_BY_CATEGORY_SQL),
    (jobs.late_arrivals, jobs.LATE_ARRIVALS_SQL),
    (jobs.segment_channel_mix, jobs.SEGMENT_CHANNEL_MIX_SQL),
    (jobs.discount_effect, jobs.DISCOUNT_EFFECT_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duckdb_over(folder), sql)


@pytest.mark.parametrize("job,sql", PAIRS[:4], ids=[j.__name__ for j, _ in PAIRS[:4]])
def test_matches_sql_on_odd_rows(spark, job, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), duckdb_over(odd), sql)
