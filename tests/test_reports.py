"""Outlier, correlation, regression and forecast jobs against their result SQL and hand checks."""

from __future__ import annotations

import math

import pytest

from ledgerlens.plans import reports as jobs
from tests.compare import assert_same, duckdb_over

PAIRS = [
    (jobs.sales_iqr_outliers, jobs.SALES_IQR_OUTLIERS_SQL),
    (jobs.sales_zscore_outliers, jobs.SALES_ZSCORE_OUTLIERS_SQL),
    (jobs.outlier_report, jobs.OUTLIER_REPORT_SQL),
    (jobs.strongest_correlations, jobs.STRONGEST_CORRELATIONS_SQL),
    (jobs.sales_history, jobs.SALES_HISTORY_SQL),
    (jobs.sales_position_bins, jobs.SALES_POSITION_BINS_SQL),
    (jobs.sales_forecast_linear, jobs.SALES_FORECAST_LINEAR_SQL),
    (jobs.sales_forecast_moving_avg, jobs.SALES_FORECAST_MOVING_AVG_SQL),
    (jobs.sales_forecast_exponential, jobs.SALES_FORECAST_EXPONENTIAL_SQL),
    (jobs.sales_trend, jobs.SALES_TREND_SQL),
    (jobs.sales_growth, jobs.SALES_GROWTH_SQL),
    (jobs.sales_growth_summary, jobs.SALES_GROWTH_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duckdb_over(folder), sql)


def _t_two_sided(t: float, dof: int) -> float:
    """Two-sided p-value of Student's t by numerical integration of the density (test helper)."""
    c = math.gamma((dof + 1) / 2) / (math.sqrt(dof * math.pi) * math.gamma(dof / 2))
    # integrate the density from |t| to a far bound with Simpson's rule in u = 1/(1+x)
    a, steps = abs(t), 20000
    upper = a + 2000.0
    h = (upper - a) / steps
    total = 0.0
    for k in range(steps + 1):
        x = a + k * h
        f = c * (1 + x * x / dof) ** (-(dof + 1) / 2)
        total += f * (1 if k in (0, steps) else (4 if k % 2 else 2))
    return 2 * total * h / 3


def test_regression_fit(spark, folder):
    row = jobs.profit_on_sales(spark, folder).collect()[0]
    con = duckdb_over(folder)
    n, b, a, r2 = con.execute(
        "SELECT count(*), regr_slope(profit, sales_amount), regr_intercept(profit, sales_amount), regr_r2(profit, sales_amount) "
        "FROM retail_orders WHERE sales_amount IS NOT NULL AND NOT isnan(sales_amount) AND profit IS NOT NULL AND NOT isnan(profit)"
    ).fetchall()[0]
    assert row["n"] == n
    assert row["slope"] == pytest.approx(round(b, 6), abs=2e-6)
    assert row["intercept"] == pytest.approx(round(a, 6), abs=2e-6)
    assert row["r2"] == pytest.approx(r2, abs=1e-4)
    assert len(row["points"]) == min(300, n)
    assert row["significant"] == (row["p_value"] < 0.05)


@pytest.mark.parametrize("r,n", [(0.3, 12), (0.05, 40), (0.6, 10)])
def test_p_value_matches_t_distribution(spark, r, n):
    from pyspark.sql import functions as F

    from ledgerlens.operators.statistics import t_test_p_value

    got = spark.range(1).select(t_test_p_value(F.lit(r), F.lit(n)).alias("p")).first()["p"]
    t = r * math.sqrt((n - 2) / (1 - r * r))
    assert got == pytest.approx(_t_two_sided(t, n - 2), abs=1e-4)
