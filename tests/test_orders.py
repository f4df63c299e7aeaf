"""Whole-table jobs over the order lines against their result SQL."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerlens.operators.aggregates import seeded_sample
from ledgerlens.plans import orders as jobs
from tests.compare import assert_same, duckdb_over

PAIRS = [
    (jobs.adopt_orders, jobs.ADOPT_ORDERS_SQL),
    (jobs.order_column_kinds, jobs.ORDER_COLUMN_KINDS_SQL),
    (jobs.order_roles, jobs.ORDER_ROLES_SQL),
    (jobs.order_meta, jobs.ORDER_META_SQL),
    (jobs.order_null_profile, jobs.ORDER_NULL_PROFILE_SQL),
    (jobs.order_duplicates, jobs.ORDER_DUPLICATES_SQL),
    (jobs.order_quality, jobs.ORDER_QUALITY_SQL),
    (jobs.order_numeric_stats, jobs.ORDER_NUMERIC_STATS_SQL),
    (jobs.order_quartile_stats, jobs.ORDER_QUARTILE_STATS_SQL),
    (jobs.order_categorical_stats, jobs.ORDER_CATEGORICAL_STATS_SQL),
    (jobs.order_datetime_stats, jobs.ORDER_DATETIME_STATS_SQL),
    (jobs.order_correlations, jobs.ORDER_CORRELATIONS_SQL),
    (jobs.top_regions, jobs.TOP_REGIONS_SQL),
    (jobs.top_categories_by_lines, jobs.TOP_CATEGORIES_BY_LINES_SQL),
    (jobs.monthly_sales, jobs.MONTHLY_SALES_SQL),
    (jobs.sales_by_region_and_channel, jobs.SALES_BY_REGION_AND_CHANNEL_SQL),
    (jobs.category_shares, jobs.CATEGORY_SHARES_SQL),
    (jobs.first_lines, jobs.FIRST_LINES_SQL),
    (jobs.sales_profit_pairs, jobs.SALES_PROFIT_PAIRS_SQL),
    (jobs.region_sales_display, jobs.REGION_SALES_DISPLAY_SQL),
    (jobs.short_product_names, jobs.SHORT_PRODUCT_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duckdb_over(folder), sql)


def test_full_profile_agrees_with_single_statistics(spark, folder):
    profile = {r["name"]: r for r in jobs.order_full_profile(spark, folder).collect()}
    assert len(profile) == 19
    for r in jobs.order_null_profile(spark, folder).collect():
        p = profile[r["name"]]
        assert (p["position"], p["non_null"], p["nulls"], p["null_pct"]) == (r["position"], r["non_null"], r["nulls"], r["null_pct"])
    for r in jobs.order_numeric_stats(spark, folder).collect():
        p = profile[r["column"]]
        for k in ("mean", "min", "max", "std", "skewness", "kurtosis", "cv", "skew_label"):
            assert p[k] == pytest.approx(r[k]) if isinstance(r[k], float) else p[k] == r[k], k
    for r in jobs.order_quartile_stats(spark, folder).collect():
        p = profile[r["column"]]
        for k in ("q1", "median", "q3", "iqr", "lower_fence", "upper_fence", "outliers", "outlier_pct"):
            assert p[k] == pytest.approx(r[k]), k
    for r in jobs.order_categorical_stats(spark, folder).collect():
        p = profile[r["column"]]
        assert (p["distinct"], p["mode"], p["cardinality"]) == (r["distinct"], r["mode"], r["cardinality"])
    q = jobs.order_quality(spark, folder).first()
    assert profile["line_id"]["score"] == q["score"]
    assert {c["column"] for c in profile["profit"]["correlations"]} == {"quantity", "unit_price", "discount", "sales_amount"}


def test_sample_is_repeatable_and_drawn_from_the_lines(spark, small_folder):
    lines = jobs.orders(spark, small_folder).select("line_id", "sales_amount", "profit")
    held = Counter(map(tuple, lines.collect()))
    sample = Counter(map(tuple, jobs.sampled_lines(spark, small_folder).collect()))
    assert sum(sample.values()) == min(600, sum(held.values())) and sample <= held
    moved = seeded_sample(lines.repartition(13), 50, row_key=["line_id"]).collect()
    assert Counter(map(tuple, moved)) == Counter(map(tuple, seeded_sample(lines, 50, row_key=["line_id"]).collect()))
    assert {r.line_id for r in moved} != {r.line_id for r in seeded_sample(lines, 50, seed=7, row_key=["line_id"]).collect()}
