"""Properties that must hold whatever the partitioning or grouping."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators import aggregates as agg
from ledgerlens.operators import profile as prof
from ledgerlens.operators import timeseries as ts
from ledgerlens.plans import orders as jobs


def test_group_sums_survive_repartitioning(spark, folder):
    base = jobs.orders(spark, folder)
    a = sorted(tuple(r) for r in agg.group_sum(base, "region", "sales_amount", n=50).collect())
    b = sorted(tuple(r) for r in agg.group_sum(base.repartition(3, "category"), "region", "sales_amount", n=50).collect())
    assert [x[:2] for x in a] == [x[:2] for x in b]
    assert all(abs(x[2] - y[2]) <= 1e-6 * max(1.0, abs(x[2])) for x, y in zip(a, b))


def test_group_sums_plus_null_key_equal_total(spark, folder):
    base = jobs.orders(spark, folder)
    groups = agg.group_sum(base, "region", "sales_amount", n=10_000).agg(F.sum("value")).first()[0]
    nulls = base.where(F.col("region").isNull()).agg(F.sum("sales_amount")).first()[0] or 0.0
    total = base.agg(F.sum("sales_amount")).first()[0]
    assert groups + nulls == pytest.approx(total, rel=1e-9)


def test_correlation_is_symmetric(spark, folder):
    base = jobs.orders(spark, folder)
    cols = ["quantity", "unit_price", "sales_amount", "profit"]
    fwd = {(r["col1"], r["col2"]): r["r"] for r in prof.correlation_matrix(base, cols).collect()}
    rev = {(r["col2"], r["col1"]): r["r"] for r in prof.correlation_matrix(base, cols[::-1]).collect()}
    assert fwd == {k: rev[k] for k in fwd}
    assert all(v is None or -1 <= v <= 1 for v in fwd.values())


def test_keyed_forecast_equals_separate_forecasts(spark, folder):
    base = jobs.orders(spark, folder)
    keyed = ts.forecast(ts.time_series(base, "order_date", "sales_amount", by=["dataset_id"]), by=["dataset_id"])
    got = {(r["dataset_id"], r["step"]): (r["value"], r["lower"], r["upper"]) for r in keyed.collect()}
    for (ds,) in base.select("dataset_id").distinct().collect():
        alone = ts.forecast(ts.time_series(base.where(F.col("dataset_id") == ds), "order_date", "sales_amount"))
        for r in alone.collect():
            assert got[(ds, r["step"])] == pytest.approx((r["value"], r["lower"], r["upper"]), abs=0.011)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, width=32), min_size=6, max_size=30))
def test_forecast_band_contains_value(spark, values):
    start = dt.date(2024, 1, 1)
    rows = [(i, dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1), float(v)) for i, v in enumerate(values)]
    series = spark.createDataFrame(rows, "idx int, month date, value double").withColumn("period", F.date_format("month", "yyyy-MM"))
    for method in ts.METHODS:
        for r in ts.forecast(series, method).collect():
            assert r["lower"] <= r["value"] <= r["upper"]


@pytest.mark.parametrize("descending", [True, False])
def test_full_ranking_equals_a_window(spark, folder, descending):
    sums = agg.group_sums(jobs.orders(spark, folder), "product_name", "sales_amount", ["dataset_id"])
    value = F.col("value").desc() if descending else F.col("value").asc()
    expected = agg.rank_within(sums, ["dataset_id"], [value, F.col("label").asc()])
    got = agg.full_rank(sums, ["dataset_id"], descending=descending)
    assert sorted(map(str, got.select(expected.columns).collect())) == sorted(map(str, expected.collect()))
