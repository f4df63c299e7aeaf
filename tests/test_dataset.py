"""Building an analysis dataset from any DataFrame: kinds, roles, fallbacks and overrides."""

from __future__ import annotations

import datetime as dt

from ledgerlens import Dataset
from ledgerlens.dataset import CATEGORICAL, DATETIME, NUMERIC
from ledgerlens.plans import orders as jobs


def test_roles_from_names_on_order_lines(spark, folder):
    ds = Dataset.from_frame(jobs.raw_orders(spark, folder), order_by=["line_id"], copy_key="line_id", exclude_measures=["dataset_id"])
    assert ds.roles.as_dict() == {
        "revenue": "unit_price",
        "profit": "profit",
        "quantity": "quantity",
        "date": "order_date",
        "category": "product_name",
        "region": "region",
    }
    assert ds.measures == ("quantity", "unit_price", "discount", "sales_amount", "profit")
    assert ds.kinds_of(DATETIME) == ["order_date", "ingested_at"]


def test_revenue_falls_back_to_largest_sum_and_overrides_apply(spark):
    # Made up for the test: no column name suggests revenue.
    rows = [(1, 10.0, 500.0, "a", dt.datetime(2024, 1, 1)), (2, 20.0, 700.0, "b", dt.datetime(2024, 2, 1))]
    df = spark.createDataFrame(rows, "id long, cost double, score double, label string, seen timestamp_ntz")
    ds = Dataset.from_frame(df)
    assert ds.roles.revenue == "score"
    assert ds.roles.category == "label" and ds.roles.date == "seen" and ds.roles.region is None
    assert set(ds.kinds_of(NUMERIC)) == {"id", "cost", "score"} and ds.kinds_of(CATEGORICAL) == ["label"]
    assert Dataset.from_frame(df, revenue="cost").roles.revenue == "cost"


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 3.0)], "id long, amount double")
    ds = Dataset.from_frame(df)
    assert sorted((r["id"], r["amount"]) for r in ds.df.collect()) == [(1, None), (2, 3.0)]
