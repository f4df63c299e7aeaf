"""Customer, product and month jobs against their result SQL, and the replayed forecasts against a plain loop."""

from __future__ import annotations

import datetime as dt
import os
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import commerce as jobs
from tests.compare import assert_same, duckdb_over
from tests.conftest import data_root

PAIRS = [
    (jobs.label_variants, jobs.LABEL_VARIANTS_SQL),
    (jobs.customer_retention, jobs.CUSTOMER_RETENTION_SQL),
    (jobs.customer_rfm, jobs.CUSTOMER_RFM_SQL),
    (jobs.products_bought_together, jobs.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.sales_change_drivers, jobs.SALES_CHANGE_DRIVERS_SQL),
    (jobs.city_growth, jobs.CITY_GROWTH_SQL),
]


@pytest.mark.parametrize("place", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql(spark, place, job, sql):
    folder = os.path.join(data_root(), place)
    if not os.path.isdir(folder):
        pytest.skip("this copy of the tables has no odd rows")
    assert_same(job(spark, folder), duckdb_over(folder), sql)


def plain_backtest(values):
    """Mean absolute error of each method, fitting every window anew."""
    errors = {"linear": [], "moving_avg": [], "exponential": []}
    for origin in range(6, len(values)):
        past = np.array(values[max(0, origin - 36) : origin])
        slope, start = np.polyfit(np.arange(len(past)), past, 1)
        level = past[0]
        for value in past[1:]:
            level = 0.3 * value + 0.7 * level
        for step, actual in enumerate(values[origin : origin + 6], 1):
            errors["linear"].append(abs(start + slope * (len(past) - 1 + step) - actual))
            errors["moving_avg"].append(abs(past[-3:].mean() - actual))
            errors["exponential"].append(abs(level - actual))
    return {name: (len(found), float(np.mean(found))) for name, found in errors.items() if found}


def test_backtest_equals_a_plain_loop(spark):
    rng = np.random.default_rng(1)
    series = {"short": 6, "seven": 7, "year": 12, "long": 90, "flat": 20}
    rows = []
    for name, n in series.items():
        values = [5.0] * n if name == "flat" else (rng.normal(size=n) * 1e4).tolist()
        series[name] = values
        rows += [(name, dt.date(2010 + i // 12, i % 12 + 1, 1), value) for i, value in enumerate(values)]
    found = jobs.backtest(spark.createDataFrame(rows, "k string, month date, value double"), ["k"]).collect()
    wanted = {name: plain_backtest(values) for name, values in series.items()}
    assert len(found) == 3 * 4
    for row in found:
        n, mae = wanted[row.k][row.method]
        assert row.forecasts == n and row.mae == pytest.approx(mae, rel=1e-9, abs=1e-9)
        if row.k != "flat":
            assert row.best == (mae == min(m for _, m in wanted[row.k].values()))
    assert sum(row.best for row in found) == 4


def test_backtest_runs_over_all_datasets(spark, folder):
    found = jobs.forecast_backtest(spark, folder)
    assert found.groupBy("dataset_id").agg(F.sum(F.col("best").cast("int")).alias("n")).where("n <> 1").isEmpty()


def test_large_baskets_give_every_pair_once(spark):
    sizes = {1: 1, 2: 2, 3: 1000}
    items = spark.createDataFrame([(b, f"p{i:04}") for b, n in sizes.items() for i in range(n)], "basket int, item string")
    found = jobs.basket_pairs(items, ["basket"], "item")
    assert found.where("a >= b").isEmpty() and found.count() == found.distinct().count() == 1 + 1000 * 999 // 2
    few = items.where("item < 'p0150'")
    pairs = {(r.a, r.b) for r in jobs.basket_pairs(few, ["basket"], "item").where("basket = 3").collect()}
    assert pairs == set(combinations([f"p{i:04}" for i in range(150)], 2))


@pytest.fixture()
def few_lines(spark, scratch):
    """A folder with order lines made up for the test: ties, repeated lines, returns, missing values and datasets of one to seven customers."""
    rows = []
    for dataset in (None, 1, 2, 3, 4, 7):
        for customer in range(dataset or 3):
            for n in range(1 + customer % 3):
                day = dt.datetime(2024, 1, 1 + (customer // 2 + n) % 5, n)
                rows.append((len(rows), dataset, f"c{customer}", day, f"p{(customer + n) % 4}", 1 if n else None, 10.0 * (customer // 2)))
    rows += [rows[-1], (900, 7, None, dt.datetime(2024, 2, 1), "p1", 1, 5.0), (901, 7, "c0", None, "p1", 1, None), (902, 7, "c9", dt.datetime(2024, 2, 1), "p2", -1, -5.0)]
    rows += [(903, 7, "c1", dt.datetime(2024, 1, 1), None, 1, float("nan")), (904, 7, "c1", dt.datetime(2024, 1, 2), "p1", -2, -3.0)]
    names = "line_id long, dataset_id long, customer_code string, order_date timestamp_ntz, sku string, quantity int, sales_amount double"
    spark.createDataFrame(rows, names).write.parquet(scratch + "/retail_orders.parquet")
    return scratch, [row[1:] for row in rows if row[1] and row[2]]


def plan_without_repeats(spark, job, folder):
    """The physical plan in which a shuffle used twice is written out once."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scores_of_ties_and_few_customers(spark, few_lines):
    folder, lines = few_lines
    wanted = {}
    for dataset in {line[0] for line in lines}:
        found = {}
        for code in {line[1] for line in lines if line[0] == dataset}:
            own = [line for line in lines if line[:2] == (dataset, code)]
            days = {line[2].date() for line in own if line[2] and (line[4] is None or line[4] >= 0)}
            if days:
                found[code] = (max(days), len(days), round(sum(line[5] for line in own if line[5] and line[5] == line[5]), 2))
        for code, own in found.items():
            worse = [sum(other[k] < own[k] for other in found.values()) for k in range(3)]
            wanted[dataset, code] = (*own[1:], *(1 + 5 * w // len(found) for w in worse))
    got = jobs.customer_rfm(spark, folder).collect()
    assert {(r.dataset_id, r.customer_code): (r.order_days, r.sales, r.recency_score, r.frequency_score, r.sales_score) for r in got} == wanted
    assert len(got) == len(wanted)


def test_customers_are_joined_by_dataset_only(spark, folder):
    keys = re.findall(r"Join \[([^\]]*)\]", plan_without_repeats(spark, jobs.customer_rfm, folder))
    assert not [k for k in keys if "sales" in k or "order_days" in k or "_ago" in k]


def test_pairs_of_odd_lines(spark, few_lines):
    folder, lines = few_lines
    baskets = {}
    for dataset, code, date, sku, quantity, _ in lines:
        if date and sku and (quantity is None or quantity >= 0):
            baskets.setdefault((dataset, code, date.date()), set()).add(sku)
    wanted = {}
    for (dataset, _, _), skus in baskets.items():
        for pair in combinations(sorted(skus), 2):
            wanted[dataset, *pair] = wanted.get((dataset, *pair), 0) + 1
    got = jobs.products_bought_together(spark, folder).collect()
    assert {(r.dataset_id, r.sku_a, r.sku_b): r.baskets for r in got} == wanted and len(got) == len(wanted)
    for r in got:
        own = [skus for (dataset, _, _), skus in baskets.items() if dataset == r.dataset_id]
        assert r.support == pytest.approx(r.baskets / len(own))
        assert r.lift == pytest.approx(r.baskets * len(own) / (sum(r.sku_a in b for b in own) * sum(r.sku_b in b for b in own)))


def test_items_of_baskets_are_shuffled_once_for_all_uses(spark, folder):
    # One scan for the items and one for the number of baskets.
    assert plan_without_repeats(spark, jobs.products_bought_together, folder).count("FileScan") == 2
