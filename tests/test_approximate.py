"""Sketch-based statistics checked against exact values within their stated error."""

from __future__ import annotations


from ledgerlens.plans import orders as jobs
from tests.compare import duckdb_over, sql_rows

MEASURES = jobs.ORDER_MEASURES


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"


def test_quartiles_within_rank_error(spark, folder):
    con = duckdb_over(folder)
    for r in jobs.approx_measure_quartiles(spark, folder).collect():
        c = r["column"]
        values = sorted(v[0] for v in sql_rows(con, f"SELECT {_clean(c)} FROM retail_orders WHERE {_clean(c)} IS NOT NULL"))
        n = len(values)
        assert r["n"] == n
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert q in set(values)
            lo = next(i for i, v in enumerate(values) if v == q)
            hi = max(i for i, v in enumerate(values) if v == q)
            target = p * n
            assert lo - 0.001 * n <= target <= hi + 1 + 0.001 * n
        assert r["lower_fence"] == r["q1"] - 1.5 * (r["q3"] - r["q1"])


def test_distinct_counts_within_bounds(spark, folder):
    con = duckdb_over(folder)
    rows = jobs.approx_column_distincts(spark, folder).collect()
    assert [r["position"] for r in rows] == list(range(1, 20))
    for r in rows:
        c = r["name"]
        expr = _clean(c) if c in ("unit_price", "discount", "sales_amount", "profit") else c
        exact, present = sql_rows(con, f"SELECT count(DISTINCT {expr}), count({expr}) FROM retail_orders")[0]
        assert r["non_null"] == present
        if exact <= 100:
            assert r["approx_distinct"] == exact
        else:
            assert abs(r["approx_distinct"] - exact) <= 0.05 * exact


def test_frequent_skus(spark, folder):
    con = duckdb_over(folder)
    total = sql_rows(con, "SELECT count(*) FROM retail_orders")[0][0]
    exact = dict(sql_rows(con, "SELECT sku, count(*) FROM retail_orders GROUP BY 1"))
    got = {r["sku"]: r["approx_count"] for r in jobs.frequent_skus(spark, folder).collect()}
    for sku, n in exact.items():
        if n >= 0.01 * total:
            assert sku in got
        if n < 0.005 * total:
            assert sku not in got
    for sku, n in got.items():
        assert abs(n - exact[sku]) <= 0.001 * total
