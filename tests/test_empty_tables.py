"""Results that don't depend on rows keep their shape on an empty table."""

from __future__ import annotations

from ledgerlens.operators import aggregates, approximate, profile

SCHEMA = "sku string, region string, a double, b double"


def test_profiles_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert [tuple(r) for r in profile.null_profile(empty).select("name", "non_null", "null_pct").collect()] == [
        (name, 0, 0.0) for name in ("sku", "region", "a", "b")
    ]
    assert [tuple(r) for r in profile.correlation_matrix(empty, ["a", "b"]).select("n", "r").collect()] == [(0, None)]
    assert aggregates.cross_tab(empty, "sku", "region", "a").count() == 0


def test_missing_keys_are_no_heavy_hitters_and_absent_pairs_are_zero(spark):
    df = spark.createDataFrame([(None, "x", 1.0, 1.0)] * 5 + [("p", "x", 1.0, 1.0), ("q", "y", None, 1.0)], SCHEMA)
    assert sorted(r.sku for r in approximate.heavy_hitters(df, "sku").collect()) == ["p", "q"]
    found = {(r.sku, r.region): r.value for r in aggregates.cross_tab(df, "sku", "region", "a").collect()}
    assert found == {("p", "x"): 1.0, ("p", "y"): 0.0, ("q", "x"): 0.0, ("q", "y"): 0.0}
