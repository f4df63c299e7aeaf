"""Exact quantiles agree with those of Spark's one-buffer aggregate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import quantiles
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.plans import orders as jobs

MEASURES = list(jobs.ORDER_MEASURES)


@pytest.mark.parametrize("by", [[], ["dataset_id"]])
def test_distributed_equals_percentile(spark, folder, by):
    df = jobs.orders(spark, folder)
    got = {(tuple(r[k] for k in by), r["column"]): r["q"] for r in exact_quantiles(df, MEASURES, [0.1, 0.25, 0.5, 0.75, 1.0], by).collect()}
    aggs = [F.percentile(F.col(c).cast("double"), F.array(*[F.lit(p) for p in (0.1, 0.25, 0.5, 0.75, 1.0)])).alias(c) for c in MEASURES]
    ref = (df.groupBy(*by) if by else df).agg(*aggs).collect()
    for r in ref:
        for c in MEASURES:
            assert got[(tuple(r[k] for k in by), c)] == pytest.approx(r[c], rel=1e-12)


def test_small_rows_with_ties_and_nulls(spark):
    # Made up for the test: repeated values, a null and a one-value group.
    rows = [(1, 5.0), (1, 5.0), (1, 1.0), (1, None), (1, 9.0), (2, 3.0)]
    df = spark.createDataFrame(rows, "g long, v double")
    got = {r["g"]: (r["n"], r["q"]) for r in exact_quantiles(df, ["v"], [0.0, 0.25, 0.5, 0.9], ["g"]).collect()}
    assert got[1][0] == 4 and got[1][1] == pytest.approx([1.0, 4.0, 5.0, 7.8])
    assert got[2] == (1, [3.0, 3.0, 3.0, 3.0])
    ref = df.groupBy("g").agg(F.percentile("v", F.array(*[F.lit(p) for p in (0.0, 0.25, 0.5, 0.9)])).alias("q"))
    assert {r["g"]: r["q"] for r in ref.collect()} == {g: q for g, (_, q) in got.items()}


def test_coarse_sketch_still_gives_exact_quantiles(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "ACCURACY", 2)
    df = spark.range(5000).select((F.pmod(F.xxhash64("id"), F.lit(900)) / 7).alias("v"))
    probs = [0.0, 0.3, 0.5, 0.99, 1.0]
    (got,) = quantiles.exact_quantiles(df, ["v"], probs).collect()
    assert got["q"] == df.agg(F.percentile("v", F.array(*[F.lit(p) for p in probs]))).first()[0]
