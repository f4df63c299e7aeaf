"""Streaming ingest and monthly totals: same result with or without a stop and restart."""

from __future__ import annotations

import glob
import os
import shutil

from ledgerlens.streaming import orders as streams
from tests.compare import assert_same, duckdb_over, spark_rows

PARTS = "part-*.parquet"


def _split_source(spark, folder: str, scratch: str) -> list[str]:
    """The order lines rewritten as several files, so the stream sees several arrivals."""
    out = os.path.join(scratch, "split")
    spark.read.parquet(os.path.join(folder, "retail_orders.parquet")).repartition(6).write.parquet(out)
    return sorted(glob.glob(os.path.join(out, PARTS)))


def _arrive(files: list[str], target: str) -> None:
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(target, os.path.basename(f)))


def test_ingest_matches_sql(spark, small_folder, scratch):
    df = streams.ingest_orders(spark, small_folder, home=os.path.join(scratch, "home"))
    assert_same(df, duckdb_over(small_folder), streams.STREAMING_ORDER_INGEST_SQL)


def test_monthly_totals_match_sql(spark, small_folder, scratch):
    df = streams.stream_monthly_revenue(spark, small_folder, home=os.path.join(scratch, "home"))
    assert_same(df, duckdb_over(small_folder), streams.STREAMING_MONTHLY_REVENUE_SQL)


def test_restart_gives_the_uninterrupted_result(spark, small_folder, scratch):
    files = _split_source(spark, small_folder, scratch)
    whole = os.path.join(scratch, "whole")
    _arrive(files, whole)
    once = spark_rows(streams.ingest_orders(spark, whole, home=os.path.join(scratch, "h1"), pattern=PARTS))
    once_totals = spark_rows(streams.stream_monthly_revenue(spark, whole, home=os.path.join(scratch, "t1"), pattern=PARTS))

    staged = os.path.join(scratch, "staged")
    _arrive(files[:2], staged)
    streams.ingest_orders(spark, staged, home=os.path.join(scratch, "h2"), pattern=PARTS)
    streams.stream_monthly_revenue(spark, staged, home=os.path.join(scratch, "t2"), pattern=PARTS)
    _arrive(files[2:], staged)
    again = spark_rows(streams.ingest_orders(spark, staged, home=os.path.join(scratch, "h2"), pattern=PARTS))
    again_totals = spark_rows(streams.stream_monthly_revenue(spark, staged, home=os.path.join(scratch, "t2"), pattern=PARTS))

    assert sorted(once, key=str) == sorted(again, key=str)
    assert len(again) == len({r[0] for r in again})
    key = lambda r: (r[0], r[1])
    a, b = sorted(once_totals, key=key), sorted(again_totals, key=key)
    assert [r[:2] + (r[4],) for r in a] == [r[:2] + (r[4],) for r in b]
    for x, y in zip(a, b):
        assert abs(x[2] - y[2]) < 1e-6 and abs(x[3] - y[3]) < 1e-6


def test_folder_of_part_files_and_a_replaced_table(spark, small_folder, scratch):
    orders = spark.read.parquet(os.path.join(small_folder, "retail_orders.parquet"))
    table = os.path.join(scratch, "retail_orders.parquet")
    few = orders.where("line_id % 10 = 0")
    few.repartition(3).write.parquet(table)
    assert streams.streaming_order_ingest(spark, scratch).count() == few.select("line_id").distinct().count()
    orders.repartition(3).write.mode("overwrite").parquet(table)
    assert streams.streaming_order_ingest(spark, scratch).count() == orders.select("line_id").distinct().count()


def test_unfinished_snapshot_is_ignored(spark, small_folder, scratch):
    home = os.path.join(scratch, "home")
    totals = streams.stream_monthly_revenue(spark, small_folder, home=home)
    whole = totals.count()
    totals.limit(1).write.parquet(os.path.join(home, "result", "batch-9-unfinished"))
    assert streams.latest_totals(spark, os.path.join(home, "result")).count() == whole
