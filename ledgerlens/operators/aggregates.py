"""Grouped sums, counts, monthly trends, cross tabs, shares, previews and samples.

Group keys compare exactly (case and spaces matter) and null keys are left
out. A group whose values are all missing sums to 0. Rankings break ties by
the key's text in code-point order so results never depend on partitioning.
Top-N rankings filter ``row_number() <= n`` so Spark applies a per-partition
group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import month_label, month_start, pct, present, sum0
from ledgerlens.keys import attach, keyed, unkeyed
from ledgerlens.operators.positions import row_positions


def group_sums(df: DataFrame, key: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Sum of ``value`` per non-null ``key`` (and ``by`` keys): (by..., label, value)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(*by, key)
        .agg(sum0(value).alias("value"))
        .select(*by, F.col(key).cast("string").alias("label"), "value")
    )


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence, name: str = "rank") -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def full_rank(df: DataFrame, keys: Sequence[str], descending: bool = True, name: str = "rank") -> DataFrame:
    """Rank every (label, value) row of each group: by value (descending or ascending), ties by label.

    Ranks come from range-partitioned positions, so no task holds all keys of
    one group.
    """
    order = F.struct((-F.col("value") if descending else F.col("value")).alias("v"), F.col("label").alias("l"))
    placed = row_positions(df.withColumn("_ord", order), "_ord", keys, "_pos")
    return placed.withColumn(name, (F.col("_pos") + 1).cast("int")).drop("_ord", "_pos")


def group_sum(
    df: DataFrame, key: str, value: str, n: int = 10, ascending: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Top (or bottom) ``n`` keys by summed value: (by..., rank, label, value)."""
    d, keys = keyed(df, by)
    sums = group_sums(d, key, value, keys)
    order = [F.col("value").asc() if ascending else F.col("value").desc(), F.col("label").asc()]
    ranked = rank_within(sums, keys, order).where(F.col("rank") <= n)
    return unkeyed(ranked.select(*keys, "rank", "label", "value"), by)


def value_counts(df: DataFrame, key: str, n: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` most frequent non-null values: (by..., rank, value, count)."""
    d, keys = keyed(df, by)
    counts = (
        d.where(F.col(key).isNotNull())
        .groupBy(*keys, key)
        .agg(F.count(F.lit(1)).alias("count"))
        .select(*keys, F.col(key).cast("string").alias("value"), "count")
    )
    ranked = rank_within(counts, keys, [F.col("count").desc(), F.col("value").asc()]).where(F.col("rank") <= n)
    return unkeyed(ranked.select(*keys, "rank", "value", "count"), by)


def monthly_series(
    df: DataFrame, date: str, value: str, last_n: int, by: Sequence[str] = (), first_idx: int = 1
) -> DataFrame:
    """Sums per calendar month for the last ``last_n`` observed months, oldest first.

    Returns (by..., idx, month, period, value). Gaps are not filled; a month
    exists when at least one dated row falls in it.
    """
    d, keys = keyed(df, by)
    months = (
        d.where(F.col(date).isNotNull())
        .groupBy(*keys, month_start(date).alias("month"))
        .agg(sum0(value).alias("value"))
    )
    latest = rank_within(months, keys, [F.col("month").desc()], "_recent").where(F.col("_recent") <= last_n)
    series = rank_within(latest, keys, [F.col("month").asc()], "_idx").select(
        *keys,
        (F.col("_idx") + F.lit(first_idx - 1)).cast("int").alias("idx"),
        "month",
        month_label("month").alias("period"),
        "value",
    )
    return unkeyed(series, by)


def monthly_trend(df: DataFrame, date: str, value: str, last_n: int = 18, by: Sequence[str] = ()) -> DataFrame:
    """(by..., idx from 1, month, label 'yyyy-MM', value) over the last ``last_n`` observed months."""
    s = monthly_series(df, date, value, last_n, by, first_idx=1)
    return s.select(*by, "idx", "month", F.col("period").alias("label"), "value")


def cross_tab(df: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """Sum of ``value`` for every pair of a ``row`` value and a ``column`` value; absent pairs are 0.

    The grid is made of the labels that the summed pairs hold, so it is as
    large as the result and no label passes through the driver.
    """
    pairs = (
        df.where(F.col(row).isNotNull() & F.col(column).isNotNull())
        .groupBy(row, column)
        .agg(F.sum(value).cast("double").alias("value"))
    )
    grid = pairs.select(row).distinct().crossJoin(pairs.select(column).distinct())
    return grid.join(pairs, [row, column], "left").select(row, column, F.coalesce("value", F.lit(0.0)).alias("value"))


def share_of_total(df: DataFrame, key: str, value: str, by: Sequence[str] = (), n: int | None = None) -> DataFrame:
    """Every key's summed value with rank and percent share (1 dp) of the grand total.

    The total includes rows whose key is null. Returns (by..., rank, label, value, share_pct).
    A top-N ranking uses a window limited to N rows per partition; a full
    ranking uses range-partitioned positions instead.
    """
    d, keys = keyed(df, by)
    sums = d.groupBy(*keys, key).agg(sum0(value).alias("value"))
    totals = sums.groupBy(*keys).agg(F.sum("value").alias("_total"))
    labelled = sums.where(F.col(key).isNotNull()).select(*keys, F.col(key).cast("string").alias("label"), "value")
    if n is None:
        ranked = full_rank(labelled, keys)
    else:
        ranked = rank_within(labelled, keys, [F.col("value").desc(), F.col("label").asc()]).where(F.col("rank") <= n)
    out = attach(ranked, totals, keys).select(
        *keys, "rank", "label", "value", pct("value", "_total", 1).alias("share_pct")
    )
    return unkeyed(out, by)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5, columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered from 1 as ``pos``."""
    cols = list(columns) if columns else df.columns
    first = df.select(*cols).orderBy(*order_by).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order_by)).alias("pos"), *cols)


def seeded_sample(
    df: DataFrame, n: int, seed: int = 42, columns: Sequence[str] | None = None, row_key: Sequence[str] | None = None
) -> DataFrame:
    """A repeatable sample of ``min(n, rows)`` rows without replacement.

    Each row gets a pseudo-random rank from a seeded hash of ``row_key`` (all
    columns unless given), and the ``n`` lowest ranks are kept (a per-partition top-n, then a merge),
    so the choice does not depend on partitioning or file layout. Copies of a
    row share a rank and are interchangeable in the output.
    """
    cols = list(columns) if columns else df.columns
    rank = F.xxhash64(F.lit(seed), *[F.col(c) for c in row_key or df.columns])
    return df.select(*cols, rank.alias("_rank")).orderBy("_rank", *cols).limit(n).drop("_rank")


def numeric_projection(df: DataFrame, x: str, y: str) -> DataFrame:
    """Rows where both ``x`` and ``y`` are present, as (x, y) doubles."""
    return df.where(present(x) & present(y)).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
