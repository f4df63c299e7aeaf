"""Exact quantiles that never hold one group's values in one task.

Spark's ``percentile`` keeps every distinct value of a group in one buffer.
Here a small sketch says where to look, and one grouping does the rest:

1. ``percentile_approx`` gives a narrow range around each quantile, in the
   aggregate that the caller runs anyway;
2. values inside these ranges are counted one by one, all others only by the
   gap between ranges that they lie in. Running sums over that short list give
   the exact rank of each of its values.

If a sketch missed its quantile, the gap that holds the wanted rank becomes one
more range, and the values are counted again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.keys import agg_by, attach, keyed, unkeyed
from ledgerlens.session import checkpointed

# The sketch's relative rank error is 1 / ACCURACY; ranges reach MARGIN to both sides of a quantile.
ACCURACY = 5_000
MARGIN = 0.0005


def _sketched(columns: Sequence[str], probs: Sequence[float]) -> list[Column]:
    """range{i}_{t}: where column i has its t-th quantile, as a struct of lo and hi."""
    places = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-MARGIN, MARGIN)]
    found = []
    for i, c in enumerate(columns):
        cuts = F.percentile_approx(F.col(c).cast("double"), places, ACCURACY)
        found += [F.struct(cuts[2 * t].alias("lo"), cuts[2 * t + 1].alias("hi")).alias(f"range{i}_{t}") for t in range(len(probs))]
    return found


def _counted(df: DataFrame, columns: Sequence[str], ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys..., i, lo, hi, n): counts of column i's values, one by one inside the ranges and together between them."""
    cells = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        own = [F.col(name) for name in ranges.columns if name.startswith(f"range{i}_")]
        near = F.greatest(F.lit(False), *[v.between(r["lo"], r["hi"]) for r in own])
        gap = sum((F.when(v > r["hi"], 1).otherwise(0) for r in own), F.lit(0))
        cell = F.struct(F.lit(i).alias("i"), F.when(near, v).alias("at"), F.when(~near, gap).alias("gap"), v.alias("v"))
        cells.append(F.when(v.isNotNull(), cell))
    listed = attach(df.select(*keys, *columns), ranges, keys).select(*keys, F.inline(F.array_compact(F.array(*cells))))
    counts = listed.groupBy(*keys, "i", "at", "gap").agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"))
    return counts.select(*keys, "i", "lo", "hi", "n")


def _ranked(counts: DataFrame, probs: Sequence[float], keys: Sequence[str]) -> DataFrame:
    """(keys..., i, n, q, missed{t}): quantiles read off the counts, and the gap that hides one, if any."""
    column = Window.partitionBy(*keys, "i")
    upto = F.sum("n").over(column.orderBy("lo").rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.select(*keys, "i", "lo", "hi", (upto - F.col("n")).alias("before"), upto.alias("upto"), F.sum("n").over(column).alias("n"))
    n, lo, hi = F.col("n"), F.col("lo"), F.col("hi")
    aggs, quantiles = [], []
    for t, p in enumerate(probs):
        pos = (n - 1) * F.lit(float(p))
        k = F.floor(pos)
        for side, rank in (("a", k), ("b", k + 1)):
            holds = (F.col("before") <= rank) & (rank < F.col("upto"))
            known = F.when((lo == hi) | (rank == F.col("before")), lo).when(rank == F.col("upto") - 1, hi)
            needed = holds if side == "a" else holds & (pos > k)
            aggs += [
                F.max(F.when(holds, known)).alias(f"{side}{t}"),
                F.max(F.when(needed & known.isNull(), F.struct("lo", "hi"))).alias(f"missed{t}{side}"),
            ]
        # The same interpolation formula as Spark's percentile, so both agree to the last bit.
        a, b = F.col(f"a{t}"), F.col(f"b{t}")
        quantiles.append(F.when(b.isNull() | (pos == k), a).otherwise((F.ceil(pos) - pos) * a + (pos - k) * b))
    found = placed.groupBy(*keys, "i", "n").agg(*aggs)
    return found.select(*keys, "i", "n", F.array(*quantiles).alias("q"), *[f"missed{t}{side}" for t in range(len(probs)) for side in "ab"])


def _quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys..., i, n, q) from the values and the ranges that hold their quantiles."""
    found = checkpointed(_ranked(_counted(df, columns, ranges, keys), probs, keys))
    missed = [name for name in found.columns if name.startswith("missed")]
    if not found.where(F.coalesce(*missed).isNotNull()).isEmpty():
        wider = found.groupBy(*keys).agg(
            *[F.max(F.when(F.col("i") == i, F.col(name))).alias(f"range{i}_{name}") for i in range(len(columns)) for name in missed]
        )
        ranges = checkpointed(ranges.join(wider, on=list(keys)))
        found = checkpointed(_ranked(_counted(df, columns, ranges, keys), probs, keys))
    return found.select(*keys, "i", "n", "q")


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """(by..., column, n, q) with ``q`` the array of exact quantiles at ``probs`` (linear interpolation).

    For sorted values x_0..x_{n-1} and pos = (n - 1) p, quantile p is x_k at
    integer pos = k, else (ceil(pos) - pos) x_k + (pos - k) x_{k+1} with k =
    floor(pos). Nulls are skipped; columns without values give no row.
    """
    d, keys = keyed(df, by)
    ranges = checkpointed(agg_by(d, keys, *_sketched(columns, probs)))
    names = F.array(*[F.lit(c) for c in columns])
    return unkeyed(_quantiles(d, columns, probs, ranges, keys).select(*keys, names[F.col("i")].alias("column"), "n", "q"), by)


def with_quantiles(df: DataFrame, aggs: Sequence[Column], columns: Sequence[str], probs: Sequence[float], keys: Sequence[str]) -> DataFrame:
    """One row per group of ``df``: ``aggs``, and q0..qm with one array of exact quantiles per column.

    The sketches are taken in the same pass as ``aggs``.
    """
    stats = checkpointed(agg_by(df, list(keys), *aggs, *_sketched(columns, probs)))
    ranges = [name for name in stats.columns if name.startswith("range")]
    long = _quantiles(df, columns, probs, stats.select(*keys, *ranges), keys)
    wide = long.groupBy(*keys).agg(*[F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q{i}") for i in range(len(columns))])
    return stats.drop(*ranges).join(wide, on=list(keys), how="left")
