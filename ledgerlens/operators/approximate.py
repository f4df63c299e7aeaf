"""Statistics for very large tables with bounded memory per group.

Quantiles come from Spark's mergeable quantile sketch (``percentile_approx``),
whose buffers are combined before the shuffle; distinct counts from
HyperLogLog++ (``approx_count_distinct``), made exact for columns that turn
out to have few values; heavy hitters from a partially combined count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.profile import QUARTILES, unpivot_row

# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Columns whose estimate is at most this are recounted exactly.
EXACT_BELOW = 1_000


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(column, n, q1, median, q3, lower_fence, upper_fence) from sketch quartiles (values present in the column)."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, [*QUARTILES], accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    long = wide.select(
        *unpivot_row([], [{"column": F.lit(c), "n": F.col(f"n{i}"), "q": F.col(f"q{i}")} for i, c in enumerate(columns)])
    ).where(F.col("n") > 0)
    q1, med, q3 = F.col("q")[0], F.col("q")[1], F.col("q")[2]
    return long.select(
        "column",
        "n",
        q1.alias("q1"),
        med.alias("median"),
        q3.alias("q3"),
        (q1 - 1.5 * (q3 - q1)).alias("lower_fence"),
        (q3 + 1.5 * (q3 - q1)).alias("upper_fence"),
    )


def approx_distinct(df: DataFrame, rsd: float = DISTINCT_RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """(position, name, non_null, approx_distinct) for every column.

    One aggregate gives exact present counts and sketch estimates; columns
    estimated at ``exact_below`` values or fewer are then recounted exactly,
    which shuffles only their few distinct values.
    """
    cols = df.columns
    est = df.agg(
        *[F.count(F.col(c)).alias(f"nn{i}") for i, c in enumerate(cols)],
        *[F.approx_count_distinct(F.col(c), rsd).alias(f"d{i}") for i, c in enumerate(cols)],
    )
    row = est.first()
    small = [i for i in range(len(cols)) if row[f"d{i}"] <= exact_below]
    exact: dict[int, int] = {}
    if small:
        pairs = df.select(
            F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.col(cols[i]).cast("string").alias("v")) for i in small]))
        ).where(F.col("v").isNotNull())
        counted = pairs.groupBy("i", "v").agg(F.count(F.lit(1)).alias("_c")).groupBy("i").agg(F.count(F.lit(1)).alias("d"))
        exact = {r["i"]: r["d"] for r in counted.collect()}
        exact.update({i: 0 for i in small if i not in exact})
    records = [
        {
            "position": F.lit(i + 1),
            "name": F.lit(c),
            "non_null": F.col(f"nn{i}"),
            "approx_distinct": F.lit(exact[i]).cast("long") if i in exact else F.col(f"d{i}"),
        }
        for i, c in enumerate(cols)
    ]
    return est.select(*unpivot_row([], records))


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """(key, approx_count, share_pct) for non-null keys holding at least ``min_share`` of all rows.

    Counts are combined inside each partition before the shuffle, so a key
    holding a large share of rows costs one row per partition. The row total
    (read from file footers for Parquet) sets the threshold.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("approx_count"))
    rows = df.count()
    return counts.where(F.col("approx_count") >= F.lit(min_share * rows)).select(
        key, "approx_count", (F.col("approx_count") * 100.0 / F.lit(max(rows, 1))).alias("share_pct")
    )
