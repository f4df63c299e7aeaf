"""Sharding that gives every shard the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. The rank
divided by the source's size places each row between 0 and 1; sorted by that
fraction, sources interleave in proportion, and equal cuts give the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed

ROWS_PER_CELL = 2_000


def _ranked(df: DataFrame, place: str, ties: list[str], cells: int, keys: list[str], rank: str) -> DataFrame:
    """Exact 0-based ranks by ``place`` (0 to 1) within ``keys``.

    Rows are counted in equal cells of ``place``; a row's rank is the rows in
    earlier cells plus its position in its own. Only a cell is sorted in one
    task, however large its group is.
    """
    celled = df.withColumn("_cell", F.least(F.floor(F.col(place) * cells), F.lit(cells - 1)))
    before = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        celled.groupBy(*keys, "_cell")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    inside = Window.partitionBy(*keys, "_cell").orderBy(place, *ties)
    return (
        celled.withColumn("_inside", F.row_number().over(inside) - 1)
        .join(starts, [*keys, "_cell"])
        .withColumn(rank, F.col("_before") + F.col("_inside"))
        .drop("_cell", "_before", "_inside")
    )


def interleave(df: DataFrame, stratum: Column, identity: list[str], n_shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by at most one row, and each source's share of a shard
    differs from its share of the whole by about one row. ``identity`` names
    the columns that tell rows apart; rows equal in all of them are
    interchangeable. A null stratum is a source of its own. An empty table
    gives an empty result. ``shard`` and ``slot`` are replaced if present.
    """
    uniform = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 50)) / F.lit(float(1 << 50))
    named = df.withColumns(
        {"_stratum": F.coalesce(F.concat(F.lit("="), stratum.cast("string")), F.lit("")), "_place": uniform}
    )
    placed = checkpointed(named)
    total = placed.count()
    cells = max(1, total // ROWS_PER_CELL)
    sizes = placed.groupBy("_stratum").agg(F.count(F.lit(1)).alias("_size"))
    mixed = (
        _ranked(placed, "_place", identity, cells, ["_stratum"], "_rank")
        .join(sizes, "_stratum")
        .withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_size"))
        .withColumn("_all", F.lit(0))
    )
    ordered = _ranked(mixed, "_fraction", ["_stratum", "_rank"], cells, ["_all"], "_position")
    return (
        ordered.withColumn("shard", F.expr(f"cast(_position * {n_shards} div {max(total, 1)} as int)"))
        .withColumn("slot", F.expr(f"_position - (cast(shard as bigint) * {total} + {n_shards - 1}) div {n_shards}"))
        .drop("_stratum", "_place", "_rank", "_size", "_fraction", "_all", "_position")
    )
