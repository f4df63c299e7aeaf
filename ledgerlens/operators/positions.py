"""Dense row positions within groups without a global window.

Used where an order matters across a whole group: position bins over rows,
and full rankings of a large group's keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed


def row_positions(df: DataFrame, order_col: str, keys: Sequence[str], name: str = "pos") -> DataFrame:
    """Dense 0-based row positions in ``order_col`` order within each key group.

    Rows are range-partitioned and sorted on (keys, order_col); each row's
    position is the number of earlier rows of its group in earlier partitions
    (from a small table of per-partition counts) plus its index inside its
    partition. No step holds a whole group in one task.

    The tagged rows are checkpointed (to the shared ``spark.checkpoint.dir``)
    before they are counted and joined: both uses must see one and the same
    partitioning, and the checkpoint also cuts the lineage so a lost executor
    does not force a re-shuffle that could place rows differently.
    """
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n_parts, *keys, order_col).sortWithinPartitions(*keys, order_col)
    tagged = checkpointed(
        ordered.select(
            "*",
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        ).withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    )
    blocks = tagged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_pid", *keys, "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    placed = tagged.join(offsets, on=["_pid", *keys])
    return placed.withColumn(name, F.col("_offset") + F.col("_local") - F.col("_first")).drop(
        "_pid", "_mid", "_local", "_first", "_offset"
    )
