"""Grouping keys shared by all operators.

Every operator takes ``by``: a sequence of key columns (for example
``["dataset_id"]``) so that one plan serves a single table or many datasets
stored together. With no keys an operator adds a hidden constant key, runs the
same keyed plan and drops the key at the end; a keyed frame of statistics then
has exactly one row, which is what makes broadcasting it safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL_KEY = "__all__"


def keyed(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Return the frame and its key list, adding the constant key when ``by`` is empty."""
    if by:
        return df, list(by)
    return df.withColumn(ALL_KEY, F.lit(0)), [ALL_KEY]


def unkeyed(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Drop the hidden constant key again."""
    return df if by else df.drop(ALL_KEY)


def agg_by(df: DataFrame, keys: list[str], *aggs) -> DataFrame:
    """Grouped aggregate; under the constant key a global aggregate, which yields one row even on no input."""
    if keys == [ALL_KEY]:
        return df.agg(*aggs).select(F.lit(0).alias(ALL_KEY), "*")
    return df.groupBy(*keys).agg(*aggs)


def attach(big: DataFrame, stats: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join per-key statistics onto a larger frame.

    Under the constant key the statistics frame has exactly one row, so it is
    broadcast. Under real keys its size grows with the number of groups, so the
    strategy is left to adaptive query execution, which broadcasts it only when
    its measured size is under the broadcast threshold and otherwise shuffles
    both sides (splitting skewed keys).
    """
    if keys == [ALL_KEY]:
        stats = F.broadcast(stats)
    return big.join(stats, on=keys, how=how)
