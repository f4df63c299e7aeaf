"""Loading the service's tables and describing the order-line dataset.

The service stores five tables in one folder: ``datasets``, ``retail_orders``,
``questions``, ``analysis_requests`` and ``uploaded_files``. The order lines
of every registered dataset live together in ``retail_orders``; per-dataset
jobs group by ``dataset_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.dataset import Dataset, Roles, table_source

# Columns statistics run over in the order-line table, in stored order.
ORDER_MEASURES = ("quantity", "unit_price", "discount", "sales_amount", "profit")
ORDER_TEXT = (
    "sku",
    "product_name",
    "category",
    "region",
    "country",
    "city",
    "customer_code",
    "customer_segment",
    "channel",
    "note",
)
ORDER_TIMESTAMPS = ("order_date", "ingested_at")
ORDER_KEY = "line_id"
DATASET_KEY = "dataset_id"

# The analysis roles of order lines: revenue is the line amount (name rules alone
# would pick unit_price) and category is the category column (they would pick product_name).
ORDER_ROLES = Roles(
    revenue="sales_amount",
    profit="profit",
    quantity="quantity",
    date="order_date",
    category="category",
    region="region",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a table that arrives in fewer partitions than the cluster has cores.

    A small file with one row group is read by one task, and every later
    stage before the first shuffle would run on one core. Such inputs are
    repartitioned (by ``keys`` when given, else round-robin) over the default
    parallelism. Large tables already arrive in many partitions and pass
    through unchanged, with no extra shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "retail_orders"), ORDER_KEY)


def orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with NaN turned into null."""
    return table_source(raw_orders(spark, folder))


def orders_dataset(spark: SparkSession, folder: str) -> Dataset:
    """The order lines as an analysis dataset.

    ``line_id`` orders rows and is the copy key: lines stored more than once
    are exact copies, so duplicates are counted by shuffling that key alone.
    """
    return Dataset(
        df=orders(spark, folder),
        roles=ORDER_ROLES,
        measures=ORDER_MEASURES,
        order_by=(ORDER_KEY,),
        copy_key=ORDER_KEY,
    )
