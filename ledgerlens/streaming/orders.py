"""Order lines as a stream: exactly-once ingest and always-current monthly totals.

Sources are Parquet files arriving in a folder. Re-delivered copies of a
line share its ``line_id`` and are dropped by streaming deduplication, whose
state is kept per ``line_id`` in the state store (partitioned by key across
the cluster; ``build_session`` keeps it in RocksDB). No watermark is set:
late lines must still count, however late they arrive.

Progress lives in a checkpoint folder, so a stopped job resumes where it left
off: the Parquet file sink commits each batch exactly once, and the monthly
totals are written as a complete snapshot per batch into a new folder, so a
replayed batch never double counts.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlens.dataset import table_source
from ledgerlens.functions.expressions import month_start, sum0
from ledgerlens.session import checkpoint_dir

ORDER_FILES = "retail_orders*.parquet"
INGEST_COLUMNS = (
    "line_id",
    "dataset_id",
    "order_date",
    "ingested_at",
    "category",
    "region",
    "quantity",
    "sales_amount",
    "profit",
)
KEY = "line_id"


def order_stream(
    spark: SparkSession, source_dir: str, schema: StructType, pattern: str = ORDER_FILES, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Order-line files, or folders of part files, in ``source_dir`` read as a stream, NaN turned into null."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return table_source(reader.parquet(f"{source_dir.rstrip('/')}/{pattern}"))


def start_ingest(lines: DataFrame, table_dir: str, progress_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append each new distinct line to a Parquet table; copies of a seen ``line_id`` are dropped."""
    distinct = lines.select(*INGEST_COLUMNS).dropDuplicates([KEY])
    writer = distinct.writeStream.format("parquet").outputMode("append").option("checkpointLocation", progress_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(table_dir)


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Revenue, profit and line counts per dataset and calendar month, each line_id counted once."""
    distinct = lines.dropDuplicates([KEY]).where(F.col("order_date").isNotNull())
    return distinct.groupBy("dataset_id", month_start("order_date").alias("month")).agg(
        sum0("sales_amount").alias("revenue"), sum0("profit").alias("profit"), F.count(F.lit(1)).alias("lines")
    )


def start_monthly_totals(lines: DataFrame, result_dir: str, progress_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the monthly totals current: every batch writes the complete result as a new snapshot.

    Each attempt at a batch writes its own folder under ``result_dir`` and, once
    it is complete, a row in the ``finished`` table. A replayed batch writes
    another attempt with the same content, so nothing is overwritten or
    deleted. ``latest_totals`` reads the newest finished snapshot.
    """

    def write_snapshot(df: DataFrame, batch_id: int) -> None:
        snapshot = f"batch-{batch_id}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{result_dir}/{snapshot}")
        done = df.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(snapshot).alias("snapshot"))
        done.write.mode("append").parquet(f"{result_dir}/finished")

    writer = monthly_totals(lines).writeStream.outputMode("complete").foreachBatch(write_snapshot)
    writer = writer.option("checkpointLocation", progress_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_totals(spark: SparkSession, result_dir: str) -> DataFrame:
    """The newest complete snapshot of the monthly totals; attempts that never finished are ignored."""
    finished = spark.read.parquet(f"{result_dir}/finished")
    newest = finished.agg(F.max(F.struct("batch_id", "snapshot")).alias("last")).first()["last"]
    return spark.read.parquet(f"{result_dir}/{newest['snapshot']}")


def _stream_home(spark: SparkSession, name: str, source_dir: str, pattern: str = ORDER_FILES) -> str:
    """A stable folder per job and source under the shared checkpoint folder, so reruns resume.

    It is named for the source's path and its oldest file. New files leave it
    as it is; a table that was replaced starts afresh.
    """
    files = spark.read.parquet(f"{source_dir.rstrip('/')}/{pattern}").select("_metadata")
    oldest = files.agg(
        F.min(F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.file_size")).alias("f")
    ).first()["f"]
    tag = hashlib.sha1(f"{source_dir.rstrip('/')} {oldest}".encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/ledgerlens-streams/{name}-{tag}"


def _schema(spark: SparkSession, source_dir: str, pattern: str) -> StructType:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{pattern}").schema


def ingest_orders(spark: SparkSession, source_dir: str, home: str | None = None, pattern: str = ORDER_FILES) -> DataFrame:
    """Run the ingest stream over the files present now (resuming from saved progress) and return the table."""
    home = home or _stream_home(spark, "order_ingest", source_dir, pattern)
    stream = order_stream(spark, source_dir, _schema(spark, source_dir, pattern), pattern)
    start_ingest(stream, f"{home}/table", f"{home}/progress").awaitTermination()
    return spark.read.parquet(f"{home}/table").select(*INGEST_COLUMNS)


def stream_monthly_revenue(spark: SparkSession, source_dir: str, home: str | None = None, pattern: str = ORDER_FILES) -> DataFrame:
    """Run the monthly-totals stream over the files present now (resuming) and return the current totals."""
    home = home or _stream_home(spark, "monthly_revenue", source_dir, pattern)
    stream = order_stream(spark, source_dir, _schema(spark, source_dir, pattern), pattern)
    start_monthly_totals(stream, f"{home}/result", f"{home}/progress").awaitTermination()
    return latest_totals(spark, f"{home}/result")


def streaming_order_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_orders(spark, folder)


def streaming_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return stream_monthly_revenue(spark, folder)


# ---------------------------------------------------------------- result SQL

_CLEAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"

STREAMING_ORDER_INGEST_SQL = f"""SELECT DISTINCT line_id, dataset_id, order_date, ingested_at, category, region, quantity,
  {_CLEAN.format(c="sales_amount")}, {_CLEAN.format(c="profit")} FROM retail_orders"""

STREAMING_MONTHLY_REVENUE_SQL = f"""WITH d AS ({STREAMING_ORDER_INGEST_SQL})
SELECT dataset_id, date_trunc('month', order_date)::DATE AS month, coalesce(sum(sales_amount), 0) AS revenue,
  coalesce(sum(profit), 0) AS profit, count(*) AS lines FROM d WHERE order_date IS NOT NULL GROUP BY ALL"""
