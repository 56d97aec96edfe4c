"""Structured Streaming jobs over landing folders of Parquet files.

Each job reads the new files of a landing folder, keeps its progress and aggregation state in ``checkpoint``, and writes
its result table on shared storage. Aggregations run in complete mode and every
micro-batch result is committed as table version ``batch_id``; a batch re-run after
a failure finds its version committed and writes nothing twice, so a stopped job
restarted from its checkpoint neither loses nor double-counts rows.

No watermark is set: late rows, however late, still update their month or hour. The
state is one row per month, hour or status, so it stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from marketlens.functions.time import month_start
from marketlens.operators.merge import (
    best_per_key,
    commit_version,
    committed_versions,
    compact,
    log_paths,
    read_current,
    version_path,
)
from marketlens.schema import SCHEMAS

PURCHASED = "order_purchase_timestamp"
MONTHLY_SCHEMA = StructType([StructField("month", TimestampNTZType()), StructField("total_sales", DecimalType(22, 2))])
HOURLY_SCHEMA = StructType(
    [
        StructField("window_start", TimestampNTZType()),
        StructField("window_end", TimestampNTZType()),
        StructField("total_sales", DecimalType(22, 2)),
    ]
)
STATUS_SCHEMA = StructType([StructField("order_status", StringType()), StructField("orders", LongType())])


def read_landing(spark: SparkSession, landing: str, dataset: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of ``dataset`` arriving under ``landing``.

    All waiting files form one micro-batch, so static tables are joined once for all of
    them; ``max_files`` splits a large backlog into batches, oldest files first.
    """
    reader = spark.readStream.schema(SCHEMAS[dataset])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _run_to_table(spark: SparkSession, result: DataFrame, table: str, checkpoint: str, mode: str = "complete"):
    """Process everything available, committing each micro-batch's result as a table version."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        commit_version(spark, table, batch_id, batch)

    query = (
        result.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(commit)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_monthly_sales(
    spark: SparkSession,
    payments_landing: str,
    orders: DataFrame,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Keep monthly payment totals current as payment files arrive; payments of unknown orders are ignored."""
    payments = read_landing(spark, payments_landing, "order_payments", max_files)
    months = orders.select("order_id", month_start(PURCHASED).alias("month"))
    totals = payments.join(months, "order_id").groupBy("month").agg(
        F.sum("payment_value").cast("decimal(22,2)").alias("total_sales")
    )
    _run_to_table(spark, totals, table, checkpoint)
    return read_current(spark, table, MONTHLY_SCHEMA)


def stream_hourly_sales(
    spark: SparkSession,
    payments_landing: str,
    orders: DataFrame,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Event-time hourly payment totals (tumbling one-hour windows on the purchase time)."""
    payments = read_landing(spark, payments_landing, "order_payments", max_files)
    purchases = orders.select("order_id", PURCHASED)
    joined = payments.join(purchases, "order_id")
    totals = joined.groupBy(F.window(PURCHASED, "1 hour").alias("w")).agg(
        F.sum("payment_value").cast("decimal(22,2)").alias("total_sales")
    )
    flat = totals.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total_sales")
    _run_to_table(spark, flat, table, checkpoint, "complete")
    return read_current(spark, table, HOURLY_SCHEMA)


def stream_order_status_counts(
    spark: SparkSession, orders_landing: str, table: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Running count of orders per status over the orders stream."""
    orders = read_landing(spark, orders_landing, "store_orders", max_files)
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    _run_to_table(spark, counts, table, checkpoint)
    return read_current(spark, table, STATUS_SCHEMA)


def stream_review_dedup(
    spark: SparkSession, reviews_landing: str, sink: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Append each (review_id, order_id) once to the review table, however late a repeat arrives.

    The seen keys live in the checkpointed deduplication state; the Parquet sink's
    commit log makes each micro-batch's files visible exactly once.
    """
    reviews = read_landing(spark, reviews_landing, "order_reviews", max_files)
    unique = reviews.dropDuplicates(["review_id", "order_id"])
    query = (
        unique.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(SCHEMAS["order_reviews"]).parquet(sink)


def stream_orders_upsert(
    spark: SparkSession, orders_landing: str, table: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Upsert the orders stream into a table keyed by ``order_id``; the last-arriving row wins.

    Merge on read: each micro-batch appends only its own last row per ``order_id`` as
    table version ``batch_id`` (a batch re-run after a failure finds its version and
    writes nothing), so a batch costs in proportion to the batch, not the table. The
    current table is the row of the newest version per key, see :func:`current_orders`.
    Within a micro-batch, rows arrive in order of file path and position, so name landing
    folders in order of arrival; files written in parallel have no reliable time order.
    """
    columns = SCHEMAS["store_orders"].fieldNames()
    orders = read_landing(spark, orders_landing, "store_orders", max_files).select(
        *columns,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        latest = best_per_key(batch, ["order_id"], [F.col("_file"), F.col("_row")])
        commit_version(spark, table, batch_id, latest.select(*columns))

    query = (
        orders.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_orders(spark, table)


def current_orders(spark: SparkSession, table: str) -> DataFrame:
    """The upserted orders table: per ``order_id``, its row from the newest committed version.

    Reads the newest compacted snapshot (if any) and only the versions after it.
    """
    schema = SCHEMAS["store_orders"]
    paths = log_paths(spark, table)
    if not paths:
        return spark.createDataFrame([], schema)
    log = spark.read.schema(schema).parquet(*paths)
    source = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:v|snapshot)=(\d+)/", 1).cast("long")
    tagged = log.withColumn("_version", source)
    return best_per_key(tagged, ["order_id"], [F.col("_version")]).select(*schema.fieldNames())


def compact_orders(spark: SparkSession, table: str) -> bool:
    """Fold every committed version into one snapshot, so later reads skip the older versions.

    Idempotent and atomic: the snapshot is named by the newest version it covers and
    appears by rename. Old versions are left in place for the operator's retention policy.
    Returns True when a new snapshot was written.
    """
    return compact(spark, table, current_orders(spark, table))
