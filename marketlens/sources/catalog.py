"""Catalog tables bucketed on their join keys, so order-keyed joins need no shuffle.

Orders, items, payments and reviews are all joined and aggregated on ``order_id``.
Written with the same number of buckets on that key (and sorted within buckets), the
planner reads them already hash-partitioned: the per-order aggregations and the joins
between these four tables run without an exchange. Customers and products are
bucketed on their own keys for the same reason.

The tables are registered in the session catalog as external tables at ``location``;
with a persistent metastore they are shared by every later job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlens.schema import DATASETS, Tables

BUCKET_KEYS: dict[str, str] = {
    "store_orders": "order_id",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "order_id",
    "customers": "customer_id",
    "products": "product_id",
}


def save_bucketed_tables(
    spark: SparkSession,
    t: Tables,
    database: str,
    location: str,
    buckets: int,
    datasets: tuple[str, ...] = DATASETS,
) -> DataFrame:
    """Write each dataset as a catalog table ``database.<dataset>`` at ``location/<dataset>``.

    Tables with a join key are bucketed and sorted on it; the lookups
    (translation, geolocation) are plain tables. Re-running replaces the tables.
    Returns ``(table_name, rows_loaded)``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location.rstrip('/')}/_database'")
    counts = []
    for name in datasets:
        writer = t[name].write.mode("overwrite").format("parquet").option("path", f"{location.rstrip('/')}/{name}")
        key = BUCKET_KEYS.get(name)
        if key:
            writer = writer.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(f"{database}.{name}")
        counts.append((name, spark.table(f"{database}.{name}").count()))
    schema = StructType([StructField("table_name", StringType(), False), StructField("rows_loaded", LongType(), False)])
    return spark.createDataFrame(counts, schema)


def read_catalog_tables(spark: SparkSession, database: str) -> Tables:
    """The datasets registered in ``database``, read with their bucketing."""
    return Tables(loader=lambda name: spark.table(f"{database}.{name}"))
