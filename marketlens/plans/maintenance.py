"""Tables that are built and kept current: the person dimension, the order facts, the monthly
sales table maintained from order increments, and a review table that absorbs repeated deliveries.

Each writer is restartable: results go to committed, numbered versions (see
:mod:`marketlens.operators.merge`), so a job stopped at any point and started again
ends in the same state as one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType, TimestampNTZType

from marketlens.functions.numeric import SUM_MONEY, money_sum, ratio
from marketlens.functions.time import month_start, whole_days
from marketlens.operators.merge import (
    add_by_key,
    best_per_key,
    commit_version,
    committed_versions,
    compact,
    log_paths,
    read_current,
    version_path,
)
from marketlens.schema import SCHEMAS, Tables

PURCHASED = "order_purchase_timestamp"


def person_dimension(t: Tables) -> DataFrame:
    """One row per person: customer ids, orders, first and last purchase, latest zip and state.

    The latest location is the customer row whose order was purchased last; ties, and
    persons without orders, take the greatest ``customer_id``. Picked with one
    ``max(struct(...))`` per person, so no per-person sort or window is needed.
    """
    per_id = t.store_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.min(PURCHASED).alias("_first"), F.max(PURCHASED).alias("_last")
    )
    rows = t.customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_state"
    ).join(per_id, "customer_id", "left")
    latest = F.struct(
        F.col("_last"), F.col("customer_id"), F.col("customer_zip_code_prefix"), F.col("customer_state")
    )
    people = rows.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").alias("num_customer_ids"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("num_orders"),
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
        F.max(latest).alias("_latest"),
    )
    return people.select(
        "customer_unique_id",
        "num_customer_ids",
        "num_orders",
        "first_purchase",
        "last_purchase",
        F.col("_latest.customer_zip_code_prefix").alias("latest_zip_code_prefix"),
        F.col("_latest.customer_state").alias("latest_state"),
    )


def build_person_dimension(spark: SparkSession, t: Tables, target: str) -> DataFrame:
    """Write the person dimension to ``target`` (replacing it) and return the written table."""
    person_dimension(t).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def order_facts(t: Tables) -> DataFrame:
    """One row per order with its buyer, items, payments, delivery and mean review score.

    Items, payments and reviews are each reduced to one row per order before they meet, so
    none multiplies another. Delivery figures are null for orders not known as delivered.
    """
    items = t.order_items.groupBy("order_id").agg(
        F.count("*").alias("item_lines"),
        money_sum("price").alias("items_value"),
        money_sum("freight_value").alias("freight_value"),
    )
    paid = t.order_payments.groupBy("order_id").agg(money_sum("payment_value").alias("payment_total"))
    scores = t.order_reviews.groupBy("order_id").agg(
        ratio(F.sum("review_score"), F.count("review_score")).alias("avg_review_score")
    )
    people = t.customers.select("customer_id", "customer_unique_id", "customer_state")
    joined = t.store_orders.join(people, "customer_id", "left")
    for part in (items, paid, scores):
        joined = joined.join(part, "order_id", "left")
    arrived = F.col("order_delivered_customer_date")
    known = (F.col("order_status") == "delivered") & arrived.isNotNull()
    return joined.select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        "order_status",
        PURCHASED,
        F.coalesce("item_lines", F.lit(0)).cast("long").alias("item_lines"),
        "items_value",
        "freight_value",
        "payment_total",
        "avg_review_score",
        F.when(known, whole_days(PURCHASED, arrived)).alias("delivery_days"),
        F.when(known, arrived > F.col("order_estimated_delivery_date")).alias("is_late"),
    )


def build_order_facts(spark: SparkSession, t: Tables, table: str) -> DataFrame:
    """Write the order facts as the newest version of ``table``, which readers then see whole."""
    facts = order_facts(t)
    version = max(committed_versions(spark, table), default=0) + 1
    if not commit_version(spark, table, version, facts):
        raise RuntimeError(f"another run wrote version {version} of {table}")
    return read_current(spark, table, facts.schema)


MONTHLY_SALES_SCHEMA = StructType(
    [StructField("month", TimestampNTZType()), StructField("total_sales", DecimalType(22, 2))]
)


def monthly_increment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment totals per purchase month contributed by ``orders`` (each with all its payments)."""
    months = orders.select("order_id", month_start(PURCHASED).alias("month"))
    joined = payments.select("order_id", "payment_value").join(months, "order_id")
    return joined.groupBy("month").agg(F.sum("payment_value").cast(SUM_MONEY).alias("total_sales"))


def apply_monthly_increments(
    spark: SparkSession,
    table: str,
    payments: DataFrame,
    increments: Iterable[DataFrame],
) -> DataFrame:
    """Merge order increments, in sequence, into the monthly sales table at ``table``.

    Increment ``i`` (1-based) is committed as version ``i``; increments whose version is
    already committed were applied before and are skipped, so a restarted run resumes
    with the next one and nothing is added twice. Late orders add to older months.
    Returns the table after the last increment.
    """
    done = set(committed_versions(spark, table))
    for number, orders in enumerate(increments, start=1):
        if number in done:
            continue
        if number > 1 and (number - 1) not in done:
            raise RuntimeError(f"increment {number - 1} of {table} is missing; apply increments in order")
        current = (
            spark.read.schema(MONTHLY_SALES_SCHEMA).parquet(version_path(table, number - 1))
            if number > 1
            else spark.createDataFrame([], MONTHLY_SALES_SCHEMA)
        )
        merged = add_by_key(current, monthly_increment(orders, payments), ["month"], "total_sales")
        commit_version(spark, table, number, merged)
        done.add(number)
    return read_current(spark, table, MONTHLY_SALES_SCHEMA)


REVIEW_KEYS = ["review_id", "order_id"]


def review_rank() -> list:
    """Which copy of a review wins: latest answer, then latest creation, highest score, greatest texts."""
    return [
        F.col("review_answer_timestamp"),
        F.col("review_creation_date"),
        F.col("review_score"),
        F.col("review_comment_message"),
        F.col("review_comment_title"),
    ]


def merge_reviews(spark: SparkSession, table: str, batch: DataFrame, version: int) -> DataFrame:
    """Merge a batch of review rows into the review table as ``version``; returns the table after it.

    Merge on read: the batch's winning row per (review_id, order_id) is appended as an
    immutable version (skipped if that version is already committed), and reading takes
    the winning row per key across the snapshot and versions. Because the winner is a
    maximum, a stored row is replaced only by a row that beats it, and re-merging a
    batch already absorbed leaves the table unchanged. A merge writes in proportion to
    its batch, not to the table.
    """
    schema = SCHEMAS["order_reviews"]
    winners = best_per_key(batch.select(*schema.fieldNames()), REVIEW_KEYS, review_rank())
    commit_version(spark, table, version, winners)
    return current_reviews(spark, table)


def current_reviews(spark: SparkSession, table: str) -> DataFrame:
    """The review table: per (review_id, order_id), the winning row across all merged batches."""
    schema = SCHEMAS["order_reviews"]
    paths = log_paths(spark, table)
    if not paths:
        return spark.createDataFrame([], schema)
    return best_per_key(spark.read.schema(schema).parquet(*paths), REVIEW_KEYS, review_rank())


def compact_reviews(spark: SparkSession, table: str) -> bool:
    """Fold the merged batches of the review table into one snapshot (atomic, idempotent)."""
    return compact(spark, table, current_reviews(spark, table))


def upsert_review_snapshot(spark: SparkSession, t: Tables, table: str) -> DataFrame:
    """Merge all of order_reviews into the review table at ``table``, then merge it again.

    The second merge is a no-op by construction; the table after both is returned.
    """
    merge_reviews(spark, table, t.order_reviews, 1)
    return merge_reviews(spark, table, t.order_reviews, 2)


BUILD_PERSON_DIMENSION_SQL = """
WITH per_id AS (
  SELECT customer_id, count(*) AS n, min(order_purchase_timestamp) AS f, max(order_purchase_timestamp) AS l
  FROM store_orders GROUP BY 1),
rows AS (
  SELECT c.customer_unique_id, c.customer_id, c.customer_zip_code_prefix, c.customer_state, p.n, p.f, p.l
  FROM customers c LEFT JOIN per_id p ON c.customer_id = p.customer_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY l DESC NULLS LAST, customer_id DESC) AS rn
  FROM rows)
SELECT customer_unique_id, count(DISTINCT customer_id) AS num_customer_ids, CAST(coalesce(sum(n), 0) AS BIGINT) AS num_orders,
       min(f) AS first_purchase, max(l) AS last_purchase,
       max(CASE WHEN rn = 1 THEN customer_zip_code_prefix END) AS latest_zip_code_prefix,
       max(CASE WHEN rn = 1 THEN customer_state END) AS latest_state
FROM ranked GROUP BY 1
"""

BUILD_ORDER_FACTS_SQL = """
WITH items AS (
  SELECT order_id, count(*) AS n, sum(price) AS price, sum(freight_value) AS freight FROM order_items GROUP BY 1),
paid AS (SELECT order_id, sum(payment_value) AS total FROM order_payments GROUP BY 1),
scores AS (
  SELECT order_id, CAST(sum(review_score) AS DOUBLE) / nullif(count(review_score), 0) AS score FROM order_reviews GROUP BY 1)
SELECT o.order_id, c.customer_unique_id, c.customer_state, o.order_status, o.order_purchase_timestamp,
       coalesce(i.n, 0) AS item_lines, CAST(i.price AS DECIMAL(22,2)) AS items_value,
       CAST(i.freight AS DECIMAL(22,2)) AS freight_value, CAST(p.total AS DECIMAL(22,2)) AS payment_total,
       s.score AS avg_review_score,
       CASE WHEN o.order_status = 'delivered' THEN CAST(trunc((epoch_us(o.order_delivered_customer_date)
           - epoch_us(o.order_purchase_timestamp)) / 86400000000) AS BIGINT) END AS delivery_days,
       CASE WHEN o.order_status = 'delivered'
           THEN o.order_delivered_customer_date > o.order_estimated_delivery_date END AS is_late
FROM store_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN items i ON o.order_id = i.order_id LEFT JOIN paid p ON o.order_id = p.order_id
LEFT JOIN scores s ON o.order_id = s.order_id
"""

UPSERT_REVIEW_SNAPSHOT_SQL = """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM (SELECT *, row_number() OVER (
        PARTITION BY review_id, order_id
        ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
                 review_score DESC NULLS LAST, review_comment_message DESC NULLS LAST,
                 review_comment_title DESC NULLS LAST) AS rn
      FROM order_reviews)
WHERE rn = 1
"""
