"""Approximate analytics: sketch-backed distinct counts and quantiles, and heavy hitters.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a mergeable
quantile summary) keep a fixed-size state per group, so their partial aggregates are
small whatever the group size; a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType, TimestampNTZType

from marketlens.functions.time import elapsed_days, month_start
from marketlens.operators.merge import commit_version, committed_versions, read_current
from marketlens.schema import Tables

PURCHASED = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"


def approx_distinct_persons_by_month(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying persons per purchase month (relative standard deviation ``rsd``)."""
    orders = t.store_orders.select("customer_id", month_start(PURCHASED).alias("month"))
    people = t.customers.select("customer_id", "customer_unique_id")
    return (
        orders.join(people, "customer_id")
        .groupBy("month")
        .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("long").alias("persons_estimate"))
    )


def approx_delivery_days_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Per customer state: delivered orders and approximate median and 90th percentile of delivery days.

    Each percentile is an actual observed value whose rank is within ``n / accuracy`` of the exact one.
    """
    delivered = t.store_orders.where(
        (F.col("order_status") == "delivered") & F.col(DELIVERED_AT).isNotNull()
    ).select("customer_id", elapsed_days(PURCHASED, DELIVERED_AT).alias("days"))
    located = delivered.join(t.customers.select("customer_id", "customer_state"), "customer_id")
    per_state = located.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("_q"),
    )
    return per_state.select(
        "customer_state",
        "delivered_orders",
        F.col("_q")[0].alias("p50_days"),
        F.col("_q")[1].alias("p90_days"),
    )


def approx_heavy_hitter_products(t: Tables, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all item lines, with their line counts.

    Line counts are aggregated per product with map-side partial aggregation, so even
    the hottest product reaches the shuffle as one row per task; the counts are exact,
    which is within any approximation bound.
    """
    per_product = t.order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = per_product.agg(F.sum("approx_lines")).scalar()
    return per_product.where(F.col("approx_lines") >= F.lit(share) * total)


BUYER_SUMMARY = StructType([StructField("month", TimestampNTZType()), StructField("buyers", BinaryType())])


def store_buyer_summaries(spark: SparkSession, t: Tables, table: str, precision: int = 15) -> None:
    """Write one summary of its buying persons per purchase month as the newest version of ``table``.

    A summary is a mergeable distinct-count sketch of at most ``2**precision`` bytes, however
    many persons it stands for. Estimates have a standard error of about 1.04 divided by
    the root of that, 0.6% by default.
    """
    orders = t.store_orders.select("customer_id", month_start(PURCHASED).alias("month"))
    people = t.customers.select("customer_id", "customer_unique_id")
    summaries = orders.join(people, "customer_id").groupBy("month").agg(
        F.hll_sketch_agg("customer_unique_id", F.lit(precision)).alias("buyers")
    )
    version = max(committed_versions(spark, table), default=0) + 1
    if not commit_version(spark, table, version, summaries):
        raise RuntimeError(f"another run wrote version {version} of {table}")


def approx_buyers_any_period(spark: SparkSession, table: str) -> DataFrame:
    """About how many persons bought from the start of one month to the end of another, for all such spans.

    Answered from the stored summaries alone. A person who bought in several months of a span
    counts once. The summaries have one row per month, so the join that pairs months is small.
    """
    months = read_current(spark, table, BUYER_SUMMARY)
    first, last = months.select(F.col("month").alias("from_month")), months.select(F.col("month").alias("to_month"))
    spans = first.join(last, F.col("from_month") <= F.col("to_month"))
    within = spans.join(months, F.col("month").between(F.col("from_month"), F.col("to_month")))
    return within.groupBy("from_month", "to_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("persons_estimate")
    )
