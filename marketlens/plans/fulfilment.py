"""Order fulfilment: processing and delivery durations, lateness and delivery success.

"Delivered" always means ``order_status = 'delivered'``; a delivered order may still lack
a delivery date, in which case its durations are NULL but the order is kept. Whole
days truncate toward zero (23:00 to 01:00 the next day is 0 days).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import ratio
from marketlens.functions.time import MICROS_PER_DAY, elapsed_hours, elapsed_micros, month_start, whole_days
from marketlens.operators.joins import payment_totals
from marketlens.schema import ORDER_TIMESTAMPS, Tables

PURCHASED = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"


def is_delivered() -> Column:
    """Status exactly 'delivered' (a delivered order may still lack a delivery date)."""
    return F.col("order_status") == "delivered"


def delivered_orders(t: Tables) -> DataFrame:
    return t.store_orders.where(is_delivered())


def _durations(t: Tables, start: str, out: str) -> DataFrame:
    return (
        delivered_orders(t)
        .select("order_id", "customer_id", "order_status", whole_days(start, DELIVERED_AT).alias(out))
        .orderBy(F.col(out).desc_nulls_first(), "order_id")
    )


def processing_time(t: Tables) -> DataFrame:
    """Whole days from purchase to delivery per delivered order; longest first, unknown first."""
    return _durations(t, PURCHASED, "total_processing_time_days")


def approval_to_delivery(t: Tables) -> DataFrame:
    """Whole days from payment approval to delivery per delivered order; longest first, unknown first."""
    return _durations(t, "order_approved_at", "approval_to_delivery_days")


def delivery_vs_estimate(t: Tables) -> DataFrame:
    """Whole days each delivered order arrived after its estimate (negative is early), with its state."""
    orders = delivered_orders(t).select(
        "order_id", "customer_id", whole_days("order_estimated_delivery_date", DELIVERED_AT).alias("_late")
    )
    joined = orders.join(t.customers.select("customer_id", "customer_state"), "customer_id")
    return joined.select(
        "order_id", "customer_state", F.col("_late").alias("estimated_delivery_time_days")
    ).orderBy(F.col("estimated_delivery_time_days").desc_nulls_first(), "order_id")


def delivery_success_rate(t: Tables) -> DataFrame:
    """Delivered orders over all orders, by status alone; NULL when there are no orders."""
    return t.store_orders.agg(
        ratio(F.count_if(is_delivered()), F.count(F.lit(1))).alias("delivery_success_rate")
    )


def monthly_delivery_success(t: Tables) -> DataFrame:
    """Orders, delivered orders and their ratio per purchase month."""
    per_month = t.store_orders.groupBy(month_start(PURCHASED).alias("month")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if(is_delivered()).alias("delivered_orders")
    )
    return per_month.withColumn(
        "success_rate", ratio(F.col("delivered_orders"), F.col("total_orders"))
    ).orderBy("month")


def delivery_hours_vs_value(t: Tables) -> DataFrame:
    """Per delivered order with a payment: elapsed delivery hours and the order's payment total."""
    paid = payment_totals(t.order_payments.select("order_id", "payment_value"))
    orders = delivered_orders(t).select("order_id", "customer_id", PURCHASED, DELIVERED_AT)
    return orders.join(paid, "order_id").select(
        "customer_id",
        elapsed_hours(PURCHASED, DELIVERED_AT).alias("delivery_hours"),
        F.col("paid").cast("decimal(22,2)").alias("order_value"),
    )


def avg_delivery_days(t: Tables) -> DataFrame:
    """Mean of whole purchase-to-delivery days over delivered orders with a delivery date."""
    days = delivered_orders(t).where(F.col(DELIVERED_AT).isNotNull()).select(
        whole_days(PURCHASED, DELIVERED_AT).alias("d")
    )
    return days.agg(ratio(F.sum("d"), F.count(F.lit(1))).alias("avg_delivery_days"))


def avg_stage_days(
    t: Tables, start: str = "order_approved_at", end: str = "order_delivered_carrier_date"
) -> DataFrame:
    """Mean elapsed days between two order timestamps over orders (any status) having both.

    The default, approval to carrier hand-over, is the seller's preparation time. The
    mean is formed from the exact total of elapsed microseconds.
    """
    if start not in ORDER_TIMESTAMPS or end not in ORDER_TIMESTAMPS:
        raise ValueError(f"start and end must be among {ORDER_TIMESTAMPS}")
    gaps = t.store_orders.where(F.col(start).isNotNull() & F.col(end).isNotNull()).select(
        elapsed_micros(start, end).alias("us")
    )
    return gaps.agg(
        F.when(
            F.count(F.lit(1)) > 0,
            F.sum("us").cast("double") / (F.count(F.lit(1)) * F.lit(MICROS_PER_DAY)).cast("double"),
        ).alias("avg_stage_days")
    )


def _delivered_with_date(t: Tables) -> DataFrame:
    return delivered_orders(t).where(F.col(DELIVERED_AT).isNotNull())


def late_delivery_rate_by_state(t: Tables) -> DataFrame:
    """Per customer state: delivered orders with a date, how many arrived after the estimate, and the rate."""
    per_id = _delivered_with_date(t).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.count_if(F.col(DELIVERED_AT) > F.col("order_estimated_delivery_date")).alias("_late"),
    )
    joined = per_id.join(t.customers.select("customer_id", "customer_state"), "customer_id")
    per_state = joined.groupBy("customer_state").agg(
        F.sum("_orders").alias("delivered_orders"), F.sum("_late").alias("late_orders")
    )
    return per_state.withColumn("late_rate", ratio(F.col("late_orders"), F.col("delivered_orders")))


def review_score_by_lateness(t: Tables) -> DataFrame:
    """Mean review score of on-time against late delivered orders; every scored review row counts."""
    orders = _delivered_with_date(t).select(
        "order_id",
        F.when(F.col(DELIVERED_AT) > F.col("order_estimated_delivery_date"), "late")
        .otherwise("on_time")
        .alias("delivery"),
    )
    scores = t.order_reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    per_order = scores.groupBy("order_id").agg(
        F.sum("review_score").alias("_score_sum"), F.count(F.lit(1)).alias("_reviews")
    )
    joined = per_order.join(orders, "order_id")
    per_kind = joined.groupBy("delivery").agg(
        F.sum("_score_sum").alias("_score_sum"), F.sum("_reviews").alias("num_reviews")
    )
    return per_kind.select(
        "delivery", ratio(F.col("_score_sum"), F.col("num_reviews")).alias("avg_review_score"), "num_reviews"
    )


_DAYS = "CASE WHEN {e} IS NULL OR {s} IS NULL THEN NULL ELSE sign(epoch_us({e}) - epoch_us({s})) * (abs(epoch_us({e}) - epoch_us({s})) // 86400000000) END"


def days_sql(start: str, end: str) -> str:
    return _DAYS.format(s=start, e=end)


PROCESSING_TIME_SQL = f"""
SELECT order_id, customer_id, order_status,
       CAST({days_sql('order_purchase_timestamp', 'order_delivered_customer_date')} AS BIGINT) AS total_processing_time_days
FROM store_orders WHERE order_status = 'delivered'
ORDER BY 4 DESC NULLS FIRST, 1
"""

APPROVAL_TO_DELIVERY_SQL = f"""
SELECT order_id, customer_id, order_status,
       CAST({days_sql('order_approved_at', 'order_delivered_customer_date')} AS BIGINT) AS approval_to_delivery_days
FROM store_orders WHERE order_status = 'delivered'
ORDER BY 4 DESC NULLS FIRST, 1
"""

DELIVERY_VS_ESTIMATE_SQL = f"""
SELECT o.order_id, c.customer_state,
       CAST({days_sql('o.order_estimated_delivery_date', 'o.order_delivered_customer_date')} AS BIGINT) AS estimated_delivery_time_days
FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered'
ORDER BY 3 DESC NULLS FIRST, 1
"""

DELIVERY_SUCCESS_RATE_SQL = """
SELECT CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE order_status = 'delivered') AS DOUBLE) / count(*) END
       AS delivery_success_rate
FROM store_orders
"""

MONTHLY_DELIVERY_SUCCESS_SQL = """
SELECT date_trunc('month', order_purchase_timestamp) AS month, count(*) AS total_orders,
       count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
       CAST(count(*) FILTER (WHERE order_status = 'delivered') AS DOUBLE) / count(*) AS success_rate
FROM store_orders GROUP BY 1 ORDER BY 1
"""

DELIVERY_HOURS_VS_VALUE_SQL = """
SELECT o.customer_id,
       CAST(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS DOUBLE) / 3600000000.0::DOUBLE
         AS delivery_hours,
       CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS order_value
FROM store_orders o JOIN order_payments p ON o.order_id = p.order_id
WHERE o.order_status = 'delivered'
GROUP BY o.order_id, o.customer_id, o.order_purchase_timestamp, o.order_delivered_customer_date
"""

AVG_DELIVERY_DAYS_SQL = f"""
SELECT CAST(sum({days_sql('order_purchase_timestamp', 'order_delivered_customer_date')}) AS DOUBLE)
       / nullif(count(*), 0) AS avg_delivery_days
FROM store_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
"""

AVG_STAGE_DAYS_SQL = """
SELECT CAST(sum(epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) AS DOUBLE)
       / CAST(nullif(count(*), 0) * 86400000000 AS DOUBLE) AS avg_stage_days
FROM store_orders
WHERE order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
"""

LATE_DELIVERY_RATE_BY_STATE_SQL = """
SELECT c.customer_state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_orders,
       CAST(count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS DOUBLE)
         / count(*) AS late_rate
FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1
"""

REVIEW_SCORE_BY_LATENESS_SQL = """
SELECT CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 'late' ELSE 'on_time' END
         AS delivery,
       CAST(sum(r.review_score) AS DOUBLE) / count(*) AS avg_review_score,
       count(*) AS num_reviews
FROM store_orders o JOIN order_reviews r ON o.order_id = r.order_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
  AND r.review_score IS NOT NULL
GROUP BY 1
"""
