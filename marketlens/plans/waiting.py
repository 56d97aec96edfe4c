"""Delivery times that count the orders still under way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, elapsed_micros, month_start
from marketlens.operators.running import totals_before
from marketlens.schema import Tables

PURCHASED, ARRIVED = "order_purchase_timestamp", "order_delivered_customer_date"


def delivery_time_with_open_orders(t: Tables, tolerance: float = 1e-9) -> DataFrame:
    """Per purchase month: delivered and open orders, and the Kaplan-Meier median of days to delivery.

    An open order is known to have waited until the table's last delivery. It counts among
    those still waiting up to then and is left out afterwards, which neither pretends that it
    arrived nor drops it. Canceled and unavailable orders, and delivered ones without a
    delivery time, take no part. The median is null where over half of the orders would
    still wait. Equal durations are summed up first and the rest is cut into hours, so a
    month's orders are spread over many tasks.
    """
    last = t.store_orders.agg(F.max(ARRIVED)).scalar()
    delivered = F.col("order_status") == "delivered"
    end = F.when(delivered, F.col(ARRIVED)).otherwise(last)
    orders = t.store_orders.where(~F.col("order_status").isin("canceled", "unavailable"))
    waits = orders.where(~delivered | F.col(ARRIVED).isNotNull()).groupBy(
        month_start(PURCHASED).alias("month"),
        F.greatest(F.lit(0).cast("long"), elapsed_micros(F.col(PURCHASED), end)).alias("wait"),
    ).agg(F.count("*").alias("orders"), F.count_if(delivered).alias("delivered"))

    hour = F.floor(F.col("wait") / MICROS_PER_HOUR)
    longer = totals_before(waits, ["month"], [F.desc("wait")], -hour, ["orders"])
    gone = F.col("delivered") / (F.col("orders") + F.col("orders_before"))
    steps = longer.withColumn("step", F.when(gone < 1, F.log1p(-gone)).otherwise(F.lit(float("-inf"))))
    shares = totals_before(steps, ["month"], [F.col("wait")], hour, ["step"])
    half = (F.col("delivered") > 0) & (F.exp(F.col("step") + F.col("step_before")) <= 0.5 + tolerance)
    return shares.groupBy("month").agg(
        F.sum("delivered").alias("delivered_orders"),
        F.sum(F.col("orders") - F.col("delivered")).alias("open_orders"),
        (F.min(F.when(half, F.col("wait"))) / MICROS_PER_DAY).alias("median_days"),
    )


DELIVERY_TIME_WITH_OPEN_ORDERS_SQL = """
WITH waits AS (
    SELECT date_trunc('month', order_purchase_timestamp) AS month, order_status = 'delivered' AS done,
        greatest(0, epoch_us(CASE WHEN order_status = 'delivered' THEN order_delivered_customer_date
            ELSE (SELECT max(order_delivered_customer_date) FROM store_orders) END) - epoch_us(order_purchase_timestamp)) AS wait
    FROM store_orders
    WHERE order_status NOT IN ('canceled', 'unavailable')
        AND (order_status <> 'delivered' OR order_delivered_customer_date IS NOT NULL)),
steps AS (
    SELECT month, wait, count(*) FILTER (done) AS gone, sum(count(*)) OVER (PARTITION BY month ORDER BY wait DESC) AS waiting
    FROM waits GROUP BY month, wait),
shares AS (
    SELECT month, wait, gone, product(1 - gone / waiting) OVER (PARTITION BY month ORDER BY wait) AS share FROM steps)
SELECT month, (SELECT count(*) FROM waits w WHERE w.month = s.month AND done) AS delivered_orders,
    (SELECT count(*) FROM waits w WHERE w.month = s.month AND NOT done) AS open_orders,
    CAST(min(wait) FILTER (gone > 0 AND share <= 0.5 + 1e-9) AS DOUBLE) / 86400000000 AS median_days
FROM shares s GROUP BY month
"""
