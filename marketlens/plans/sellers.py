"""Analyses by seller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import ratio
from marketlens.schema import Tables

MONEY = "decimal(22,2)"


def seller_scorecard(t: Tables) -> DataFrame:
    """Per seller: item lines, revenue, freight share, delivered orders and their late share.

    An order counts once for each of its sellers. Lines are summed per seller and order
    before they meet the orders, so a large seller's lines never travel one by one.
    """
    delivered = t.store_orders.where("order_status = 'delivered' and order_delivered_customer_date is not null").select(
        "order_id", (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late")
    )
    per_order = t.order_items.groupBy("seller_id", "order_id").agg(
        F.count("*").alias("lines"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight")
    )
    totals = per_order.join(delivered, "order_id", "left").groupBy("seller_id").agg(
        F.sum("lines").alias("item_lines"),
        F.sum("price").cast(MONEY).alias("revenue"),
        F.sum("freight").cast(MONEY).alias("freight"),
        F.count("late").alias("delivered_orders"),
        F.count_if("late").alias("late"),
    )
    return totals.select(
        "seller_id",
        "item_lines",
        "revenue",
        ratio(F.col("freight"), F.col("revenue") + F.col("freight")).alias("freight_share"),
        "delivered_orders",
        ratio(F.col("late"), F.col("delivered_orders")).alias("late_rate"),
    )


SELLER_SCORECARD_SQL = """
WITH visits AS (
    SELECT DISTINCT i.seller_id, o.order_id, o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
    FROM order_items i JOIN store_orders o USING (order_id)
    WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), late AS (SELECT seller_id, count(*) AS n, count(*) FILTER (late) AS late FROM visits GROUP BY seller_id)
SELECT seller_id, count(*) AS item_lines, CAST(sum(price) AS DECIMAL(22,2)) AS revenue,
    CAST(sum(freight_value) AS DOUBLE) / nullif(CAST(sum(price) + sum(freight_value) AS DOUBLE), 0) AS freight_share,
    coalesce(any_value(late.n), 0) AS delivered_orders,
    CAST(any_value(late.late) AS DOUBLE) / any_value(late.n) AS late_rate
FROM order_items LEFT JOIN late USING (seller_id) GROUP BY seller_id
"""
