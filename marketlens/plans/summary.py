"""Headline figures: the dashboard KPI row, monthly trend, state scorecard and written findings.

Payments and reviews are summed per order first, so the monthly and state views are
one pass over orders with 1:1 lookups, and the KPI row over the payments-by-items
join is computed from per-order products instead of materialising the fan-out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import SUM_MONEY, ratio
from marketlens.functions.time import month_start, whole_days
from marketlens.operators.joins import payment_totals, with_category
from marketlens.plans import customers, fulfilment, payments, rfm, sales
from marketlens.schema import Tables

PURCHASED = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"


def kpi_summary(t: Tables) -> DataFrame:
    """One row over the orders x payments x items x customers x products join (p x i rows per order).

    ``total_sales`` is inflated by the item fan-out, ``num_orders`` counts joined rows,
    ``avg_order_value`` is item value per joined row and ``total_products`` counts rows
    whose product has a category (translated or not).
    """
    paid = payment_totals(t.order_payments.select("order_id", "payment_value"))
    items = t.order_items.select("order_id", "product_id", (F.col("price") + F.col("freight_value")).alias("_value"))
    # Lines meet their product first, so that from then on one row per order and per customer moves.
    bought = with_category(items, t.products).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.count("product_category_name").alias("_named"),
        F.sum("_value").alias("_value"),
    )
    orders = t.store_orders.select("order_id", "customer_id").join(paid, "order_id").join(bought, "order_id")
    per_customer = orders.groupBy("customer_id").agg(
        F.sum(F.col("paid") * F.col("_items")).alias("total_sales"),
        F.sum(F.col("payment_rows") * F.col("_items")).alias("num_orders"),
        F.sum(F.col("_value") * F.col("payment_rows")).alias("_value"),
        F.sum(F.col("payment_rows") * F.col("_named")).alias("total_products"),
    )
    totals = per_customer.join(t.customers.select("customer_id"), "customer_id", "left_semi").agg(
        F.sum("total_sales").cast(SUM_MONEY).alias("total_sales"),
        F.sum("num_orders").alias("num_orders"),
        F.count(F.lit(1)).alias("num_customers"),
        F.sum("_value").alias("_value"),
        F.sum("total_products").alias("total_products"),
    )
    return totals.select(
        "total_sales",
        F.coalesce(F.col("num_orders"), F.lit(0)).cast("long").alias("num_orders"),
        "num_customers",
        ratio(F.col("_value"), F.col("num_orders")).alias("avg_order_value"),
        F.coalesce(F.col("total_products"), F.lit(0)).cast("long").alias("total_products"),
    )


def _review_totals(t: Tables) -> DataFrame:
    scored = t.order_reviews.where(F.col("review_score").isNotNull())
    return scored.groupBy("order_id").agg(
        F.sum("review_score").alias("_score_sum"), F.count(F.lit(1)).alias("_scores")
    )


def _orders_with_facts(t: Tables, orders: DataFrame) -> DataFrame:
    paid = payment_totals(t.order_payments.select("order_id", "payment_value")).select("order_id", "paid")
    return orders.join(paid, "order_id", "left").join(_review_totals(t), "order_id", "left")


def monthly_kpi_trend(t: Tables) -> DataFrame:
    """Per purchase month: orders, delivered orders, payment total and mean review score."""
    orders = t.store_orders.select("order_id", "order_status", month_start(PURCHASED).alias("month"))
    per_month = _orders_with_facts(t, orders).groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
        F.sum("paid").cast(SUM_MONEY).alias("payment_total"),
        F.sum("_score_sum").alias("_score_sum"),
        F.sum("_scores").alias("_scores"),
    )
    return per_month.select(
        "month",
        "orders",
        "delivered_orders",
        "payment_total",
        ratio(F.col("_score_sum"), F.col("_scores")).alias("avg_review_score"),
    ).orderBy("month")


def state_scorecard(t: Tables) -> DataFrame:
    """One row per customer state: orders, delivered orders, payments, delivery days and review score."""
    delivered = F.col("order_status") == "delivered"
    orders = t.store_orders.select(
        "order_id",
        "customer_id",
        "order_status",
        F.when(delivered & F.col(DELIVERED_AT).isNotNull(), whole_days(PURCHASED, DELIVERED_AT)).alias("_days"),
    ).join(t.customers.select("customer_id", "customer_state"), "customer_id")
    per_state = _orders_with_facts(t, orders).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delivered).alias("delivered_orders"),
        F.sum("paid").cast(SUM_MONEY).alias("payment_total"),
        F.sum("_days").alias("_days_sum"),
        F.count("_days").alias("_days_n"),
        F.sum("_score_sum").alias("_score_sum"),
        F.sum("_scores").alias("_scores"),
    )
    return per_state.select(
        "customer_state",
        "orders",
        "delivered_orders",
        "payment_total",
        ratio(F.col("_days_sum"), F.col("_days_n")).alias("avg_delivery_days"),
        ratio(F.col("_score_sum"), F.col("_scores")).alias("avg_review_score"),
    )


def executive_summary(t: Tables) -> DataFrame:
    """The written findings' headline figures as (metric, value) rows; 0 where a share's group is absent."""

    def metric(name: str, frame: DataFrame, column: str) -> DataFrame:
        return frame.select(F.lit(name).alias("metric"), F.col(column).cast("double").alias("value"))

    def of_group(key: str, label: str, column: str) -> Column:
        """The group's figure, which may be NULL; 0 only if there is no such group."""
        known = F.count_if(F.col(key) == label) > 0
        return F.when(known, F.max(F.when(F.col(key) == label, F.col(column)))).otherwise(0.0)

    def share(name: str, frame: DataFrame, key: str, label: str, column: str) -> DataFrame:
        picked = frame.agg(
            of_group(key, label, column).alias("v")
        )
        return metric(name, picked, "v")

    def segment_rows(frame: DataFrame) -> DataFrame:
        # The three segment figures come from one evaluation of the segment shares.
        wanted = [
            ("loyal_customer_share", "Loyal Customers", "customer_share"),
            ("at_risk_order_share", "At Risk", "order_share"),
            ("at_risk_spend_share", "At Risk", "spend_share"),
        ]
        picked = frame.agg(
            *[
                of_group("rfm_segment", label, column).alias(f"v{i}")
                for i, (_, label, column) in enumerate(wanted)
            ]
        )
        pairs = ", ".join(f"'{name}', v{i}" for i, (name, _, _) in enumerate(wanted))
        return picked.selectExpr(f"stack({len(wanted)}, {pairs}) AS (metric, value)")

    parts = [
        metric("total_sales", sales.total_sales(t), "total_sales"),
        share("credit_card_count_share", payments.payment_method_share(t), "payment_type", "credit_card", "count_share"),
        metric("delivery_success_rate", fulfilment.delivery_success_rate(t), "delivery_success_rate"),
        metric("avg_delivery_days", fulfilment.avg_delivery_days(t), "avg_delivery_days"),
        metric("repeat_customer_ratio", customers.repeat_customer_ratio(t), "repeat_customer_ratio"),
        segment_rows(rfm.rfm_segment_share(t)),
    ]
    return reduce(DataFrame.unionByName, parts)


KPI_SUMMARY_SQL = """
SELECT CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS total_sales, count(*) AS num_orders,
       count(DISTINCT o.customer_id) AS num_customers,
       CASE WHEN count(*) > 0 THEN CAST(sum(i.price + i.freight_value) AS DOUBLE) / count(*) END AS avg_order_value,
       count(pr.product_category_name) AS total_products
FROM store_orders o JOIN order_payments p ON o.order_id = p.order_id
JOIN customers c ON o.customer_id = c.customer_id
JOIN order_items i ON o.order_id = i.order_id
JOIN products pr ON i.product_id = pr.product_id
"""

MONTHLY_KPI_TREND_SQL = """
WITH o AS (SELECT order_id, order_status, date_trunc('month', order_purchase_timestamp) AS month FROM store_orders),
p AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY 1),
r AS (SELECT order_id, sum(review_score) AS s, count(*) AS n FROM order_reviews WHERE review_score IS NOT NULL GROUP BY 1)
SELECT o.month, count(*) AS orders, count(*) FILTER (WHERE o.order_status = 'delivered') AS delivered_orders,
       CAST(sum(p.paid) AS DECIMAL(22,2)) AS payment_total,
       CAST(sum(r.s) AS DOUBLE) / nullif(sum(r.n), 0) AS avg_review_score
FROM o LEFT JOIN p ON o.order_id = p.order_id LEFT JOIN r ON o.order_id = r.order_id
GROUP BY 1 ORDER BY 1
"""

STATE_SCORECARD_SQL = """
WITH o AS (
  SELECT o.order_id, o.order_status, c.customer_state,
         CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
              THEN sign(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp))
                   * (abs(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) // 86400000000)
         END AS d
  FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id),
p AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY 1),
r AS (SELECT order_id, sum(review_score) AS s, count(*) AS n FROM order_reviews WHERE review_score IS NOT NULL GROUP BY 1)
SELECT o.customer_state, count(*) AS orders, count(*) FILTER (WHERE o.order_status = 'delivered') AS delivered_orders,
       CAST(sum(p.paid) AS DECIMAL(22,2)) AS payment_total,
       CAST(sum(o.d) AS DOUBLE) / nullif(count(o.d), 0) AS avg_delivery_days,
       CAST(sum(r.s) AS DOUBLE) / nullif(sum(r.n), 0) AS avg_review_score
FROM o LEFT JOIN p ON o.order_id = p.order_id LEFT JOIN r ON o.order_id = r.order_id
GROUP BY 1
"""


def _scalar_sql(sql: str, column: str) -> str:
    return f"(SELECT CAST({column} AS DOUBLE) FROM ({sql}) AS part)"


def _share_sql(sql: str, key: str, label: str, column: str) -> str:
    figure = f"max(CASE WHEN {key} = '{label}' THEN CAST({column} AS DOUBLE) END)"
    return f"(SELECT CASE WHEN count(*) FILTER ({key} = '{label}') > 0 THEN {figure} ELSE 0.0 END FROM ({sql}) AS part)"


EXECUTIVE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{metric}' AS metric, {value} AS value"
    for metric, value in [
        ("total_sales", _scalar_sql(sales.TOTAL_SALES_SQL, "total_sales")),
        (
            "credit_card_count_share",
            _share_sql(payments.PAYMENT_METHOD_SHARE_SQL, "payment_type", "credit_card", "count_share"),
        ),
        ("delivery_success_rate", _scalar_sql(fulfilment.DELIVERY_SUCCESS_RATE_SQL, "delivery_success_rate")),
        ("avg_delivery_days", _scalar_sql(fulfilment.AVG_DELIVERY_DAYS_SQL, "avg_delivery_days")),
        ("repeat_customer_ratio", _scalar_sql(customers.REPEAT_CUSTOMER_RATIO_SQL, "repeat_customer_ratio")),
        (
            "loyal_customer_share",
            _share_sql(rfm.RFM_SEGMENT_SHARE_SQL, "rfm_segment", "Loyal Customers", "customer_share"),
        ),
        ("at_risk_order_share", _share_sql(rfm.RFM_SEGMENT_SHARE_SQL, "rfm_segment", "At Risk", "order_share")),
        ("at_risk_spend_share", _share_sql(rfm.RFM_SEGMENT_SHARE_SQL, "rfm_segment", "At Risk", "spend_share")),
    ]
)
