"""Payment behaviour: methods, their totals, shares and mean payment values.

These read ``order_payments`` alone (except the monthly view), one pass with partial
aggregation: the shuffle carries one row per method and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import money_sum, ratio
from marketlens.functions.time import month_start
from marketlens.schema import Tables


def payment_method_totals(t: Tables) -> DataFrame:
    """Row count and payment total per method (NULL is its own group), largest total first."""
    return (
        t.order_payments.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("num_payments"), money_sum("payment_value").alias("total_payment_value"))
        .orderBy(F.col("total_payment_value").desc(), F.col("payment_type").asc_nulls_last())
    )


def payment_method_aov(t: Tables) -> DataFrame:
    """Mean payment value per payment row (not per order) for each method, highest first."""
    per_type = t.order_payments.groupBy("payment_type").agg(
        F.sum("payment_value").alias("_total"), F.count(F.lit(1)).alias("_rows")
    )
    return per_type.select("payment_type", ratio(F.col("_total"), F.col("_rows")).alias("avg_order_value")).orderBy(
        F.col("avg_order_value").desc(), F.col("payment_type").asc_nulls_last()
    )


def payment_method_aov_monthly(t: Tables) -> DataFrame:
    """Mean payment value per method and purchase month, over delivered orders; by month."""
    delivered = t.store_orders.where(F.col("order_status") == "delivered").select(
        "order_id", month_start("order_purchase_timestamp").alias("month")
    )
    per_order = t.order_payments.groupBy("order_id", "payment_type").agg(
        F.sum("payment_value").alias("_total"), F.count(F.lit(1)).alias("_rows")
    )
    joined = per_order.join(delivered, "order_id")
    per_cell = joined.groupBy("payment_type", "month").agg(
        F.sum("_total").alias("_total"), F.sum("_rows").alias("_rows")
    )
    return per_cell.select(
        "payment_type", "month", ratio(F.col("_total"), F.col("_rows")).alias("avg_order_value")
    ).orderBy("month", F.col("payment_type").asc_nulls_last())


def payment_method_counts(t: Tables) -> DataFrame:
    """Non-NULL type count per method: the NULL group is present and shows 0."""
    return t.order_payments.groupBy("payment_type").agg(F.count("payment_type").alias("num_payments"))


def payment_method_share(t: Tables) -> DataFrame:
    """Each method's share of payment rows and of payment value, as fractions of the whole."""
    per_type = t.order_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("payment_value").alias("_value")
    )
    # One row per payment method reaches this window, so the single window partition stays tiny.
    everything = Window.partitionBy()
    return per_type.select(
        "payment_type",
        ratio(F.col("_rows"), F.sum("_rows").over(everything)).alias("count_share"),
        ratio(F.col("_value"), F.sum("_value").over(everything)).alias("value_share"),
    )


def payment_installments_profile(t: Tables) -> DataFrame:
    """Per payment method and number of installments: rows, total, mean value and share of the method's value.

    Shows how much of each method's value is paid in instalments, the usual reason
    cards dominate. NULL methods and installment counts are their own groups.
    """
    cells = t.order_payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("num_payments"),
        F.sum("payment_value").alias("_value"),
    )
    # Cells per method are few (installment counts), so this window's partitions are tiny.
    per_type = Window.partitionBy("payment_type")
    return cells.select(
        "payment_type",
        "payment_installments",
        "num_payments",
        F.col("_value").cast("decimal(22,2)").alias("total_value"),
        ratio(F.col("_value"), F.col("num_payments")).alias("avg_value"),
        ratio(F.col("_value"), F.sum("_value").over(per_type)).alias("share_of_type_value"),
    ).orderBy(F.col("payment_type").asc_nulls_last(), F.col("payment_installments").asc_nulls_last())


PAYMENT_INSTALLMENTS_PROFILE_SQL = """
SELECT payment_type, payment_installments, count(*) AS num_payments,
       CAST(sum(payment_value) AS DECIMAL(22,2)) AS total_value,
       CAST(sum(payment_value) AS DOUBLE) / count(*) AS avg_value,
       CASE WHEN sum(sum(payment_value)) OVER (PARTITION BY payment_type) <> 0
            THEN CAST(sum(payment_value) AS DOUBLE)
                 / CAST(sum(sum(payment_value)) OVER (PARTITION BY payment_type) AS DOUBLE) END AS share_of_type_value
FROM order_payments GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

PAYMENT_METHOD_TOTALS_SQL = """
SELECT payment_type, count(*) AS num_payments,
       CAST(sum(payment_value) AS DECIMAL(22,2)) AS total_payment_value
FROM order_payments GROUP BY 1 ORDER BY 3 DESC, 1 NULLS LAST
"""

PAYMENT_METHOD_AOV_SQL = """
SELECT payment_type, CAST(sum(payment_value) AS DOUBLE) / count(*) AS avg_order_value
FROM order_payments GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""

PAYMENT_METHOD_AOV_MONTHLY_SQL = """
SELECT p.payment_type, date_trunc('month', o.order_purchase_timestamp) AS month,
       CAST(sum(p.payment_value) AS DOUBLE) / count(*) AS avg_order_value
FROM order_payments p JOIN store_orders o ON p.order_id = o.order_id
WHERE o.order_status = 'delivered'
GROUP BY 1, 2 ORDER BY 2, 1 NULLS LAST
"""

PAYMENT_METHOD_COUNTS_SQL = """
SELECT payment_type, count(payment_type) AS num_payments FROM order_payments GROUP BY 1
"""

PAYMENT_METHOD_SHARE_SQL = """
SELECT payment_type,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM order_payments) AS count_share,
       CASE WHEN (SELECT sum(payment_value) FROM order_payments) <> 0
            THEN CAST(sum(payment_value) AS DOUBLE) / CAST((SELECT sum(payment_value) FROM order_payments) AS DOUBLE)
       END AS value_share
FROM order_payments GROUP BY 1
"""


def reconcile_order_payments(t: Tables) -> DataFrame:
    """Orders whose payments and item lines with freight don't add up to the same amount.

    A payment that was loaded repeatedly counts once. Orders count whatever their status, also
    those that only one of the two tables knows.
    """
    once = t.order_payments.groupBy("order_id", "payment_sequential").agg(F.max("payment_value").alias("value"))
    paid = once.groupBy("order_id").agg(F.lit(True).alias("_paid"), money_sum("value").alias("payments_total"))
    owed = t.order_items.groupBy("order_id").agg(
        F.lit(True).alias("_owed"), money_sum(F.col("price") + F.col("freight_value")).alias("items_total")
    )
    total = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(22,2)").alias(c)
    both = owed.join(paid, "order_id", "full").select("order_id", "_paid", "_owed", total("items_total"), total("payments_total"))
    problem = (
        F.when(F.col("_paid").isNull(), "no_payment")
        .when(F.col("_owed").isNull(), "no_items")
        .when(F.col("payments_total") < F.col("items_total"), "underpaid")
        .otherwise("overpaid")
    )
    return (
        both.where("payments_total <> items_total")
        .join(t.store_orders.select("order_id", "order_status"), "order_id", "left")
        .select(
            "order_id",
            "order_status",
            "items_total",
            "payments_total",
            (F.col("payments_total") - F.col("items_total")).cast("decimal(22,2)").alias("difference"),
            problem.alias("problem"),
        )
    )


RECONCILE_ORDER_PAYMENTS_SQL = """
WITH once AS (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments),
paid AS (SELECT order_id, sum(payment_value) AS total FROM once GROUP BY order_id),
owed AS (SELECT order_id, sum(price + freight_value) AS total FROM order_items GROUP BY order_id),
sides AS (
    SELECT order_id, paid.order_id AS payer, owed.order_id AS owner,
        CAST(coalesce(owed.total, 0) AS DECIMAL(22,2)) AS items_total,
        CAST(coalesce(paid.total, 0) AS DECIMAL(22,2)) AS payments_total
    FROM owed FULL JOIN paid USING (order_id)
)
SELECT order_id, order_status, items_total, payments_total,
    CAST(payments_total - items_total AS DECIMAL(22,2)) AS difference,
    CASE WHEN payer IS NULL THEN 'no_payment' WHEN owner IS NULL THEN 'no_items'
        WHEN payments_total < items_total THEN 'underpaid' ELSE 'overpaid' END AS problem
FROM sides LEFT JOIN store_orders USING (order_id) WHERE payments_total <> items_total
"""
