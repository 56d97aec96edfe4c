"""Customer behaviour: purchase frequency, order value, repeat buying, lifetime value, satisfaction.

A ``customer_id`` belongs to one order's buyer; the person behind it is
``customer_unique_id``. Per-order facts (payment rows, item lines) are aggregated on
``order_id`` before they meet the order and customer tables, so each join is 1:1 on
its key and the person-level aggregation only sees one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import SUM_MONEY, ordered_double_sum, ratio
from marketlens.functions.time import month_start, whole_days
from marketlens.operators.joins import payment_totals
from marketlens.schema import Tables

PURCHASED = "order_purchase_timestamp"


def purchase_frequency(t: Tables) -> DataFrame:
    """Joined payment rows per person (not orders: a three-part payment counts three); most first."""
    rows = payment_totals(t.order_payments.select("order_id", "payment_value")).select("order_id", "payment_rows")
    per_id = rows.join(t.store_orders.select("order_id", "customer_id"), "order_id").groupBy("customer_id").agg(
        F.sum("payment_rows").alias("_rows")
    )
    people = t.customers.select("customer_id", "customer_unique_id")
    per_person = per_id.join(people, "customer_id").groupBy("customer_unique_id").agg(
        F.sum("_rows").alias("purchases_frequency")
    )
    return per_person.orderBy(F.col("purchases_frequency").desc(), "customer_unique_id")


def order_value(t: Tables) -> DataFrame:
    """Per order with items: item total with freight, number of item lines, and their mean."""
    items = t.order_items.select("order_id", (F.col("price") + F.col("freight_value")).alias("_value"))
    known = items.join(t.store_orders.select("order_id"), "order_id", "left_semi")
    per_order = known.groupBy("order_id").agg(
        F.sum("_value").alias("order_total_value"), F.count(F.lit(1)).alias("number_of_orders")
    )
    return per_order.withColumn("aov", ratio(F.col("order_total_value"), F.col("number_of_orders")))


def _item_rows_per_person(t: Tables) -> DataFrame:
    lines = t.order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    per_id = lines.join(t.store_orders.select("order_id", "customer_id"), "order_id").groupBy("customer_id").agg(
        F.sum("_lines").alias("_lines")
    )
    people = t.customers.select("customer_id", "customer_unique_id")
    return per_id.join(people, "customer_id").groupBy("customer_unique_id").agg(F.sum("_lines").alias("n"))


def repeat_customer_ratio(t: Tables) -> DataFrame:
    """Share of joined item rows held by persons with more than one item row.

    One order with two item lines already makes its buyer a repeat customer.
    """
    n = _item_rows_per_person(t)
    return n.agg(
        ratio(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)), F.sum("n")).alias(
            "repeat_customer_ratio"
        )
    )


def state_lifetime_value(t: Tables) -> DataFrame:
    """Per customer state: orders, spend, mean payment row, purchase span and lifetime value.

    ``customer_lifetime_value = (total_spent / number_of_orders) * (customer_lifetime_days / 30)``.
    """
    paid = payment_totals(t.order_payments.select("order_id", "payment_value"))
    orders = t.store_orders.select("order_id", "customer_id", PURCHASED).join(paid, "order_id")
    located = orders.join(t.customers.select("customer_id", "customer_state"), "customer_id")
    per_state = located.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("number_of_orders"),
        F.sum("paid").cast(SUM_MONEY).alias("total_spent"),
        F.sum("payment_rows").alias("_rows"),
        F.min(PURCHASED).alias("_first"),
        F.max(PURCHASED).alias("_last"),
    )
    days = whole_days("_first", "_last")
    clv = ratio(F.col("total_spent"), F.col("number_of_orders")) * (days.cast("double") / F.lit(30.0))
    return per_state.select(
        "customer_state",
        "number_of_orders",
        "total_spent",
        ratio(F.col("total_spent"), F.col("_rows")).alias("avg_order_value"),
        days.alias("customer_lifetime_days"),
        clv.alias("customer_lifetime_value"),
    )


def avg_lifetime_value(t: Tables) -> DataFrame:
    """Plain mean over states of the state lifetime value; every state weighs the same.

    States are few, so their values are summed in ascending order for a reproducible double.
    """
    values = state_lifetime_value(t).select("customer_lifetime_value")
    return values.agg(
        F.when(
            F.count("customer_lifetime_value") > 0,
            ordered_double_sum(F.collect_list("customer_lifetime_value")) / F.count("customer_lifetime_value"),
        ).alias("avg_lifetime_value")
    )


def monthly_satisfaction(t: Tables) -> DataFrame:
    """Mean review score and scored responses per month of review creation."""
    scored = t.order_reviews.where(F.col("review_score").isNotNull())
    per_order = scored.groupBy("order_id", month_start("review_creation_date").alias("month_reviewed")).agg(
        F.sum("review_score").alias("_score"), F.count(F.lit(1)).alias("_responses")
    )
    known = per_order.join(t.store_orders.select("order_id"), "order_id", "left_semi")
    per_month = known.groupBy("month_reviewed").agg(
        F.sum("_score").alias("_score"), F.sum("_responses").alias("num_responses")
    )
    return per_month.select(
        "month_reviewed", ratio(F.col("_score"), F.col("num_responses")).alias("avg_review_score"), "num_responses"
    ).orderBy("month_reviewed")


def customer_growth(t: Tables) -> DataFrame:
    """Orders with a customers row per purchase month (not distinct or first-time buyers)."""
    orders = t.store_orders.select("customer_id", month_start(PURCHASED).alias("month"))
    known = orders.join(t.customers.select("customer_id"), "customer_id", "left_semi")
    return known.groupBy("month").agg(F.count(F.lit(1)).alias("num_customers"))


def person_repeat_rate(t: Tables) -> DataFrame:
    """Share of persons with two or more distinct orders, counted by person."""
    per_id = t.store_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    people = t.customers.select("customer_id", "customer_unique_id")
    per_person = per_id.join(people, "customer_id").groupBy("customer_unique_id").agg(
        F.sum("_orders").alias("_orders")
    )
    summary = per_person.agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(F.col("_orders") >= 2).alias("repeat_persons")
    )
    return summary.withColumn("repeat_rate", ratio(F.col("repeat_persons"), F.col("persons")))


PURCHASE_FREQUENCY_SQL = """
SELECT c.customer_unique_id, count(*) AS purchases_frequency
FROM order_payments p JOIN store_orders o ON p.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
GROUP BY 1 ORDER BY 2 DESC, 1
"""

ORDER_VALUE_SQL = """
SELECT i.order_id, CAST(sum(i.price + i.freight_value) AS DECIMAL(23,2)) AS order_total_value,
       count(*) AS number_of_orders,
       CAST(sum(i.price + i.freight_value) AS DOUBLE) / count(*) AS aov
FROM store_orders o JOIN order_items i ON o.order_id = i.order_id
GROUP BY 1
"""

REPEAT_CUSTOMER_RATIO_SQL = """
WITH n AS (
  SELECT c.customer_unique_id, count(*) AS n
  FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id
  JOIN order_items i ON o.order_id = i.order_id GROUP BY 1)
SELECT CASE WHEN sum(n) > 0 THEN CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS DOUBLE) / sum(n) END
       AS repeat_customer_ratio
FROM n
"""

_STATE_LTV = """
WITH j AS (
  SELECT c.customer_state, o.order_id, o.order_purchase_timestamp AS ts, p.payment_value AS v
  FROM store_orders o JOIN order_payments p ON o.order_id = p.order_id
  JOIN customers c ON o.customer_id = c.customer_id),
s AS (
  SELECT customer_state, count(DISTINCT order_id) AS number_of_orders,
         CAST(sum(v) AS DECIMAL(22,2)) AS total_spent,
         CAST(sum(v) AS DOUBLE) / count(*) AS avg_order_value,
         CAST(sign(epoch_us(max(ts)) - epoch_us(min(ts))) * (abs(epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000)
              AS BIGINT) AS customer_lifetime_days
  FROM j GROUP BY 1)
"""

STATE_LIFETIME_VALUE_SQL = (
    _STATE_LTV
    + """
SELECT *, CAST(total_spent AS DOUBLE) / number_of_orders * (CAST(customer_lifetime_days AS DOUBLE) / 30.0::DOUBLE)
          AS customer_lifetime_value
FROM s
"""
)

AVG_LIFETIME_VALUE_SQL = (
    _STATE_LTV
    + """
SELECT list_reduce(list_sort(list(CAST(total_spent AS DOUBLE) / number_of_orders
                                  * (CAST(customer_lifetime_days AS DOUBLE) / 30.0::DOUBLE))),
                   lambda a, b: a + b) / count(*) AS avg_lifetime_value
FROM s
"""
)

MONTHLY_SATISFACTION_SQL = """
SELECT date_trunc('month', r.review_creation_date) AS month_reviewed,
       CAST(sum(r.review_score) AS DOUBLE) / count(*) AS avg_review_score, count(*) AS num_responses
FROM store_orders o JOIN order_reviews r ON o.order_id = r.order_id
WHERE r.review_score IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

CUSTOMER_GROWTH_SQL = """
SELECT date_trunc('month', o.order_purchase_timestamp) AS month, count(c.customer_id) AS num_customers
FROM customers c JOIN store_orders o ON c.customer_id = o.customer_id
GROUP BY 1
"""

PERSON_REPEAT_RATE_SQL = """
WITH p AS (
  SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS k
  FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id GROUP BY 1)
SELECT count(*) AS persons, count(*) FILTER (WHERE k >= 2) AS repeat_persons,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE k >= 2) AS DOUBLE) / count(*) END AS repeat_rate
FROM p
"""


def customer_cohort_retention(t: Tables) -> DataFrame:
    """Per month of a person's first order and month since: persons who ordered, and payments.

    Orders are reduced to one row per person and month before cohorts are formed.
    """
    paid = payment_totals(t.order_payments.select("order_id", "payment_value"))
    people = t.customers.select("customer_id", "customer_unique_id")
    orders = t.store_orders.select("order_id", "customer_id", month_start(PURCHASED).alias("month"))
    monthly = (
        orders.join(people, "customer_id")
        .join(paid, "order_id", "left")
        .groupBy("customer_unique_id", "month")
        .agg(F.sum("paid").alias("paid"))
    )
    first = monthly.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = (
        monthly.join(first, "customer_unique_id")
        .groupBy("cohort_month", since.cast("int").alias("months_since"))
        .agg(F.count("*").alias("active_persons"), F.sum("paid").cast("decimal(22,2)").alias("payment_total"))
    )
    size = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return active.join(size, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_persons",
        ratio(F.col("active_persons"), F.col("cohort_size")).alias("retention"),
        "payment_total",
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH bought AS (
    SELECT customer_unique_id AS person, order_id, date_trunc('month', order_purchase_timestamp)::TIMESTAMP AS month
    FROM store_orders JOIN customers USING (customer_id)
), cohorts AS (SELECT person, min(month) AS cohort_month FROM bought GROUP BY person),
paid AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
    any_value(cohort_size) AS cohort_size, count(DISTINCT person) AS active_persons,
    CAST(count(DISTINCT person) AS DOUBLE) / any_value(cohort_size) AS retention,
    CAST(sum(paid) AS DECIMAL(22,2)) AS payment_total
FROM bought JOIN cohorts USING (person) JOIN sizes USING (cohort_month) LEFT JOIN paid USING (order_id)
GROUP BY cohort_month, months_since
"""
