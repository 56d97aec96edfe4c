"""Regional breakdowns by geolocation state, reproducing the zip-prefix fan-out exactly.

Customers meet geolocation on the zip prefix, and a prefix has many location rows
(repeated rows too), so the reports' row-by-row join counts an order once per
matching location row. Here geolocation is first reduced to ``(prefix, state, w)``
and the order-side facts are aggregated per prefix; a count then becomes ``sum(n * w)``
and a sum ``sum(x * w)``. The result equals the row-by-row join, but the shuffle holds
one row per prefix instead of orders times location rows, and a hot prefix is
collapsed by partial aggregation before it can skew a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import SUM_MONEY, ratio, round_share_half_up
from marketlens.functions.time import age_hours, whole_days
from marketlens.operators.joins import translate_categories, with_category, zip_weights
from marketlens.plans.fulfilment import avg_delivery_days, delivered_orders
from marketlens.schema import Tables

ZIP = "customer_zip_code_prefix"
GEO_ZIP = "geolocation_zip_code_prefix"
PURCHASED = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"


def geolocation_zip_weights(t: Tables) -> DataFrame:
    """One row per (zip prefix, state) pair of geolocation with ``w``, its number of rows."""
    return zip_weights(t.geolocation)


def _weights(t: Tables) -> DataFrame:
    """Zip weights keyed like the customers' prefix.

    No broadcast hint: the weights are an aggregate whose size is only known after it
    runs, so adaptive execution broadcasts them when the materialised stage is small
    and keeps a shuffle join otherwise.
    """
    return zip_weights(t.geolocation).withColumnRenamed(GEO_ZIP, ZIP)


def _with_zip(t: Tables, orders: DataFrame, *customer_columns: str) -> DataFrame:
    customers = t.customers.select("customer_id", ZIP, *customer_columns)
    return orders.join(customers, "customer_id")


def _item_totals_per_zip(t: Tables) -> DataFrame:
    """Per customer zip prefix: joined item lines, lines of known persons, and the price sum."""
    items = t.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("price").alias("_price")
    )
    orders = t.store_orders.select("order_id", "customer_id").join(items, "order_id")
    located = _with_zip(t, orders, "customer_unique_id")
    return located.groupBy(ZIP).agg(
        F.sum("_lines").alias("_lines"),
        F.sum(F.when(F.col("customer_unique_id").isNotNull(), F.col("_lines"))).alias("_known"),
        F.sum("_price").alias("_price"),
    )


def _per_state_item_totals(t: Tables) -> DataFrame:
    weighted = _item_totals_per_zip(t).join(_weights(t), ZIP)
    return weighted.groupBy(F.col("geolocation_state").alias("state")).agg(
        F.coalesce(F.sum(F.col("_known") * F.col("w")), F.lit(0)).cast("long").alias("num_customers"),
        F.sum(F.col("_lines") * F.col("w")).cast("long").alias("num_orders"),
        F.sum(F.col("_price") * F.col("w")).cast(SUM_MONEY).alias("total_sales"),
    )


def state_sales(t: Tables) -> DataFrame:
    """Joined item rows and item revenue per geolocation state, the fan-out included; top sales first."""
    return (
        _per_state_item_totals(t)
        .select("state", "num_orders", "total_sales")
        .orderBy(F.col("total_sales").desc(), "state")
    )


def customer_density(t: Tables) -> DataFrame:
    """Per geolocation state: joined rows with a known person, joined item rows and item revenue."""
    return _per_state_item_totals(t).orderBy(F.col("num_customers").desc(), "state")


def state_delivery_time(t: Tables) -> DataFrame:
    """Fan-out-weighted mean of whole purchase-to-delivery days of delivered orders per state; fastest first."""
    orders = delivered_orders(t).select("customer_id", whole_days(PURCHASED, DELIVERED_AT).alias("_days"))
    per_zip = _with_zip(t, orders).groupBy(ZIP).agg(
        F.sum("_days").alias("_days"), F.count("_days").alias("_known")
    )
    weighted = per_zip.join(_weights(t), ZIP)
    per_state = weighted.groupBy(F.col("geolocation_state").alias("state")).agg(
        F.sum(F.col("_days") * F.col("w")).alias("_days"), F.sum(F.col("_known") * F.col("w")).alias("_known")
    )
    return per_state.select("state", ratio(F.col("_days"), F.col("_known")).alias("avg_delivery_time_days")).orderBy(
        F.col("avg_delivery_time_days").asc_nulls_last(), "state"
    )


def _state_category_totals(t: Tables) -> DataFrame:
    items = t.order_items.select("order_id", "product_id", "price")
    orders = t.store_orders.select("order_id", "customer_id")
    per_zip = _with_zip(t, items.join(orders, "order_id")).groupBy(ZIP, "product_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("price").alias("_price")
    )
    weighted = with_category(per_zip.join(_weights(t), ZIP), t.products)
    labelled = translate_categories(weighted, t.product_category_name_translation)
    category = F.col("product_category_name_english").alias("category")
    return labelled.groupBy(F.col("geolocation_state").alias("state"), category).agg(
        F.sum(F.col("_lines") * F.col("w")).cast("long").alias("num_orders"),
        F.sum(F.col("_price") * F.col("w")).cast(SUM_MONEY).alias("total_sales"),
    )


def state_category_sales(t: Tables) -> DataFrame:
    """Joined item rows and item revenue per geolocation state and English category."""
    return _state_category_totals(t).orderBy("state", F.col("total_sales").desc(), "category")


def state_category_share(t: Tables) -> DataFrame:
    """Each category's share of its state's revenue and item rows, rounded half away from zero.

    The window runs over the already aggregated state-by-category rows.
    """
    per_state = Window.partitionBy("state")
    totals = _state_category_totals(t)
    return totals.select(
        "state",
        "category",
        "num_orders",
        "total_sales",
        round_share_half_up(F.col("total_sales"), F.sum("total_sales").over(per_state), unit=100).alias(
            "sales_percentage"
        ),
        round_share_half_up(F.col("num_orders"), F.sum("num_orders").over(per_state)).alias("orders_percentage"),
    ).orderBy("state", F.col("total_sales").desc(), "category")


def top_zip_prefixes(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` (state, zip prefix) pairs with the most joined order rows; ties by state, then prefix."""
    per_zip = _with_zip(t, t.store_orders.select("customer_id")).groupBy(ZIP).agg(
        F.count(F.lit(1)).alias("_orders")
    )
    weighted = per_zip.join(_weights(t), ZIP).select(
        F.col("geolocation_state").alias("state"),
        F.col(ZIP).alias(GEO_ZIP),
        (F.col("_orders") * F.col("w")).alias("total_orders"),
    )
    return weighted.orderBy(F.col("total_orders").desc(), "state", GEO_ZIP).limit(n)


def state_customers(t: Tables, prefix: str = "BR-") -> DataFrame:
    """Customers per prefixed geolocation state code; a prefix in two states counts in both.

    ``customer_id`` is a key and has one zip prefix, so counts per prefix add up exactly.
    """
    pairs = _weights(t).select(ZIP, "geolocation_state")
    per_zip = t.customers.groupBy(ZIP).agg(F.count("customer_id").alias("_customers"))
    per_state = per_zip.join(pairs, ZIP).groupBy("geolocation_state").agg(F.sum("_customers").alias("num_customers"))
    return per_state.select("num_customers", F.concat(F.lit(prefix), F.col("geolocation_state")).alias("state"))


def region_delivery_hours(t: Tables, prefix: str = "BR-") -> DataFrame:
    """Distinct (prefixed state, calendar-age delivery hours) pairs over delivered orders."""
    orders = delivered_orders(t).select("customer_id", age_hours(PURCHASED, DELIVERED_AT).alias("delivery_hours"))
    pairs = _weights(t).select(ZIP, "geolocation_state")
    located = _with_zip(t, orders).select(ZIP, "delivery_hours").distinct().join(pairs, ZIP)
    return located.select(
        F.concat(F.lit(prefix), F.col("geolocation_state")).alias("region"), "delivery_hours"
    ).distinct()


def fast_delivery_states(t: Tables, max_days: float | None = None) -> DataFrame:
    """States whose fan-out mean delivery days are strictly below ``max_days`` (default: overall mean)."""
    threshold = F.lit(float(max_days)) if max_days is not None else avg_delivery_days(t).scalar()
    return (
        state_delivery_time(t)
        .where(F.col("avg_delivery_time_days").isNotNull() & (F.col("avg_delivery_time_days") < threshold))
        .orderBy("avg_delivery_time_days", "state")
    )


_GEO_ITEMS = """
FROM store_orders o JOIN order_items i ON o.order_id = i.order_id
JOIN customers c ON o.customer_id = c.customer_id
JOIN geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
"""

STATE_SALES_SQL = f"""
SELECT g.geolocation_state AS state, count(*) AS num_orders, CAST(sum(i.price) AS DECIMAL(22,2)) AS total_sales
{_GEO_ITEMS} GROUP BY 1 ORDER BY 3 DESC, 1
"""

CUSTOMER_DENSITY_SQL = f"""
SELECT g.geolocation_state AS state, count(c.customer_unique_id) AS num_customers, count(*) AS num_orders,
       CAST(sum(i.price) AS DECIMAL(22,2)) AS total_sales
{_GEO_ITEMS} GROUP BY 1 ORDER BY 2 DESC, 1
"""

STATE_DELIVERY_TIME_SQL = """
SELECT g.geolocation_state AS state,
       CAST(sum(sign(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp))
                * (abs(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) // 86400000000))
            AS DOUBLE) / nullif(count(o.order_delivered_customer_date), 0) AS avg_delivery_time_days
FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id
JOIN geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
WHERE o.order_status = 'delivered'
GROUP BY 1 ORDER BY 2 ASC NULLS LAST, 1
"""

_STATE_CATEGORY = f"""
SELECT g.geolocation_state AS state, tr.product_category_name_english AS category,
       count(*) AS num_orders, CAST(sum(i.price) AS DECIMAL(22,2)) AS total_sales
{_GEO_ITEMS}
JOIN products pr ON i.product_id = pr.product_id
JOIN product_category_name_translation tr ON pr.product_category_name = tr.product_category_name
GROUP BY 1, 2
"""

STATE_CATEGORY_SALES_SQL = _STATE_CATEGORY + " ORDER BY 1, 4 DESC, 2"

STATE_CATEGORY_SHARE_SQL = f"""
WITH s AS ({_STATE_CATEGORY}),
w AS (SELECT *, CAST(total_sales * 100 AS HUGEINT) AS a,
             CAST(sum(total_sales) OVER (PARTITION BY state) * 100 AS HUGEINT) AS b,
             CAST(num_orders AS HUGEINT) AS na,
             CAST(sum(num_orders) OVER (PARTITION BY state) AS HUGEINT) AS nb FROM s)
SELECT state, category, num_orders, total_sales,
       CASE WHEN b <> 0 THEN CAST(CAST((200 * a + b) // (2 * b) AS DECIMAL(20,0)) / 100 AS DECIMAL(5,2)) END
         AS sales_percentage,
       CASE WHEN nb <> 0 THEN CAST(CAST((200 * na + nb) // (2 * nb) AS DECIMAL(20,0)) / 100 AS DECIMAL(5,2)) END
         AS orders_percentage
FROM w ORDER BY 1, 4 DESC, 2
"""

TOP_ZIP_PREFIXES_SQL = """
SELECT g.geolocation_state AS state, g.geolocation_zip_code_prefix, count(*) AS total_orders
FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id
JOIN geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10
"""

STATE_CUSTOMERS_SQL = """
SELECT count(DISTINCT c.customer_id) AS num_customers, 'BR-' || g.geolocation_state AS state
FROM customers c JOIN geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
GROUP BY g.geolocation_state
"""

REGION_DELIVERY_HOURS_SQL = """
SELECT DISTINCT 'BR-' || g.geolocation_state AS region,
       CASE WHEN o.order_delivered_customer_date IS NULL THEN NULL
            WHEN o.order_delivered_customer_date < o.order_purchase_timestamp
            THEN -epoch(age(o.order_purchase_timestamp, o.order_delivered_customer_date)) / 3600.0
            ELSE epoch(age(o.order_delivered_customer_date, o.order_purchase_timestamp)) / 3600.0 END AS delivery_hours
FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id
JOIN geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
WHERE o.order_status = 'delivered'
"""

GEOLOCATION_ZIP_WEIGHTS_SQL = """
SELECT geolocation_zip_code_prefix, geolocation_state, count(*) AS w FROM geolocation GROUP BY 1, 2
"""

FAST_DELIVERY_STATES_SQL = """
WITH d AS (
  SELECT g.geolocation_state AS state,
         CAST(sum(sign(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp))
                  * (abs(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) // 86400000000))
              AS DOUBLE) / nullif(count(o.order_delivered_customer_date), 0) AS avg_delivery_time_days
  FROM store_orders o JOIN customers c ON o.customer_id = c.customer_id
  JOIN geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
  WHERE o.order_status = 'delivered' GROUP BY 1),
m AS (
  SELECT CAST(sum(sign(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
                  * (abs(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) // 86400000000))
              AS DOUBLE) / nullif(count(*), 0) AS t
  FROM store_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
SELECT state, avg_delivery_time_days FROM d, m
WHERE avg_delivery_time_days IS NOT NULL AND avg_delivery_time_days < m.t
ORDER BY 2, 1
"""
