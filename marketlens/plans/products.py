"""Category performance: revenue, quantities and payment totals per English category.

Categories come from an inner lookup join, so products with a NULL or untranslated
category drop out; labels pass through exactly as stored. Item lines are summed per product
before they meet the products, so a product with a large share of all lines is one row there.

The payment-credited figures (``category_sales``, ``top_categories``) give every item
line of an order the order's whole payment total, by definition of these reports. Rather
than materialising the items-by-payments join, payments are summed per order and
each item line meets its order's single total row, so the credit per line is the order's
total and no items-by-payments rows are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import SUM_MONEY, money_sum, ratio
from marketlens.functions.time import month_start, whole_days
from marketlens.operators.joins import payment_totals, translate_categories, with_category
from marketlens.schema import Tables

CATEGORY = "product_category_name_english"


def categorised_items(t: Tables, *columns: str) -> DataFrame:
    """Item lines with their English category; ``columns`` are the item columns to keep."""
    items = t.order_items.select("product_id", *columns)
    return translate_categories(with_category(items, t.products), t.product_category_name_translation)


def labelled_products(t: Tables, per_product: DataFrame) -> DataFrame:
    """Rows summed per product, with each product's English category."""
    return translate_categories(with_category(per_product, t.products), t.product_category_name_translation)


def category_sales(t: Tables) -> DataFrame:
    """Payment total per English category, each order's payments credited once per item line."""
    paid = payment_totals(t.order_payments.select("order_id", "payment_value")).select("order_id", "paid")
    lines = t.order_items.select("order_id", "product_id").join(paid, "order_id")
    per_product = lines.groupBy("product_id").agg(F.sum("paid").alias("paid"))
    return (
        labelled_products(t, per_product)
        .groupBy(CATEGORY)
        .agg(F.sum("paid").cast(SUM_MONEY).alias("total_sales"))
        .orderBy(F.col("total_sales").desc(), F.col(CATEGORY).asc())
    )


def top_categories(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` categories with the highest payment-credited totals; ties by label."""
    return category_sales(t).limit(n)


def category_performance(t: Tables, n: int = 10) -> DataFrame:
    """Top ``n`` categories by item revenue over delivered orders, with the summed line numbers.

    ``total_quantity`` sums ``order_item_id``: an order with lines 1, 2 and 3 adds 6.
    """
    delivered = t.store_orders.where(F.col("order_status") == "delivered").select("order_id")
    items = t.order_items.select("order_id", "product_id", "order_item_id", "price").join(
        delivered, "order_id", "left_semi"
    )
    per_product = items.groupBy("product_id").agg(
        F.sum("price").alias("_price"), F.sum(F.col("order_item_id").cast("long")).alias("_quantity")
    )
    per_category = labelled_products(t, per_product).groupBy(F.col(CATEGORY).alias("category")).agg(
        money_sum("_price").alias("total_revenue"), F.sum("_quantity").alias("total_quantity")
    )
    return per_category.orderBy(
        F.col("total_revenue").desc(), F.col("total_quantity").desc(), F.col("category").asc()
    ).limit(n)


def category_monthly_sales(t: Tables) -> DataFrame:
    """Item revenue and item lines per English category and purchase month, any status."""
    orders = t.store_orders.select("order_id", month_start("order_purchase_timestamp").alias("month"))
    lines = t.order_items.select("order_id", "product_id", "price").join(orders, "order_id")
    per_product = lines.groupBy("product_id", "month").agg(
        F.sum("price").alias("_price"), F.count(F.lit(1)).alias("_lines")
    )
    return labelled_products(t, per_product).groupBy(F.col(CATEGORY).alias("category"), "month").agg(
        money_sum("_price").alias("revenue"), F.sum("_lines").alias("item_lines")
    )


def delivery_time_by_category(t: Tables) -> DataFrame:
    """Per English category: delivered orders containing it, their mean whole delivery days and late share.

    An order counts once per category it contains, however many of its lines are in
    that category, so large orders do not outweigh small ones. Only delivered orders
    with a delivery date count; late means delivered after the estimated date.
    """
    delivered = t.store_orders.where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "order_id",
        whole_days("order_purchase_timestamp", "order_delivered_customer_date").alias("_days"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("_late"),
    )
    pairs = categorised_items(t, "order_id").select("order_id", CATEGORY).distinct()
    joined = pairs.join(delivered, "order_id")
    per_category = joined.groupBy(F.col(CATEGORY).alias("category")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("_days").alias("_days"),
        F.count_if("_late").alias("_late"),
    )
    return per_category.select(
        "category",
        "delivered_orders",
        ratio(F.col("_days"), F.col("delivered_orders")).alias("avg_delivery_days"),
        ratio(F.col("_late"), F.col("delivered_orders")).alias("late_rate"),
    ).orderBy(F.col("avg_delivery_days").desc(), "category")


_CATEGORY_JOIN = """
FROM order_items i
JOIN products pr ON i.product_id = pr.product_id
JOIN product_category_name_translation tr ON pr.product_category_name = tr.product_category_name
"""

CATEGORY_SALES_SQL = f"""
SELECT tr.product_category_name_english, CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS total_sales
{_CATEGORY_JOIN}
JOIN order_payments p ON i.order_id = p.order_id
GROUP BY 1 ORDER BY 2 DESC, 1
"""

TOP_CATEGORIES_SQL = f"""
SELECT tr.product_category_name_english, CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS total_sales
{_CATEGORY_JOIN}
JOIN order_payments p ON i.order_id = p.order_id
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

CATEGORY_PERFORMANCE_SQL = f"""
SELECT tr.product_category_name_english AS category,
       CAST(sum(i.price) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(i.order_item_id) AS BIGINT) AS total_quantity
{_CATEGORY_JOIN}
JOIN store_orders o ON i.order_id = o.order_id
WHERE o.order_status = 'delivered'
GROUP BY 1 ORDER BY 2 DESC, 3 DESC, 1 LIMIT 10
"""

CATEGORY_MONTHLY_SALES_SQL = f"""
SELECT tr.product_category_name_english AS category,
       date_trunc('month', o.order_purchase_timestamp) AS month,
       CAST(sum(i.price) AS DECIMAL(22,2)) AS revenue, count(*) AS item_lines
{_CATEGORY_JOIN}
JOIN store_orders o ON i.order_id = o.order_id
GROUP BY 1, 2
"""

DELIVERY_TIME_BY_CATEGORY_SQL = f"""
WITH pairs AS (SELECT DISTINCT i.order_id, tr.product_category_name_english AS category {_CATEGORY_JOIN}),
d AS (
  SELECT order_id,
         sign(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
           * (abs(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) // 86400000000) AS days,
         order_delivered_customer_date > order_estimated_delivery_date AS late
  FROM store_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
SELECT category, count(*) AS delivered_orders, CAST(sum(days) AS DOUBLE) / count(*) AS avg_delivery_days,
       CAST(count(*) FILTER (WHERE late) AS DOUBLE) / count(*) AS late_rate
FROM pairs JOIN d ON pairs.order_id = d.order_id
GROUP BY 1 ORDER BY 3 DESC, 1
"""


def products_bought_together(t: Tables) -> DataFrame:
    """Pairs of products with common orders, and how far chance alone would explain them.

    ``lift`` is the number of common orders over the number expected if products were
    bought independently. An order's products meet each other within the order only.
    """
    held = t.order_items.select("order_id", "product_id").distinct()
    orders = held.groupBy("product_id").agg(F.count("*").alias("n"))
    every = t.order_items.agg(F.count_distinct("order_id").alias("every"))
    pairs = (
        held.toDF("order_id", "product_a")
        .join(held.toDF("order_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    counted = pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together").cast("double") * F.col("every") / expected
    return counted.join(F.broadcast(every)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_items),
counts AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
    any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
    CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM order_items)
        / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN counts x ON x.product_id = a.product_id JOIN counts y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""
