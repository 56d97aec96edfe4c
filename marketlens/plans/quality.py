"""Data quality: count rule violations across the raw tables and quarantine broken orders.

Checks that only look at one row are evaluated together in one scan per table and
unpivoted with ``stack``; checks against another table are anti joins; repeated keys
and repeated rows are one grouped aggregation each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.schema import SCHEMAS, Tables
from marketlens.sources.storage import checkpoint_root

DELIVERED_AT = "order_delivered_customer_date"

# Quarantine reasons, in the order they are tested; an order gets the first that applies.
QUARANTINE_REASONS = (
    "missing_customer",
    "delivered_without_date",
    "delivery_before_purchase",
    "no_items",
    "no_payment",
)


def _check(table: str, check: str, failing: DataFrame) -> DataFrame:
    """``failing`` is a one-row frame with column ``n``."""
    return failing.select(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("failing_rows"),
    )


def _row_checks(table: str, df: DataFrame, checks: dict[str, object]) -> DataFrame:
    """Several single-row predicates counted in one pass, returned as one row per check."""
    counted = df.agg(*[F.count_if(pred).alias(f"c{i}") for i, pred in enumerate(checks.values())])
    pairs = ", ".join(f"'{name}', c{i}" for i, name in enumerate(checks))
    unpivoted = counted.selectExpr(f"stack({len(checks)}, {pairs}) AS (check, n)")
    return unpivoted.select(
        F.lit(table).alias("table_name"), "check", F.col("n").cast("long").alias("failing_rows")
    )


def _repeated_key(df: DataFrame, key: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("k"))
    return per_key.agg(F.sum(F.when(F.col("k") > 1, F.col("k"))).alias("n"))


def _repeated_rows(df: DataFrame) -> DataFrame:
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("k"))
    return per_row.agg(F.sum(F.col("k") - 1).alias("n"))


def _orphans(df: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    missing = df.select(key).join(parent.select(F.col(parent_key).alias(key)), key, "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("n"))


def _row_copies(df: DataFrame) -> DataFrame:
    """Distinct rows with ``k``, how many times each occurs: one shuffle serves several checks."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("k"))


def _copies_checks(table: str, copies: DataFrame, orders: DataFrame, null_column: str) -> DataFrame:
    """repeated_row, orphan_order and a NULL check, all from the distinct-row counts of one table."""
    known = orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    flagged = copies.join(known, "order_id", "left")
    counted = flagged.agg(
        F.sum(F.col("k") - 1).alias("c0"),
        F.sum(F.when(F.col("_known").isNull(), F.col("k"))).alias("c1"),
        F.sum(F.when(F.col(null_column).isNull(), F.col("k"))).alias("c2"),
    )
    null_check = "null_type" if null_column == "payment_type" else "null_score"
    unpivoted = counted.selectExpr(f"stack(3, 'repeated_row', c0, 'orphan_order', c1, '{null_check}', c2) AS (check, n)")
    return unpivoted.select(
        F.lit(table).alias("table_name"), "check", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("failing_rows")
    )


def validate_tables(t: Tables) -> DataFrame:
    """One row per (table, check) for the seventeen data-quality checks, zero counts included."""
    orders = t.store_orders
    parts = [
        _check("store_orders", "repeated_key", _repeated_key(orders, "order_id")),
        _check("store_orders", "orphan_customer", _orphans(orders, "customer_id", t.customers, "customer_id")),
        _row_checks(
            "store_orders",
            orders,
            {
                "delivered_without_date": (F.col("order_status") == "delivered") & F.col(DELIVERED_AT).isNull(),
                "delivery_before_purchase": F.col(DELIVERED_AT) < F.col("order_purchase_timestamp"),
                "carrier_before_approval": F.col("order_delivered_carrier_date") < F.col("order_approved_at"),
            },
        ),
        _check("customers", "repeated_key", _repeated_key(t.customers, "customer_id")),
        _check("order_items", "orphan_order", _orphans(t.order_items, "order_id", orders, "order_id")),
        _check("order_items", "orphan_product", _orphans(t.order_items, "product_id", t.products, "product_id")),
        _copies_checks("order_payments", _row_copies(t.order_payments), orders, "payment_type"),
        _copies_checks("order_reviews", _row_copies(t.order_reviews), orders, "review_score"),
        _row_checks("products", t.products, {"null_category": F.col("product_category_name").isNull()}),
        _check(
            "products",
            "untranslated_category",
            _orphans(
                t.products.where(F.col("product_category_name").isNotNull()),
                "product_category_name",
                t.product_category_name_translation,
                "product_category_name",
            ),
        ),
        _check("geolocation", "repeated_row", _repeated_rows(t.geolocation)),
    ]
    return reduce(DataFrame.unionByName, parts)


def _has(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(key).distinct().withColumn(flag, F.lit(True))


def classify_orders(t: Tables) -> DataFrame:
    """Every store_orders row with ``reason``: the first quarantine rule it breaks, or NULL."""
    orders = t.store_orders
    flagged = (
        orders.join(_has(t.customers, "customer_id", "_has_customer"), "customer_id", "left")
        .join(_has(t.order_items, "order_id", "_has_items"), "order_id", "left")
        .join(_has(t.order_payments, "order_id", "_has_payment"), "order_id", "left")
    )
    reason = (
        F.when(F.col("_has_customer").isNull(), "missing_customer")
        .when((F.col("order_status") == "delivered") & F.col(DELIVERED_AT).isNull(), "delivered_without_date")
        .when(F.col(DELIVERED_AT) < F.col("order_purchase_timestamp"), "delivery_before_purchase")
        .when(F.col("_has_items").isNull(), "no_items")
        .when(F.col("_has_payment").isNull(), "no_payment")
    )
    columns = [f.name for f in SCHEMAS["store_orders"].fields]
    return flagged.select(*columns, reason.alias("reason"))


def quarantine_invalid_orders(t: Tables, clean_target: str, quarantine_target: str) -> DataFrame:
    """Write clean orders and quarantined ``(order_id, reason)`` rows; returns the quarantine table.

    The classification is checkpointed once, so both tables come from the same pass
    and together hold every order exactly once.
    """
    checkpoint_root(t.store_orders.sparkSession)
    classified = classify_orders(t).checkpoint(eager=True)
    columns = [f.name for f in SCHEMAS["store_orders"].fields]
    classified.where(F.col("reason").isNull()).select(*columns).write.mode("overwrite").parquet(clean_target)
    classified.where(F.col("reason").isNotNull()).select("order_id", "reason").write.mode("overwrite").parquet(
        quarantine_target
    )
    return classified.sparkSession.read.parquet(quarantine_target)


VALIDATE_TABLES_SQL = """
SELECT 'store_orders' AS table_name, 'repeated_key' AS "check",
       CAST(coalesce((SELECT sum(k) FROM (SELECT count(*) AS k FROM store_orders GROUP BY order_id) WHERE k > 1), 0) AS BIGINT) AS failing_rows
UNION ALL SELECT 'store_orders', 'orphan_customer',
       (SELECT count(*) FROM store_orders o WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id))
UNION ALL SELECT 'store_orders', 'delivered_without_date',
       (SELECT count(*) FROM store_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL)
UNION ALL SELECT 'store_orders', 'delivery_before_purchase',
       (SELECT count(*) FROM store_orders WHERE order_delivered_customer_date < order_purchase_timestamp)
UNION ALL SELECT 'store_orders', 'carrier_before_approval',
       (SELECT count(*) FROM store_orders WHERE order_delivered_carrier_date < order_approved_at)
UNION ALL SELECT 'customers', 'repeated_key',
       CAST(coalesce((SELECT sum(k) FROM (SELECT count(*) AS k FROM customers GROUP BY customer_id) WHERE k > 1), 0) AS BIGINT)
UNION ALL SELECT 'order_items', 'orphan_order',
       (SELECT count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = i.order_id))
UNION ALL SELECT 'order_items', 'orphan_product',
       (SELECT count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
UNION ALL SELECT 'order_payments', 'repeated_row',
       (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments))
UNION ALL SELECT 'order_payments', 'orphan_order',
       (SELECT count(*) FROM order_payments p WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = p.order_id))
UNION ALL SELECT 'order_payments', 'null_type', (SELECT count(*) FROM order_payments WHERE payment_type IS NULL)
UNION ALL SELECT 'order_reviews', 'repeated_row',
       (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews))
UNION ALL SELECT 'order_reviews', 'orphan_order',
       (SELECT count(*) FROM order_reviews r WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = r.order_id))
UNION ALL SELECT 'order_reviews', 'null_score', (SELECT count(*) FROM order_reviews WHERE review_score IS NULL)
UNION ALL SELECT 'products', 'null_category', (SELECT count(*) FROM products WHERE product_category_name IS NULL)
UNION ALL SELECT 'products', 'untranslated_category',
       (SELECT count(*) FROM products p WHERE p.product_category_name IS NOT NULL AND NOT EXISTS
          (SELECT 1 FROM product_category_name_translation t WHERE t.product_category_name = p.product_category_name))
UNION ALL SELECT 'geolocation', 'repeated_row',
       (SELECT count(*) FROM geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation))
"""

QUARANTINE_INVALID_ORDERS_SQL = """
SELECT order_id, reason FROM (
  SELECT o.order_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id) THEN 'missing_customer'
         WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NULL THEN 'delivered_without_date'
         WHEN o.order_delivered_customer_date < o.order_purchase_timestamp THEN 'delivery_before_purchase'
         WHEN NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id) THEN 'no_items'
         WHEN NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id) THEN 'no_payment'
    END AS reason
  FROM store_orders o) WHERE reason IS NOT NULL
"""
