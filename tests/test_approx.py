"""Approximate analytics checked against exact brute-force answers within their stated bounds."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from marketlens.functions.time import elapsed_days, month_start
from marketlens.plans import approx
from marketlens.sources.files import read_tables


def test_distinct_persons_within_three_percent(spark, data_root):
    t = read_tables(spark, os.path.join(data_root, "sf0.01"))
    exact = (
        t.store_orders.join(t.customers, "customer_id")
        .groupBy(month_start("order_purchase_timestamp").alias("month"))
        .agg(F.count_distinct("customer_unique_id").alias("exact"))
    )
    both = approx.approx_distinct_persons_by_month(t).join(exact, "month", "full")
    for row in both.collect():
        assert row.persons_estimate is not None and row.exact is not None
        assert abs(row.persons_estimate - row.exact) <= max(2, 0.03 * row.exact)


def test_delivery_quantiles_are_observed_values_of_the_right_rank(spark, data_root):
    t = read_tables(spark, os.path.join(data_root, "sf0.01"))
    got = {r.customer_state: r for r in approx.approx_delivery_days_quantiles(t).collect()}
    days = (
        t.store_orders.where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
        .join(t.customers, "customer_id")
        .select("customer_state", elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias("d"))
        .groupBy("customer_state").agg(F.sort_array(F.collect_list("d")).alias("values"))
    )
    for row in days.collect():
        values, n = row["values"], len(row["values"])
        result = got[row.customer_state]
        assert result.delivered_orders == n
        for q, value in ((0.5, result.p50_days), (0.9, result.p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_cover_every_one_percent_product(spark, data_root):
    t = read_tables(spark, os.path.join(data_root, "sf0.01"))
    n = t.order_items.count()
    exact = {r.product_id: r["count"] for r in t.order_items.groupBy("product_id").count().collect()}
    got = {r.product_id: r.approx_lines for r in approx.approx_heavy_hitter_products(t).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n and abs(c - exact[p]) <= 0.001 * n for p, c in got.items())
