"""Streaming jobs on small landing folders built by the test, stopped and restarted midway."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from marketlens.schema import SCHEMAS
from marketlens.streaming import jobs


def land(spark, rows, dataset, landing, index):
    spark.createDataFrame(rows, SCHEMAS[dataset]).coalesce(1).write.parquet(os.path.join(landing, f"chunk-{index:05d}"))


def order(order_id, status, purchased):
    return (order_id, "c-" + order_id, status, purchased, None, None, None, dt.datetime(2018, 12, 1))


def test_monthly_and_hourly_sales_survive_restart(spark, scratch):
    orders = spark.createDataFrame(
        [order("o1", "delivered", dt.datetime(2018, 1, 5, 10, 30)), order("o2", "shipped", dt.datetime(2018, 3, 1, 9))],
        SCHEMAS["store_orders"],
    )
    landing = os.path.join(scratch, "landing")
    glob = os.path.join(landing, "chunk-*")
    land(spark, [("o2", 1, "boleto", 1, Decimal("5.00")), ("ox", 1, "boleto", 1, Decimal("99.00"))], "order_payments", landing, 0)
    first = jobs.stream_monthly_sales(spark, glob, orders, f"{scratch}/m", f"{scratch}/mc")
    assert sorted(map(tuple, first.collect())) == [(dt.datetime(2018, 3, 1), Decimal("5.00"))]
    # A late payment for the older month arrives after the restart, plus a repeated row.
    land(spark, [("o1", 1, "credit_card", 1, Decimal("10.00")), ("o1", 1, "credit_card", 1, Decimal("10.00"))],
         "order_payments", landing, 1)
    final = jobs.stream_monthly_sales(spark, glob, orders, f"{scratch}/m", f"{scratch}/mc")
    assert sorted(map(tuple, final.collect())) == [
        (dt.datetime(2018, 1, 1), Decimal("20.00")),
        (dt.datetime(2018, 3, 1), Decimal("5.00")),
    ]
    expected_hours = [
        (dt.datetime(2018, 1, 5, 10), dt.datetime(2018, 1, 5, 11), Decimal("20.00")),
        (dt.datetime(2018, 3, 1, 9), dt.datetime(2018, 3, 1, 10), Decimal("5.00")),
    ]
    hourly = jobs.stream_hourly_sales(spark, glob, orders, f"{scratch}/h", f"{scratch}/hc")
    assert sorted(map(tuple, hourly.collect())) == expected_hours


def test_status_counts_and_upsert_take_the_last_row(spark, scratch):
    landing = os.path.join(scratch, "orders")
    glob = os.path.join(landing, "chunk-*")
    land(spark, [order("o1", "created", dt.datetime(2018, 1, 1)), order("o2", "created", dt.datetime(2018, 1, 2))],
         "store_orders", landing, 0)
    jobs.stream_orders_upsert(spark, glob, f"{scratch}/t", f"{scratch}/tc")
    land(spark, [order("o1", "shipped", dt.datetime(2018, 1, 1)), order("o1", "delivered", dt.datetime(2018, 1, 1))],
         "store_orders", landing, 1)
    table = jobs.stream_orders_upsert(spark, glob, f"{scratch}/t", f"{scratch}/tc")
    assert sorted((r.order_id, r.order_status) for r in table.collect()) == [("o1", "delivered"), ("o2", "created")]
    assert jobs.compact_orders(spark, f"{scratch}/t") is True
    assert jobs.compact_orders(spark, f"{scratch}/t") is False
    land(spark, [order("o2", "shipped", dt.datetime(2018, 1, 2))], "store_orders", landing, 2)
    table = jobs.stream_orders_upsert(spark, glob, f"{scratch}/t", f"{scratch}/tc")
    assert sorted((r.order_id, r.order_status) for r in table.collect()) == [("o1", "delivered"), ("o2", "shipped")]
    counts = jobs.stream_order_status_counts(spark, glob, f"{scratch}/s", f"{scratch}/sc")
    assert sorted(map(tuple, counts.collect())) == [("created", 2), ("delivered", 1), ("shipped", 2)]


def test_review_dedup_emits_each_key_once(spark, scratch):
    landing = os.path.join(scratch, "reviews")
    glob = os.path.join(landing, "chunk-*")
    row = ("r1", "o1", 5, None, "ok", dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2))
    land(spark, [row, ("r1", "o2", 5, None, "ok", dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2))], "order_reviews", landing, 0)
    jobs.stream_review_dedup(spark, glob, f"{scratch}/out", f"{scratch}/oc")
    land(spark, [row], "order_reviews", landing, 1)
    out = jobs.stream_review_dedup(spark, glob, f"{scratch}/out", f"{scratch}/oc")
    assert sorted((r.review_id, r.order_id) for r in out.collect()) == [("r1", "o1"), ("r1", "o2")]
