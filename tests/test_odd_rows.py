"""Odd rows: NULL types and scores, repeated rows, orphans and broken orders, on a tiny invented fixture."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.plans import customers, fulfilment, payments, quality, sales
from marketlens.schema import SCHEMAS, Tables


def frame(spark, dataset, rows):
    fields = SCHEMAS[dataset].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[dataset])


D = dt.datetime


@pytest.fixture(scope="module")
def t(spark) -> Tables:
    orders = [
        # id, customer, status, purchase, delivered
        ("a", "ca", "delivered", D(2018, 1, 1, 9), D(2018, 1, 5)),
        ("b", "cb", "delivered", D(2018, 1, 2, 9), None),
        ("c", "ghost", "shipped", D(2018, 2, 1, 9), None),
        ("d", "cd", "delivered", D(2018, 2, 3, 9), D(2018, 2, 1)),
        ("e", "ce", "canceled", D(2018, 2, 4, 9), None),
    ]
    return Tables(
        {
            "store_orders": frame(
                spark,
                "store_orders",
                [
                    {
                        "order_id": o,
                        "customer_id": c,
                        "order_status": s,
                        "order_purchase_timestamp": p,
                        "order_delivered_customer_date": d,
                        "order_estimated_delivery_date": D(2018, 3, 1),
                    }
                    for o, c, s, p, d in orders
                ],
            ),
            "customers": frame(
                spark,
                "customers",
                [
                    {"customer_id": c, "customer_unique_id": "p-" + c, "customer_zip_code_prefix": "00001", "customer_state": "SP"}
                    for c in ("ca", "cb", "cd", "ce")
                ],
            ),
            "order_items": frame(
                spark,
                "order_items",
                [
                    {"order_id": o, "order_item_id": 1, "product_id": "p1", "price": Decimal("10.00"), "freight_value": Decimal("0.00")}
                    for o in ("a", "b", "c", "d", "zz")
                ],
            ),
            "order_payments": frame(
                spark,
                "order_payments",
                [
                    {"order_id": "a", "payment_sequential": 1, "payment_type": "credit_card", "payment_value": Decimal("6.00")},
                    {"order_id": "a", "payment_sequential": 1, "payment_type": "credit_card", "payment_value": Decimal("6.00")},
                    {"order_id": "b", "payment_sequential": 1, "payment_type": None, "payment_value": Decimal("4.00")},
                    {"order_id": "c", "payment_sequential": 1, "payment_type": "boleto", "payment_value": Decimal("10.00")},
                    {"order_id": "d", "payment_sequential": 1, "payment_type": "voucher", "payment_value": Decimal("10.00")},
                    {"order_id": "unknown", "payment_sequential": 1, "payment_type": "boleto", "payment_value": Decimal("99.00")},
                ],
            ),
            "order_reviews": frame(
                spark,
                "order_reviews",
                [
                    {"review_id": "r1", "order_id": "a", "review_score": 4, "review_creation_date": D(2018, 1, 6),
                     "review_answer_timestamp": D(2018, 1, 7)},
                    {"review_id": "r1", "order_id": "a", "review_score": 4, "review_creation_date": D(2018, 1, 6),
                     "review_answer_timestamp": D(2018, 1, 7)},
                    {"review_id": "r2", "order_id": "b", "review_score": None, "review_creation_date": D(2018, 1, 6),
                     "review_answer_timestamp": D(2018, 1, 7)},
                ],
            ),
            "products": frame(spark, "products", [{"product_id": "p1", "product_category_name": "x"}]),
            "product_category_name_translation": frame(
                spark, "product_category_name_translation",
                [{"product_category_name": "x", "product_category_name_english": "ex"}],
            ),
            "geolocation": frame(
                spark, "geolocation",
                [{"geolocation_zip_code_prefix": "00001", "geolocation_state": "SP"}] * 2,
            ),
        }
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_null_payment_type_is_its_own_group(t):
    assert rows(payments.payment_method_counts(t)) == sorted(
        [("boleto", 2), ("credit_card", 2), ("voucher", 1), (None, 0)], key=str
    )
    totals = {r[0]: (r[1], r[2]) for r in payments.payment_method_totals(t).collect()}
    assert totals[None] == (1, Decimal("4.00")) and totals["boleto"] == (2, Decimal("109.00"))


def test_sales_count_repeats_and_drop_unknown_orders(t):
    assert rows(sales.monthly_sales(t)) == [(D(2018, 1, 1), Decimal("16.00")), (D(2018, 2, 1), Decimal("20.00"))]
    assert rows(sales.total_sales(t))[0][0] == Decimal("36.00")


def test_orders_without_customer_rows_drop_out(t):
    assert rows(customers.customer_growth(t)) == [(D(2018, 1, 1), 2), (D(2018, 2, 1), 2)]
    assert {r.order_id for r in fulfilment.delivery_vs_estimate(t).collect()} == {"a", "b", "d"}


def test_negative_durations_and_missing_dates(t):
    got = {r.order_id: r.total_processing_time_days for r in fulfilment.processing_time(t).collect()}
    assert got == {"a": 3, "b": None, "d": -2}


def test_quality_checks(t):
    checks = {(r.table_name, r.check): r.failing_rows for r in quality.validate_tables(t).collect()}
    assert len(checks) == 17
    assert checks[("store_orders", "orphan_customer")] == 1
    assert checks[("store_orders", "delivered_without_date")] == 1
    assert checks[("store_orders", "delivery_before_purchase")] == 1
    assert checks[("order_items", "orphan_order")] == 1
    assert checks[("order_payments", "repeated_row")] == 1
    assert checks[("order_payments", "orphan_order")] == 1
    assert checks[("order_payments", "null_type")] == 1
    assert checks[("order_reviews", "repeated_row")] == 1
    assert checks[("order_reviews", "null_score")] == 1
    assert checks[("geolocation", "repeated_row")] == 1
    assert checks[("customers", "repeated_key")] == 0


def test_quarantine_takes_the_first_reason(t):
    got = dict(rows(quality.classify_orders(t).select("order_id", "reason")))
    assert got == {"a": None, "b": "delivered_without_date", "c": "missing_customer", "d": "delivery_before_purchase",
                   "e": "no_items"}
