"""Hand-computed results on a four-order fixture covering fan-out, NULLs, negative durations and calendar age.

The rows are invented for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlens.plans import (
    customers,
    fulfilment,
    geography,
    maintenance,
    payments,
    products,
    reviews,
    rfm,
    sales,
    summary,
)
from marketlens.schema import SCHEMAS, Tables


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def frame(spark, dataset: str, rows: list[dict]):
    fields = SCHEMAS[dataset].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[dataset])


@pytest.fixture(scope="module")
def t(spark) -> Tables:
    orders = [
        ("o1", "c1", "delivered", "2018-01-20 10:00", "2018-01-21 12:00", "2018-03-10 10:00", "2018-03-01 00:00"),
        ("o2", "c2", "delivered", "2018-03-25 23:00", None, "2018-03-26 01:00", "2018-03-28 00:00"),
        ("o3", "c3", "delivered", "2018-03-26 14:00", "2018-03-26 15:00", None, "2018-04-10 00:00"),
        ("o4", "c4", "canceled", "2018-03-27 09:00", None, None, "2018-04-15 00:00"),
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
                        "order_purchase_timestamp": ts(p),
                        "order_approved_at": ts(a),
                        "order_delivered_customer_date": ts(d),
                        "order_estimated_delivery_date": ts(e),
                    }
                    for o, c, s, p, a, d, e in orders
                ],
            ),
            "customers": frame(
                spark,
                "customers",
                [
                    {"customer_id": c, "customer_unique_id": u, "customer_zip_code_prefix": z, "customer_state": s}
                    for c, u, z, s in [
                        ("c1", "u1", "01001", "SP"),
                        ("c2", "u1", "01001", "SP"),
                        ("c3", "u2", "20000", "RJ"),
                        ("c4", "u3", "99999", "MG"),
                    ]
                ],
            ),
            "order_items": frame(
                spark,
                "order_items",
                [
                    {"order_id": o, "order_item_id": i, "product_id": p, "price": Decimal(pr), "freight_value": Decimal(f),
                     "seller_id": "s2" if o == "o3" else "s1"}
                    for o, i, p, pr, f in [
                        ("o1", 1, "p1", "40", "10"),
                        ("o1", 2, "p1", "40", "10"),
                        ("o2", 1, "p2", "25", "5"),
                        ("o3", 1, "p3", "60", "0"),
                    ]
                ],
            ),
            "order_payments": frame(
                spark,
                "order_payments",
                [
                    {"order_id": o, "payment_type": k, "payment_value": Decimal(v)}
                    for o, k, v in [("o1", "credit_card", "70"), ("o1", "voucher", "30"), ("o2", "boleto", "30"),
                                    ("o3", "credit_card", "60")]
                ],
            ),
            "order_reviews": frame(
                spark,
                "order_reviews",
                [
                    {"order_id": o, "review_score": s, "review_creation_date": ts(d)}
                    for o, s, d in [("o1", 5, "2018-03-11"), ("o2", 2, "2018-03-27"), ("o3", None, "2018-04-11")]
                ],
            ),
            "products": frame(
                spark,
                "products",
                [{"product_id": p, "product_category_name": c} for p, c in [("p1", "cat_a"), ("p2", "cat_b"), ("p3", None)]],
            ),
            "product_category_name_translation": frame(
                spark,
                "product_category_name_translation",
                [{"product_category_name": "cat_a", "product_category_name_english": "alpha"}],
            ),
            "geolocation": frame(
                spark,
                "geolocation",
                [
                    {"geolocation_zip_code_prefix": z, "geolocation_state": s, "geolocation_lat": 0.0, "geolocation_lng": x}
                    for z, s, x in [("01001", "SP", 0.0), ("01001", "SP", 0.0), ("20000", "RJ", 1.0), ("20000", "SP", 3.0)]
                ],
            ),
        }
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_purchase_frequency_counts_payments(t):
    assert sorted(rows(customers.purchase_frequency(t))) == [("u1", 3), ("u2", 1)]


def test_order_value_averages_per_item(t):
    got = sorted(rows(customers.order_value(t)))
    assert got == [("o1", Decimal("100.00"), 2, 50.0), ("o2", Decimal("30.00"), 1, 30.0), ("o3", Decimal("60.00"), 1, 60.0)]


def test_repeat_ratio_is_a_share_of_item_rows(t):
    assert rows(customers.repeat_customer_ratio(t)) == [(0.75,)]


def test_avg_lifetime_value_weighs_states_equally(t):
    (value,) = rows(customers.avg_lifetime_value(t))[0]
    assert value == pytest.approx((65 * 64 / 30 + 0) / 2)


def test_monthly_satisfaction_drops_null_scores(t):
    assert rows(customers.monthly_satisfaction(t)) == [(dt.datetime(2018, 3, 1), 3.5, 2)]


def test_monthly_and_weekly_sales(t):
    assert rows(sales.monthly_sales(t)) == [(dt.datetime(2018, 1, 1), Decimal("100.00")), (dt.datetime(2018, 3, 1), Decimal("90.00"))]
    assert rows(sales.weekly_sales(t)) == [
        (dt.datetime(2018, 1, 15), Decimal("100.00")),
        (dt.datetime(2018, 3, 19), Decimal("30.00")),
        (dt.datetime(2018, 3, 26), Decimal("60.00")),
    ]


def test_category_sales_credit_payments_per_item(t):
    assert rows(products.category_sales(t)) == [("alpha", Decimal("200.00"))]
    assert rows(products.category_performance(t)) == [("alpha", Decimal("80.00"), 3)]


def test_durations_truncate_and_sort_nulls_first(t):
    got = [(r[0], r[3]) for r in fulfilment.processing_time(t).collect()]
    assert got == [("o3", None), ("o1", 49), ("o2", 0)]
    late = [(r[0], r[2]) for r in fulfilment.delivery_vs_estimate(t).collect()]
    assert late == [("o3", None), ("o1", 9), ("o2", -1)]


def test_state_sales_reproduce_zip_fan_out(t):
    assert rows(geography.state_sales(t)) == [("SP", 7, Decimal("270.00")), ("RJ", 1, Decimal("60.00"))]
    assert rows(geography.state_delivery_time(t)) == [("SP", 24.5), ("RJ", None)]
    assert sorted(rows(geography.state_customers(t))) == [(1, "BR-RJ"), (3, "BR-SP")]


def test_kpi_summary_over_payment_item_pairs(t):
    (total, n, people, aov, categorised) = rows(summary.kpi_summary(t))[0]
    assert (total, n, people, categorised) == (Decimal("290.00"), 6, 3, 5)
    assert aov == pytest.approx(290 / 6)


def test_delivery_success_uses_status(t):
    assert rows(fulfilment.delivery_success_rate(t)) == [(0.75,)]


def test_region_hours_use_calendar_age(t):
    got = set(rows(geography.region_delivery_hours(t)))
    assert got == {("BR-SP", 1224.0), ("BR-SP", 2.0), ("BR-SP", None), ("BR-RJ", None)}


def test_delivery_hours_use_elapsed_time(t):
    got = sorted(rows(fulfilment.delivery_hours_vs_value(t)), key=lambda r: r[0])
    assert got == [("c1", 1176.0, Decimal("100.00")), ("c2", 2.0, Decimal("30.00")), ("c3", None, Decimal("60.00"))]


def test_heatmap_sorts_sunday_first(t):
    assert rows(sales.weekday_hour_sales(t)) == [
        ("Sunday", 23, Decimal("30.00")),
        ("Monday", 14, Decimal("60.00")),
        ("Saturday", 10, Decimal("100.00")),
    ]


def test_payment_methods(t):
    assert rows(payments.payment_method_aov(t)) == [("credit_card", 65.0), ("boleto", 30.0), ("voucher", 30.0)]
    shares = {("credit_card", 0.5, 130 / 190), ("boleto", 0.25, 30 / 190), ("voucher", 0.25, 30 / 190)}
    assert set(rows(payments.payment_method_share(t))) == shares


def test_peak_periods_and_hours(t):
    assert rows(sales.peak_sales_periods(t)) == [
        ("month", dt.datetime(2018, 1, 1), Decimal("100.00")),
        ("day", dt.datetime(2018, 1, 20), Decimal("100.00")),
    ]
    assert rows(sales.peak_sales_hours(t)) == [(14, Decimal("60.00"))]


def test_lateness_by_state_and_score(t):
    assert rows(fulfilment.late_delivery_rate_by_state(t)) == [("SP", 2, 1, 0.5)]
    got = {r.delivery: (r.avg_review_score, r.num_reviews) for r in fulfilment.review_score_by_lateness(t).collect()}
    assert got == {"late": (5.0, 1), "on_time": (2.0, 1)}


def test_monthly_trend_and_state_scorecard(t):
    assert rows(summary.monthly_kpi_trend(t)) == [
        (dt.datetime(2018, 1, 1), 1, 1, Decimal("100.00"), 5.0),
        (dt.datetime(2018, 3, 1), 3, 2, Decimal("90.00"), 2.0),
    ]
    assert set(rows(summary.state_scorecard(t))) == {
        ("SP", 2, 2, Decimal("130.00"), 24.5, 3.5),
        ("RJ", 1, 1, Decimal("60.00"), None, None),
        ("MG", 1, 0, None, None, None),
    }


def test_rfm_metrics_need_a_payment(t):
    assert sorted(rows(rfm.rfm_metrics(t))) == [
        ("c1", ts("2018-01-20 10:00"), 1, Decimal("100.00")),
        ("c2", ts("2018-03-25 23:00"), 1, Decimal("30.00")),
        ("c3", ts("2018-03-26 14:00"), 1, Decimal("60.00")),
    ]


def test_person_dimension_takes_the_latest_place(t):
    assert sorted(rows(maintenance.person_dimension(t))) == [
        ("u1", 2, 2, ts("2018-01-20 10:00"), ts("2018-03-25 23:00"), "01001", "SP"),
        ("u2", 1, 1, ts("2018-03-26 14:00"), ts("2018-03-26 14:00"), "20000", "RJ"),
        ("u3", 1, 1, ts("2018-03-27 09:00"), ts("2018-03-27 09:00"), "99999", "MG"),
    ]


def test_order_facts_multiply_nothing_and_are_replaced(spark, t, scratch):
    empty = t.replace(store_orders=t.store_orders.where("order_id = 'o4'"))
    assert maintenance.build_order_facts(spark, empty, f"{scratch}/facts").count() == 1
    got = sorted(rows(maintenance.build_order_facts(spark, t, f"{scratch}/facts").drop("order_purchase_timestamp")))
    money = [Decimal(x) for x in ("80.00", "20.00", "100.00", "25.00", "5.00", "30.00", "60.00", "0.00", "60.00")]
    assert got == [
        ("o1", "u1", "SP", "delivered", 2, *money[:3], 5.0, 49, True),
        ("o2", "u1", "SP", "delivered", 1, *money[3:6], 2.0, 0, False),
        ("o3", "u2", "RJ", "delivered", 1, *money[6:], None, None, None),
        ("o4", "u3", "MG", "canceled", 0, None, None, None, None, None, None),
    ]


def test_review_words_ignore_case_and_repeats(spark, t):
    comments = [("r1", "a", 1, "Não chegou, NÃO!"), ("r1", "a", 1, "Não chegou, NÃO!"), ("r2", "b", 5, "chegou\r\n100%"), ("r3", "c", 3, "!")]
    told = frame(spark, "order_reviews", [
        {"review_id": r, "order_id": o, "review_score": s, "review_comment_message": m} for r, o, s, m in comments
    ])
    got = sorted(rows(reviews.review_word_scores(t.replace(order_reviews=told))))
    assert got == [("chegou", 2, 3.0, 0.0), ("não", 1, 1.0, -2.0)]


def test_approval_to_delivery_and_stage_days(t):
    got = rows(fulfilment.approval_to_delivery(t))
    # Without an approval or a delivery there is no duration, and such orders come first.
    assert {r[:1] + r[3:] for r in got[:2]} == {("o2", None), ("o3", None)}
    assert got[2:] == [("o1", "c1", "delivered", 47)]
    # No order has a carrier date; approval took 26 hours for the first order and 1 hour for the third.
    assert rows(fulfilment.avg_stage_days(t)) == [(None,)]
    assert rows(fulfilment.avg_stage_days(t, "order_purchase_timestamp", "order_approved_at")) == [(27 / 48,)]


def test_monthly_order_value_by_method_counts_delivered_orders(t):
    jan, mar = ts("2018-01-01"), ts("2018-03-01")
    got = rows(payments.payment_method_aov_monthly(t))
    assert [r[1] for r in got] == [jan, jan, mar, mar]
    assert sorted(got) == [("boleto", mar, 30.0), ("credit_card", jan, 70.0), ("credit_card", mar, 60.0), ("voucher", jan, 30.0)]


def test_customers_and_categories_by_state(t):
    # SP: two records of zip 01001 for the three lines of u1, and one record of 20000 for that of u2.
    assert rows(geography.customer_density(t)) == [("SP", 7, 7, Decimal("270.00")), ("RJ", 1, 1, Decimal("60.00"))]
    # Only the lines of o1 have a translated category; each meets both records of its zip.
    assert rows(geography.state_category_sales(t)) == [("SP", "alpha", 4, Decimal("160.00"))]
    assert rows(geography.top_zip_prefixes(t)) == [("SP", "01001", 4), ("RJ", "20000", 1), ("SP", "20000", 1)]


def test_segments_count_the_orders_of_scored_customers(t):
    """Three customers paid: c1 in January, c2 and c3 in March, once each and 100, 30 and 60.

    Tiles 1 to 3 of five hold one customer each. With ties by id, c1 scores 1, 1, 3 for recency,
    frequency and money, which no rule has; c2 scores 2, 2, 1 and c3 scores 3, 3, 2.
    """
    assert sorted(rows(rfm.rfm_segment_orders(t))) == [("About To Sleep", 1), ("Other", 1), ("Potential Loyalist", 1)]
