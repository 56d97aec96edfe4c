"""Relations that must hold between analyses, and results that must not depend on partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark, same_multiset
from marketlens.plans import customers, fulfilment, geography, products, rfm, sales
from marketlens.schema import DATASETS, Tables
from marketlens.sources.files import read_tables


@pytest.fixture(scope="module")
def t(spark, data_root):
    return read_tables(spark, os.path.join(data_root, "sf0.01"))


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_every_sales_grain_has_the_same_total(t):
    expected = sales.total_sales(t).first().total_sales
    assert total(sales.monthly_sales(t), "total_sales") == expected
    assert total(sales.weekly_sales(t), "total_sales") == expected
    assert total(sales.daily_sales(t), "total_sales") == expected
    assert total(sales.hourly_sales(t), "total_sales") == expected
    assert total(sales.weekday_hour_sales(t), "total_sales") == expected
    assert total(sales.payment_month_rows(t), "sales") == expected
    assert total(sales.weekday_weekend_sales(t), "total_sales") == expected


def test_top_categories_is_the_head_of_category_sales(t):
    head = [tuple(r) for r in products.category_sales(t).limit(10).collect()]
    assert [tuple(r) for r in products.top_categories(t).collect()] == head


def test_monthly_delivery_counts_reproduce_the_rate(t):
    sums = fulfilment.monthly_delivery_success(t).agg(F.sum("total_orders"), F.sum("delivered_orders")).first()
    assert fulfilment.delivery_success_rate(t).first()[0] == sums[1] / sums[0]


def test_segment_spend_adds_up_to_rfm_spend(t):
    assert total(rfm.rfm_segment_spend(t), "total_spend") == total(rfm.rfm_metrics(t), "total_spent")
    shares = rfm.rfm_segment_share(t).agg(*[F.sum(c) for c in ("customer_share", "order_share", "spend_share")]).first()
    assert all(abs(s - 1.0) < 1e-9 for s in shares)


def test_fast_states_are_below_the_overall_mean(t):
    mean = fulfilment.avg_delivery_days(t).first()[0]
    fast = geography.fast_delivery_states(t).collect()
    assert fast and all(r.avg_delivery_time_days < mean for r in fast)


@pytest.mark.parametrize(
    "analysis",
    [sales.monthly_sales, geography.state_category_share, customers.purchase_frequency, rfm.rfm_scores,
     customers.avg_lifetime_value],
    ids=lambda f: f.__name__,
)
def test_partitioning_changes_nothing(t, analysis):
    shuffled = Tables({name: t[name].repartition(13) for name in DATASETS})
    assert same_multiset(rows_of_spark(analysis(shuffled)), rows_of_spark(analysis(t)))
