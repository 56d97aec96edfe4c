"""Physical plans stay JVM-side, never form a Cartesian product, and prune columns at the scan."""

from __future__ import annotations

import os
import re

import pytest

from marketlens import jobs

ANALYSES = [
    "monthly_sales", "hourly_sales", "weekday_hour_sales", "payment_method_share", "processing_time",
    "delivery_hours_vs_value", "category_sales", "category_performance", "purchase_frequency",
    "repeat_customer_ratio", "state_lifetime_value", "avg_lifetime_value", "state_sales", "customer_density",
    "state_delivery_time", "state_category_share", "top_zip_prefixes", "state_customers", "region_delivery_hours",
    "fast_delivery_states", "kpi_summary", "monthly_kpi_trend", "state_scorecard", "validate_tables",
    "approx_heavy_hitter_products", "rfm_segment_share",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_or_cartesian_operators(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    for operator in FORBIDDEN:
        assert operator not in text, (name, operator)


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(jobs.monthly_sales(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<order_id:string,payment_value:decimal(12,2)>" in text
    assert "ReadSchema: struct<order_id:string,order_purchase_timestamp:timestamp_ntz>" in text


def test_delivered_filter_reaches_the_scan(spark, data_root):
    text = plan_text(jobs.processing_time(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in text


def test_rfm_scores_never_window_over_all_customers(spark, data_root):
    df = jobs.rfm_scores(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert not re.search(r"\bntile\(", text)
    assert not re.search(r"row_number\(\)", text)


# Exchanges in the large-data plan (static broadcasts off, so small lookups shuffle too); a rise means a new shuffle.
SHUFFLE_BUDGET = {
    "monthly_sales": 4,
    "hourly_sales": 4,
    "category_sales": 8,
    "category_performance": 7,
    "purchase_frequency": 6,
    "state_lifetime_value": 5,
    "state_sales": 9,
    "state_category_share": 15,
    "top_zip_prefixes": 5,
    "kpi_summary": 9,
    "monthly_kpi_trend": 5,
    "state_scorecard": 6,
    "rfm_metrics": 6,
    "customer_growth": 3,
    "approx_distinct_persons_by_month": 3,
    "payment_method_share": 2,
    "delivery_vs_estimate": 3,
}


@pytest.mark.parametrize("name,budget", sorted(SHUFFLE_BUDGET.items()))
def test_shuffle_budget(spark, data_root, name, budget):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    shuffles = len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", text))
    assert shuffles <= budget, (name, shuffles)


def test_headline_figures_never_move_customers_with_products(spark, data_root):
    summary = jobs.kpi_summary(spark, os.path.join(data_root, "sf0.001"))
    steps = summary._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert any("product_id" in step for step in steps)
    assert not [step for step in steps if "product_id" in step and "customer_id" in step]
