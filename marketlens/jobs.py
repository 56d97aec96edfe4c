"""Runnable jobs: one function per analysis, taking a Spark session and the folder of the datasets.

Each job reads the Parquet datasets under ``source`` (``<source>/<dataset>.parquet``),
runs one analysis and returns its DataFrame. Most are lazy; the RFM, learning and writing
jobs run Spark jobs while they are built. Jobs that write create their own target folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import (
    approx,
    baskets,
    cities,
    customers,
    fulfilment,
    geography,
    learning,
    levels,
    maintenance,
    offers,
    payments,
    products,
    quality,
    reputation,
    reviews,
    rfm,
    sales,
    sellers,
    shipping,
    summary,
    waiting,
)
from marketlens.schema import Tables
from marketlens.sources import loading, publish
from marketlens.sources.files import dataset_path, read_tables
from marketlens.sources.storage import new_work_dir


def over_tables(analysis: Callable[[Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The analysis as a job that reads its tables from a folder."""

    def job(spark: SparkSession, source: str) -> DataFrame:
        return analysis(read_tables(spark, source))

    job.__name__ = analysis.__name__
    job.__doc__ = analysis.__doc__
    return job


monthly_sales = over_tables(sales.monthly_sales)
weekly_sales = over_tables(sales.weekly_sales)
daily_sales = over_tables(sales.daily_sales)
hourly_sales = over_tables(sales.hourly_sales)
weekday_hour_sales = over_tables(sales.weekday_hour_sales)
payment_month_rows = over_tables(sales.payment_month_rows)
total_sales = over_tables(sales.total_sales)
peak_sales_periods = over_tables(sales.peak_sales_periods)
weekday_weekend_sales = over_tables(sales.weekday_weekend_sales)
peak_sales_hours = over_tables(sales.peak_sales_hours)
payment_method_totals = over_tables(payments.payment_method_totals)
payment_method_aov = over_tables(payments.payment_method_aov)
payment_method_aov_monthly = over_tables(payments.payment_method_aov_monthly)
payment_method_counts = over_tables(payments.payment_method_counts)
payment_method_share = over_tables(payments.payment_method_share)
processing_time = over_tables(fulfilment.processing_time)
approval_to_delivery = over_tables(fulfilment.approval_to_delivery)
delivery_vs_estimate = over_tables(fulfilment.delivery_vs_estimate)
delivery_success_rate = over_tables(fulfilment.delivery_success_rate)
monthly_delivery_success = over_tables(fulfilment.monthly_delivery_success)
delivery_hours_vs_value = over_tables(fulfilment.delivery_hours_vs_value)
avg_delivery_days = over_tables(fulfilment.avg_delivery_days)
avg_stage_days = over_tables(fulfilment.avg_stage_days)
late_delivery_rate_by_state = over_tables(fulfilment.late_delivery_rate_by_state)
review_score_by_lateness = over_tables(fulfilment.review_score_by_lateness)
category_sales = over_tables(products.category_sales)
top_categories = over_tables(products.top_categories)
category_performance = over_tables(products.category_performance)
category_monthly_sales = over_tables(products.category_monthly_sales)
purchase_frequency = over_tables(customers.purchase_frequency)
order_value = over_tables(customers.order_value)
repeat_customer_ratio = over_tables(customers.repeat_customer_ratio)
state_lifetime_value = over_tables(customers.state_lifetime_value)
avg_lifetime_value = over_tables(customers.avg_lifetime_value)
monthly_satisfaction = over_tables(customers.monthly_satisfaction)
customer_growth = over_tables(customers.customer_growth)
person_repeat_rate = over_tables(customers.person_repeat_rate)
geolocation_zip_weights = over_tables(geography.geolocation_zip_weights)
state_sales = over_tables(geography.state_sales)
customer_density = over_tables(geography.customer_density)
state_delivery_time = over_tables(geography.state_delivery_time)
state_category_sales = over_tables(geography.state_category_sales)
state_category_share = over_tables(geography.state_category_share)
top_zip_prefixes = over_tables(geography.top_zip_prefixes)
state_customers = over_tables(geography.state_customers)
region_delivery_hours = over_tables(geography.region_delivery_hours)
fast_delivery_states = over_tables(geography.fast_delivery_states)
rfm_metrics = over_tables(rfm.rfm_metrics)
rfm_scores = over_tables(rfm.rfm_scores)
rfm_segments = over_tables(rfm.rfm_segments)
rfm_segment_orders = over_tables(rfm.rfm_segment_orders)
rfm_segment_spend = over_tables(rfm.rfm_segment_spend)
rfm_segment_share = over_tables(rfm.rfm_segment_share)
at_risk_customers = over_tables(rfm.at_risk_customers)
kpi_summary = over_tables(summary.kpi_summary)
monthly_kpi_trend = over_tables(summary.monthly_kpi_trend)
state_scorecard = over_tables(summary.state_scorecard)
executive_summary = over_tables(summary.executive_summary)
approx_distinct_persons_by_month = over_tables(approx.approx_distinct_persons_by_month)
approx_delivery_days_quantiles = over_tables(approx.approx_delivery_days_quantiles)
approx_heavy_hitter_products = over_tables(approx.approx_heavy_hitter_products)
validate_tables = over_tables(quality.validate_tables)


def quarantine_invalid_orders(spark: SparkSession, source: str) -> DataFrame:
    """Split orders into clean and quarantined tables (written to a fresh work folder); returns the quarantine."""
    work = new_work_dir(spark, "quarantine")
    return quality.quarantine_invalid_orders(read_tables(spark, source), f"{work}/clean_orders", f"{work}/quarantine")


def ingest_raw_tables(spark: SparkSession, source: str) -> DataFrame:
    """Load the eight raw extracts as typed tables into a fresh warehouse folder; rows per table."""
    return loading.ingest_raw_tables(spark, source, new_work_dir(spark, "warehouse"))


def register_sql_views(spark: SparkSession, source: str) -> DataFrame:
    """Register the eight datasets as SQL views and count each through SQL."""
    return loading.register_sql_views(spark, read_tables(spark, source))


def load_tables_jdbc(spark: SparkSession, source: str) -> DataFrame:
    """Load the eight datasets into an in-process database over JDBC; rows read back per table."""
    url = loading.in_process_database_url(f"marketlens_{uuid.uuid4().hex[:12]}")
    return loading.load_tables_jdbc(spark, read_tables(spark, source), url, loading.DERBY_PROPERTIES)


def read_tables_jdbc(spark: SparkSession, source: str) -> DataFrame:
    """Load store_orders into an in-process database, then scan it back in parallel ranges."""
    url = loading.in_process_database_url(f"marketlens_{uuid.uuid4().hex[:12]}")
    tables = read_tables(spark, source)
    loading.write_jdbc_table(tables.store_orders, url, "store_orders", loading.DERBY_PROPERTIES)
    return loading.read_tables_jdbc(spark, url, properties=loading.DERBY_PROPERTIES)


def publish_dashboard_datasets(spark: SparkSession, source: str) -> DataFrame:
    """Materialise the fourteen dashboard result sets into a fresh folder; rows per dataset."""
    target = new_work_dir(spark, "dashboard")
    return publish.publish_dashboard_datasets(spark, read_tables(spark, source), target, run="first")


def build_person_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Write the person dimension to a fresh folder and return it."""
    target = new_work_dir(spark, "person-dimension")
    return maintenance.build_person_dimension(spark, read_tables(spark, source), target)


def upsert_review_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Merge the reviews twice into a fresh review table; the second merge changes nothing."""
    table = new_work_dir(spark, "reviews")
    return maintenance.upsert_review_snapshot(spark, read_tables(spark, source), table)


def build_order_facts(spark: SparkSession, source: str) -> DataFrame:
    """Write the table of order facts to a fresh folder and return it."""
    return maintenance.build_order_facts(spark, read_tables(spark, source), new_work_dir(spark, "order-facts"))


def shipping_lanes(spark: SparkSession, source: str) -> DataFrame:
    """Volume, freight, delivery time and lateness from each seller state to each customer state."""
    return shipping.shipping_lanes(read_tables(spark, source), spark.read.parquet(dataset_path(source, "sellers")))


def delivery_by_distance(spark: SparkSession, source: str) -> DataFrame:
    """Delivery time, lateness and freight by the distance between seller and customer."""
    return shipping.delivery_by_distance(read_tables(spark, source), spark.read.parquet(dataset_path(source, "sellers")))


def nearest_product_seller(spark: SparkSession, source: str) -> DataFrame:
    """Each item line's distance to its seller and to the nearest seller of the same product."""
    return shipping.nearest_product_seller(read_tables(spark, source), spark.read.parquet(dataset_path(source, "sellers")))


def city_supply_and_demand(spark: SparkSession, source: str) -> DataFrame:
    """What each city's people buy and what its sellers sell."""
    return cities.city_supply_and_demand(read_tables(spark, source), spark.read.parquet(dataset_path(source, "sellers")))


def approx_buyers_any_period(spark: SparkSession, source: str) -> DataFrame:
    """Store a summary of each month's buyers, then estimate the buyers of every span of months from them."""
    table = new_work_dir(spark, "buyers")
    approx.store_buyer_summaries(spark, read_tables(spark, source), table)
    return approx.approx_buyers_any_period(spark, table)


customer_rfm_clusters = over_tables(learning.customer_rfm_clusters)
late_delivery_classifier = over_tables(learning.late_delivery_classifier)
monthly_sales_forecast = over_tables(learning.monthly_sales_forecast)
payment_installments_profile = over_tables(payments.payment_installments_profile)
delivery_time_by_category = over_tables(products.delivery_time_by_category)
seller_scorecard = over_tables(sellers.seller_scorecard)
products_bought_together = over_tables(products.products_bought_together)
customer_cohort_retention = over_tables(customers.customer_cohort_retention)
review_word_scores = over_tables(reviews.review_word_scores)
seller_reputation_at_purchase = over_tables(reputation.seller_reputation_at_purchase)
delivery_time_with_open_orders = over_tables(waiting.delivery_time_with_open_orders)
product_groups = over_tables(baskets.product_groups)
category_groups = over_tables(baskets.category_groups)
sales_levels = over_tables(levels.sales_levels)
reconcile_order_payments = over_tables(payments.reconcile_order_payments)
personal_product_offers = over_tables(offers.personal_product_offers)
