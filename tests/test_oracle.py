"""Each analysis against DuckDB SQL over the same Parquet files, as a multiset and in order where sorted."""

from __future__ import annotations

import importlib
import os

import pytest

from compare import duck_views, rows_of_duck, rows_of_spark, same_multiset
from marketlens.sources.files import read_tables

MODULES = ["sales", "payments", "fulfilment", "products", "customers", "geography", "rfm", "summary", "quality", "sellers", "reviews", "offers"]
WRITERS = {"quarantine_invalid_orders"}

CASES = []
for module_name in MODULES:
    module = importlib.import_module(f"marketlens.plans.{module_name}")
    for attr in sorted(dir(module)):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            name = attr[:-4].lower()
            if hasattr(module, name) and name not in WRITERS:
                CASES.append((module_name, name))

SORTED = {
    "monthly_sales", "weekly_sales", "daily_sales", "hourly_sales", "weekday_hour_sales", "peak_sales_hours",
    "payment_method_totals", "payment_method_aov", "payment_method_aov_monthly", "processing_time",
    "approval_to_delivery", "delivery_vs_estimate", "monthly_delivery_success", "category_sales",
    "top_categories", "category_performance", "purchase_frequency", "monthly_satisfaction", "state_sales",
    "customer_density", "state_delivery_time", "state_category_sales", "state_category_share",
    "top_zip_prefixes", "fast_delivery_states", "rfm_segment_orders", "rfm_segment_spend", "at_risk_customers",
    "monthly_kpi_trend", "payment_installments_profile", "delivery_time_by_category",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no sample folder {request.param}")
    return folder


@pytest.mark.parametrize("module_name,name", CASES, ids=[c[1] for c in CASES])
def test_matches_duckdb(spark, sample, module_name, name):
    module = importlib.import_module(f"marketlens.plans.{module_name}")
    df = getattr(module, name)(read_tables(spark, sample))
    ours = rows_of_spark(df)
    columns, theirs = rows_of_duck(duck_views(sample), getattr(module, f"{name.upper()}_SQL"))
    assert df.columns == columns
    assert same_multiset(ours, theirs), (name, sorted(set(ours) - set(theirs), key=str)[:5])
    if name in SORTED:
        assert ours == theirs
