"""Bucketed catalog tables give the same results with fewer shuffles."""

from __future__ import annotations

import os
import re
import uuid

from compare import rows_of_spark, same_multiset
from marketlens.plans import customers, sales
from marketlens.sources.catalog import read_catalog_tables, save_bucketed_tables
from marketlens.sources.files import read_tables


def exchanges(df) -> int:
    return len(re.findall(r"Exchange hashpartitioning", df._jdf.queryExecution().executedPlan().toString()))


def test_bucketed_tables_remove_order_key_shuffles(spark, data_root, scratch):
    source = read_tables(spark, os.path.join(data_root, "sf0.001"))
    database = f"shop_{uuid.uuid4().hex[:8]}"
    counts = dict(map(tuple, save_bucketed_tables(spark, source, database, os.path.join(scratch, "db"), 4).collect()))
    assert counts["order_payments"] == source.order_payments.count()
    bucketed = read_catalog_tables(spark, database)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for analysis in (sales.monthly_sales, customers.order_value):
            plain, fast = analysis(source), analysis(bucketed)
            assert exchanges(fast) < exchanges(plain)
            assert same_multiset(rows_of_spark(fast), rows_of_spark(plain))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
