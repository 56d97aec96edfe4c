"""Distributed exact tiles against Spark's single-partition NTILE, and the segment rules."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import global_ntile
from marketlens.plans.rfm import OTHER_SEGMENT, segment_of


@pytest.mark.parametrize("n", [0, 1, 4, 5, 7, 15000])
def test_global_ntile_equals_ntile(spark, n):
    rows = [(i, None if i % 97 == 0 else (i * 7919) % 13) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, value long").repartition(7)
    ours = global_ntile(df, "value", "id", 5, "tile").select("id", "tile")
    order = Window.orderBy(F.col("value").asc_nulls_last(), F.col("id"))
    theirs = df.select("id", F.ntile(5).over(order).alias("tile"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, theirs.collect()))


def test_seven_rows_give_ntile_sizes(spark):
    df = spark.createDataFrame([(i, 0) for i in range(7)], "id long, value long")
    tiles = [r.tile for r in global_ntile(df, "value", "id", 5, "tile").orderBy("id").collect()]
    assert tiles == [1, 1, 2, 2, 3, 4, 5]


def test_all_125_cells_follow_the_rule_order(spark):
    cells = spark.createDataFrame(list(itertools.product(range(1, 6), repeat=3)), "r int, f int, m int")
    labels = cells.select(segment_of(F.col("r"), F.col("f"), F.col("m")).alias("s")).collect()
    counts = Counter(r.s for r in labels)
    assert counts == {
        "Champions": 8,
        "Loyal Customers": 28,
        "Potential Loyalist": 24,
        "Customers Needing Attention": 3,
        "About To Sleep": 3,
        "At Risk": 20,
        "Hibernating": 3,
        OTHER_SEGMENT: 36,
    }
