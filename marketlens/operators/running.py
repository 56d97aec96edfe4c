"""Running totals within groups of any size.

A window over a whole group sorts all its rows in one task. Here each group is cut into
buckets along its order, such as the hours of a time column. Rows only meet the others of
their bucket, and one row per bucket carries the totals of everything before it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_before(rows: DataFrame, by: list[str], order: list[Column], bucket: Column, values: list[str]) -> DataFrame:
    """Adds ``<value>_before`` for each of ``values``: its total over all earlier rows of the group.

    ``bucket`` never falls along ``order``, which decides each row's place; rows that tie in it
    are taken in any order. Groups with null keys are groups like others. NULL values count as 0.
    """
    placed = rows.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*by, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    buckets = placed.groupBy(*by, "_bucket").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    buckets = buckets.select(
        *[F.col(c).alias(f"_key_{c}") for c in [*by, "_bucket"]],
        *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_earlier_{v}") for v in values],
    )
    found = placed.select("*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"_inside_{v}") for v in values])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in [*by, "_bucket"]])
    totals = [(F.col(f"_inside_{v}") + F.col(f"_earlier_{v}")).alias(f"{v}_before") for v in values]
    return found.join(buckets, same).select(*rows.columns, *totals)
