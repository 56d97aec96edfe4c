"""Products and categories that are bought in groups of three or more."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from marketlens.plans.products import CATEGORY, categorised_items
from marketlens.schema import Tables


def bought_in_groups(lines: DataFrame, item: str, size: int, min_orders: int) -> DataFrame:
    """Every set of at least ``size`` values of ``item`` that ``min_orders`` orders or more contain together.

    ``lines`` has order_id and ``item``, which isn't counted where null. Returns ``items``, sorted,
    their number and the orders, counted exactly. Repeated lines make no difference. Smaller orders can't contain
    such a set and are left out first. The others are mined by frequent-pattern trees, which Spark
    builds for groups of products, so no list of candidate sets is ever formed. The number
    of sets grows quickly as ``min_orders`` falls; choose it in proportion to the orders.
    """
    baskets = lines.groupBy("order_id").agg(F.collect_set(item).alias("items"))
    baskets = baskets.where(F.size("items") >= size).select("items")
    n = baskets.count()
    if n < min_orders:
        fields = [("items", ArrayType(StringType())), ("group_size", LongType()), ("orders_together", LongType())]
        return baskets.sparkSession.createDataFrame([], StructType([StructField(*f) for f in fields]))
    # Half an order less than asked for, so that rounding the share back up gives the number itself.
    found = FPGrowth(minSupport=(min_orders - 0.5) / n).fit(baskets).freqItemsets
    return found.where(F.size("items") >= size).select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("long").alias("group_size"),
        F.col("freq").alias("orders_together"),
    )


def product_groups(t: Tables, size: int = 3, min_orders: int = 2) -> DataFrame:
    """Sets of products that several orders contain together."""
    return bought_in_groups(t.order_items, "product_id", size, min_orders)


def category_groups(t: Tables, size: int = 3, min_orders: int = 2) -> DataFrame:
    """Sets of English categories that several orders contain together."""
    return bought_in_groups(categorised_items(t, "order_id"), CATEGORY, size, min_orders)
