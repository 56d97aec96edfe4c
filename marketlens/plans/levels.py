"""When the level of a category's sales changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.time import period_start
from marketlens.plans.products import CATEGORY, labelled_products
from marketlens.schema import Tables

LEVELS = "category string, level int, first_week timestamp_ntz, last_week timestamp_ntz, avg_weekly_sales double"


def best_segments(values: np.ndarray, penalty: float, shortest: int = 1) -> list[int]:
    """Where to cut a series into levels: the cuts with the least squared error plus ``penalty`` for each.

    A level has at least ``shortest`` values, unless the whole series has fewer. Exact, by
    dynamic programming over the end of the last level. Of equally good ways the one whose
    last level begins first is taken.
    """
    total, square = (np.append(0.0, np.cumsum(v)) for v in (values, values**2))
    least, last = np.full(len(values) + 1, np.inf), np.zeros(len(values) + 1, int)
    least[0] = -penalty
    for end in range(min(shortest, len(values)), len(values) + 1):
        begin = np.arange(max(1, end - shortest + 1))
        error = square[end] - square[begin] - (total[end] - total[begin]) ** 2 / np.maximum(end - begin, 1)
        cost = least[begin] + np.maximum(error, 0.0) + penalty
        last[end] = int(np.argmin(cost))
        least[end] = cost[last[end]]
    cuts, end = [], len(values)
    while last[end]:
        end = int(last[end])
        cuts.append(end)
    return cuts[::-1]


def sales_levels(t: Tables, strictness: float = 3.0, min_weeks: int = 4) -> DataFrame:
    """Per English category: the spans of weeks over which its item sales kept one level.

    Weeks without sales between a category's first and last week count as 0. A new level must
    lower the squared error by ``strictness`` times the variance from week to week, times the
    logarithm of the number of weeks, and last ``min_weeks``; so neither noise nor one busy
    week makes one. Only one sum per category and week reaches the search, however many
    lines were sold.
    """
    orders = t.store_orders.select("order_id", period_start("order_purchase_timestamp", "week").alias("week"))
    lines = t.order_items.select("order_id", "product_id", "price").join(orders, "order_id")
    sold = lines.groupBy("product_id", "week").agg(F.sum("price").alias("price"))
    weeks = labelled_products(t, sold).groupBy(F.col(CATEGORY).alias("category"), "week").agg(
        F.sum("price").cast("double").alias("sales")
    )

    def levels(own: pd.DataFrame) -> pd.DataFrame:
        series = own.set_index("week")["sales"].sort_index().asfreq("7D", fill_value=0.0)
        values = series.to_numpy()
        noise = float(np.mean(np.diff(values) ** 2) / 2) if len(values) > 1 else 0.0
        cuts = best_segments(values, strictness * noise * np.log(max(len(values), 2)), min_weeks)
        spans = list(zip([0, *cuts], [*cuts, len(values)]))
        return pd.DataFrame(
            {
                "category": own["category"].iloc[0],
                "level": range(1, len(spans) + 1),
                "first_week": [series.index[a] for a, _ in spans],
                "last_week": [series.index[b - 1] for _, b in spans],
                "avg_weekly_sales": [float(values[a:b].mean()) for a, b in spans],
            }
        )

    return weeks.groupBy("category").applyInPandas(levels, LEVELS)
