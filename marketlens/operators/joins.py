"""Join building blocks that keep fan-out results without paying for the fan-out.

Two joins in the analyses multiply rows: customers to geolocation on the zip prefix
(a prefix has many location rows) and payments to items on the order (every payment
meets every item line). Both are computed by aggregating first and weighting after
(eager aggregation): the joined counts and sums equal the row-by-row join exactly,
while the data crossing the shuffle shrinks to one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def zip_weights(geolocation: DataFrame) -> DataFrame:
    """One row per (zip prefix, state) with ``w``, the number of geolocation rows holding it.

    Joining customers to this table on the prefix and weighting each count by ``w`` (and
    each sum of ``x`` by ``x * w``) reproduces the row-by-row join with geolocation.
    Prefix and state are kept exactly as stored.
    """
    return geolocation.groupBy("geolocation_zip_code_prefix", "geolocation_state").agg(
        F.count(F.lit(1)).alias("w")
    )


def translate_categories(df: DataFrame, translation: DataFrame) -> DataFrame:
    """Inner-join ``product_category_name`` to its English label; NULL and unknown codes drop out."""
    lookup = translation.select("product_category_name", "product_category_name_english")
    return df.join(lookup, "product_category_name", "inner")


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: ``paid`` (sum of payment_value, repeated rows counting) and ``payment_rows``."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid"),
        F.count(F.lit(1)).alias("payment_rows"),
    )


def with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Attach ``product_category_name`` to item lines (inner join on product_id).

    A hot product sits in one join partition; adaptive skew-join handling splits it,
    since the product side has one row per key.
    """
    return items.join(products.select("product_id", "product_category_name"), "product_id", "inner")
