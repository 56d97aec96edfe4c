"""What the people of a city buy against what its sellers sell."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.functions.numeric import money_sum
from marketlens.schema import Tables


def plain_city(name: str) -> str:
    """A city name without what follows a slash, accents, upper case and surplus white space."""
    letters = unicodedata.normalize("NFD", name.partition("/")[0])
    letters = "".join(c for c in letters if unicodedata.category(c)[0] != "M")
    return " ".join(unicodedata.normalize("NFC", letters).lower().split())


@F.arrow_udf(StringType())
def plain_cities(names: pa.Array) -> pa.Array:
    """``plain_city`` of a column; each spelling of a batch is cleaned once. Spark has no function for accents."""
    coded = names.dictionary_encode()
    plain = pa.array([None if n is None else plain_city(n) for n in coded.dictionary.to_pylist()], pa.string())
    return plain.take(coded.indices)


def city_supply_and_demand(t: Tables, sellers: DataFrame) -> DataFrame:
    """Per state and city: buyers, sellers, value bought, sold, and both bought and sold there.

    Every item line counts, whatever its order's status. Where the buyer's or the seller's
    city isn't known, the line still counts in the other one. Lines are summed per order and
    seller, then per seller and buyers' city, so a large seller meets the table of sellers as
    one row per city.
    """
    buyers = t.customers.select(
        "customer_id",
        F.col("customer_unique_id").alias("person"),
        F.col("customer_state").alias("state"),
        plain_cities("customer_city").alias("city"),
    )
    homes = t.store_orders.select("order_id", "customer_id").join(buyers, "customer_id").drop("customer_id")
    lines = t.order_items.groupBy("order_id", "seller_id").agg(F.sum("price").alias("price"))
    lines = lines.join(homes, "order_id", "left")
    places = sellers.select(
        "seller_id", F.col("seller_state").alias("from_state"), plain_cities("seller_city").alias("from_city")
    )
    trade = lines.groupBy("seller_id", "state", "city").agg(F.sum("price").alias("price")).join(places, "seller_id", "left")
    local = (F.col("state") == F.col("from_state")) & (F.col("city") == F.col("from_city"))

    persons = lines.groupBy("state", "city").agg(F.count_distinct("person").alias("buyers"))
    bought = trade.groupBy("state", "city").agg(
        F.sum("price").alias("bought"), F.sum(F.when(local, F.col("price"))).alias("bought_locally")
    )
    sold = trade.groupBy(F.col("from_state").alias("state"), F.col("from_city").alias("city")).agg(
        F.count_distinct("seller_id").alias("sellers"), F.sum("price").alias("sold")
    )
    parts = persons.unionByName(bought, True).unionByName(sold, True).where("state is not null and city is not null")
    none = lambda total: F.coalesce(total, F.lit(0))
    return parts.groupBy("state", "city").agg(
        none(F.sum("buyers")).alias("buyers"),
        none(F.sum("sellers")).alias("sellers"),
        *(none(money_sum(c)).cast("decimal(22,2)").alias(c) for c in ("bought", "sold", "bought_locally")),
    )


CITY_SUPPLY_AND_DEMAND_SQL = r"""
WITH people AS (
    SELECT o.order_id, c.customer_unique_id AS person, c.customer_state AS state,
        trim(regexp_replace(lower(strip_accents(split_part(c.customer_city, '/', 1))), '\s+', ' ', 'g')) AS city
    FROM store_orders o JOIN customers c USING (customer_id)
), shops AS (
    SELECT seller_id, seller_state AS state,
        trim(regexp_replace(lower(strip_accents(split_part(seller_city, '/', 1))), '\s+', ' ', 'g')) AS city
    FROM sellers
), sides AS (
    SELECT p.state, p.city, p.person, NULL AS seller_id, i.price AS bought, 0 AS sold,
        CASE WHEN s.state = p.state AND s.city = p.city THEN i.price ELSE 0 END AS bought_locally
    FROM order_items i JOIN people p USING (order_id) LEFT JOIN shops s USING (seller_id)
    UNION ALL
    SELECT s.state, s.city, NULL, i.seller_id, 0, i.price, 0 FROM order_items i JOIN shops s USING (seller_id)
)
SELECT state, city, count(DISTINCT person) AS buyers, count(DISTINCT seller_id) AS sellers,
    CAST(sum(bought) AS DECIMAL(22,2)) AS bought, CAST(sum(sold) AS DECIMAL(22,2)) AS sold,
    CAST(sum(bought_locally) AS DECIMAL(22,2)) AS bought_locally
FROM sides WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city
"""
