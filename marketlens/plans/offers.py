"""Products to offer a person next, from what others bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.functions.numeric import ratio
from marketlens.schema import Tables


def partners_by_pull(held: DataFrame) -> DataFrame:
    """Each product's partners in common orders, numbered from the strongest pull down.

    ``held`` has one row per order and product. The pull of a product on a partner is the
    share of its orders that also contain the partner. Equal pulls go to the partner with more
    orders, then to the smaller id.
    """
    orders = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    pairs = (
        held.toDF("order_id", "owned")
        .join(held.toDF("order_id", "product_id"), "order_id")
        .where("owned <> product_id")
        .groupBy("owned", "product_id")
        .agg(F.count("*").alias("together"))
    )
    counted = pairs.join(orders, "product_id").join(orders.toDF("owned", "owned_orders"), "owned")
    pulls = counted.withColumn("pull", ratio(F.col("together"), F.col("owned_orders")))
    strongest = Window.partitionBy("owned").orderBy(F.desc("pull"), F.desc("orders"), "product_id")
    return pulls.select("owned", "product_id", "orders", "pull", F.row_number().over(strongest).alias("place"))


def personal_product_offers(t: Tables, offers: int = 5) -> DataFrame:
    """The ``offers`` best products for each person that they don't own yet, with score and rank.

    A product's score is the highest pull that a product of the person has on it. Of each
    owned product only the first partners can matter: as many as are offered, and one more for
    each other product that the person owns, since no more of them can be owned already. Those
    are looked up by their place, so a popular product's whole list never meets all its owners.
    """
    held = t.order_items.select("order_id", "product_id").distinct()
    partners = partners_by_pull(held)
    buyers = t.store_orders.select("order_id", "customer_id").join(
        t.customers.select("customer_id", "customer_unique_id"), "customer_id"
    )
    owned = held.join(buyers, "order_id").select("customer_unique_id", "product_id").distinct()
    sizes = owned.groupBy("customer_unique_id").agg(F.count("*").alias("size"))
    lists = partners.groupBy("owned").agg(F.max("place").alias("last"))
    needed = F.least(F.col("last"), (F.col("size") + (offers - 1)).cast("int"))
    looked_up = (
        owned.withColumnRenamed("product_id", "owned")
        .join(lists, "owned")
        .join(sizes, "customer_unique_id")
        .select("customer_unique_id", "owned", F.explode(F.sequence(F.lit(1), needed)).alias("place"))
    )
    scored = (
        looked_up.join(partners, ["owned", "place"])
        .groupBy("customer_unique_id", "product_id")
        .agg(F.max("pull").alias("score"), F.first("orders").alias("orders"))
        .join(owned, ["customer_unique_id", "product_id"], "left_anti")
    )
    best = Window.partitionBy("customer_unique_id").orderBy(F.desc("score"), F.desc("orders"), "product_id")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= offers)
    return ranked.select("customer_unique_id", "rank", "product_id", "score")


PERSONAL_PRODUCT_OFFERS_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_items),
counts AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id),
pulls AS (
    SELECT a.product_id AS owned, b.product_id, CAST(count(*) AS DOUBLE) / any_value(c.orders) AS pull
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    JOIN counts c ON c.product_id = a.product_id GROUP BY a.product_id, b.product_id
), mine AS (
    SELECT DISTINCT c.customer_unique_id, h.product_id
    FROM held h JOIN store_orders o USING (order_id) JOIN customers c USING (customer_id)
), scored AS (
    SELECT m.customer_unique_id, p.product_id, max(p.pull) AS score
    FROM mine m JOIN pulls p ON p.owned = m.product_id
    WHERE NOT EXISTS (FROM mine x WHERE x.customer_unique_id = m.customer_unique_id AND x.product_id = p.product_id)
    GROUP BY m.customer_unique_id, p.product_id
)
SELECT customer_unique_id, CAST(row_number() OVER (
    PARTITION BY customer_unique_id ORDER BY score DESC, orders DESC, product_id) AS INT) AS rank, product_id, score
FROM scored JOIN counts USING (product_id) QUALIFY rank <= 5
"""
