"""What was known of a seller when a sale was made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import ratio
from marketlens.functions.time import period_start
from marketlens.operators.running import totals_before
from marketlens.schema import Tables

PURCHASED = "order_purchase_timestamp"


def seller_reputation_at_purchase(t: Tables) -> DataFrame:
    """Per order and seller: the seller's reviews answered before the purchase, and their mean score.

    A review counts for every seller of its order, copies of it once. Sales and reviews of a
    seller form one timeline, in which a sale stands before reviews of the same instant, so
    it never sees them or later ones. The timeline is cut into hours, so that not even a
    seller with most of the sales gathers in one task.
    """
    sales = t.order_items.select("order_id", "seller_id").distinct()
    reviews = t.order_reviews.where("review_score is not null").groupBy("review_id", "order_id").agg(
        F.max(F.struct("review_answer_timestamp", "review_score")).alias("last")
    )
    answered = reviews.select("order_id", F.col("last.review_answer_timestamp").alias("at"), "last.review_score")
    scored = answered.join(sales, "order_id").groupBy("seller_id", "at").agg(
        F.count("*").alias("reviews"), F.sum("review_score").alias("score")
    )
    bought = t.store_orders.select("order_id", F.col(PURCHASED).alias("at")).join(sales, "order_id")
    events = bought.withColumns({"reviews": F.lit(0).cast("long"), "score": F.lit(0).cast("long")}).unionByName(
        scored, allowMissingColumns=True
    )
    order = [F.col("at"), F.col("reviews")]
    placed = totals_before(events, ["seller_id"], order, period_start("at", "hour"), ["reviews", "score"])
    return placed.where("order_id is not null").select(
        "order_id",
        "seller_id",
        F.col("at").alias(PURCHASED),
        F.col("reviews_before").alias("prior_reviews"),
        ratio(F.col("score_before"), F.col("reviews_before")).alias("avg_prior_score"),
    )


SELLER_REPUTATION_AT_PURCHASE_SQL = """
WITH sales AS (SELECT DISTINCT order_id, seller_id FROM order_items),
reviews AS (
    SELECT DISTINCT review_id, order_id, review_score, review_answer_timestamp FROM order_reviews
    WHERE review_score IS NOT NULL),
scored AS (SELECT seller_id, review_answer_timestamp AS answered, review_score FROM reviews JOIN sales USING (order_id)),
running AS (
    SELECT seller_id, answered, sum(count(*)) OVER w AS n, sum(sum(review_score)) OVER w AS total
    FROM scored GROUP BY seller_id, answered WINDOW w AS (PARTITION BY seller_id ORDER BY answered)),
bought AS (SELECT order_id, seller_id, order_purchase_timestamp FROM store_orders JOIN sales USING (order_id))
SELECT b.order_id, b.seller_id, b.order_purchase_timestamp, CAST(coalesce(r.n, 0) AS BIGINT) AS prior_reviews,
    CAST(r.total AS DOUBLE) / r.n AS avg_prior_score
FROM bought b ASOF LEFT JOIN running r ON b.seller_id = r.seller_id AND b.order_purchase_timestamp > r.answered
"""
