"""What customers write in their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import ratio
from marketlens.schema import Tables


def review_word_scores(t: Tables) -> DataFrame:
    """Per word of the comments: reviews that have it, their mean score and its gap to the overall mean.

    Words are runs of letters in lower case, accents kept; a strongly negative gap marks
    words of complaint. Repeated deliveries of a review count once.
    """
    read = t.order_reviews.where("review_score is not null and review_comment_message is not null")
    read = read.select("review_id", "order_id", "review_score", "review_comment_message").distinct()
    overall = read.agg(ratio(F.sum("review_score"), F.count("*"))).scalar()
    found = F.regexp_extract_all("review_comment_message", F.lit(r"(\p{L}+)"))
    words = read.select("review_score", F.explode(F.array_distinct(F.transform(found, F.lower))).alias("word"))
    scored = words.groupBy("word").agg(
        F.count("*").alias("reviews"), ratio(F.sum("review_score"), F.count("*")).alias("avg_review_score")
    )
    return scored.withColumn("score_gap", F.col("avg_review_score") - overall)


REVIEW_WORD_SCORES_SQL = r"""
WITH read AS (
    SELECT DISTINCT review_id, order_id, review_score, review_comment_message FROM order_reviews
    WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL),
words AS (
    SELECT DISTINCT review_id, order_id, review_score, review_comment_message, lower(word) AS word
    FROM (SELECT *, unnest(regexp_extract_all(review_comment_message, '\p{L}+')) AS word FROM read))
SELECT word, count(*) AS reviews, CAST(sum(review_score) AS DOUBLE) / count(*) AS avg_review_score,
    CAST(sum(review_score) AS DOUBLE) / count(*)
        - (SELECT CAST(sum(review_score) AS DOUBLE) / count(*) FROM read) AS score_gap
FROM words GROUP BY word
"""
