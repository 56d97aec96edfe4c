"""Recency-frequency-monetary (RFM) customer segmentation.

Metrics are per ``customer_id`` over paid orders. Each of the three measures is cut
into exact global quintiles (5 is best), ties broken by ``customer_id``, with the
distributed :func:`~marketlens.operators.ranking.global_ntile`; no step moves all
customers into one task. The first of eleven ordered rules that matches the three
scores names the segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import SUM_MONEY, ratio
from marketlens.functions.time import month_start
from marketlens.operators.joins import payment_totals
from marketlens.operators.ranking import global_ntile
from marketlens.schema import Tables

# Segment rules in priority order: label, then inclusive (low, high) ranges for the
# recency, frequency and monetary scores. Some rules can never win (an earlier rule
# covers them); they stay so the order matches the business definition.
SEGMENT_RULES: tuple[tuple[str, tuple[int, int], tuple[int, int], tuple[int, int]], ...] = (
    ("Champions", (4, 5), (4, 5), (4, 5)),
    ("Loyal Customers", (2, 5), (3, 5), (3, 5)),
    ("Potential Loyalist", (3, 5), (1, 3), (1, 3)),
    ("Recent Customers", (4, 5), (1, 1), (1, 1)),
    ("Promising", (3, 4), (1, 1), (1, 1)),
    ("Customers Needing Attention", (2, 3), (2, 3), (2, 3)),
    ("About To Sleep", (2, 3), (1, 2), (1, 2)),
    ("At Risk", (1, 2), (2, 5), (2, 5)),
    ("Can’t Lose Them", (1, 1), (4, 5), (4, 5)),
    ("Hibernating", (1, 2), (1, 2), (1, 2)),
    ("Lost", (1, 2), (1, 2), (1, 2)),
)
OTHER_SEGMENT = "Other"
SCORE_COLUMNS = ("rfm_recency", "rfm_frequency", "rfm_monetary_value")
TILES = 5


def customer_facts(t: Tables) -> DataFrame:
    """RFM metrics plus ``all_orders``, every order of the customer id whatever its payments.

    One pass over orders (payments joined left) yields both the paid-order metrics and the
    order count the segment reports need, so they never join all orders again.
    """
    paid = payment_totals(t.order_payments.select("order_id", "payment_value")).select("order_id", "paid")
    orders = t.store_orders.select("order_id", "customer_id", "order_purchase_timestamp").join(paid, "order_id", "left")
    known = orders.join(t.customers.select("customer_id"), "customer_id", "left_semi")
    is_paid = F.col("paid").isNotNull()
    facts = known.groupBy("customer_id").agg(
        F.max(F.when(is_paid, F.col("order_purchase_timestamp"))).alias("last_purchase_date"),
        F.count_if(is_paid).alias("num_orders"),
        F.sum("paid").cast(SUM_MONEY).alias("total_spent"),
        F.count(F.lit(1)).alias("all_orders"),
    )
    return facts.where(F.col("num_orders") > 0)


def rfm_metrics(t: Tables) -> DataFrame:
    """Per ``customer_id`` with a paid order and a customers row: last purchase, paid orders, spend."""
    return customer_facts(t).drop("all_orders")


def score(metrics: DataFrame, tiles: int = TILES) -> DataFrame:
    """Attach exact global quintile scores and the three-digit cell code to RFM metrics."""
    scored = global_ntile(metrics, month_start("last_purchase_date"), "customer_id", tiles, "rfm_recency")
    scored = global_ntile(scored, F.col("num_orders"), "customer_id", tiles, "rfm_frequency")
    scored = global_ntile(scored, F.col("total_spent"), "customer_id", tiles, "rfm_monetary_value")
    return scored.withColumn("rfm_cell", F.concat(*[F.col(c).cast("string") for c in SCORE_COLUMNS]))


def rfm_scores(t: Tables) -> DataFrame:
    """RFM metrics with recency, frequency and monetary quintiles and their cell code."""
    return score(rfm_metrics(t)).select(
        "customer_id",
        "last_purchase_date",
        "num_orders",
        "total_spent",
        *SCORE_COLUMNS,
        "rfm_cell",
    )


def segment_of(r: Column, f: Column, m: Column, rules=SEGMENT_RULES) -> Column:
    """The label of the first rule whose three inclusive ranges hold, else ``Other``."""
    expr = None
    for label, (r_lo, r_hi), (f_lo, f_hi), (m_lo, m_hi) in rules:
        cond = r.between(r_lo, r_hi) & f.between(f_lo, f_hi) & m.between(m_lo, m_hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_SEGMENT))


def labelled_customers(t: Tables) -> DataFrame:
    """Scores plus ``rfm_segment``, with the metric columns and ``all_orders`` kept for the segment reports."""
    scored = score(customer_facts(t))
    return scored.withColumn("rfm_segment", segment_of(*[F.col(c) for c in SCORE_COLUMNS]))


def rfm_segments(t: Tables) -> DataFrame:
    """Each scored customer id with its three scores, cell code and segment label."""
    return labelled_customers(t).select("customer_id", *SCORE_COLUMNS, "rfm_cell", "rfm_segment")


def _segment_orders(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("rfm_segment").agg(F.sum("all_orders").alias("num_orders"))


def rfm_segment_orders(t: Tables) -> DataFrame:
    """Orders of any status placed by each segment's customer ids; most first."""
    return _segment_orders(labelled_customers(t)).orderBy(F.col("num_orders").desc(), "rfm_segment")


def rfm_segment_spend(t: Tables) -> DataFrame:
    """Payment total per segment; equals the segment's summed RFM spend."""
    spend = labelled_customers(t).groupBy("rfm_segment").agg(F.sum("total_spent").cast(SUM_MONEY).alias("total_spend"))
    return spend.orderBy(F.col("total_spend").desc(), "rfm_segment")


def rfm_segment_share(t: Tables) -> DataFrame:
    """Each segment's share of scored customers, of their orders and of their spend.

    The shares are taken over the segment rows (at most twelve), so the window is tiny.
    """
    per_segment = labelled_customers(t).groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("_customers"),
        F.sum("total_spent").alias("_spend"),
        F.sum("all_orders").alias("num_orders"),
    )
    everything = Window.partitionBy()
    return per_segment.select(
        "rfm_segment",
        ratio(F.col("_customers"), F.sum("_customers").over(everything)).alias("customer_share"),
        ratio(F.coalesce(F.col("num_orders"), F.lit(0)), F.sum("num_orders").over(everything)).alias("order_share"),
        ratio(F.col("_spend"), F.sum("_spend").over(everything)).alias("spend_share"),
    )


def at_risk_customers(t: Tables) -> DataFrame:
    """Customer ids labelled At Risk with their person, last purchase and spend; biggest spenders first."""
    at_risk = labelled_customers(t).where(F.col("rfm_segment") == "At Risk")
    people = t.customers.select("customer_id", "customer_unique_id")
    return (
        at_risk.join(people, "customer_id")
        .select("customer_id", "customer_unique_id", "last_purchase_date", "num_orders", "total_spent", "rfm_cell")
        .orderBy(F.col("total_spent").desc(), "customer_id")
    )


def _rules_sql() -> str:
    parts = []
    for label, (r_lo, r_hi), (f_lo, f_hi), (m_lo, m_hi) in SEGMENT_RULES:
        parts.append(
            f"WHEN r BETWEEN {r_lo} AND {r_hi} AND f BETWEEN {f_lo} AND {f_hi} "
            f"AND m BETWEEN {m_lo} AND {m_hi} THEN '{label}'"
        )
    return "CASE " + " ".join(parts) + f" ELSE '{OTHER_SEGMENT}' END"


_RFM_BASE = f"""
WITH metrics AS (
  SELECT o.customer_id, max(o.order_purchase_timestamp) AS last_purchase_date,
         count(DISTINCT o.order_id) AS num_orders, CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS total_spent
  FROM store_orders o JOIN order_payments p ON o.order_id = p.order_id
  JOIN customers c ON o.customer_id = c.customer_id
  GROUP BY 1),
scores AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY date_trunc('month', last_purchase_date), customer_id) AS INTEGER) AS r,
    CAST(ntile(5) OVER (ORDER BY num_orders, customer_id) AS INTEGER) AS f,
    CAST(ntile(5) OVER (ORDER BY total_spent, customer_id) AS INTEGER) AS m
  FROM metrics),
seg AS (SELECT *, CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS cell, {_rules_sql()} AS segment
        FROM scores)
"""

RFM_METRICS_SQL = _RFM_BASE + "SELECT customer_id, last_purchase_date, num_orders, total_spent FROM metrics"

RFM_SCORES_SQL = (
    _RFM_BASE
    + """SELECT customer_id, last_purchase_date, num_orders, total_spent,
       r AS rfm_recency, f AS rfm_frequency, m AS rfm_monetary_value, cell AS rfm_cell FROM seg"""
)

RFM_SEGMENTS_SQL = (
    _RFM_BASE
    + """SELECT customer_id, r AS rfm_recency, f AS rfm_frequency, m AS rfm_monetary_value,
       cell AS rfm_cell, segment AS rfm_segment FROM seg"""
)

RFM_SEGMENT_ORDERS_SQL = (
    _RFM_BASE
    + """SELECT s.segment AS rfm_segment, count(*) AS num_orders
FROM seg s JOIN store_orders o ON s.customer_id = o.customer_id GROUP BY 1 ORDER BY 2 DESC, 1"""
)

RFM_SEGMENT_SPEND_SQL = (
    _RFM_BASE
    + """SELECT s.segment AS rfm_segment, CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS total_spend
FROM seg s JOIN store_orders o ON s.customer_id = o.customer_id
JOIN order_payments p ON o.order_id = p.order_id GROUP BY 1 ORDER BY 2 DESC, 1"""
)

RFM_SEGMENT_SHARE_SQL = (
    _RFM_BASE
    + """,
c AS (SELECT segment, count(*) AS k, sum(total_spent) AS s FROM seg GROUP BY 1),
o AS (SELECT s.segment, count(*) AS n FROM seg s JOIN store_orders o ON s.customer_id = o.customer_id GROUP BY 1)
SELECT c.segment AS rfm_segment,
       CAST(c.k AS DOUBLE) / nullif(sum(c.k) OVER (), 0) AS customer_share,
       CAST(coalesce(o.n, 0) AS DOUBLE) / nullif(sum(o.n) OVER (), 0) AS order_share,
       CAST(c.s AS DOUBLE) / nullif(CAST(sum(c.s) OVER () AS DOUBLE), 0) AS spend_share
FROM c LEFT JOIN o ON c.segment = o.segment"""
)

AT_RISK_CUSTOMERS_SQL = (
    _RFM_BASE
    + """SELECT s.customer_id, cu.customer_unique_id, s.last_purchase_date, s.num_orders, s.total_spent,
       s.cell AS rfm_cell
FROM seg s JOIN customers cu ON s.customer_id = cu.customer_id
WHERE s.segment = 'At Risk' ORDER BY s.total_spent DESC, s.customer_id"""
)
