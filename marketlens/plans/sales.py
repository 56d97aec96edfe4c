"""Sales over time: payment totals per purchase period, peaks and the weekday heatmap.

"Sales" here are payments: ``order_payments`` joined to ``store_orders`` on ``order_id``,
every status included, repeated payment rows counting each time. Only the two
columns each side needs are scanned. Totals sum payments per order first (see
:func:`paid_orders`), so the join on ``order_id`` meets one row per order on each side,
and the time grouping aggregates partially before its (tiny) shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import SUM_MONEY, money_sum, ratio
from marketlens.functions.time import is_weekend, period_start, weekday_name, weekday_number
from marketlens.operators.joins import payment_totals
from marketlens.schema import Tables

PURCHASED = "order_purchase_timestamp"


def paid_purchases(t: Tables) -> DataFrame:
    """One row per joined payment: ``order_id``, ``payment_value`` and the purchase time."""
    orders = t.store_orders.select("order_id", PURCHASED)
    return t.order_payments.select("order_id", "payment_value").join(orders, "order_id", "inner")


def paid_orders(t: Tables) -> DataFrame:
    """One row per order with payments: its payment total as ``payment_value`` and its purchase time.

    Payments are summed per order before the join: repeated payment rows collapse in
    map-side partial aggregation, so even an order holding a large share of all payment
    rows cannot skew the join, and the join reuses the aggregation's partitioning.
    Sums over these rows equal sums over the row-by-row join.
    """
    paid = payment_totals(t.order_payments.select("order_id", "payment_value")).select(
        "order_id", F.col("paid").alias("payment_value")
    )
    return paid.join(t.store_orders.select("order_id", PURCHASED), "order_id", "inner")


def period_sales(t: Tables, grain: str, name: str) -> DataFrame:
    """Payment total per purchase ``grain`` (month, week, day or hour), named ``name``, ascending."""
    return (
        paid_orders(t)
        .groupBy(period_start(PURCHASED, grain).alias(name))
        .agg(money_sum("payment_value").alias("total_sales"))
        .orderBy(name)
    )


def monthly_sales(t: Tables) -> DataFrame:
    """Payment total per calendar month of purchase; months without payments are absent."""
    return period_sales(t, "month", "month")


def weekly_sales(t: Tables) -> DataFrame:
    """Payment total per purchase week; weeks start on Monday 00:00."""
    return period_sales(t, "week", "week")


def daily_sales(t: Tables) -> DataFrame:
    """Payment total per calendar day of purchase."""
    return period_sales(t, "day", "day")


def hourly_sales(t: Tables) -> DataFrame:
    """Payment total per calendar hour of purchase, with weekday (Sunday = 0) and hour of day.

    Sorted by weekday, then hour of day; the hour start breaks the remaining ties.
    """
    per_hour = paid_orders(t).groupBy(period_start(PURCHASED, "hour").alias("hours")).agg(
        money_sum("payment_value").alias("total_sales")
    )
    return per_hour.select(
        "hours",
        weekday_number("hours").alias("day_of_week"),
        F.hour("hours").alias("hour"),
        "total_sales",
    ).orderBy("day_of_week", "hour", "hours")


def weekday_hour_sales(t: Tables) -> DataFrame:
    """The sales heatmap: payment total per weekday name and hour of day, Sunday first."""
    cells = paid_orders(t).groupBy(
        F.dayofweek(PURCHASED).alias("_dow"),
        weekday_name(PURCHASED).alias("day_of_week"),
        F.hour(PURCHASED).alias("hour_of_day"),
    ).agg(money_sum("payment_value").alias("total_sales"))
    return cells.orderBy("_dow", "hour_of_day").drop("_dow")


def payment_month_rows(t: Tables) -> DataFrame:
    """Every joined payment with its purchase month, unaggregated (a chart's raw points)."""
    return paid_purchases(t).select(
        period_start(PURCHASED, "month").alias("months"),
        F.col("payment_value").alias("sales"),
    )


def total_sales(t: Tables, fx_rate: float = 5.57) -> DataFrame:
    """Overall payment total, without any item fan-out, and the total divided by ``fx_rate``."""
    total = paid_orders(t).agg(money_sum("payment_value").alias("total_sales"))
    return total.select(
        "total_sales",
        (F.col("total_sales").cast("double") / F.lit(float(fx_rate))).alias("total_sales_converted"),
    )


def peak_sales_periods(t: Tables, n: int = 1) -> DataFrame:
    """The ``n`` best months and the ``n`` best days by payment total; ties go to the earlier period.

    Day totals are computed once; month totals are rolled up from them.
    """
    days = paid_orders(t).groupBy(period_start(PURCHASED, "day").alias("period")).agg(
        F.sum("payment_value").alias("total_sales")
    )
    months = days.groupBy(period_start("period", "month").alias("period")).agg(
        F.sum("total_sales").alias("total_sales")
    )

    def top(frame: DataFrame, grain: str) -> DataFrame:
        best = frame.orderBy(F.col("total_sales").desc(), F.col("period").asc()).limit(n)
        return best.select(
            F.lit(grain).alias("grain"), "period", F.col("total_sales").cast(SUM_MONEY).alias("total_sales")
        )

    return top(months, "month").unionByName(top(days, "day"))


def weekday_weekend_sales(t: Tables) -> DataFrame:
    """Weekday against weekend payment totals, with the mean over days that had sales."""
    days = paid_orders(t).groupBy(F.to_date(PURCHASED).alias("day")).agg(
        F.sum("payment_value").alias("day_total")
    )
    typed = days.withColumn("day_type", F.when(is_weekend("day"), "weekend").otherwise("weekday"))
    per_type = typed.groupBy("day_type").agg(
        F.sum("day_total").cast(SUM_MONEY).alias("total_sales"),
        F.count(F.lit(1)).alias("_days"),
    )
    return per_type.select(
        "day_type", "total_sales", ratio(F.col("total_sales"), F.col("_days")).alias("avg_daily_sales")
    )


def peak_sales_hours(t: Tables, n: int = 3) -> DataFrame:
    """The ``n`` hours of day with the highest Monday-to-Friday payment totals; ties go to the earlier hour."""
    weekdays = paid_orders(t).where(F.dayofweek(PURCHASED).between(2, 6))
    per_hour = weekdays.groupBy(F.hour(PURCHASED).alias("hour_of_day")).agg(
        money_sum("payment_value").alias("total_sales")
    )
    return per_hour.orderBy(F.col("total_sales").desc(), F.col("hour_of_day").asc()).limit(n)


_JOINED = "FROM order_payments p JOIN store_orders o ON p.order_id = o.order_id"

MONTHLY_SALES_SQL = f"""
SELECT date_trunc('month', o.order_purchase_timestamp) AS month,
       CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS total_sales
{_JOINED} GROUP BY 1 ORDER BY 1
"""

WEEKLY_SALES_SQL = f"""
SELECT date_trunc('week', o.order_purchase_timestamp) AS week,
       CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS total_sales
{_JOINED} GROUP BY 1 ORDER BY 1
"""

DAILY_SALES_SQL = f"""
SELECT date_trunc('day', o.order_purchase_timestamp) AS day,
       CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS total_sales
{_JOINED} GROUP BY 1 ORDER BY 1
"""

HOURLY_SALES_SQL = f"""
SELECT date_trunc('hour', o.order_purchase_timestamp) AS hours,
       CAST(dayofweek(date_trunc('hour', o.order_purchase_timestamp)) AS INTEGER) AS day_of_week,
       CAST(hour(date_trunc('hour', o.order_purchase_timestamp)) AS INTEGER) AS hour,
       CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS total_sales
{_JOINED} GROUP BY 1 ORDER BY 2, 3, 1
"""

WEEKDAY_HOUR_SALES_SQL = f"""
SELECT dayname(o.order_purchase_timestamp) AS day_of_week,
       CAST(hour(o.order_purchase_timestamp) AS INTEGER) AS hour_of_day,
       CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS total_sales
{_JOINED}
GROUP BY dayofweek(o.order_purchase_timestamp), 1, 2
ORDER BY dayofweek(o.order_purchase_timestamp), 2
"""

PAYMENT_MONTH_ROWS_SQL = f"""
SELECT date_trunc('month', o.order_purchase_timestamp) AS months, p.payment_value AS sales
{_JOINED}
"""

TOTAL_SALES_SQL = f"""
SELECT CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS total_sales,
       CAST(sum(p.payment_value) AS DOUBLE) / 5.57::DOUBLE AS total_sales_converted
{_JOINED}
"""

PEAK_SALES_PERIODS_SQL = f"""
WITH j AS (SELECT o.order_purchase_timestamp AS ts, p.payment_value AS v {_JOINED}),
m AS (SELECT 'month' AS grain, date_trunc('month', ts) AS period, sum(v) AS s FROM j GROUP BY 2),
d AS (SELECT 'day' AS grain, date_trunc('day', ts) AS period, sum(v) AS s FROM j GROUP BY 2)
SELECT grain, period, CAST(s AS DECIMAL(22,2)) AS total_sales
FROM (SELECT * FROM (SELECT * FROM m ORDER BY s DESC, period LIMIT 1)
      UNION ALL SELECT * FROM (SELECT * FROM d ORDER BY s DESC, period LIMIT 1))
"""

WEEKDAY_WEEKEND_SALES_SQL = f"""
WITH d AS (
  SELECT CAST(o.order_purchase_timestamp AS DATE) AS day, sum(p.payment_value) AS s {_JOINED} GROUP BY 1)
SELECT CASE WHEN dayofweek(day) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(sum(s) AS DECIMAL(22,2)) AS total_sales,
       CAST(sum(s) AS DOUBLE) / count(*) AS avg_daily_sales
FROM d GROUP BY 1
"""

PEAK_SALES_HOURS_SQL = f"""
SELECT CAST(hour(o.order_purchase_timestamp) AS INTEGER) AS hour_of_day,
       CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS total_sales
{_JOINED}
WHERE dayofweek(o.order_purchase_timestamp) BETWEEN 1 AND 5
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 3
"""
