"""Alerts for orders that aren't paid in time, from a stream of purchases and one of approvals.

Either stream may run ahead of the other, and a purchase may arrive months late, after its
approval. A watermark would drop such rows. So each micro-batch writes what is still open as
a version of the alert table and reads the version before it: orders waiting for approval,
approvals waiting for their order, and how far both streams have come. An order leaves once
it is settled, so the state grows with the disorder of the streams and not with their length.
A batch that runs again after a failure finds its version and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampNTZType

from marketlens.operators.merge import commit_version, committed_versions, read_versions

PURCHASED, APPROVED = "order_purchase_timestamp", "order_approved_at"
STATE = StructType(
    [
        StructField("order_id", StringType()),
        StructField(PURCHASED, TimestampNTZType()),
        StructField(APPROVED, TimestampNTZType()),
        StructField("alerted", BooleanType()),
        StructField("kind", StringType()),
    ]
)
TIME_TO_PAY = dt.timedelta(hours=48)


def _judged(rows: DataFrame, purchased_to: dt.datetime | None, all_approved: Column, due: Column) -> DataFrame:
    """The alerts to raise and the orders to keep waiting, by ``kind``.

    An order is judged when a later purchase shows that its due time has passed, and when
    its approval is known or ``all_approved`` says that none up to its due time can follow.
    """
    orders = rows.groupBy("order_id").agg(
        F.min(PURCHASED).alias(PURCHASED), F.min(APPROVED).alias(APPROVED), F.bool_or("alerted").alias("alerted")
    )
    late = F.when(F.col(APPROVED).isNull(), all_approved).otherwise(F.col(APPROVED) > due)
    alert = ~F.col("alerted") & F.coalesce((due <= F.lit(purchased_to)) & late, F.lit(False))
    raised = F.col("alerted") | alert
    settled = F.coalesce(F.col(APPROVED).isNotNull() & ((F.col(APPROVED) <= due) | raised), F.lit(False))
    kinds = F.array_compact(F.array(F.when(alert, "alert"), F.when(~settled, "waiting")))
    return orders.select("order_id", PURCHASED, APPROVED, raised.alias("alerted"), F.explode(kinds).alias("kind"))


def _state(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """What the last version, or the last one before a batch, left open."""
    last = max((v for v in committed_versions(spark, table) if before is None or v < before), default=-1)
    return read_versions(spark, table, STATE).where((F.col("v") == last) & (F.col("kind") != "alert")).drop("v")


def stream_late_payment_alerts(
    spark: SparkSession,
    purchases_landing: str,
    approvals_landing: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    time_to_pay: dt.timedelta = TIME_TO_PAY,
) -> DataFrame:
    """Judge all purchases and approvals that have arrived; returns all alerts so far.

    Purchases have order_id and order_purchase_timestamp, in any order. Approvals have
    order_id and order_approved_at, in order of that time. Each order comes once in each
    stream. An alert is raised once and stays, also if the approval follows.
    """
    due = F.col(PURCHASED) + F.lit(time_to_pay)
    events = None
    for landing, time, other in ((purchases_landing, PURCHASED, APPROVED), (approvals_landing, APPROVED, PURCHASED)):
        reader = spark.readStream.schema(StructType([STATE["order_id"], STATE[time]]))
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        rows = reader.parquet(landing).withColumns({other: F.lit(None).cast("timestamp_ntz"), "alerted": F.lit(False)})
        rows = rows.select("order_id", PURCHASED, APPROVED, "alerted")
        events = rows if events is None else events.unionByName(rows)

    def judge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id in committed_versions(session, table):
            return
        if committed_versions(session, _end(table)):
            raise RuntimeError(f"the streams of {table} were declared as ended")
        state = _state(session, table, batch_id)
        come = state.drop("kind").unionByName(batch).agg(F.max(PURCHASED), F.max(APPROVED)).first()
        rows = state.where("kind = 'waiting'").drop("kind").unionByName(batch)
        clock = session.createDataFrame([(None, come[0], come[1], False, "clock")], STATE)
        judged = _judged(rows, come[0], due < F.lit(come[1]), due)
        commit_version(session, table, batch_id, judged.unionByName(clock), ("kind",))

    query = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(judge).trigger(availableNow=True).start()
    query.awaitTermination()
    return read_alerts(spark, table, time_to_pay)


def _end(table: str) -> str:
    return f"{table.rstrip('/')}/ended"


def end_alerts(spark: SparkSession, table: str, time_to_pay: dt.timedelta = TIME_TO_PAY) -> DataFrame:
    """Declare both streams as ended and judge the orders that still waited for possible approvals.

    Returns all alerts. Doing it again changes nothing; new rows are refused afterwards.
    """
    versions = committed_versions(spark, table)
    if versions:
        state = _state(spark, table)
        due = F.col(PURCHASED) + F.lit(time_to_pay)
        purchased_to = state.where("kind = 'clock'").select(PURCHASED).first()[0]
        left = _judged(state.where("kind = 'waiting'").drop("kind"), purchased_to, F.lit(True), due)
        commit_version(spark, _end(table), versions[-1], left, ("kind",))
    return read_alerts(spark, table, time_to_pay)


def read_alerts(spark: SparkSession, table: str, time_to_pay: dt.timedelta = TIME_TO_PAY) -> DataFrame:
    """All alerts raised so far: the order, its purchase and when its payment was due."""
    rows = read_versions(spark, table, STATE).unionByName(read_versions(spark, _end(table), STATE))
    due = (F.col(PURCHASED) + F.lit(time_to_pay)).cast("timestamp_ntz")
    return rows.where("kind = 'alert'").select("order_id", PURCHASED, due.alias("due_at"))
