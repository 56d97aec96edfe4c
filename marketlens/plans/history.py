"""How a table changed from snapshot to snapshot, kept so that any past report can be repeated.

The history has one row for each state that a source row went through, with the dates from
which and up to which snapshots had it. Merging a snapshot writes the states that it has and
those that it ended. States that ended earlier stay where they are and are never rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from marketlens.operators.merge import commit_version, committed_versions, read_versions

PERIOD = [StructField("valid_from", DateType()), StructField("valid_to", DateType())]


def _stored(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    return read_versions(spark, table, StructType([*schema.fields, *PERIOD, StructField("ended", BooleanType())]))


def merge_snapshot(spark: SparkSession, table: str, snapshot: DataFrame, date: dt.date) -> bool:
    """Merge the source table as it was on ``date`` into its history at ``table``.

    Snapshots come in order of date. One that was merged before changes nothing, so a stopped
    job may be repeated as a whole; returns True if this call merged it. A row is followed as
    a whole, all columns with nulls equal to nulls, so its period ends when anything in it
    changes or it is gone, and a state that comes back later starts another period. Rows that
    a snapshot repeats count once.
    """
    version, known = date.toordinal(), committed_versions(spark, table)
    if version in known:
        return False
    if known and known[-1] > version:
        raise ValueError(f"{table} has a later snapshot than {date}")
    columns = snapshot.columns
    before = _stored(spark, table, snapshot.schema).where(~F.col("ended") & (F.col("v") == max(known, default=0)))
    both = before.select(*columns, "valid_from", F.lit(False).alias("now")).unionByName(
        snapshot.select("*", F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("now"))
    )
    states = both.groupBy(*columns).agg(F.min("valid_from").alias("since"), F.bool_or("now").alias("now"))
    merged = states.select(
        *columns,
        F.coalesce("since", F.lit(date)).alias("valid_from"),
        F.when(~F.col("now"), F.lit(date)).alias("valid_to"),
        (~F.col("now")).alias("ended"),
    )
    return commit_version(spark, table, version, merged, ("ended",))


def read_history(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All states with ``valid_from`` and ``valid_to``, the first snapshot without it or null.

    ``schema`` is that of the snapshots.
    """
    newest = max(committed_versions(spark, table), default=0)
    rows = _stored(spark, table, schema).where(F.col("ended") | (F.col("v") == newest))
    return rows.drop("ended", "v")


def as_of(history: DataFrame, date: dt.date) -> DataFrame:
    """The source table as the last snapshot up to ``date`` had it."""
    valid = (F.col("valid_from") <= F.lit(date)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(date)))
    return history.where(valid).drop("valid_from", "valid_to")
