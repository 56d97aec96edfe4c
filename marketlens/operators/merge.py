"""Keyed merges into tables kept as numbered, immutable versions on shared storage.

Spark cannot overwrite a Parquet folder it is reading, so a table changes by adding a
version folder ``<table>/v=<number>`` that becomes visible when its rename commits.
Versions are numbered by the caller (an increment or micro-batch id), which makes every
merge idempotent: a version that already exists was committed before, so a restarted
job skips it instead of applying it twice.

Two layouts use this. A full-state table (monthly totals) writes its whole new state
as each version and reads the newest. A merge-on-read table (keyed upserts) writes only
the changed rows as each version and reads the winning row per key across the newest
``snapshot=<number>`` (written by :func:`compact`) and the versions after it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.sources.storage import is_complete, list_children, move_into_place, remove_own

_VERSION = re.compile(r"^v=(\d+)$")
_SNAPSHOT = re.compile(r"^snapshot=(\d+)$")


def _committed(spark: SparkSession, table: str, pattern: re.Pattern) -> list[int]:
    found = []
    for name in list_children(spark, table):
        match = pattern.match(name)
        if match and is_complete(spark, f"{table.rstrip('/')}/{name}"):
            found.append(int(match.group(1)))
    return sorted(found)


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers of ``table`` whose write committed, ascending."""
    return _committed(spark, table, _VERSION)


def committed_snapshots(spark: SparkSession, table: str) -> list[int]:
    """Versions up to which ``table`` has a committed compacted snapshot, ascending."""
    return _committed(spark, table, _SNAPSHOT)


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/v={version:010d}"


def snapshot_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/snapshot={version:010d}"


def read_current(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The newest committed version of ``table``, or an empty frame of ``schema``."""
    versions = committed_versions(spark, table)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table, versions[-1]))


def commit_version(
    spark: SparkSession, table: str, version: int, df: DataFrame, partition_by: tuple[str, ...] = ()
) -> bool:
    """Write ``df`` as ``version`` of ``table`` unless that version is already committed.

    Returns True when this call committed it. The write goes to a staging folder made
    by this call and is renamed into place, so a version is absent or complete.
    """
    return commit_folder(spark, table, version_path(table, version), df, partition_by)


def commit_folder(
    spark: SparkSession, table: str, final: str, df: DataFrame, partition_by: tuple[str, ...] = ()
) -> bool:
    """Write ``df`` to ``final`` inside ``table`` by staging and renaming, unless already committed."""
    if is_complete(spark, final):
        return False
    staged = f"{table.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(staged, partitionBy=list(partition_by) or None)
    if not move_into_place(spark, staged, final):
        remove_own(spark, staged)
        return False
    return True


def read_versions(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All committed versions of ``table`` together; column ``v`` has each row's version number.

    ``schema`` includes partition columns. Filters on them and on ``v`` skip whole folders.
    """
    full = StructType([*schema.fields, StructField("v", LongType())])
    paths = [version_path(table, v) for v in committed_versions(spark, table)]
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", table).parquet(*paths).select(*full.fieldNames())


def log_paths(spark: SparkSession, table: str) -> list[str]:
    """Folders holding a merge-on-read table: its newest snapshot and every later version."""
    snapshots = committed_snapshots(spark, table)
    base = snapshots[-1] if snapshots else -1
    paths = [snapshot_path(table, base)] if snapshots else []
    return paths + [version_path(table, v) for v in committed_versions(spark, table) if v > base]


def compact(spark: SparkSession, table: str, current: DataFrame) -> bool:
    """Write ``current`` (the table as read now) as a snapshot covering every committed version.

    Idempotent and atomic: the snapshot is named by the newest version it covers and
    appears by rename; later reads skip the versions it covers. Returns True if written.
    """
    versions = committed_versions(spark, table)
    snapshots = committed_snapshots(spark, table)
    if not versions or (snapshots and snapshots[-1] >= versions[-1]):
        return False
    return commit_folder(spark, table, snapshot_path(table, versions[-1]), current)


def best_per_key(df: DataFrame, keys: list[str], rank: list[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``rank`` tuple (NULL ranks lowest).

    Implemented as ``max(struct(rank..., row))`` per key, a hash aggregation whose
    partial step keeps one candidate per key and task, so a key with many rows never
    gathers them in one place.
    """
    payload = [c for c in df.columns if c not in keys]
    ranked = df.select(
        *keys,
        F.struct(*[r.alias(f"_r{i}") for i, r in enumerate(rank)], *[F.col(c) for c in payload]).alias("_best"),
    )
    best = ranked.groupBy(*keys).agg(F.max("_best").alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*df.columns)


def add_by_key(current: DataFrame, increment: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add ``increment``'s ``value`` to ``current`` per key, creating keys that are new."""
    both = current.unionByName(increment)
    dtype = current.schema[value].dataType
    return both.groupBy(*keys).agg(F.sum(value).cast(dtype).alias(value))
