"""Exact global equal-count tiles (``NTILE``) without funnelling rows through one task.

``ntile(k) OVER (ORDER BY x)`` with no partition moves every row to a single task. Here
the rows are instead sorted by a unique key with Spark's range-partitioned sort, each
partition numbers its own rows, and only one count per partition travels to the
driver side of the plan. The global rank is the partition's offset plus the local
position, and the tile follows from the rank with the ``NTILE`` formula.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.storage import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def ntile_of_rank(rank: Column, n: Column, k: int) -> Column:
    """The tile (1..k) of 1-based ``rank`` among ``n`` rows, as ``NTILE(k)`` assigns it.

    With ``q = n div k`` and ``x = n mod k``, the first ``x`` tiles hold ``q + 1`` rows and
    the rest hold ``q``.
    """
    q = F.floor(n / k).cast("long")
    x = (n % k).cast("long")
    cut = x * (q + 1)
    big = F.floor((rank - 1) / (q + 1)) + 1
    small = x + F.floor((rank - 1 - cut) / F.greatest(q, F.lit(1))) + 1
    return F.when(rank <= cut, big).otherwise(small).cast("int")


def global_rank(
    df: DataFrame,
    order_by: list[Column],
    rank_col: str = "rank",
    count_col: str | None = None,
) -> DataFrame:
    """Attach ``rank_col`` (1..n), the row's position in the total order ``order_by``.

    With ``count_col``, also attach ``n``, the total number of rows.

    ``order_by`` must make rows unique (add an id as the last key), so the rank is
    deterministic. The sorted rows are checkpointed once to the session's checkpoint
    directory, which fixes the range boundaries and cuts the lineage; executors lost
    afterwards recompute from the checkpoint rather than re-sampling the sort.
    """
    checkpoint_root(df.sparkSession)
    staged = (
        df.orderBy(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS),
        )
        .checkpoint(eager=True)
    )
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row per sort partition: bounded by the shuffle partition count, not by the data.
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(running) - F.col("_rows")).alias("_offset"),
        F.sum("_rows").over(everything).alias("_n"),
    )
    ranked = staged.join(F.broadcast(offsets), "_part")
    ranked = ranked.withColumn(rank_col, F.col("_offset") + F.col("_pos") + 1)
    if count_col:
        ranked = ranked.withColumnRenamed("_n", count_col)
    return ranked.drop("_part", "_pos", "_offset", "_n")


def global_ntile(
    df: DataFrame,
    value: str | Column,
    tie_breaker: str,
    k: int,
    out_col: str,
) -> DataFrame:
    """Attach ``out_col``: ``NTILE(k) OVER (ORDER BY value, tie_breaker)``, exactly.

    Values sort ascending with NULLs last; ties in ``value`` are split by
    ``tie_breaker`` ascending, so equal values can land in neighbouring tiles, as
    ``NTILE`` does.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    keyed = df.withColumn("_ntile_value", value_col)
    order = [F.col("_ntile_value").asc_nulls_last(), F.col(tie_breaker).asc_nulls_last()]
    ranked = global_rank(keyed, order, "_ntile_rank", "_ntile_n")
    return ranked.withColumn(out_col, ntile_of_rank(F.col("_ntile_rank"), F.col("_ntile_n"), k)).drop(
        "_ntile_value", "_ntile_rank", "_ntile_n"
    )
