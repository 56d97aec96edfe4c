"""Moving rows between shards so that sizes match new capacities and few bytes move.

The driver sees sizes only: bytes of each old shard, capacities of the new ones. A
minimum-cost flow between them says how many bytes each old shard sends where; staying at
home costs nothing. Each old shard's rows form small blocks by a hash of their key, and
whole blocks are dealt to the flows, the largest first, so that the smallest even out what
is left. Spark then applies the block table to the rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.tables import read_table, unused

#: Blocks that the driver deals out in total, and the least number per old shard.
BLOCKS = 2**16
LEAST_BLOCKS = 16


def minimum_cost_flow(supply: list[int], capacity: list[int], cost: np.ndarray) -> np.ndarray:
    """The cheapest amounts to send from each source to each sink; all supply is sent.

    Successive shortest paths: each round sends as much as fits along the cheapest way from
    a source with supply left to a sink with room left, through flows that it may undo.
    """
    left, room = np.array(supply, np.int64), np.array(capacity, np.int64)
    if left.sum() > room.sum():
        raise ValueError("the capacities don't hold the supply")
    flow = np.zeros(cost.shape, np.int64)
    while left.any():
        source = np.where(left > 0, 0.0, np.inf)
        sink = np.full(len(room), np.inf)
        via_sink, via_source = np.full(len(left), -1), np.full(len(room), -1)
        changed = True
        while changed:
            ways = source[:, None] + cost
            nearer = ways.min(axis=0) < sink - 1e-9
            sink[nearer], via_source[nearer] = ways.min(axis=0)[nearer], ways.argmin(axis=0)[nearer]
            back = np.where(flow > 0, sink - cost, np.inf)
            cheaper = back.min(axis=1) < source - 1e-9
            source[cheaper], via_sink[cheaper] = back.min(axis=1)[cheaper], back.argmin(axis=1)[cheaper]
            changed = bool(cheaper.any())
        end = int(np.where(room > 0, sink, np.inf).argmin())
        path, j = [], end
        while True:
            i = int(via_source[j])
            path.append((i, j, 1))
            if via_sink[i] < 0:
                break
            j = int(via_sink[i])
            path.append((i, j, -1))
        amount = min(left[i], room[end], *(flow[a, b] for a, b, sign in path if sign < 0))
        for a, b, sign in path:
            flow[a, b] += sign * amount
        left[i] -= amount
        room[end] -= amount
    return flow


def deal(blocks: pd.DataFrame, flow: np.ndarray) -> np.ndarray:
    """A new shard for each block (columns old, size), so that the flows are met closely."""
    open_ = flow.astype(np.int64).copy()
    used = flow > 0
    used[~used.any(axis=1), 0] = True
    shard = np.zeros(len(blocks), np.int64)
    old, size = blocks["old"].to_numpy(), blocks["size"].to_numpy()
    for b in np.argsort(-size, kind="stable"):
        i = old[b]
        j = int(np.where(used[i], open_[i], np.iinfo(np.int64).min).argmax())
        shard[b] = j
        open_[i, j] -= size[b]
    return shard


def reshard(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Adds ``new_shard`` and ``slot`` to rows that have ``old_shard`` and ``row_bytes``.

    The largest old shards stay where they are, as far as there are new ones; sizes in
    bytes become as equal as whole rows allow. ``key`` is unique; slots number the rows of
    a shard from 0 without gaps. ``old_shard`` may be of any type and isn't null. An empty
    table stays empty. ``rows`` is read three times and must be the same each time. Other columns
    are kept; those with the new names are replaced.
    """
    rows = rows.drop("new_shard", "slot")
    spark = rows.sparkSession
    old = F.xxhash64("old_shard")
    sizes = rows.groupBy(old.alias("old")).agg(F.sum("row_bytes").alias("size")).toPandas()
    sizes = sizes.sort_values(["size", "old"], ascending=[False, True], ignore_index=True)
    per_shard = max(LEAST_BLOCKS, BLOCKS // max(1, len(sizes)))
    home, block, first, place = (unused(rows, name) for name in ("_old", "_block", "_first", "_number"))
    blocked = rows.withColumn(home, old).withColumn(block, F.pmod(F.xxhash64(key), F.lit(per_shard)))
    blocks = blocked.groupBy(F.col(home).alias("_old"), F.col(block).alias("_block")).agg(F.sum("row_bytes").alias("size"), F.count("*").alias("n")).toPandas()
    blocks = blocks.sort_values(["_old", "_block"], ignore_index=True)
    blocks["old"] = blocks["_old"].map(pd.Series(sizes.index, index=sizes["old"]))
    total = int(sizes["size"].sum())
    capacity = [total // shards + (j < total % shards) for j in range(shards)]
    moved = 1.0 - np.eye(len(sizes), shards)
    blocks["new_shard"] = deal(blocks, minimum_cost_flow(sizes["size"].tolist(), capacity, moved))
    blocks["_first"] = blocks.groupby("new_shard")["n"].cumsum() - blocks["n"]
    table = spark.createDataFrame(
        blocks[["_old", "_block", "new_shard", "_first"]], f"{home} long, {block} long, new_shard int, {first} long"
    )
    number = F.row_number().over(Window.partitionBy(home, block).orderBy(key)) - 1
    placed = blocked.withColumn(place, number).join(F.broadcast(table), [home, block])
    return placed.select(*rows.columns, "new_shard", (F.col(first) + F.col(place)).cast("long").alias("slot"))


def rewrite_affected(placed: DataFrame, path: str, home: dict[object, int], files: int = 64) -> DataFrame:
    """Write the new shards that gain or lose rows to ``path``, partitioned by shard.

    ``home`` maps an old shard to the new one that keeps its files. Returns the affected
    shards; the files of all others stay valid as they are.
    """
    spark = placed.sparkSession
    homes = spark.createDataFrame(list(home.items()), ["old_shard", "home"])
    moves = placed.groupBy("old_shard", "new_shard").count().join(F.broadcast(homes), "old_shard", "left")
    changed = moves.where("home is null or home <> new_shard")
    affected = changed.select("new_shard").union(changed.where("home is not null").select("home")).distinct()
    rows = placed.join(F.broadcast(affected), "new_shard", "left_semi")
    rows.repartition(files, "new_shard", F.col("slot") % files).write.partitionBy("new_shard").parquet(path)
    return affected


def balanced_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """The documents' files resharded to eight shards of equal size, fewest bytes moved."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("row_bytes"),
        F.crc32(text).alias("text_crc32"),
        F.col("_metadata.file_path").alias("old_shard"),
    )
    placed = reshard(docs, shards)
    return placed.select(
        "doc_id",
        F.col("row_bytes").alias("size"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("new_shard").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )
