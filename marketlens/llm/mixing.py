"""Mixing overlapping sources to target weights by repeating as few documents as possible.

Documents that belong to the same sources are interchangeable, so the driver sees one row for
each combination of sources, with its size. A minimum-cost flow routes every source's target
to the combinations it is part of. The first use of a document is free and each repetition
costs more than the one before, so nothing is repeated while unused text is left. Which
documents get the last, incomplete use follows from a seeded hash, and one of them per
combination is cut so that the amounts are met exactly.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from marketlens.llm.resharding import minimum_cost_flow
from marketlens.llm.tables import read_table, written

#: The cost of leaving a target unmet, and of a route that doesn't exist; repetitions cost less.
UNMET, NO_ROUTE = 1e6, 1e9


def word_count(text: str | Column) -> Column:
    """Longest runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sizes: list[int], weights: list[int], total: int, most: int) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size; what that frees is reshared."""
    targets = [0.0] * len(sizes)
    free = set(range(len(sizes)))
    while free:
        weight = sum(weights[i] for i in free)
        over = {i for i in free if total * weights[i] > most * sizes[i] * weight}
        for i in over or free:
            targets[i] = float(most * sizes[i]) if over else total * weights[i] / weight
        total -= sum(most * sizes[i] for i in over)
        free = free - over if over else set()
    return targets


def _whole(targets: list[float], total: int) -> list[int]:
    """The targets in whole words with the sum ``total``, or the nearest one that rounding allows."""
    down = [int(t) for t in targets]
    order = sorted(range(len(targets)), key=lambda i: down[i] - targets[i])
    for i in order[: max(0, total - sum(down))]:
        down[i] += targets[i] > down[i]
    return down


def _linked(groups: list[list[object]]) -> list[list[int]]:
    """Positions of the combinations, parted into sets that share no source."""
    parent: dict[object, object] = {}

    def top(x: object) -> object:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for sources in groups:
        for s in sources[1:]:
            parent[top(s)] = top(sources[0])
    parts = defaultdict(list)
    for i, sources in enumerate(groups):
        if sources:
            parts[top(sources[0])].append(i)
    return list(parts.values())


def route(groups: list[list[object]], sizes: list[int], quotas: dict[object, int], most: int) -> list[int]:
    """How much to take from each combination of sources, at most ``most`` times its size."""
    taken = [0] * len(groups)
    for part in _linked(groups):
        sources = list(dict.fromkeys(s for i in part for s in groups[i]))
        member = np.array([[s in groups[i] for i in part] for s in sources])
        cost = np.hstack([np.where(member, float(use * use), NO_ROUTE) for use in range(most)])
        supply = [quotas.get(s, 0) for s in sources]
        room = [sizes[i] for i in part] * most
        flow = minimum_cost_flow(supply, [*room, sum(supply)], np.hstack([cost, np.full((len(sources), 1), UNMET)]))
        for at, amount in enumerate(flow[:, :-1].sum(axis=0).tolist()):
            taken[part[at % len(part)]] += amount
    return taken


def mix(rows: DataFrame, quotas: dict[object, int], key: str = "doc_id", most: int = 3, seed: int = 0) -> DataFrame:
    """Adds ``taken``, the words to use of each row, repetitions counted, at most ``most`` times its ``size``.

    ``sources`` lists a row's sources; null is a source like any other, and a row without any
    is never taken. ``quotas`` gives each source's words. Where overlapping sources can't all
    be met, as much as possible is. The result depends on keys, sizes, sources and seed alone.
    ``rows`` is read three times and must be the same each time; a column ``taken`` is replaced.
    """
    sources = F.array_sort(F.array_distinct(F.coalesce(F.col("row.sources"), F.array().cast("array<string>"))))
    size, order = F.coalesce("row.size", F.lit(0)), F.xxhash64(F.lit(seed), F.col("row")[key])
    kept = rows.select(F.struct(*rows.columns).alias("row")).select(
        "row", sources.alias("sources"), size.cast("long").alias("size"), order.alias("order")
    ).withColumn("bucket", F.shiftright("order", 48))

    found = kept.groupBy("sources").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: [(s is None, s or "") for s in r["sources"]])
    amounts = route([r["sources"] for r in found], [r["size"] for r in found], quotas, most)
    plan = [(r["sources"], *(divmod(a, r["size"]) if r["size"] else (0, 0))) for r, a in zip(found, amounts)]
    fields = [StructField("of", ArrayType(StringType())), StructField("uses", LongType()), StructField("rest", LongType())]
    plan = rows.sparkSession.createDataFrame(plan, StructType(fields))

    running = Window.partitionBy("sources").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = kept.groupBy("sources", "bucket").agg(F.sum("size").alias("held"))
    buckets = buckets.withColumn("before", F.coalesce(F.sum("held").over(running), F.lit(0)))
    nearer = Window.partitionBy("sources", "bucket").orderBy("order", F.col("row")[key], "size")
    earlier = F.coalesce(F.sum("size").over(nearer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = kept.withColumn("earlier", earlier).join(buckets, ["sources", "bucket"])
    left = F.col("rest") - F.col("before") - F.col("earlier")
    taken = F.col("uses") * F.col("size") + F.greatest(F.lit(0), F.least("size", left))
    return placed.join(plan, F.col("sources").eqNullSafe(F.col("of"))).select(
        *[F.col("row")[c].alias(c) for c in rows.columns if c != "taken"], taken.cast("long").alias("taken")
    )


def mixed_documents(
    spark: SparkSession, folder: str, weights: tuple[int, ...] = (5, 2, 1), most: int = 3
) -> DataFrame:
    """A mix as large as the documents themselves in which their sources weigh 5, 2, 1, 5, 2, 1 and so on.

    Sources take their weights in order of name, null last. Each document comes with its size
    in words, its source's size and target, and the words that the mix takes of it.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    docs = written(docs, "sizes")
    found = docs.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes, total = [r["size"] for r in found], sum(r["size"] for r in found)
    targets = fill_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], total, most)
    quotas = dict(zip([r["source"] for r in found], _whole(targets, total)))
    table = spark.createDataFrame(
        [(r["source"], r["size"], t) for r, t in zip(found, targets)], "name string, source_size long, target double"
    )
    mixed = mix(docs.withColumn("sources", F.array("source")), quotas, most=most)
    return mixed.join(table, F.col("source").eqNullSafe(F.col("name"))).select(
        F.col("doc_id").cast("long"), "size", "source_size", "target", "taken", "source"
    )
