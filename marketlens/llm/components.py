"""Connected components of a link table by alternating large-star and small-star steps.

Each step links nodes to the smallest neighbour known so far and drops the links this makes
needless, until the links form one star around the smallest node of each component. A step
is two aggregations and two joins on the node, so a node with very many links is summed up
before it is shuffled, and adaptive execution may split its side of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import written


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``u``, as a stored table of one row per node."""
    return written(links.groupBy("u").agg(F.min("v").alias("m")), "star")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = _smallest(both)
    return (
        both.join(smallest, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    smallest = _smallest(links)
    joined = links.join(smallest, "u")
    near = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return near.union(smallest.select("u", F.col("m").alias("v")))


def components(links: DataFrame) -> DataFrame:
    """For links with columns u and v: node and component, the smallest node reachable.

    Every node that has a link to another appears once. Repeated links, links in both
    directions and links to oneself change nothing; no links give no rows.
    """
    tidy = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    now = written(tidy.where("u <> v").distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        large = _large_star(now).distinct()
        now = written(_small_star(written(large, "links")).distinct(), "links")
    stars = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
