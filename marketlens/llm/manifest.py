"""Merkle manifests: one digest that stands for a whole dataset, and a proof for every row.

Rows are sorted within their group, and every eight neighbouring digests hash to one node,
level by level, until one root is left per group; the group roots hash to the dataset's root
in the same way. A node is labelled with the interval of row ranks that it covers. So a node
lies below another exactly if its interval lies inside the other's, and its siblings are what
is left of their parent's interval without its own. Each level is joined to the next by the
parent's place, which neither a large group nor a repeated key can make uneven.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import written
from marketlens.operators.ranking import global_rank

#: How many neighbouring digests hash to one node.
FANOUT = 8


def record_digest(*values: str | Column) -> Column:
    """SHA-256 of the values in order: each ``-`` if null, else its UTF-8 length, ``:`` and itself."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a row's digest and the siblings along its path."""
    return F.aggregate(path, digest, lambda d, step: F.sha2(F.concat(step["left"], d, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings along a path, from the row up, each level left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes and all levels above them.

    A node has its ``tree``, the number ``n`` of nodes on its level there, its ``place`` among
    them, the ranks ``lo`` to ``hi`` that it covers, its ``digest`` and its ``children``.
    """
    levels = [nodes]
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        below = levels[-1].where("n > 1").groupBy("tree", "n", F.expr(f"place div {FANOUT}").alias("place"))
        runs = below.agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))
        parents = runs.select(
            "tree",
            F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("n"),
            "place",
            F.col("children")[0]["lo"].alias("lo"),
            F.element_at("children", -1)["hi"].alias("hi"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"),
            "children",
        )
        levels.append(written(parents, "nodes"))
        most = -(-most // FANOUT)
    return levels


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level with ``path``, the siblings up to the last root, and ``roots`` on the way.

    ``tops`` has the path and roots above each tree's own root.
    """
    tops = tops.select("tree", F.lit(-1).cast("long").alias("place"), "lo", "hi", "path", "roots")
    above = tops
    for nodes in reversed(levels):
        up = above.select(*[F.col(c).alias(f"up_{c}") for c in above.columns])
        place = F.when(F.col("n") > 1, F.expr(f"place div {FANOUT}")).otherwise(-1)
        inside = (F.col("up_lo") <= F.col("lo")) & (F.col("hi") <= F.col("up_hi"))
        joined = nodes.join(up, (F.col("tree") == F.col("up_tree")) & (place == F.col("up_place")) & inside)
        if "up_children" in joined.columns:
            left = F.filter("up_children", lambda c: c["hi"] <= F.col("lo"))
            right = F.filter("up_children", lambda c: c["lo"] >= F.col("hi"))
            step = F.struct(F.array_join(left["digest"], "").alias("left"), F.array_join(right["digest"], "").alias("right"))
            path = F.when(F.col("n") > 1, F.concat(F.array(step), "up_path")).otherwise(F.col("up_path"))
        else:
            path = F.col("up_path")
        roots = F.when(F.col("n") > 1, F.col("up_roots")).otherwise(F.concat(F.array("digest"), "up_roots"))
        here = joined.select(*nodes.columns, path.alias("path"), roots.alias("roots"))
        above = here.unionByName(tops, allowMissingColumns=True) if nodes is not levels[0] else here
    return above


def manifest(rows: DataFrame, key: str = "doc_id", group: str = "lang", digest: str = "leaf") -> DataFrame:
    """All rows with ``subroot`` and ``root``, the digests of their group and of the dataset, and ``path``.

    ``digest`` is each row's own digest, not null, as :func:`record_digest` gives it. Groups
    are ordered by value and rows by ``key``, nulls first; rows with the same key are ordered
    by digest, so the root doesn't depend on how the table is stored. Columns named like a
    new one are replaced. An empty table gives no rows.
    """
    spark = rows.sparkSession
    kept = written(rows.select(F.struct(*rows.columns).alias("row")), "leaves")
    by = [F.col("row")[c].asc_nulls_first() for c in (group, key, digest)]
    ranked = global_rank(kept, by, "hi").select("row", (F.col("hi") - 1).alias("lo"), "hi")
    trees = ranked.groupBy(F.col("row")[group].alias("name")).agg(F.min("lo").alias("tree"), F.count("*").alias("n"))
    leaves = ranked.join(written(trees, "groups"), F.col("row")[group].eqNullSafe(F.col("name"))).select(
        "tree", "n", (F.col("lo") - F.col("tree")).alias("place"), "lo", "hi", F.col("row")[digest].alias("digest"), "row"
    )
    levels = _levels(leaves)

    top = levels[0].where("n = 1").drop("row")
    for level in levels[1:]:
        top = top.unionByName(level.where("n = 1").drop("children"))
    placed = global_rank(top.select("lo", "hi", "digest"), [F.col("lo")], "place", "n")
    subroots = placed.select(F.lit(0).cast("long").alias("tree"), "n", (F.col("place") - 1).alias("place"), "lo", "hi", "digest")
    nothing = "array<struct<left: string, right: string>>"
    summit = spark.range(1).select(
        F.col("id").alias("tree"),
        F.lit(0).cast("long").alias("lo"),
        F.lit(2**63 - 1).alias("hi"),
        F.array().cast(nothing).alias("path"),
        F.array().cast("array<string>").alias("roots"),
    )
    groups = _with_paths(_levels(subroots), summit)
    tops = written(groups.select(F.col("lo").alias("tree"), "lo", "hi", "path", "roots"), "group-paths")
    found = _with_paths(levels, tops)
    new = {"subroot": F.col("roots")[0], "root": F.col("roots")[1], "path": F.col("path")}
    return found.select(*[F.col("row")[c].alias(c) for c in rows.columns if c not in new], *[v.alias(k) for k, v in new.items()])
