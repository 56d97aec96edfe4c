"""Merkle manifests against trees built level by level in Python, over rows made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from marketlens.llm.manifest import folded, manifest, proof_digest, record_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels_above(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, place):
    found = []
    for level in levels[:-1]:
        start = place // 8 * 8
        found.append((level[start:place], level[place + 1 : start + 8]))
        place //= 8
    return found


def expected(rows):
    """Per row in order of group and key: its digests and the siblings up to the root."""
    groups = {}
    for key, lang, text in rows:
        groups.setdefault(lang, []).append((key, record(key, text)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [levels_above([leaf for _, leaf in sorted(groups[name])]) for name in names]
    top = levels_above([tree[-1][0] for tree in trees])
    out = []
    for j, (name, tree) in enumerate(zip(names, trees)):
        for i, (key, leaf) in enumerate(sorted(groups[name])):
            path = siblings(tree, i) + siblings(top, j)
            out.append((name, key, leaf, tree[-1][0], top[-1][0], digest(*[s for a, b in path for s in a + b])))
    return out


SIZES = {"en": 600, "a": 1, None: 9, "é": 8, "z": 65, "": 2}


@pytest.mark.parametrize("sizes", [SIZES, {"en": 1}, {None: 3}, {f"l{i}": 1 for i in range(70)}])
def test_manifest_equals_trees_built_in_python(spark, sizes):
    pick = random.Random(3)
    rows = [(i, lang) for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    rows = [(i * 7 % 1009, lang, pick.choice([None, "", "é:1", "same", "long " * 2000])) for i, lang in rows]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("tree", F.lit("x"))
    listed = manifest(table.withColumn("leaf", record_digest("doc_id", "text")))
    assert listed.columns == ["doc_id", "lang", "text", "tree", "leaf", "subroot", "root", "path"]
    found = listed.select(
        "lang", "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")), folded(F.col("leaf"), F.col("path"))
    ).collect()
    assert all(r[-1] == r.root for r in found)
    key = lambda row: (str(row[0]), row[1])
    assert sorted([tuple(r)[:-1] for r in found], key=key) == sorted(expected(rows), key=key)


def test_an_altered_row_no_longer_folds_to_the_root(spark):
    table = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), record_digest("id").alias("leaf"))
    path = F.col("path")
    found = manifest(table).select("root", folded(record_digest(F.col("doc_id") + 1), path).alias("other")).collect()
    assert all(r.other != r.root for r in found)


def test_repeated_rows_keep_their_number_and_the_root_its_value(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "en", None), (1, None, "y"), (None, None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    table = table.withColumn("leaf", record_digest("doc_id", "text"))
    first = manifest(table).collect()
    again = manifest(table.orderBy(F.desc("text")).repartition(3)).collect()
    assert len(first) == 5
    assert {r.root for r in first} == {r.root for r in again} and len({r.root for r in first}) == 1


def test_an_empty_table_has_no_rows(spark):
    table = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert manifest(table).count() == 0
