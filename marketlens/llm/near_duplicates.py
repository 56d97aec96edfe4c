"""Near-duplicate documents: MinHash bands find candidates, full shingle sets confirm them.

Documents with equal shingle sets count as one from the start. The others meet in buckets,
one for each band of their signature. Links are then made in two passes:

1. Each document is compared with one pivot, the first document of the buckets it shares
   most. This joins large groups of near copies at a cost linear in their size.
2. In buckets that still hold several components, signatures tell which documents may belong
   to another component than their own, and the shingle sets of these are compared.

No pair of one component is looked at in the second pass, and a task returns one link at
most for each component that it joins. With 32 bands of 4 minima, two documents of similarity 0.8 share no
bucket with a probability of 5 in 100 million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.hashing import mix, shingle_sets, slices
from marketlens.llm.tables import read_table, written

BANDS = 32
ROWS = 4
#: Documents of one bucket whose signatures meet in one task at a time.
BLOCK = 1024
#: A pair below the wanted similarity by this much in its signature isn't looked at closely:
#: with 128 minima that is over five standard deviations at a similarity of 0.8.
MARGIN = 0.2
#: Minima that are compared before the others, with twice the margin.
FIRST = 32
#: Bits of the map that tells which documents' shingles are needed.
MAP_BITS = 2**24

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_TERMS = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash function over a non-empty set of shingles."""
    low = shingles & np.uint64(0xFFFFFFFF)
    out = np.full(len(_FACTORS), 2**32 - 1, np.uint64)
    for at in range(0, len(low), 2048):
        part = low[at : at + 2048]
        np.minimum(out, ((part[:, None] * _FACTORS + _TERMS) >> np.uint64(32)).min(axis=0), out=out)
    return out.astype(np.uint32)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: n_shingles, a 128-bit id of its shingle set, signature and band keys.

    Null texts and texts without words have no shingles and null in the rest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 500_000):
                sets = shingle_sets(part.column(1), words)
                ids, signs, bands = [], [], []
                for s in sets:
                    if not len(s):
                        ids.append(None), signs.append(None), bands.append(None)
                        continue
                    sign = signature(s)
                    keys = np.zeros(BANDS, np.uint64) + np.arange(BANDS, dtype=np.uint64)
                    for column in sign.reshape(BANDS, ROWS).T:
                        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
                    ids.append(np.array([s.sum(), mix(s ^ np.uint64(0x5DEECE66D)).sum()]).tobytes())
                    signs.append(sign.tobytes())
                    bands.append(keys.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array(signs, pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_id", "signature", "bands"],
                )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_id binary, signature binary, bands array<long>")


def map_place() -> Column:
    """Where a row's doc_id stands in an :func:`id_map`."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(MAP_BITS))


def id_map(ids: DataFrame) -> Broadcast:
    """The ids as a map of hashed bits for all tasks, two megabytes however many there are."""
    spots = ids.select((map_place() + 1).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part"))
    found = spots.agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect()
    bits = np.zeros(MAP_BITS, bool)
    for row in found:
        part = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        first = (row["part"] - 1) * len(part)
        bits[first : first + len(part)] = part
    return ids.sparkSession.sparkContext.broadcast(np.packbits(bits))


def in_map(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def full_sets(docs: DataFrame, words: int, ids: DataFrame) -> DataFrame:
    """Per document in ``ids``, and a few others: n_shingles and all its shingles, as sorted hashes of 32 bits.

    A pair of documents with a thousand shingles each has one clash in 4,000 pairs, which
    changes its similarity by a thousandth.
    """
    bits = id_map(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(in_map(bits.value, batch.column(2).to_numpy())))
            for part in slices(chosen, 1, 500_000):
                sets = shingle_sets(part.column(1), words)
                short = [np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in sets]
                columns = [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(short, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "shingles"])

    # One step picks and hashes, so a task needs one Python worker.
    return docs.select("doc_id", "text", map_place()).mapInArrow(run, "doc_id long, n_shingles long, shingles binary")


def only_needed(table: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``table`` whose doc_id is in ``ids``, and a few others, without a shuffle."""
    bits = id_map(ids)

    @F.pandas_udf("boolean")
    def needed(at: pd.Series) -> pd.Series:
        return pd.Series(in_map(bits.value, at.to_numpy()))

    return table.where(needed(map_place()))


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs u, v whose shingle sets have at least ``similarity`` percent in common."""

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        out = np.zeros(len(a), bool)
        for i, (x, y, n, m) in enumerate(zip(a, b, size_a, size_b)):
            if 100 * min(n, m) >= similarity * max(n, m):
                both = np.concatenate((np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)))
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                out[i] = 100 * shared >= similarity * (n + m - shared)
        return pd.Series(out)

    sets = sets.select("doc_id", "shingles", "n_shingles")
    one = only_needed(sets, pairs.select(F.col("u").alias("doc_id"))).toDF("u", "a", "n")
    two = only_needed(sets, pairs.select(F.col("v").alias("doc_id"))).toDF("v", "b", "m")
    return pairs.join(one, "u").join(two, "v").where(alike("a", "b", "n", "m")).select("u", "v")


def pivot_pairs(buckets: DataFrame) -> DataFrame:
    """Each document with the first document of the buckets that it shares most."""
    first = written(
        buckets.groupBy("band").agg(F.min("doc_id").alias("v"), F.count("*").alias("n")).where("n > 1").drop("n"), "pivots"
    )
    shared = buckets.join(first, "band").where("doc_id <> v").groupBy("doc_id", "v").count()
    return shared.groupBy(F.col("doc_id").alias("u")).agg(F.max_by("v", F.struct("count", -F.col("v"))).alias("v"))


def _outside_largest(component: np.ndarray) -> np.ndarray:
    """Rows outside the most common component; any link between two has one such end."""
    names, which, count = np.unique(component, return_inverse=True, return_counts=True)
    return np.flatnonzero(which != count.argmax())


def remaining_links(
    buckets: DataFrame, sketched: DataFrame, sets: DataFrame, groups: DataFrame, similarity: int
) -> DataFrame:
    """Links between documents of one bucket that are in different components so far."""
    component = groups.select(F.col("node").alias("doc_id"), "component")
    labelled = buckets.join(component, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    labelled = written(labelled, "buckets")
    mixed = labelled.groupBy("band").agg(
        F.min("component").alias("lo"),
        F.max("component").alias("hi"),
        F.count("*").alias("members"),
        F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("total"),
        F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("mask"),
    )
    # Similar documents share several buckets; of those with the same members one is enough.
    mixed = mixed.where("lo < hi").groupBy("members", "total", "mask").agg(F.min("band").alias("band"))
    mixed = written(mixed.select("band", "members"), "mixed")
    placed = labelled.join(mixed, "band").withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    placed = written(placed.select("band", "doc_id", "component", "block", "blocks"), "placed")
    signs = only_needed(sketched.select("doc_id", "signature"), placed)
    met = placed.join(signs, "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select(
        "band", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "doc_id", "component", "signature"
    )
    floor = similarity / 100 - MARGIN

    def near(pdf: pd.DataFrame) -> pd.DataFrame:
        """The rows that look similar to a row of another component."""
        signs = np.frombuffer(b"".join(pdf["signature"]), np.uint32).reshape(len(pdf), -1)
        component = pdf["component"].to_numpy()
        hit = np.zeros(len(pdf), bool)
        start = np.ascontiguousarray(signs[:, :FIRST])
        for i in _outside_largest(component):
            some = np.flatnonzero((start == start[i]).sum(axis=1) >= FIRST * (floor - MARGIN))
            some = some[component[some] != component[i]]
            some = some[(signs[some] == signs[i]).mean(axis=1) >= floor]
            hit[some] = True
            hit[i] |= len(some) > 0
        return pdf.loc[hit, ["band", "one", "two", "doc_id", "component"]]

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        """One confirmed link for each two components that have any, as far as they join anew."""
        sets = [np.frombuffer(s, np.uint32) for s in pdf["shingles"]]
        ids, size = pdf["doc_id"].to_numpy(), pdf["n_shingles"].to_numpy()
        component = pdf["component"].to_numpy().copy()
        names, every = np.unique(np.concatenate(sets), return_inverse=True)
        begins = np.append(0, np.cumsum([len(s) for s in sets]))
        marked = np.zeros(len(names), bool)
        links = []
        for i in _outside_largest(component):
            own = every[begins[i] : begins[i + 1]]
            marked[own] = True
            shared = np.add.reduceat(marked[every], begins[:-1], dtype=np.int64)
            marked[own] = False
            for j in np.flatnonzero(100 * shared >= similarity * (size + size[i] - shared)):
                if component[j] != component[i]:
                    links.append((max(ids[i], ids[j]), min(ids[i], ids[j])))
                    component[component == component[j]] = component[i]
        return pd.DataFrame(links, columns=["u", "v"], dtype="int64")

    by = ["band", "one", "two"]
    close = written(met.groupBy(*by).applyInPandas(near, "band long, one int, two int, doc_id long, component long"), "close")
    return close.join(only_needed(sets, close), "doc_id").groupBy(*by).applyInPandas(link, "u long, v long").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id of its group.

    Documents are linked if their sets of ``words``-word shingles have ``similarity``
    percent of their union in common, and grouped by links of any length. Documents
    without words are linked with nothing. ``doc_id`` is a key; other columns aren't read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = written(sketches(texts, words), "sketches")
    members = sketched.where("n_shingles > 0").select("doc_id", "set_id")
    first = written(members.groupBy("set_id").agg(F.min("doc_id").alias("first")), "sets")
    every = sketched.select("doc_id", "bands").join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    every = written(every.select("doc_id", F.explode("bands").alias("band")), "bands")
    shared = written(every.groupBy("band").count().where("count > 1").select("band"), "shared")
    buckets = written(every.join(shared, "band"), "buckets")
    # Most documents share no bucket; only the others' full sets are ever compared.
    sets = written(full_sets(texts, words, buckets), "shingles")
    links = written(confirmed(written(pivot_pairs(buckets), "pairs"), sets, similarity), "confirmed")
    groups = written(components(links), "groups")
    rest = written(remaining_links(buckets, sketched, sets, groups, similarity), "confirmed")
    if not rest.isEmpty():
        groups = written(components(links.union(rest)), "groups")
    merged = first.join(groups.withColumnRenamed("node", "first"), "first", "left")
    merged = written(merged.select("set_id", F.coalesce("component", "first").alias("component_id")), "merged")
    return (
        sketched.select("doc_id", "n_shingles", "set_id")
        .join(merged, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate group by two-word shingles, and whether it is kept."""
    grouped = near_duplicates(read_table(spark, folder, "documents"), words=2)
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))
