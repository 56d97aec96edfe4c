"""Exact search for the vectors with the largest inner products with given queries.

Candidates are stored in blocks by descending length and compared with blocks of queries.
All vectors are rotated onto the principal axes of the candidates, so that the first half
of the coordinates carries most of a product. A candidate is scored in full only if its
bound, the partial product plus the lengths of both remainders (Cauchy-Schwarz), reaches
the query's k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.tables import read_table, written

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 4096
#: Candidates scored at a time.
STEP = 1024


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """The eigenvectors of the summed outer products, as columns, the strongest first.

    Each task sends one matrix, and Spark adds them up; the driver gets the sum.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0))
        for batch in batches:
            m = _matrix(batch.column(0))
            size = max(len(total), m.shape[1])
            grown = np.zeros((size, size))
            grown[: len(total), : len(total)] = total
            grown[: m.shape[1], : m.shape[1]] += m.T @ m
            total = grown
        i, j = np.indices(total.shape)
        columns = [pa.array(i.ravel().astype(np.int32)), pa.array(j.ravel().astype(np.int32)), pa.array(total.ravel())]
        yield pa.RecordBatch.from_arrays(columns, ["i", "j", "x"])

    parts = vectors.select("vector").mapInArrow(run, "i int, j int, x double").groupBy("i", "j").agg(F.sum("x").alias("x"))
    summed = parts.toPandas()
    size = int(summed["i"].max()) + 1 if len(summed) else 0
    gram = np.zeros((size, size))
    gram[summed["i"], summed["j"]] = summed["x"]
    return np.linalg.eigh(gram)[1][:, ::-1]


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled up with zeros."""
    lists = column.cast(pa.large_list(pa.float64()))
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _blocks(vectors: DataFrame, size: int, width: int) -> DataFrame:
    """Rows packed into blocks: ids and numbers of up to ``size`` vectors in one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                m = _matrix(part.column(1))
                m = np.pad(m, ((0, 0), (0, width - m.shape[1])))
                ids = part.column(0).to_numpy().astype(np.int64).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([ids]), pa.array([m.tobytes()])], ["ids", "numbers"])

    return vectors.select("id", "vector").mapInArrow(run, "ids binary, numbers binary")


class Search:
    """The best candidates so far for one block of queries."""

    def __init__(self, ids: bytes, numbers: bytes, axes: np.ndarray, k: int):
        self.ids = np.frombuffer(ids, np.int64)
        self.queries = np.frombuffer(numbers).reshape(len(self.ids), -1)
        self.axes, self.k, self.head = axes, k, len(axes) // 2
        rotated = self.queries @ axes
        self.front = rotated[:, : self.head]
        self.rest = np.linalg.norm(rotated[:, self.head :], axis=1)
        self.length = np.linalg.norm(self.queries, axis=1)
        self.floor = np.full(len(self.ids), -np.inf)
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, ids: bytes, numbers: bytes) -> None:
        own = np.frombuffer(ids, np.int64)
        vectors = np.frombuffer(numbers).reshape(len(own), -1)
        rotated = vectors @ self.axes
        rest = np.linalg.norm(rotated[:, self.head :], axis=1)
        slack = 1e-9 * self.length[:, None] * np.linalg.norm(vectors, axis=1) + 1e-6
        for at in range(0, len(own), STEP):
            part = slice(at, at + STEP)
            bound = self.front @ rotated[part, : self.head].T + self.rest[:, None] * rest[part] + slack[:, part]
            open_ = np.flatnonzero((bound >= self.floor[:, None]).any(axis=0)) + at
            if not len(open_):
                continue
            scores = self.queries @ vectors[open_].T
            scores[self.ids[:, None] == own[open_]] = -np.inf
            if len(open_) >= self.k:
                best = np.partition(scores, -self.k, axis=1)[:, -self.k]
                np.maximum(self.floor, best, out=self.floor)
            q, c = np.nonzero((scores >= self.floor[:, None]) & np.isfinite(scores))
            self.found.append((q, own[open_[c]], scores[q, c]))
        if sum(len(f[0]) for f in self.found) > 64 * self.k * len(self.ids):
            self.found = [self.best()]

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, candidate id and score of each query's k best, ties to smaller ids."""
        q, ids, scores = (np.concatenate(x) for x in zip(*self.found)) if self.found else (np.zeros(0, np.int64),) * 3
        order = np.lexsort((ids, -scores, q))
        q, ids, scores = q[order], ids[order], scores[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        return q[rank < self.k], ids[rank < self.k], scores[rank < self.k]


def largest_products(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` candidates with the largest inner products, best first.

    Both tables have a long ``id``, unique in each, and ``vector``, an array of whole
    numbers as doubles; products must stay below 2**53. A candidate with the query's own id
    is passed over. Shorter vectors count as filled up with zeros. Returns query_id, rank
    (from 1), id and score (long); ties go to the smaller id. A query has fewer rows if
    there are fewer candidates.
    """
    spark = candidates.sparkSession
    width = max((f.agg(F.max(F.size("vector"))).first()[0] or 0) for f in (candidates, queries))
    if width < 1:
        width = 1
    axes = np.eye(width)
    own = principal_axes(candidates)
    axes[: len(own), : len(own)] = own
    shared = spark.sparkContext.broadcast(axes)
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    lanes = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sorted_ = candidates.withColumn("length", length).repartitionByRange(lanes, F.desc("length"), "id")
    packed = _blocks(sorted_.sortWithinPartitions(F.desc("length"), "id"), CANDIDATE_BLOCK, width)
    packed = written(packed.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes))), "candidates")
    asked = written(_blocks(queries, QUERY_BLOCK, width), "queries")
    asked = asked.select(F.col("ids").alias("asked"), F.col("numbers").alias("wanted"))
    asked = asked.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, search = None, None

        def result() -> pa.RecordBatch:
            q, ids, scores = search.best()
            columns = [pa.array(search.ids[q]), pa.array(ids), pa.array(scores.astype(np.int64))]
            return pa.RecordBatch.from_arrays(columns, ["query_id", "id", "score"])

        for batch in batches:
            for i in range(batch.num_rows):
                query, wanted, ids, numbers = (batch.column(c)[i].as_py() for c in range(4))
                if query != now:
                    if search:
                        yield result()
                    now, search = query, Search(query, wanted, shared.value, k)
                search.add(ids, numbers)
        if search:
            yield result()

    met = asked.hint("merge").join(packed, "lane").select("asked", "wanted", "ids", "numbers")
    best = met.mapInArrow(run, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """The best partners of every ``every``-th embedding among all others.

    Components are scaled by 256 and rounded down, so scores are exact whole numbers.
    """
    table = read_table(spark, folder, "embeddings").where(usable(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = table.select(F.col("vec_id").cast("long").alias("id"), scaled.alias("vector"))
    found = largest_products(vectors, vectors.where(F.col("id") % every == 0), k)
    return found.withColumnRenamed("id", "vec_id")
