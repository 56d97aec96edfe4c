"""Document quality scores learned from pairs of a better and a worse document.

The model is Bradley and Terry's: the odds that one document is preferred to another are
the exponential of the difference of their scores, and a score is a weighted sum of text
features. The weights minimise the logistic loss over all pairs of one good and one bad
document. A document is accepted if its score lies above the quantile of the labelled
documents' scores that equals the share of bad ones among them.

There are too many pairs to list, so each step of the fit groups documents by score and
weighs the pairs of groups. Only sums per group leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.hashing import slices, text_bytes, word_hashes
from marketlens.llm.tables import read_table, written

#: Groups of documents by score, and their width; the outermost hold all scores beyond.
GROUPS = 256
WIDTH = 0.25

_CLASSES = ["lower", "upper", "digit", "space", "line", "stop", "comma", "shout", "bar", "sign", "other", "wide"]


def _byte_classes() -> np.ndarray:
    out = np.full(256, _CLASSES.index("other"))
    for b in range(256):
        c = chr(b)
        for name, holds in (
            ("lower", "a" <= c <= "z"),
            ("upper", "A" <= c <= "Z"),
            ("digit", "0" <= c <= "9"),
            ("space", c in " \t"),
            ("line", c in "\r\n"),
            ("stop", c == "."),
            ("comma", c in ",;:"),
            ("shout", c in "!?"),
            ("bar", c in "|<>{}[]\\/"),
            ("sign", c in "#$%&*+=@^~_"),
            ("wide", b >= 128),
        ):
            if holds:
                out[b] = _CLASSES.index(name)
    return out


_CLASS = _byte_classes()


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text, all from the whole text; an empty text has zeros only."""
    raw, bounds = text_bytes(texts)
    rows = len(bounds) - 1
    text = np.repeat(np.arange(rows), np.diff(bounds))
    counts = np.bincount(text * len(_CLASSES) + _CLASS[raw], minlength=rows * len(_CLASSES)).reshape(rows, -1)
    size = np.maximum(np.diff(bounds), 1)[:, None]
    shares = counts / size
    hashes, cuts = word_hashes(texts)
    words = np.diff(cuts)
    repeated = np.zeros(rows)
    same = np.append(hashes[1:] == hashes[:-1], False) if len(hashes) else np.zeros(0, bool)
    distinct = np.zeros(rows)
    for i, (lo, hi) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        if hi > lo:
            distinct[i] = len(np.unique(hashes[lo:hi])) / (hi - lo) ** 0.8
            repeated[i] = same[lo : hi - 1].mean() if hi - lo > 1 else 0.0
    extra = [
        np.log1p(words),
        np.diff(bounds) / np.maximum(words, 1) / 10,
        distinct,
        repeated,
        counts[:, _CLASSES.index("stop")] / np.maximum(words, 1),
        np.log1p(counts[:, _CLASSES.index("line")]),
    ]
    return np.column_stack([shares, np.sqrt(shares), *extra]) * (words > 0)[:, None]


def _group_sums(labelled: DataFrame, weights: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Per label (bad, good) and group of scores: the summed products of all pairs of features.

    Feature 0 is the constant 1, so counts and plain sums are among the products.
    """
    size = len(weights) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 * GROUPS, size, size))
        for batch in batches:
            x = (batch.column(1).flatten().to_numpy().reshape(-1, size - 1) - centre) / spread
            group = np.clip(np.floor(x @ weights / WIDTH) + GROUPS // 2, 0, GROUPS - 1).astype(np.int64)
            group += GROUPS * batch.column(0).to_numpy(zero_copy_only=False)
            order = np.argsort(group, kind="stable")
            x = np.column_stack([np.ones(len(x)), x])
            for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                if len(rows):
                    sums[group[rows[0]]] += x[rows].T @ x[rows]
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], ["sums"])

    parts = labelled.select("good", "features").mapInArrow(run, "sums binary").rdd
    if parts.isEmpty():
        return np.zeros((2, GROUPS, size, size))
    return parts.map(lambda row: np.frombuffer(row[0])).treeReduce(np.add).reshape(2, GROUPS, size, size)


def exact_quantile(values: DataFrame, name: str, share: float, total: int) -> float:
    """The value below which ``share`` of the ``total`` rows lie, between rows by interpolation."""
    margin = 0.002 + 2 / total
    low, high = values.approxQuantile(name, [max(share - margin, 0.0), min(share + margin, 1.0)], 0.001)
    near = F.col(name).between(low, high)
    below, size = values.agg(F.count_if(F.col(name) < low), F.count_if(near)).first()
    place = (share * (total - 1) - below) / max(size - 1, 1)
    return values.where(near).agg(F.percentile(name, float(min(max(place, 0.0), 1.0))).alias("value")).first()[0]


def fit_preferences(labelled: DataFrame, steps: int = 40) -> tuple[np.ndarray, float]:
    """Weights of the features and the score to reach, from all rows of ``good`` and ``features``.

    Every good document is paired with every bad one. The loss is convex and solved by
    Newton's method with a small penalty; a group of documents stands at its mean score.
    Without both labels there are no pairs: all weights are 0, and every score lies on the
    side of the one label.
    """
    size = len(text_features(pa.array([""]))[0])
    weights, centre, spread = np.zeros(size), np.zeros(size), np.ones(size)
    sums = _group_sums(labelled, weights, centre, spread).sum(axis=1)
    bad, good = sums[:, 0, 0]
    if not good or not bad:
        return weights, -1.0 if good or not bad else 1.0
    centre = sums.sum(axis=0)[0, 1:] / (good + bad)
    spread = np.sqrt(np.maximum(np.diag(sums.sum(axis=0))[1:] / (good + bad) - centre**2, 0)) + 1e-6
    for _ in range(steps):
        sums = _group_sums(labelled, weights, centre, spread)
        counts, totals, products = sums[:, :, 0, 0], sums[:, :, 0, 1:], sums[:, :, 1:, 1:]
        means = totals @ weights / np.maximum(counts, 1)
        p = 1 / (1 + np.exp(np.clip(means[1][:, None] - means[0], -30, 30)))
        curved = p * (1 - p)
        gradient = (p @ counts[0]) @ totals[1] - (counts[1] @ p) @ totals[0]
        across = totals[1].T @ curved @ totals[0]
        curve = np.tensordot(curved @ counts[0], products[1], 1) + np.tensordot(counts[1] @ curved, products[0], 1)
        curve = (curve - across - across.T) / (good * bad) + 1e-3 * np.eye(size)
        step = np.linalg.solve(curve, gradient / (good * bad) - 1e-3 * weights)
        weights = weights + step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-9))
        # Smaller steps only follow documents that change groups.
        if np.abs(step).max() < 1e-2:
            break
    # Sums differ in their last digits from run to run, the rounded weights don't.
    weights = np.round(weights / spread, 6)

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(features.flatten().to_numpy().reshape(-1, size) @ weights)

    scores = labelled.select(score("features").alias("score"))
    return weights, exact_quantile(scores, "score", bad / (good + bad), int(good + bad))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with ``score``, from 0 to 1, and whether it is ``accepted``, added.

    ``labels`` has doc_id and quality (1 good, 0 bad); all of them are learned from but rows
    with a null quality or without a document. Only the text is scored, a null one as an
    empty one. Without labels every document is accepted. Other columns are kept; columns
    with the new names are replaced.
    """

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), 0, 500_000)
        return pa.array([row for p in parts for row in text_features(p.column(0))], pa.list_(pa.float64()))

    known = labels.where("quality is not null").select(F.col("doc_id").alias("_id"), (F.col("quality").cast("int") == 1).alias("good"))
    # Numbers are joined rather than texts, which are many times larger.
    numbers = docs.select("doc_id", features("text").alias("features"))
    labelled = written(numbers.join(known, F.col("doc_id") == F.col("_id")).select("good", "features"), "labelled")
    shared = docs.sparkSession.sparkContext.broadcast(fit_preferences(labelled))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, threshold = shared.value
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), 0, 500_000)
        values = np.concatenate([text_features(p.column(0)) @ weights for p in parts] or [np.zeros(0)])
        return pa.array(1 / (1 + np.exp(-np.clip(values - threshold, -500, 500))))

    return docs.withColumn("score", score(F.col("text"))).withColumn("accepted", F.col("score") >= 0.5)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for testing, a third of all."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels that aren't held out."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = quality_scores(read_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select(
        F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "score", F.col("accepted").cast("int").alias("predicted")
    )
