"""Finding benchmark items inside training documents.

Benchmark items form an inverted index with BM25 weights, each divided by the score that
the item gets from its own text, so 1 is a full match of any item. Every passage of every
document is a query. Bounds are checked from coarse to fine, as block-max WAND does: the
sum of each word's best weight in any item of a block, then the scores of the items in
the blocks that remain. An item above the threshold counts as leaked if
the passage also holds most of its question and most of its answer in their order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.hashing import PUNCTUATION, mix, slices, word_hashes
from marketlens.llm.tables import read_table, written

K1, B = 1.2, 0.75
BLOCK = 16
#: Items that one index holds at most; more are searched in several passes.
INDEX_ITEMS = 20_000
#: The passage must reach this share of an item's full score.
THRESHOLD = 0.75
#: Shares of the question's and the answer's word runs that the passage must hold.
OVERLAP = 0.7
RUN = 3


def runs(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``RUN`` words; fewer words are one run."""
    size = min(RUN, len(words))
    out = np.zeros(max(len(words) - size + 1, 0) if size else 0, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(out)])
    return out


class Statistics(NamedTuple):
    """What the whole benchmark says about its words, whichever index an item is in."""

    #: Items with words, their mean length and that of the longest.
    items: int
    mean: float
    longest: int
    #: Hashes of words in ascending order, and the items that each is in.
    words: np.ndarray
    spread: np.ndarray


class Index:
    """BM25 weights of words in benchmark items, with the largest per block."""

    def __init__(self, ids: list[int], texts: list[str], whole: Statistics):
        hashes, bounds = word_hashes(pa.array(texts, pa.string()), PUNCTUATION)
        items = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        kept = sorted((i for i, w in enumerate(items) if len(w)), key=lambda i: (len(items[i]), i))
        self.ids = np.array([ids[i] for i in kept], np.int64)
        self.items = [items[i] for i in kept]
        item = np.repeat(np.arange(len(kept)), [len(w) for w in self.items])
        every = np.concatenate(self.items) if kept else np.zeros(0, np.uint64)
        self.words, word = np.unique(every, return_inverse=True)
        pairs, count = np.unique(word * max(len(kept), 1) + item, return_counts=True)
        self.word, self.item = np.divmod(pairs, max(len(kept), 1))
        spread = whole.spread[np.searchsorted(whole.words, self.words)]
        idf = np.log(np.maximum((whole.items - spread + 0.5) / (spread + 0.5), 1.1))
        length = np.bincount(self.item, count, len(kept))
        norm = K1 * (1 - B + B * length / max(whole.mean, 1))
        weight = idf[self.word] * count * (K1 + 1) / (count + norm[self.item])
        self.weight = weight / np.bincount(self.item, weight, len(kept))[self.item]
        blocks = -(-len(kept) // BLOCK)
        self.block_best = np.zeros((len(self.words) + 1, blocks), np.float32)
        np.maximum.at(self.block_best, (self.word, self.item // BLOCK), self.weight.astype(np.float32))
        self.step = max(1, whole.longest // 4)
        self.item_steps = [-(-len(w) // self.step) + 1 for w in self.items]
        self.steps = [max(self.item_steps[b * BLOCK : (b + 1) * BLOCK]) for b in range(blocks)]
        self.blocks = []
        for block in range(blocks):
            own = self.item // BLOCK == block
            words, place = np.unique(self.word[own], return_inverse=True)
            weights = np.zeros((len(words) + 1, BLOCK))
            weights[place, self.item[own] % BLOCK] = self.weight[own]
            self.blocks.append((np.append(words, len(self.words)), weights))
        self.maybe = np.zeros(2**20, bool)
        self.maybe[(self.words >> np.uint64(44)).astype(np.int64)] = True

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word in the index; -1 for other words."""
        out = np.full(len(hashes), -1, np.int32)
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(44)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
        hit = self.words[place] == hashes[at]
        out[at[hit]] = place[hit]
        return out

    def candidates(self, known: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Passages (by their first step) and blocks whose bound reaches the threshold.

        ``starts`` are the places where steps of a few words begin. A passage has as many
        steps as the longest item of the block needs, wherever in a step it begins.
        """
        upto = np.zeros((len(starts) + 1, len(self.blocks)))
        np.cumsum(np.add.reduceat(self.block_best[known], starts), axis=0, out=upto[1:])
        for block, steps in enumerate(self.steps):
            end = np.minimum(np.arange(len(starts)) + steps, len(starts))
            for first in np.flatnonzero(upto[end, block] - upto[:-1, block] >= THRESHOLD - 1e-4):
                yield int(first), block

    def scores(self, words: np.ndarray, block: int) -> Iterator[tuple[int, float]]:
        """Items of a block for which a passage of these distinct words reaches the threshold."""
        own, weights = self.blocks[block]
        place = np.searchsorted(own, words)
        score = weights[place[own[place] == words]].sum(axis=0)
        for k in np.flatnonzero(score >= THRESHOLD):
            yield block * BLOCK + int(k), float(score[k])


def parts(text: str) -> tuple[str, str]:
    """Question and answer of an item: its last line or sentence answers what stands before.

    A single sentence is parted before its last third.
    """
    tidy = text.strip()
    for mark in ("\n", "? ", "! ", ". "):
        question, found, answer = tidy.rpartition(mark)
        if found and min(len(question.split()), len(answer.split())) >= RUN:
            return question, answer
    words = tidy.split()
    cut = len(words) - len(words) // 3
    return " ".join(words[:cut]), " ".join(words[cut:])


def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of each item (with a null word), and each of its different words once."""
    for batch in batches:
        for part in slices(batch, 0):
            hashes, bounds = word_hashes(part.column(0), PUNCTUATION)
            items = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:]) if b > a]
            distinct = [np.unique(w).view(np.int64) for w in items]
            word = pa.concat_arrays([pa.nulls(len(items), pa.int64()), *map(pa.array, distinct)])
            length = pa.concat_arrays([pa.array(map(len, items), pa.int64()), pa.nulls(sum(map(len, distinct)), pa.int64())])
            yield pa.RecordBatch.from_arrays([word, length], ["word", "length"])


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Returns doc_id, item_id, the best passage's ``score``, and the shares of the question's
    and the answer's word runs found there. Case and punctuation don't matter. Items and
    documents without words match nothing. Repeated items are found each. How rare words are
    and how long items are is counted over the whole benchmark, so results don't depend on the
    number of indexes that it is searched with.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    words = written(items.select("text").mapInArrow(item_words, "word long, length long"), "benchmark-words")
    spread = words.where("word is not null").groupBy("word").agg(F.count("*").alias("spread"))
    lengths = words.where("word is null").agg(F.count("*"), F.avg("length"), F.max("length")).first()
    groups = max(1, -(-lengths[0] // INDEX_ITEMS) * 2 - 1)
    found = None
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group)
        rows = own.orderBy("item_id", "text").toPandas()
        used = own.select("text").mapInArrow(item_words, "word long, length long").select("word").distinct()
        known = spread.join(used, "word").toPandas()
        hashes = known["word"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(hashes)
        whole = Statistics(lengths[0], lengths[1] or 0.0, lengths[2] or 0, hashes[order], known["spread"].to_numpy()[order])
        part = _leaks_of(docs, spark.sparkContext.broadcast((rows["item_id"].tolist(), rows["text"].tolist(), tuple(whole))))
        found = part if found is None else found.union(part)
    return found


def _leaks_of(docs: DataFrame, items) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, whole = items.value
        index = Index(ids, texts, Statistics(*whole))
        wanted = {}
        for i, text in zip(ids, texts):
            hashes, cuts = word_hashes(pa.array(parts(text), pa.string()), PUNCTUATION)
            wanted.setdefault(i, []).append([runs(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])])
        schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64())] + [(c, pa.float64()) for c in ("score", "question", "answer")])
        if not index.items:
            return
        for batch in batches:
            for part in slices(batch, 1):
                hashes, bounds = word_hashes(part.column(1), PUNCTUATION)
                if not len(hashes):
                    continue
                known = index.known(hashes)
                starts = np.concatenate([np.arange(a, b, index.step) for a, b in zip(bounds[:-1], bounds[1:]) if b > a])
                text = np.searchsorted(bounds, starts, side="right") - 1
                rows: dict[tuple[int, int], dict] = {}
                for p, block in index.candidates(known, starts):
                    lo, hi = starts[p], min(starts[p] + index.steps[block] * index.step, bounds[text[p] + 1])
                    for item, _ in index.scores(np.unique(known[lo:hi]), block):
                        # The block's longest item sets the bound; each item is judged on a passage of its own length.
                        end = min(lo + index.item_steps[item] * index.step, hi)
                        score = dict(index.scores(np.unique(known[lo:end]), block)).get(item, 0.0)
                        if not score:
                            continue
                        passage = runs(hashes[lo:end])
                        for question, answer in wanted[int(index.ids[item])]:
                            shares = [float(np.isin(x, passage).mean()) if len(x) else 1.0 for x in (question, answer)]
                            key = (part.column(0)[int(text[p])].as_py(), int(index.ids[item]))
                            if min(shares) >= OVERLAP and score > rows.get(key, {"score": 0.0})["score"]:
                                names = ("doc_id", "item_id", "score", "question", "answer")
                                rows[key] = dict(zip(names, (*key, score, *shares)))
                yield pa.RecordBatch.from_pylist(list(rows.values()), schema=schema)

    schema = "doc_id long, item_id long, score double, question double, answer double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how well it matches."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
