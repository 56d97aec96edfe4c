"""Collocations: phrases whose words stand together more often than chance, mined after Toivonen.

A sample proposes phrases that are probably frequent. One pass over all texts then counts the
proposed phrases and their negative border, the phrases that aren't proposed though both parts
that are one word shorter are. What the border shows to be frequent after all may have frequent
extensions, which nobody has counted yet. So the last pass counts all phrases of which no part is known
to be rare, and by then every frequent phrase is among them: whichever way the sample falls,
counts and result are exact.

The first counts are kept by hash, as the border is large; a collision can only make a phrase
look more frequent. The last pass counts the words themselves. Which phrases are known
travels to the tasks as a filter of fixed size that errs on the side of counting too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.llm.hashing import mix, slices, span_hashes, text_bytes, word_spans
from marketlens.llm.tables import read_table, written

#: Bytes that end a piece of text, which no phrase crosses, and bytes between words.
ENDS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
BLANKS = np.isin(np.arange(256), list(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Texts are taken in blocks of about this many bytes; only a longer piece makes a larger block.
BLOCK = 1_500_000


@dataclass
class Words:
    """The words of a block of texts: where they lie, and the piece and language of each."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    language: np.ndarray
    languages: list[str]

    def hashed(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1: hashes of the phrases from every word on, and which are within a piece."""
        seeds = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in self.languages]
        word = span_hashes(self.raw, self.starts, self.ends)
        rolled = mix(word ^ np.array(seeds, np.uint64)[self.language])
        yield rolled, np.ones(len(word), bool)
        for k in range(1, longest):
            rolled = mix(rolled[:-1] * _STEP + word[k:])
            yield rolled, self.piece[: len(rolled)] == self.piece[k:]

    def text(self, first: np.ndarray, words: np.ndarray) -> pa.Array:
        """Phrases by their first word and number of words, joined by single spaces."""
        lengths = self.ends - self.starts
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        begins = np.cumsum(lengths + 1) - lengths - 1
        spaced = np.full(len(within) + len(lengths), 32, np.uint8)
        spaced[np.repeat(begins, lengths) + within] = self.raw[np.repeat(self.starts, lengths) + within]
        last = first + words - 1
        sizes = begins[last] + lengths[last] - begins[first]
        offsets = np.append(0, np.cumsum(sizes))
        taken = spaced[np.repeat(begins[first] - offsets[:-1], sizes) + np.arange(offsets[-1])]
        flat = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(taken))
        return flat.cast(pa.string())


def blocks(batch: pa.RecordBatch) -> Iterator[Words]:
    """The words of a batch of texts and languages, block by block, each piece whole in one block."""
    for part in slices(batch, 0, BLOCK):
        coded = part.column(1).dictionary_encode()
        language, names = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()
        raw, bounds = text_bytes(part.column(0))
        stops = np.append(np.flatnonzero(ENDS[raw]), len(raw)) if len(raw) > 2 * BLOCK else np.array([len(raw)])
        at = 0
        while at < len(raw):
            stop = int(stops[min(np.searchsorted(stops, at + BLOCK), len(stops) - 1)])
            stop = stop if stop > at else len(raw)
            own, edges = _LOWER[raw[at:stop]], np.clip(bounds, at, stop) - at
            starts, ends = word_spans(own, edges, ENDS | BLANKS)
            text = np.searchsorted(edges, starts, "right") - 1
            yield Words(own, starts, ends, np.cumsum(ENDS[own])[starts] + text, language[text], names)
            at = stop


class Filter:
    """A set of hashes in a fixed number of bits; it has all that were put in and maybe others."""

    def __init__(self, hashes: DataFrame, bits: int):
        place = F.shiftrightunsigned("hash", 64 - bits)
        cell = F.shiftright(place, 6).alias("cell")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
        cells = hashes.groupBy(cell).agg(F.bit_or(bit).alias("held")).toPandas()
        self.shift = np.uint64(64 - bits)
        self.cells = np.zeros(2 ** (bits - 6), np.uint64)
        self.cells[cells["cell"].to_numpy(np.int64)] = cells["held"].to_numpy(np.int64).view(np.uint64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> self.shift
        return (self.cells[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _both(shorter: np.ndarray) -> np.ndarray:
    """Whether both parts that are one word shorter are marked."""
    return shorter[:-1] & shorter[1:]


def _hash_counts(texts: DataFrame, longest: int, proposed: Filter | None = None) -> DataFrame:
    """Occurrences by hash of all phrases or, with ``proposed``, of those and their border."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in (w for batch in batches for w in blocks(batch)):
            found, known = [], None
            for hashes, within in words.hashed(longest):
                counted = within if known is None or proposed is None else within & _both(known)
                found.append(hashes[counted])
                known = counted if proposed is None else within & proposed.has(hashes)
            hashes, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])

    return texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _combined(batches: Iterator[pa.RecordBatch], most: int = 400_000) -> Iterator[pa.RecordBatch]:
    """Counts added up by all other columns, so that a task hands over most phrases once."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size > most:
            table = _added_up(held)
            size = table.num_rows
            held = table.to_batches()
            if size > most // 2:
                yield from held
                held, size = [], 0
    if held:
        yield from _added_up(held).to_batches()


def _added_up(batches: list[pa.RecordBatch]) -> pa.Table:
    table = pa.Table.from_batches(batches)
    keys = [name for name in table.column_names if name != "n"]
    return table.group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "n"]).select(table.column_names)


def _named_counts(texts: DataFrame, longest: int, proposed: Filter, frequent: Filter) -> DataFrame:
    """Occurrences of all phrases without a part known to be rare, and of all words as phrase ''."""

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in (w for batch in batches for w in blocks(batch)):
            found, first, length, known, possible = [], [], [], None, None
            for k, (hashes, within) in enumerate(words.hashed(longest), 1):
                counted = within if known is None else within & _both(known)
                known = within & proposed.has(hashes)
                possible = (within if possible is None else within & _both(possible)) & (~counted | frequent.has(hashes))
                at = np.flatnonzero(possible)
                found.append(hashes[at])
                first.append(at)
                length.append(np.full(len(at), k))
            _, one, n = np.unique(np.concatenate(found), return_index=True, return_counts=True)
            first, length = np.concatenate(first)[one], np.concatenate(length)[one]
            names = pa.array(words.languages, pa.string())
            every = np.bincount(words.language, minlength=len(names))
            phrases = [names.take(pa.array(words.language[first])), words.text(first, length), pa.array(length), pa.array(n)]
            totals = [names, pa.array([""] * len(names), pa.string()), pa.array(np.zeros(len(names), np.int64)), pa.array(every)]
            for columns in (phrases, totals):
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _combined(named(batches))

    counts = texts.mapInArrow(count, "lang string, phrase string, words long, n long")
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def frequent_phrases(
    docs: DataFrame, support: int = 100, longest: int = 5, sample: float = 1 / 16, filter_bits: int = 26
) -> DataFrame:
    """All phrases of up to ``longest`` words with at least ``support`` occurrences in their language.

    Columns lang, phrase (small a-z, words joined by a space), words and n; the row with no
    words has n, the number of all words of the language. Null texts are empty and a null
    language is ``und``. ``sample``, the share of documents that proposes phrases, and
    ``filter_bits`` affect the time alone: with far more frequent phrases than a filter has
    bits, more are counted than need be. ``docs`` is read three times.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    likely = max(2, int(support * sample / 2))
    proposed = Filter(_hash_counts(texts.sample(sample, seed=1), longest).where(F.col("n") >= likely), filter_bits)
    frequent = Filter(_hash_counts(texts, longest, proposed).where(F.col("n") >= support), filter_bits)
    return _named_counts(texts, longest, proposed, frequent).where((F.col("n") >= support) | (F.col("words") == 0))


def collocations(counts: DataFrame, most: int = 2000, absorb_percent: int = 100) -> DataFrame:
    """Each language's best ``most`` phrases by how far they exceed chance, from :func:`frequent_phrases`.

    A phrase is cut in two where its parts, drawn independently, would meet most often; its
    score is 1000 times how often they do meet against that. Phrases that occur only inside
    a longer one, for ``absorb_percent`` of their occurrences or more, are left out. Ties go
    to the more frequent phrase, then to the first in byte order. Exact for counts below 10^15.
    """
    known = counts.select("lang", "phrase", "n")
    phrases = counts.where("words >= 2").withColumnRenamed("n", "a").withColumn("word", F.split("phrase", " "))
    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "lang",
        "phrase",
        "a",
        "cut",
        F.expr("array_join(slice(word, 1, int(cut)), ' ')").alias("head"),
        F.expr("array_join(slice(word, int(cut) + 1, int(words)), ' ')").alias("tail"),
    )
    joined = (
        cuts.join(known.toDF("lang", "head", "l"), ["lang", "head"])
        .join(known.toDF("lang", "tail", "r"), ["lang", "tail"])
        .join(counts.where("words = 0").select("lang", F.col("n").alias("all")), "lang")
    )
    met = "cast(1000 as decimal(4,0)) * cast(a as decimal(15,0)) * cast(all as decimal(16,0))"
    score = F.expr(f"({met}) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    best = joined.groupBy("lang", "phrase", "a", "all").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1),"
        " i -> array_join(slice(word, int(i), int(k)), ' '))))"
    )
    longer = phrases.where("words >= 3").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    absorbed = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = best.join(absorbed, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorb_percent)
    )
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return own.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "best.l", "best.r", F.col("all").alias("n"), "best.score"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language of the documents."""
    return collocations(written(frequent_phrases(read_table(spark, folder, "documents")), "phrases"))
