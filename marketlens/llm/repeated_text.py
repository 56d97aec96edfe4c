"""Removing long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes has an anchor, the position in it where the hash of a
short string (a gram) is smallest. Equal windows have equal anchors at the same place, so
only windows with equal anchor grams need a comparison, and neighbouring windows mostly
share their anchor. The comparison narrows down in three steps, each a count of hashes:

1. All windows of one anchor at once: if the text they cover together occurs twice, all do.
2. Else sixteen windows at a time, compared with what else has that gram: if the text that
   all sixteen contain occurs only once, none is repeated; if the text that they cover
   together occurs twice, all are.
3. The windows that remain, one by one.

Of places that a step found equal, one goes on to the next step to be compared with the rest.

Counts are summed up before they are shuffled, so a passage in a third of all documents is
as cheap as any other. Documents' texts are shuffled only where something may be repeated.

Windows may also be runs of words: then each word's hash takes the place of a byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.hashing import _BASE, _BYTE, _INVERSE, mix, powers, slices, span_hashes, text_bytes, word_spans
from marketlens.llm.tables import read_table, written

BLOCK = 16
#: Low bits of a gram's hash that make way for its position.
_PLACE = np.uint64(2**28 - 1)


def gram_size(length: int) -> int:
    return max(1, length // 3)


def _values(symbols: np.ndarray) -> np.ndarray:
    """A random number for each byte; words' hashes are random already."""
    return _BYTE[symbols] if symbols.dtype == np.uint8 else symbols


class Windows:
    """The anchors of all windows of some texts, and hashes of any of their substrings.

    ``symbols`` are the texts' bytes, or with ``words`` the hashes of their words; all
    places but ``begin`` and ``end``, the bytes of each word, count symbols.
    """

    def __init__(self, texts: pa.Array, length: int, words: bool = False):
        self.raw, self.byte_bounds = text_bytes(texts)
        self.symbols, self.bounds = self.raw, self.byte_bounds
        self.begin = self.end = None
        if words:
            self.begin, self.end = word_spans(self.raw, self.byte_bounds)
            self.symbols = span_hashes(self.raw, self.begin, self.end)
            self.bounds = np.searchsorted(self.begin, self.byte_bounds)
        bounds = self.bounds
        self.gram = gram_size(length)
        self.length = length
        n = len(self.symbols)
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(_values(self.symbols) * powers(_BASE, n), out=self.total[1:])
        self.inverse = powers(_INVERSE, n + 1)
        self.anchor = self.low = self.high = self.text = np.zeros(0, np.int64)
        starts = np.zeros(n + 1, np.int64)
        fits = np.flatnonzero(np.diff(bounds) >= length)
        np.add.at(starts, bounds[:-1][fits], 1)
        np.add.at(starts, bounds[1:][fits] - length + 1, -1)
        valid = np.flatnonzero(np.cumsum(starts))
        if not len(valid):
            return
        grams = np.arange(n - self.gram + 1)
        least = mix(self.hash(grams, grams + self.gram)) & ~_PLACE | grams.astype(np.uint64)
        width, want = 1, length - self.gram + 1
        while width < want:
            step = min(width, want - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        at = (least[valid] & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        self.anchor = at[first]
        self.low = valid[first]
        self.high = valid[np.append(first[1:], len(valid)) - 1]
        self.text = np.searchsorted(bounds, self.anchor, side="right") - 1

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.total[end] - self.total[start]) * self.inverse[start]

    def byte_spans(self, text: int, gone: np.ndarray) -> list[tuple[int, int]]:
        """The runs of a text's symbols that are ``gone``, as starts and ends of bytes in it."""
        steps = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0])))).reshape(-1, 2)
        if self.begin is not None:
            steps = steps + self.bounds[text]
            steps = np.column_stack([self.begin[steps[:, 0]], self.end[steps[:, 1] - 1]]) - self.byte_bounds[text]
        return [(a, b) for a, b in steps.tolist()]

    def keys(self) -> np.ndarray:
        return mix(self.hash(self.anchor, self.anchor + self.gram))

    def covers(self) -> np.ndarray:
        """A hash of what all windows of an anchor cover and of where the anchor lies in it."""
        whole = self.hash(self.low, self.high + self.length)
        return mix(mix(whole + (self.anchor - self.low).astype(np.uint64)) + (self.high - self.low).astype(np.uint64))


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), values)


def anchors(docs: DataFrame, length: int, words: bool = False) -> DataFrame:
    """Per document: n_bytes, sha256 of its text, and per anchor its gram's and cover's hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 500_000):
                found = Windows(part.column(1), length, words)
                bounds = found.byte_bounds
                counts = np.bincount(found.text, minlength=part.num_rows)
                view = memoryview(found.raw)
                digests = [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(np.diff(bounds)),
                        pa.array(digests),
                        _lists(_signed(found.keys()), counts),
                        _lists(_signed(found.covers()), counts),
                    ],
                    ["doc_id", "n_bytes", "sha256", "keys", "covers"],
                )

    schema = "doc_id long, n_bytes long, sha256 string, keys array<long>, covers array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, schema)


def _repeated(hashes: DataFrame, name: str) -> DataFrame:
    """The values of a column that occur more than once, as a stored table."""
    return written(hashes.groupBy(name).count().where(f"{name} is not null and count > 1").select(name), "repeated")


def marked_anchors(found: DataFrame) -> DataFrame:
    """Per document the anchors whose windows are all repeated, and those to look at closely."""
    every = found.select("doc_id", F.arrays_zip("keys", "covers").alias("a")).select("doc_id", F.posexplode("a").alias("i", "a"))
    every = every.select("doc_id", "i", "a.keys", "a.covers")
    shared = written(every.join(_repeated(every, "keys"), "keys"), "anchors")
    classes = shared.groupBy("keys", "covers").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "i")).alias("first"))
    classes = written(classes, "classes")
    open_keys = written(classes.where("n = 1").select("keys").distinct(), "open")
    sure = shared.join(classes.where("n > 1").select("keys", "covers"), ["keys", "covers"]).select(
        "doc_id", "i", F.lit(True).alias("sure")
    )
    close = classes.join(open_keys, "keys").select("first.doc_id", "first.i", F.lit(False).alias("sure"))
    return (
        sure.union(close)
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.col("sure"), F.col("i"))).alias("sure"),
            F.collect_list(F.when(~F.col("sure"), F.col("i"))).alias("close"),
        )
    )


def _blocks(docs: DataFrame, length: int, words: bool) -> DataFrame:
    """For anchors to look at closely: their text, and hashes for each block of windows."""
    fields = "doc_id long, start long, anchor int, excerpt binary, block int, core long, cover long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 500_000):
                found = Windows(part.column(1), length, words)
                keys = found.keys()
                base = np.searchsorted(found.text, np.arange(part.num_rows))
                chosen = [base[k] + np.array(c, np.int64) for k, c in enumerate(part.column(2).to_pylist()) if c]
                if not chosen:
                    continue
                own = np.concatenate(chosen)
                anchor, low, high = found.anchor[own], found.low[own], found.high[own]
                first, last = (anchor - high) // BLOCK, (anchor - low) // BLOCK
                n = last - first + 1
                row = np.repeat(np.arange(len(own)), n)
                block = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + first[row]
                near = block * BLOCK
                far = np.minimum(near + BLOCK - 1, length - found.gram)
                a = anchor[row]
                seed = keys[own][row] + block.astype(np.uint64)
                core = mix(found.hash(a - near, a - far + length) + mix(seed))
                full = (a - near <= high[row]) & (a - far >= low[row])
                cover = np.zeros(len(row), np.uint64)
                cover[full] = mix(found.hash((a - far)[full], (a - near + length)[full]) + mix(seed[full] + _BASE))
                ids = part.column(0).to_numpy()[found.text[own]]
                starts = low - found.bounds[found.text[own]]
                text, size = found.symbols.tobytes(), found.symbols.itemsize
                excerpts = [text[x:y] if z else None for x, y, z in zip(low * size, (high + length) * size, n)]
                opening = np.append(True, row[1:] != row[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[row]),
                        pa.array(starts[row]),
                        pa.array((anchor - low)[row].astype(np.int32)),
                        pa.array([excerpts[r] if o else None for r, o in zip(row, opening)], pa.binary()),
                        pa.array(block.astype(np.int32)),
                        pa.array(_signed(core)),
                        pa.array(_signed(cover), mask=~full),
                    ],
                    [f.split()[0] for f in fields.split(", ")],
                )

    return docs.select("doc_id", "text", "close").where(F.size("close") > 0).mapInArrow(run, fields)


def _single_windows(edges: DataFrame, length: int, words: bool) -> DataFrame:
    """The hash of each window in the blocks listed per excerpt, with its start in the document."""
    kind = np.dtype(np.uint64 if words else np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 3, 500_000):
                raw = np.frombuffer(b"".join(part.column(3).to_pylist()), kind)
                sizes = np.array([len(x) for x in part.column(3).to_pylist()], np.int64) // kind.itemsize
                base = np.cumsum(sizes) - sizes
                total = np.zeros(len(raw) + 1, np.uint64)
                np.cumsum(_values(raw) * powers(_BASE, len(raw)), out=total[1:])
                blocks = part.column(4).to_pylist()
                row = np.repeat(np.arange(part.num_rows), [BLOCK * len(b) for b in blocks])
                behind = (np.concatenate(blocks)[:, None] * BLOCK + np.arange(BLOCK)).ravel()
                at = part.column(2).to_numpy()[row] - behind
                inside = (at >= 0) & (at + length <= sizes[row])
                row, at = row[inside], at[inside]
                s = base[row] + at
                hashes = (total[s + length] - total[s]) * powers(_INVERSE, len(raw) + 1)[s]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(part.column(0).to_numpy()[row]),
                        pa.array(part.column(1).to_numpy()[row] + at),
                        pa.array(_signed(mix(hashes))),
                    ],
                    ["doc_id", "start", "hash"],
                )

    columns = ["doc_id", "start", "anchor", "excerpt", "blocks"]
    return edges.select(columns).mapInArrow(run, "doc_id long, start long, hash long")


def repeated_windows(marked: DataFrame, length: int, words: bool = False) -> DataFrame:
    """Runs of repeated windows near the ends of repeated text: doc_id, start and end in symbols."""
    blocks = written(_blocks(marked, length, words), "blocks")
    hashes = blocks.drop("excerpt")
    alive = hashes.join(_repeated(hashes, "core"), "core")
    alive = written(alive.join(_repeated(hashes, "cover").withColumn("whole", F.lit(True)), "cover", "left"), "alive")
    near = F.col("block") * BLOCK
    far = F.least(near + (BLOCK - 1), F.lit(length - gram_size(length)))
    anchor = F.col("start") + F.col("anchor")
    whole = alive.where("whole").select("doc_id", (anchor - far).alias("start"), (anchor - near + length).alias("end"))
    unsure = alive.where("whole is null")
    same = alive.where("whole").groupBy("core", "cover").agg(F.min(F.struct("doc_id", "start", "block")).alias("first"))
    same = same.join(written(unsure.select("core").distinct(), "open"), "core").select("first.*")
    unsure = unsure.select("doc_id", "start", "block").union(same)
    unsure = unsure.groupBy("doc_id", "start").agg(F.collect_set("block").alias("blocks"))
    edges = blocks.where("excerpt is not null").join(unsure, ["doc_id", "start"])
    single = written(_single_windows(edges, length, words), "windows")
    again = single.join(_repeated(single, "hash"), "hash")
    return whole.union(again.select("doc_id", "start", (F.col("start") + length).alias("end")))


def without_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """The bytes outside all spans, which may overlap."""
    kept, at = [], 0
    for start, end in sorted(spans):
        kept.append(text[at:start])
        at = max(at, end)
    return b"".join([*kept, text[at:]])


def without_repeats(docs: DataFrame, length: int = 400, words: bool = False) -> DataFrame:
    """Per document: n_bytes, removed spans, and what is left of a text that lost bytes.

    A byte is removed if it lies in a string of ``length`` bytes that also starts at another
    place in any document, the same one included. All texts are judged as they came.
    With ``words`` the strings are runs of ``length`` words, whatever white space parts them.
    Returns doc_id, n_bytes, ``spans`` (array of start and end, ordered and apart), ``kept``
    (the remaining text without cut characters; null if nothing was removed) and
    ``kept_sha256`` (of all remaining bytes). Null texts
    count as empty. ``doc_id`` is a key; other columns are not read.
    """
    found = written(anchors(docs, length, words), "anchors")
    marks = marked_anchors(found)
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(F.octet_length("text") >= length)
    marked = written(texts.join(marks, "doc_id"), "marked")
    edges = repeated_windows(marked, length, words)
    edges = edges.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("edges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 500_000):
                found = Windows(part.column(1), length, words)
                base = np.searchsorted(found.text, np.arange(part.num_rows))
                rows = []
                for k, (doc, sure, more) in enumerate(zip(*(part.column(c).to_pylist() for c in (0, 2, 3)))):
                    first = found.bounds[k]
                    change = np.zeros(found.bounds[k + 1] - first + 1, np.int64)
                    own = base[k] + np.array(sure, np.int64)
                    np.add.at(change, found.low[own] - first, 1)
                    np.add.at(change, found.high[own] + length - first, -1)
                    for run_ in more or ():
                        change[run_["start"]] += 1
                        change[run_["end"]] -= 1
                    gone = np.cumsum(change[:-1]) > 0
                    if gone.any():
                        cuts = found.byte_spans(k, gone)
                        kept = without_spans(found.raw[found.byte_bounds[k] : found.byte_bounds[k + 1]].tobytes(), cuts)
                        spans = [{"start": a, "end": b} for a, b in cuts]
                        rows.append({"doc_id": doc, "spans": spans, "kept": kept.decode("utf-8", "ignore"), "digest": hashlib.sha256(kept).hexdigest()})
                yield pa.RecordBatch.from_pylist(rows, schema=cut_schema)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    cut_schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(span)), ("kept", pa.string()), ("digest", pa.string())])
    spans_type = "array<struct<start:long,end:long>>"
    joined = marked.join(edges, "doc_id", "left").select("doc_id", "text", "sure", "edges")
    cut = joined.mapInArrow(run, f"doc_id long, spans {spans_type}, kept string, digest string")
    return (
        found.select("doc_id", "n_bytes", "sha256")
        .join(cut, "doc_id", "left")
        .select(
            "doc_id",
            "n_bytes",
            F.coalesce("spans", F.array().cast(spans_type)).alias("spans"),
            "kept",
            F.coalesce("digest", "sha256").alias("kept_sha256"),
        )
    )


def holds_long_words(texts: pa.Array, words: int, length: int) -> np.ndarray:
    """Whether some ``length`` bytes of each text hold fewer than ``words`` whole words."""
    raw, bounds = text_bytes(texts)
    begin, end = word_spans(raw, bounds)
    cuts = np.searchsorted(begin, bounds)
    out = np.zeros(len(bounds) - 1, bool)
    for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
        start = np.append(bounds[k], begin[lo:hi] + 1)
        full = np.full(len(start), bounds[k + 1] + 1)
        full[: max(hi - lo - words + 1, 0)] = end[lo + words - 1 : hi]
        out[k] = ((start + length <= bounds[k + 1]) & (full > start + length)).any()
    return out


def repeated_passages(docs: DataFrame, words: int = 51, length: int = 400) -> DataFrame:
    """Where documents hold passages of ``words`` words that also stand elsewhere.

    Text of long words or without spaces has few words, so there a repeated string of
    ``length`` bytes counts too. Returns doc_id and ``spans`` (starts and ends of bytes, which
    may overlap) of the documents that have any; ``doc_id`` is a key.
    """

    @F.arrow_udf("boolean")
    def long_words(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), 0, 500_000)
        return pa.array(np.concatenate([holds_long_words(p.column(0), words, length) for p in parts] or [np.zeros(0, bool)]))

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    few_words = written(texts.where(F.octet_length("text") >= length).where(long_words("text")), "long-words")
    found = without_repeats(texts, words, words=True).select("doc_id", "spans")
    found = found.union(without_repeats(few_words, length).select("doc_id", "spans")).where(F.size("spans") > 0)
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def text_outside(text: str, spans: str) -> Column:
    """The text without the bytes in ``spans`` and without characters cut in two; both name columns."""

    @F.arrow_udf("string")
    def outside(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        changed = pc.fill_null(pc.greater(pc.list_value_length(cuts), 0), False)
        at = pc.indices_nonzero(changed)
        kept = [
            without_spans(t.as_py().encode(), [(s["start"], s["end"]) for s in c.as_py()]).decode("utf-8", "ignore")
            for t, c in zip(texts.take(at), cuts.take(at))
        ]
        return pc.replace_with_mask(texts, changed, pa.array(kept, texts.type))

    return outside(text, spans)


def removed_repeats(spark: SparkSession, folder: str, length: int = 400) -> DataFrame:
    """What removing repeated strings of 400 bytes leaves of every document: counts, digest and text."""
    docs = read_table(spark, folder, "documents")
    cut = without_repeats(docs, length).join(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        "kept_sha256",
        F.coalesce("kept", "text").alias("text"),
    )
