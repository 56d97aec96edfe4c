"""Packing tokenized documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length decides a packing, and there are at most as many
lengths as a sequence has tokens. So Spark counts pieces by length, the driver solves the
packing for those counts, and Spark hands each piece its place by its number within its
length. No step holds the documents themselves together.

The packing is bin completion: around the largest piece left, a few fillings that are quick
to find are tried first, then all that no other filling dominates, from the least waste up.
The first descent is the best-fit packing; the search then returns to earlier choices for
as long as a solution with fewer sequences than the best one may have the waste so far.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from marketlens.llm.pieces import PieceMemo, memo
from marketlens.llm.tables import read_table, tokenizer_file, unused, written

#: Pieces of one length are numbered in this many groups, so that no task numbers them all.
NUMBERING_GROUPS = 64


def quick_fillings(room: int, left: np.ndarray, most: int = 4) -> Iterator[tuple[int, ...]]:
    """Sets of available lengths that fit into ``room``, the least waste first.

    One piece that fills the room dominates two that do, and so on, so fewer and larger
    pieces come first. ``left[n]`` is how many pieces of length n remain. At most ``most``
    sets are given.
    """
    sizes = np.flatnonzero(left[: room + 1])
    if not len(sizes):
        yield ()
        return
    found: dict[tuple[int, ...], int] = {}
    largest = int(sizes[-1])
    found[(largest,)] = room - largest
    firsts = sizes[::-1]
    rest = room - firsts
    below = np.zeros(room + 1, np.int64)
    below[sizes] = sizes
    below = np.maximum.accumulate(below)
    pairs = below[rest]
    same = (pairs == firsts) & (left[firsts] < 2)
    pairs = np.where(same, below[np.maximum(pairs - 1, 0)], pairs)
    waste = rest - pairs
    for i in np.argsort(waste, kind="stable")[:most]:
        found.setdefault(tuple(x for x in (int(firsts[i]), int(pairs[i])) if x), int(waste[i]))
    if min(found.values()) > 0:
        for first in firsts[:: max(1, len(firsts) // 16)]:
            taken, space = [int(first)], room - int(first)
            left[first] -= 1
            while space > 0:
                fit = np.flatnonzero(left[: space + 1])
                if not len(fit):
                    break
                taken.append(int(fit[-1]))
                left[fit[-1]] -= 1
                space -= int(fit[-1])
            for x in taken:
                left[x] += 1
            found.setdefault(tuple(sorted(taken, reverse=True)), space)
    for filling in sorted(found, key=lambda f: (found[f], len(f)))[:most]:
        yield filling


def fillings(room: int, left: np.ndarray, most_waste: int) -> Iterator[tuple[int, ...] | None]:
    """All sets of available lengths that no other set dominates, the least waste first.

    A set is dominated if one more piece fits, or if a piece outside it fits in place of a
    smaller one or of several that are together no larger. None stands for a set that was
    given up, so that the caller can bound the work. Sets of lengths are bits of integers.
    """
    sizes = np.flatnonzero(left[: room + 1]).tolist()
    counts = [int(left[n]) for n in sizes]
    #: reach[i] has the sums that pieces of the first i lengths can have.
    reach = [1]
    for n, count in zip(sizes, counts):
        sums, count, step = reach[-1], min(count, room // n), 1
        while count:
            step = min(step, count)
            sums |= sums << n * step & (2 << room) - 1
            count -= step
            step *= 2
        reach.append(sums)

    def replaceable(outside: int, spare: int) -> int:
        """The lengths that a piece outside equals, or exceeds by at most ``spare``."""
        width = 1
        while width <= spare:
            step = min(width, spare + 1 - width)
            outside |= outside >> step
            width += step
        return outside

    for spare in range(min(room, most_waste) + 1):
        open_sets = [(room - spare, len(sizes) - 1, 0, (), 1, 0, sum(1 << n for n in sizes))]
        while open_sets:
            target, i, used, taken, sums, joined, outside = open_sets.pop()
            if not target:
                yield None if outside & (2 << spare) - 1 else taken
                continue
            fitting = bisect_right(sizes, target) - 1
            if fitting < i:
                i, used = fitting, 0
            if not reach[i + 1] >> target & 1:
                continue
            open_sets.append((target, i - 1, 0, taken, sums, joined, outside))
            if used == counts[i]:
                continue
            n, used = sizes[i], used + 1
            if used == counts[i]:
                outside ^= 1 << n
            joined |= (sums & ~1) << n
            sums |= sums << n
            larger = replaceable(outside >> 1, spare - 1) if spare else 0
            if joined & replaceable(outside, spare) or sums & ~1 & larger:
                yield None
            else:
                open_sets.append((target - n, i, used, (*taken, n), sums, joined, outside))


def complete_bins(counts: np.ndarray, capacity: int, steps: int = 20_000) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences use each, for ``counts[n]`` pieces of length n.

    Unless the quick fillings alone meet the lower bound, a second search tries all of them.
    Each search ends after ``steps`` tries at the latest, and the better solution stands.
    """
    quick = _search(counts, capacity, steps, False)
    if sum(n for _, n in quick) * capacity - int((counts * np.arange(len(counts))).sum()) < capacity:
        return quick
    return min(quick, _search(counts, capacity, steps, True), key=lambda found: sum(n for _, n in found))


def _search(counts: np.ndarray, capacity: int, steps: int, thorough: bool) -> list[tuple[tuple[int, ...], int]]:
    """The best solution found within ``steps`` tries, or the first one if that takes longer.

    A pattern is used as often as the pieces allow, so there are at most about as many
    patterns as lengths; a ``thorough`` search then also tries to use it once.
    """
    left = np.asarray(counts, np.int64).copy()
    total = int((left * np.arange(len(left))).sum())
    if not total:
        return []
    bound = -(-total // capacity)

    def options() -> Iterator[tuple[tuple[int, ...], bool]]:
        """Patterns, and whether to use them once or as often as possible; () for a vain try."""
        top = int(np.flatnonzero(left)[-1])
        left[top] -= 1
        quick = list(quick_fillings(capacity - top, left))
        left[top] += 1
        yield from (((top, *filling), once) for once in (False, True)[: 1 + thorough] for filling in quick)
        if not thorough:
            return
        rest = left.copy()
        rest[top] -= 1
        known = {tuple(sorted(f, reverse=True)) for f in quick}
        for filling in fillings(capacity - top, rest, (fewest - 1) * capacity - total - waste):
            if filling is None:
                yield (), False
            elif filling not in known:
                yield from (((top, *filling), False), ((top, *filling), True))

    best: list[tuple[tuple[int, ...], int]] = []
    fewest = used = waste = tries = 0
    path: list[tuple[tuple[int, ...], int]] = []
    open_choices = [options()]
    while open_choices:
        pattern, once = next(open_choices[-1], (None, False))
        if pattern is None:
            open_choices.pop()
            if path:
                undone, times = path.pop()
                for x in undone:
                    left[x] += times
                used -= times
                waste -= times * (capacity - sum(undone))
            continue
        tries += 1
        if best and tries > steps:
            break
        times = min((int(left[x]) // pattern.count(x) for x in pattern), default=0)
        if not times or once and times == 1:
            continue
        times = 1 if once else times
        spare = times * (capacity - sum(pattern))
        if best and waste + spare > (fewest - 1) * capacity - total:
            continue
        for x in pattern:
            left[x] -= times
        path.append((pattern, times))
        used += times
        waste += spare
        if left.any():
            open_choices.append(options())
            continue
        best, fewest = list(path), used
        if used == bound:
            break
        open_choices.append(iter(()))
    return best


def places(patterns: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For runs of pieces of one length, by their numbers: first sequence and place in it."""
    rows, sequence = [], 0
    taken: dict[int, int] = {}
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            first = taken.get(length, 0)
            rows.append((length, first, sequence, offset))
            taken[length] = first + times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def token_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int,
    memo_pieces: int = 1_000_000,
    remember: bool = True,
) -> DataFrame:
    """The pieces of every document's token ids, ended by ``end_id``.

    Returns doc_id, piece, start, length, ids_crc32 and ids (little-endian unsigned 32-bit).
    Only documents of more than ``capacity`` tokens have several pieces. Null and empty
    texts have one piece, the end id alone. ``memo_pieces`` bounds the words that a worker remembers.
    It keeps them, and the tokenizer, for its later tasks, unless ``remember`` is false: then
    each task gives that memory back for other work.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = T.StructType(
        [T.StructField("doc_id", T.LongType())]
        + [T.StructField("piece", T.IntegerType())]
        + [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")]
        + [T.StructField("ids", T.BinaryType())]
    )

    def encoded(words: PieceMemo, texts: list[str]) -> Iterator[bytes]:
        cut = [words.pieces(t) for t in texts]
        words.look_up({p for pieces in cut for p in (pieces or ())[1:]})
        for text, pieces in zip(texts, cut):
            if pieces is None:
                yield words.whole(text)
            else:
                yield words.whole(pieces[0]) + b"".join(map(words.__getitem__, pieces[1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = (memo if remember else PieceMemo)(content.value, np.ndarray.tobytes, memo_pieces)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), encoded(words, [t or "" for t in part.column(1).to_pylist()])):
                    ids += end
                    for k, lo in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[lo : lo + 4 * capacity]
                        rows.append((doc, k, lo // 4, len(own) // 4, zlib.crc32(own), own))
                columns = list(zip(*rows))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], schema.names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with columns doc_id, piece and length.

    ``pieces`` is read three times and must give the same rows each time. Lengths run from
    1 to ``capacity``. Pieces of one length take their places in the order of their
    documents within hashed groups; repeated rows get a place each. Other columns are kept;
    those with the new names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    part, position, target = (unused(pieces, name) for name in ("_group", "_number", "_place"))
    grouped = pieces.withColumn(part, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_GROUPS)).cast("int"))
    sizes = grouped.groupBy("length", F.col(part).alias("_group")).agg(F.count("*").alias("count")).toPandas()
    table = np.zeros((capacity + 1, NUMBERING_GROUPS), np.int64)
    table[sizes["length"], sizes["_group"]] = sizes["count"]
    before = np.cumsum(table, axis=1) - table
    plan = places(complete_bins(table.sum(axis=1), capacity))
    span = int(table.sum()) + 1
    starts = (plan["length"] * span + plan["first"]).to_numpy(np.int64)
    firsts, sequences, offsets = (plan[c].to_numpy(np.int64) for c in ("first", "sequence", "offset"))
    lookup = pieces.sparkSession.sparkContext.broadcast((before, starts, firsts, sequences, offsets))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, group: pd.Series, number: pd.Series) -> pd.DataFrame:
        before, starts, firsts, sequences, offsets = lookup.value
        rank = before[length, group] + number.to_numpy() - 1
        at = np.searchsorted(starts, length.to_numpy() * span + rank, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank - firsts[at], "offset": offsets[at]})

    order = Window.partitionBy("length", part).orderBy("doc_id", "piece")
    numbered = grouped.withColumn(position, F.row_number().over(order))
    placed = numbered.withColumn(target, place("length", part, position))
    return placed.select(*pieces.columns, f"{target}.sequence_id", f"{target}.offset")


def packed_documents(
    spark: SparkSession,
    docs: DataFrame,
    capacity: int = 4096,
    end_id: int = 1,
    tokenizers: str | None = None,
    memo_pieces: int = 1_000_000,
    remember: bool = True,
) -> DataFrame:
    """Every document's pieces with their places, without the token ids themselves."""
    content = tokenizer_file("word_bpe_49k.json", tokenizers)
    pieces = token_pieces(docs, content, end_id, capacity, memo_pieces, remember)
    return pack(written(pieces.drop("ids"), "pieces"), capacity)


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, one row per piece."""
    return packed_documents(spark, read_table(spark, folder, "documents"))
