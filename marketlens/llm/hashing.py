"""Vectorised hashing of words and word shingles straight from Arrow string buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: int, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``most_bytes`` of text (one row at least).

    Hashing a part takes many times its size, so smaller parts keep the Python workers small.
    """
    lengths = np.zeros(batch.num_rows, np.int64)
    sizes = pc.binary_length(batch.column(column)).fill_null(0)
    lengths[:] = sizes.to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths) // most_bytes
    cuts = np.flatnonzero(np.diff(group)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in a row and where each text begins and ends (null: empty)."""
    flat = pa.array(texts).cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = flat.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


#: For words of letters and digits alone: every other ASCII character parts them.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def fold_latin(raw: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the accented capitals of Latin-1 as small letters."""
    capital = np.zeros(len(raw), bool)
    capital[1:] = (raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E) & (raw[1:] != 0x97)
    return raw + capital.astype(np.uint8) * np.uint8(32)


def word_spans(raw: np.ndarray, bounds: np.ndarray, parting: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts begin and end: longest runs of bytes other than ``parting``."""
    n = len(raw)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~parting[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < n]
    begins[edges] = inside[edges]
    ends_at = inside.copy()
    ends_at[:-1] &= ~inside[1:]
    last = bounds[1:][bounds[1:] > 0] - 1
    ends_at[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(ends_at) + 1


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its end."""
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * powers(_BASE, len(raw)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_INVERSE, len(raw))[starts])


def word_hashes(texts: pa.Array, parting: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a row, and where each text's words begin and end.

    A word is a longest run of bytes other than the ``parting`` ones, by default ASCII white
    space, with A-Z as a-z.
    """
    raw, bounds = text_bytes(texts)
    if parting is not _SPACE:
        raw = fold_latin(raw)
    starts, ends = word_spans(raw, bounds, parting)
    return span_hashes(_FOLD[raw], starts, ends), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` words as sorted 64-bit hashes.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    hashes, bounds = word_hashes(texts)
    rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for k in range(words):
        rolled = mix(rolled * _BASE + hashes[k : k + len(rolled)])
    out = []
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if hi - lo >= words:
            out.append(np.unique(rolled[lo : hi - words + 1]))
        elif hi > lo:
            whole = np.uint64(hi - lo) * np.ones(1, np.uint64)
            for h in hashes[lo:hi]:
                whole = mix(whole * _BASE + h)
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
