"""Token counts at the prefixes of a text, to answer length questions later.

The count of a prefix is the count of the prefix one piece shorter plus the tokens of the
last piece, so one pass over a text gives the exact count of every prefix that ends before
a space. Long runs without spaces, as in Chinese text, and texts that name a special token
also have the prefixes that end between the tokenizer's own words, and some inside very long
words. Stored next to the text, these counts tell its total length, how many tokens any such
prefix has, and where to cut the text for a token budget, without encoding again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.pieces import PieceMemo, memo
from marketlens.llm.tables import read_table, tokenizer_file


#: Characters beyond which a piece or word is parted further, and the even cuts inside such a word.
LONG = 64
INNER_CUTS = 16


def word_prefixes(counts: PieceMemo, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where the prefixes of a text end that close with a word of the tokenizer, and their tokens.

    Words are encoded on their own, so a count up to a word's end holds whatever follows,
    unless the word is white space. A long word's own prefixes are encoded at a fixed number of
    places and at those that double their length, so the work stays in proportion to the text.
    """
    encoded = counts.tokenizer.encode(text, add_special_tokens=False)
    word = np.array(encoded.word_ids, dtype=np.int64)
    last = np.flatnonzero(np.append(word[1:] != word[:-1], True))
    ends, tokens = [], []
    start = before = 0
    for i in last.tolist():
        end = encoded.offsets[i][1]
        if end - start > LONG and text[start:end] not in counts.special:
            doubled = (start + 2**k for k in range(1, (end - start - 1).bit_length()))
            for c in sorted({*np.linspace(start, end, INNER_CUTS + 2).astype(int)[1:-1].tolist(), *doubled}):
                if not text[c - 1].isspace():
                    ends.append(c)
                    tokens.append(before + int(counts.whole(text[start:c])))
        if not text[end - 1].isspace() or i == last[-1]:
            ends.append(end)
            tokens.append(i + 1)
        start, before = end, i + 1
    return np.array(ends, np.int32), np.array(tokens, np.int32)


def prefix_counts(counts: PieceMemo, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each text, where its prefixes end (in characters) and how many tokens each has."""
    cut = [counts.pieces(t) for t in texts]
    counts.look_up({p for pieces in cut for p in (pieces or ())[1:]})
    ends, tokens = [], []
    for text, pieces in zip(texts, cut):
        if not text:
            ends.append(np.zeros(0, np.int32))
            tokens.append(np.zeros(0, np.int32))
        elif pieces is None:
            end, upto = word_prefixes(counts, text)
            ends.append(end)
            tokens.append(upto)
        else:
            end = np.fromiter(map(len, pieces), np.int32, len(pieces)) + 1
            end[0] -= 1
            each = np.empty(len(pieces), np.int32)
            each[0] = counts.whole(pieces[0])
            each[1:] = np.fromiter(map(counts.__getitem__, pieces[1:]), np.int32, len(pieces) - 1)
            end, upto = np.cumsum(end, dtype=np.int32), np.cumsum(each, dtype=np.int32)
            inner = []
            for k in [k for k, p in enumerate(pieces) if len(p) > LONG]:
                inside = word_prefixes(counts, " " * (k > 0) + pieces[k])
                inner.append([part[:-1] + (total[k - 1] if k else 0) for part, total in zip(inside, (end, upto))])
            if inner:
                end, upto = (np.concatenate([own, *more]) for own, more in zip((end, upto), zip(*inner)))
                order = np.argsort(end, kind="stable")
                end, upto = end[order], upto[order]
            ends.append(end)
            tokens.append(upto)
    return ends, tokens


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays) if arrays else np.zeros(0, np.int32))


def with_token_prefixes(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``ends`` and ``tokens``, two arrays of equal length.

    ``tokens[i]`` is the number of tokens of the text's first ``ends[i]`` characters; the
    last entry describes the whole text. Null and empty texts have empty arrays.
    Repeated keys keep a row each; other columns of ``docs`` are not read.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = memo(content.value, len)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ends, tokens = prefix_counts(counts, [t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), _lists(ends), _lists(tokens)], ["key", "ends", "tokens"])

    kind = docs.schema[key].dataType.simpleString()
    out = docs.select(F.col(key), F.col(text)).mapInArrow(run, f"key {kind}, ends array<int>, tokens array<int>")
    return out.withColumnRenamed("key", key)


def total_tokens(tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(tokens, F.lit(-1)), F.lit(0)).cast("long")


def cut_for_budget(ends: Column, tokens: Column, budget: int) -> Column:
    """Characters of the longest stored prefix with at most ``budget`` tokens (0 if none)."""
    fitting = F.size(F.filter(tokens, lambda t: t <= budget))
    return F.when(fitting > 0, F.try_element_at(ends, fitting)).otherwise(0)


def document_token_counts(
    spark: SparkSession, folder: str, limit: int = 512, tokenizers: str | None = None
) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = read_table(spark, folder, "documents")
    sized = docs.select(
        F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).alias("doc"), "text"
    )
    prefixes = with_token_prefixes(sized, tokenizer_file("byte_bpe_50k.json", tokenizers), key="doc")
    counted = prefixes.select("doc.*", total_tokens(F.col("tokens")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
