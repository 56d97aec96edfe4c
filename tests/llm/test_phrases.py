"""Phrase counts and scores against plain counting in Python, over texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from marketlens.llm import phrases
from marketlens.llm.phrases import collocations, frequent_phrases

SCHEMA = "lang string, text string, hash string, n long"


def counted(rows):
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            own = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(own)
            for k in range(1, 6):
                found[lang or "und"].update(tuple(own[i : i + k]) for i in range(len(own) - k + 1))
    return found, words


def ranked(rows, support, most):
    """All of the definition by hand: score, absorption and order."""
    out = []
    found, words = counted(rows)
    for lang, counts in found.items():
        own = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        inner = lambda p: {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        absorbed = {q for p, a in own.items() for q in inner(p) if a >= own[q]}
        scores = []
        for p, a in own.items():
            score, cut = min((1000 * a * words[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            if p not in absorbed:
                scores.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(scores)[:most], 1):
            out.append((lang, rank, text.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    words = ["the", "The", "of", "É", "é", "汉字", "x-1", "a", "b c", "\x00"]
    rows = [(None, None), ("en", ""), ("en", " \t "), ("en", ".,;"), ("und", "of the"), ("en", "the " * 3000), ("en", "one\x0btwo")]
    for _ in range(500):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", ", ", ".\n", " : "]) for _ in range(40))
        rows.append((pick.choice(["en", "en", "de", None]), text))
    return rows + [("en", "New York City is big")] * 30


@pytest.mark.parametrize("sample", [0.5, 0.02, 0.0])
def test_collocations_equal_plain_counting_whatever_the_sample_holds(spark, rows, sample):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    counts = frequent_phrases(table, support=25, sample=sample, filter_bits=16).cache()
    found, words = counted(rows)
    expected = {(lang, " ".join(p), len(p), n) for lang in found for p, n in found[lang].items() if n >= 25}
    expected |= {(lang, "", 0, n) for lang, n in words.items()}
    assert {tuple(r) for r in counts.collect()} == expected
    assert sorted(map(tuple, collocations(counts, most=40).collect())) == ranked(rows, 25, 40)


def test_a_full_filter_changes_nothing(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    expected = {tuple(r) for r in frequent_phrases(table, support=25).collect()}
    assert {tuple(r) for r in frequent_phrases(table, support=25, filter_bits=8).collect()} == expected


def test_a_long_text_is_cut_between_pieces_only(rows, monkeypatch):
    import pyarrow as pa

    text = ". ".join(t for _, t in rows if t)
    batch = pa.RecordBatch.from_pydict({"text": [text, "last words"], "lang": ["en", "de"]})
    whole = sum(len(w.starts) for w in phrases.blocks(batch))
    monkeypatch.setattr(phrases, "BLOCK", 1000)
    parts = list(phrases.blocks(batch))
    assert len(parts) > 20 and sum(len(w.starts) for w in parts) == whole
    count = Counter()
    for block in parts:
        for k, (_, within) in enumerate(block.hashed(3), 1):
            at = within.nonzero()[0]
            count.update(zip(block.text(at, k).to_pylist(), [block.languages[i] for i in block.language[at]]))
    found, _ = counted([("en", text), ("de", "last words")])
    assert count == {(" ".join(p), lang): n for lang in found for p, n in found[lang].items() if len(p) <= 3}


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right, words = 999_999_999_999_989, 999_999_999_999_991, 999_999_999_999_993, 9_999_999_999_999_937
    rows = [("en", "p q", 2, a), ("en", "p", 1, left), ("en", "q", 1, right), ("en", "", 0, words)]
    found = collocations(spark.createDataFrame(rows, "lang string, phrase string, words long, n long")).collect()
    assert [r.score for r in found] == [1000 * a * words // (left * right)]


def test_empty_tables(spark):
    assert collocations(frequent_phrases(spark.createDataFrame([], SCHEMA))).count() == 0
