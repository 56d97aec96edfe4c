"""Corpus operators against brute force over small rows made up for the tests.

Every table has null, empty, long and repeated texts and an extra column whose name an
operator might use itself; each operator also runs on an empty table.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketlens.llm import contamination, html_text, language, near_duplicates, packing, quality, repeated_text
from marketlens.llm import resharding, token_counts, top_k
from marketlens.llm.tables import tokenizer_file

SCHEMA = "doc_id long, text string, component string, features string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = ["the", "of", "Ábel", "don't", "x_1", "hat", "river", "stone,", "blue.", "12", "汉字", "a"]
    base = [" ".join(pick.choice(words) + str(pick.randint(0, 30)) for _ in range(60)) for _ in range(8)]
    out = [None, "", " ", "one", "one", "One two", "a\n\n b  c   d\t", "<|endoftext|> z", "long " * 5000]
    for _ in range(120):
        w = pick.choice(base).split(" ")
        for _ in range(pick.choice([0, 0, 1, 2, 4, 9])):
            w[pick.randrange(len(w))] = pick.choice(words)
        out.append(" ".join(w))
    return out


def test_token_prefixes_equal_the_tokenizer(spark, texts, tokenizers_folder):
    content = tokenizer_file("byte_bpe_50k.json", tokenizers_folder)
    rows = token_counts.with_token_prefixes(table(spark, texts), content).collect()
    whole = Tokenizer.from_str(content)
    size = lambda t: len(whole.encode(t, add_special_tokens=False).ids)
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.tokens[-1] if r.tokens else 0) == size(text)
        for end, tokens in list(zip(r.ends, r.tokens))[:40]:
            assert tokens == size(text[:end])
    cut = token_counts.with_token_prefixes(table(spark, ["one two three", None]), content).select(
        token_counts.cut_for_budget(F.col("ends"), F.col("tokens"), 2).alias("n")
    )
    assert sorted(r.n for r in cut.collect()) == [0, 7]
    assert token_counts.with_token_prefixes(table(spark, []), content).count() == 0


def test_budgets_cut_unspaced_texts_and_special_tokens(spark, tokenizers_folder):
    """Invented texts: Chinese clauses, one letter run, and a text that names a special token."""
    content = tokenizer_file("byte_bpe_50k.json", tokenizers_folder)
    texts = ["汉字文本，河石。" * 40, "文" * 900, "x" * 500 + "y z", "one two  three <|endoftext|> four 'five" * 5, "汉字" * 50 + " and 河石，" * 30 + "  "]
    whole = Tokenizer.from_str(content)
    size = lambda t: len(whole.encode(t, add_special_tokens=False).ids)
    prefixes = token_counts.with_token_prefixes(table(spark, texts), content)
    cut = token_counts.cut_for_budget(F.col("ends"), F.col("tokens"), size(texts[0]) // 8)
    for r in prefixes.withColumn("cut", cut).collect():
        text = texts[r.doc_id]
        assert r.ends == sorted(set(r.ends)) and r.ends[-1] == len(text)
        assert r.tokens == [size(text[:end]) for end in r.ends]
        assert r.cut > 0


def test_packed_pieces_are_whole_and_few(spark, texts, tokenizers_folder):
    content = tokenizer_file("word_bpe_49k.json", tokenizers_folder)
    pieces = packing.token_pieces(table(spark, texts), content, 1, 256).cache()
    rows = packing.pack(pieces, 256).collect()
    whole = Tokenizer.from_str(content)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4").tobytes()
        assert b"".join(r.ids for r in own) == ids
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4 for r in own)
        assert all(r.length == 256 for r in own[:-1])
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    large = sum(r.length > 128 for r in rows)
    assert len(ends) <= max(large, -(-sum(ends.values()) // 256)) + 1
    assert packing.pack(pieces.limit(0), 256).count() == 0
    clashing = pieces.drop("ids").withColumns({c: F.lit(-5) for c in ("offset", "_group", "_number", "_place")})
    again = packing.pack(clashing, 256)
    assert sorted(again.columns) == sorted([*pieces.drop("ids").columns, "_group", "_number", "_place", "sequence_id", "offset"])
    assert again.where("_group = -5 and _number = -5 and _place = -5 and offset >= 0").count() == len(rows)


def test_packing_can_leave_no_words_in_the_workers(spark, texts, tokenizers_folder):
    content = tokenizer_file("word_bpe_49k.json", tokenizers_folder) + "\n"

    def kept(batches):
        from marketlens.llm import pieces

        held = sum(key[0] == hash(content) for key in pieces._memos)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([held] * batch.num_rows)], ["held"])

    workers = spark.range(64, numPartitions=16)
    for remember in (False, True):
        found = packing.token_pieces(table(spark, texts), content, 1, 256, remember=remember)
        assert found.where("piece = 0").count() == len(texts)
        assert (workers.mapInArrow(kept, "held long").agg(F.sum("held")).first()[0] > 0) == remember


def test_bins_are_as_few_as_an_exhaustive_search_finds():
    pick = random.Random(2)

    def fewest(sizes, bins):
        if not sizes:
            return len(bins)
        best = len(bins) + len(sizes)
        for b in range(len(bins)):
            if bins[b] + sizes[0] <= 12:
                best = min(best, fewest(sizes[1:], [*bins[:b], bins[b] + sizes[0], *bins[b + 1 :]]))
        return min(best, fewest(sizes[1:], [*bins, sizes[0]]))

    for _ in range(25):
        sizes = sorted((pick.randint(1, 12) for _ in range(7)), reverse=True)
        found = packing.complete_bins(np.bincount(sizes, minlength=13), 12)
        assert sum(n for _, n in found) == fewest(sizes, [])
    found = packing.complete_bins(np.bincount([11, 10, 8, 5, 5, 4, 4, 4, 3, 3, 3], minlength=21), 20)
    assert sum(n for _, n in found) == 3


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicate_groups_equal_all_pairs(spark, texts, words):
    sets = [shingles(t, words) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicates(table(spark, texts), words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)
    }
    assert near_duplicates.near_duplicates(table(spark, []), words).count() == 0


def test_repeated_strings_are_removed_exactly(spark, texts):
    texts = [*texts[:8], "ab" * 60, "a" * 100, *texts[9:80], "é" * 40]
    size = 40
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[k : k + size] for t in raw for k in range(len(t) - size + 1))
    rows = {r.doc_id: r for r in repeated_text.without_repeats(table(spark, texts), size).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(raw):
        gone = bytearray(len(t))
        for k in range(len(t) - size + 1):
            if seen[t[k : k + size]] > 1:
                gone[k : k + size] = b"\1" * size
        kept = bytes(b for b, g in zip(t, gone) if not g)
        assert (rows[i].n_bytes, sum(s.end - s.start for s in rows[i].spans)) == (len(t), sum(gone))
        assert rows[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert repeated_text.without_repeats(table(spark, []), size).count() == 0


def test_repeated_runs_of_words_are_removed_exactly(spark, texts):
    size = 12
    words = [[m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", t or "")] for t in texts]
    runs = lambda i: [tuple(texts[i][a:b] for a, b in words[i][k : k + size]) for k in range(len(words[i]) - size + 1)]
    seen = Counter(r for i in range(len(texts)) for r in runs(i))
    rows = {r.doc_id: r for r in repeated_text.without_repeats(table(spark, texts), size, words=True).collect()}
    for i, text in enumerate(texts):
        gone = bytearray(len(text or ""))
        for k, run in enumerate(runs(i)):
            if seen[run] > 1:
                a, b = words[i][k][0], words[i][k + size - 1][1]
                gone[a:b] = b"\1" * (b - a)
        kept = "".join(c for c, g in zip(text or "", gone) if not g)
        assert rows[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_pipeline_cuts_short_words_and_unspaced_text(spark):
    """A passage of 55 words under 400 bytes, 50 words, and 400 bytes without spaces; all invented."""
    pick = random.Random(8)
    text = lambda n: " ".join("".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    passage, short, solid = text(55), text(50), "".join(pick.choice("汉字文本河石") for _ in range(140))
    assert len(passage) < 400
    docs = [f"{text(90)} {part} {text(70)}" for part in (passage, passage, short, short, solid, solid)] + [None, ""]
    rows = [(i, t, "xx", "made up", len(t or "")) for i, t in enumerate(docs)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, frame, "").collect()}
    for i, t in enumerate(docs):
        gone = passage if i < 2 else solid if i in (4, 5) else None
        want = t.replace(gone, "") if gone else t or ""
        assert "".join((found[i].text or "").split()) == "".join(want.split())
        assert found[i].n_chars == len(found[i].text or "")
    clashing = frame.drop("n_chars").withColumns({"spans": F.lit(1), "_spans": F.lit(2)})
    again = corpus_pipeline.cut_repeats(spark, clashing, "")
    assert again.columns == clashing.columns
    assert {r.doc_id: (r.text, r.spans, r._spans) for r in again.collect()} == {i: (r.text, 1, 2) for i, r in found.items()}


def test_largest_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.integers(-4, 5, 6)]) for i in range(300)] + [(300, []), (301, [1.0])]
    frame = spark.createDataFrame(vectors, "id long, vector array<double>")
    found = top_k.largest_products(frame, frame.where("id % 10 = 0"), 4).collect()
    full = [(i, np.pad(v, (0, 6 - len(v)))) for i, v in vectors]
    want = set()
    for i, v in full[::10]:
        best = sorted((-int(v @ u), j) for j, u in full if j != i)[:4]
        want |= {(i, k + 1, j, -s) for k, (s, j) in enumerate(best)}
    assert {tuple(r) for r in found} == want
    assert top_k.largest_products(frame.limit(0), frame.limit(0), 4).count() == 0
    odd = spark.createDataFrame([([1.0, None],), ([float("nan")],), (None,), ([2.0],)], "v array<double>")
    assert odd.where(top_k.usable(F.col("v"))).count() == 1


def test_resharding_balances_and_moves_the_least(spark):
    rows = [(i, 10 + i % 7, "a" if i < 500 else "b" if i < 800 else "c") for i in range(1000)]
    frame = spark.createDataFrame(rows, "doc_id long, row_bytes long, old_shard string")
    clashing = frame.withColumns({c: F.lit(-5) for c in ("_block", "_old", "_first", "_number", "slot")})
    placed = resharding.reshard(clashing, 4).toPandas()
    assert (placed[["_block", "_old", "_first", "_number"]] == -5).all(axis=None)
    sizes = placed.groupby("new_shard")["row_bytes"].sum()
    assert len(placed) == 1000 and len(sizes) == 4 and sizes.max() - sizes.min() <= 16
    for _, part in placed.groupby("new_shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    by_old = placed.groupby("old_shard")["row_bytes"].sum()
    stayed = placed.groupby(["old_shard", "new_shard"])["row_bytes"].sum().groupby("old_shard").max()
    assert abs(stayed.sum() - by_old.clip(upper=sizes.mean()).sum()) <= 64
    assert resharding.reshard(spark.createDataFrame([], "doc_id long, row_bytes long, old_shard string"), 4).count() == 0


def test_only_changed_shards_are_written(spark, tmp_path):
    rows = [(i, 10, "a" if i < 600 else "b" if i < 1000 else "c") for i in range(1500)]
    placed = resharding.reshard(spark.createDataFrame(rows, "doc_id long, row_bytes long, old_shard string"), 3).cache()
    shard_of = {r.old_shard: r.new_shard for r in placed.groupBy("old_shard", "new_shard").count().orderBy("count").collect()}
    affected = {r.new_shard for r in resharding.rewrite_affected(placed, str(tmp_path / "shards"), shard_of).collect()}
    assert affected == {shard_of["a"], shard_of["b"]}
    again = spark.read.parquet(str(tmp_path / "shards"))
    expected = [(r.doc_id, r.new_shard, r.slot) for r in placed.collect() if r.new_shard in affected]
    assert sorted((r.doc_id, r.new_shard, r.slot) for r in again.collect()) == sorted(expected)


def test_main_text_leaves_boilerplate_out():
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class="sidebar">More</div>
    <article><h1>Caf&eacute;</h1><p>First <b>par</b>agraph<p>second &lt;one&gt;<div class="comments">Nice post!</div></article>
    <form>Sign up</form><div id="cookie-notice">We use cookies</div><footer>Imprint</footer><script>var a="<p>";</script>"""
    assert html_text.main_text(page) == "Café First paragraph second <one>"
    assert html_text.main_text("") == "" and html_text.main_text("just text") == "just text"


def test_page_languages_weigh_text_markup_and_host(spark):
    """Invented words stand for two languages."""
    docs = spark.createDataFrame([("foo bar fooba " * 50, "aa"), ("zik zuk kizu " * 50, "bb"), (None, "aa"), ("x", None)], "text string, lang string")
    languages, model = language.trigram_model(docs)
    assert languages == ["aa", "bb"]
    pages = [(i, f"http://h.aa/{i}", f'<html lang="aa"><p>{"foo bar " * 20}') for i in range(9)]
    pages += [(20 + i, "http://h.bb/", f'<html lang="bb"><p>{"zik zuk " * 20}') for i in range(9)]
    pages += [(40, "http://h.bb/x", None), (41, None, '<html lang="aa">'), (42, "http://h.aa/", '<html lang="aa"><p>' + "zik kizu " * 30)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.language for r in language.page_languages(frame, languages, model).collect()}
    assert found == {i: "aa" for i in (*range(9), 41)} | {i: "bb" for i in (*range(20, 29), 40, 42)}


def test_page_languages_without_documents_and_with_late_markup(spark):
    languages, model = language.trigram_model(spark.createDataFrame([], "text string, lang string"))
    page = "<!-- <html lang=xx> " + "made up " * 900 + "--><html class='a' lang='BB-x'><p>zik"
    pages = spark.createDataFrame([(1, None, page), (2, "http://h.aa/", None)], "page_id long, url string, html string")
    found = {r.page_id: (r.language, r.declared_language) for r in language.page_languages(pages, languages, model).collect()}
    assert found == {1: (None, "bb"), 2: (None, None)}


def test_quality_scores_part_held_out_documents(spark):
    """Clean and symbol-ridden texts are made up; every third document has no label."""
    pick = random.Random(1)
    good = lambda: " ".join(pick.choice(["stone", "river", "the", "blue."]) for _ in range(50))
    bad = lambda: " ".join(pick.choice(["stone###", "%%%", "RIVER!!", "| |"]) for _ in range(50))
    docs = table(spark, [good() if i % 2 else bad() for i in range(300)] + [None, ""])
    labels = spark.createDataFrame([(i, i % 2) for i in range(300) if i % 3] + [(999, 1), (5, None)], "doc_id long, quality int")
    rows = quality.quality_scores(docs, labels).collect()
    assert len(rows) == 302 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.accepted == bool(r.doc_id % 2) for r in rows if r.doc_id < 300 and r.doc_id % 3 == 0) >= 97
    assert quality.quality_scores(docs, labels.limit(0)).where("accepted").count() == 302


def test_quality_model_learns_from_every_label(spark):
    """The fitted weights leave no slope of the loss over all pairs, computed one by one."""
    rng = np.random.default_rng(3)
    size = len(quality.text_features(pa.array([""]))[0])
    good = np.arange(400) % 4 > 0
    x = rng.normal(size=(400, size)) + 0.3 * good[:, None] * (np.arange(size) % 3)
    rows = [(bool(g), [float(v) for v in r]) for g, r in zip(good, x)]
    weights, threshold = quality.fit_preferences(spark.createDataFrame(rows, "good boolean, features array<double>"))
    scaled, w = (x - x.mean(axis=0)) / x.std(axis=0), weights * x.std(axis=0)
    pairs = (scaled[good][:, None] - scaled[~good]).reshape(-1, size)
    slope = pairs.T @ (1 / (1 + np.exp(pairs @ w))) / len(pairs) - 1e-3 * w
    assert np.abs(slope).max() < 1e-3
    assert threshold == pytest.approx(np.quantile(x @ weights, 0.25), abs=1e-9)


def test_leaks_are_found_and_clean_documents_left_alone(spark, monkeypatch):
    """Benchmark items and documents are random words made up for the test."""
    pick = random.Random(4)
    text = lambda n: " ".join("".join(pick.choice("abcdefgh") for _ in range(4)) for _ in range(n))
    items = [(i, f"{text(14)}?\n{text(6)}") for i in range(40)] + [(90, None), (91, ""), (92, "word")]
    docs = [text(300) for _ in range(30)] + [None, ""]
    for k in range(10):
        docs[k] = f"{docs[k]} {items[k][1].upper()} {text(50)}"
    docs[10] += " " + items[11][1].split("\n")[0]
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination.leaks(table(spark, docs), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(k, k) for k in range(10)]
    assert contamination.leaks(table(spark, docs), bench.limit(0)).count() == 0
    with monkeypatch.context() as patched:
        patched.setattr(contamination, "INDEX_ITEMS", 15)
        assert sorted(map(tuple, contamination.leaks(table(spark, docs), bench).collect())) == sorted(map(tuple, rows))
