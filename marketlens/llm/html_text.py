"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is a row of text blocks. Blocks with the same ancestors form one node. How its place,
class names and text speak for or against content gives the two capacities to the
terminals; neighbours and blocks of one container are tied together, the stronger the closer
they are in the document tree. The cheapest cut puts each node on one side.

What the text says is learned from the pages themselves: blocks in elements with a clear
meaning, such as articles, menus and footers, are the examples, and the words, links and
length of blocks are the features. So a copyright line or a reader's comment is known by its
words where neither element nor class name tells.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.hashing import PUNCTUATION, slices, word_hashes
from marketlens.llm.tables import read_table

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|template|noscript|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|</?([a-z][a-z0-9-]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PARTS = re.compile(r"[a-z]+")

#: Elements that run inside a line of text and so never end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and class-name parts that speak against content, and those that speak for it.
ASIDE = frozenset("head nav footer aside form menu button dialog fieldset header".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promoted promotion recommended related replies search share sharing sidebar signup skip "
    "social sponsor sponsored subscribe subscription toolbar widget".split()
)
MAIN = frozenset("article main".split())
MAIN_NAMES = frozenset("article body content entry main post story text".split())


#: Pages that text evidence is learned from, at most; the choice is by a hash.
TRAINING_PAGES = 4_000
WORD_BUCKETS = 2**14
#: Text speaks for or against content at most this strongly, less than a clear element or name.
TEXT_LIMIT = 2.5


class Node:
    """Blocks of text with the same ancestors: (path, class evidence, text, linked characters).

    ``container`` is the outermost element around it that only a class name speaks against (0
    if none), and ``otherwise`` the evidence without that name.
    """

    __slots__ = ("path", "verdict", "otherwise", "container", "blocks", "chars", "linked", "at")

    def __init__(self, path: tuple[int, ...], verdict: float, otherwise: float, container: int):
        self.path, self.verdict, self.otherwise, self.container = path, verdict, otherwise, container
        self.blocks: list[str] = []
        self.at: list[int] = []
        self.chars = self.linked = 0


def place_evidence(tag: str, attributes: str, above: float) -> float:
    """For content (positive) or against it: what an element adds to what holds above it."""
    parts: set[str] = set()
    if attributes:
        for found in _NAMES.findall(attributes):
            parts.update(_PARTS.findall("".join(found).lower()))
    if tag == "header" and above > 0 and not parts & ASIDE_NAMES - {"header"}:
        return above
    if tag in ASIDE or parts & ASIDE_NAMES and tag not in ("body", "html", *MAIN):
        return min(above, 0.0) - 8.0
    if above >= 0 and (tag in MAIN or parts & MAIN_NAMES and tag not in ("body", "html")):
        return above + 3.0
    return above


def nodes_of(page: str) -> list[Node]:
    """The page's text blocks in order, grouped by their ancestors."""
    nodes: dict[tuple[int, ...], Node] = {}
    stack: list[tuple[str, int, float, float, int]] = []
    text: list[str] = []
    serial = order = links = linked = last = 0

    def close_block() -> None:
        nonlocal order, linked
        words = " ".join("".join(text).split())
        text.clear()
        if words:
            path = tuple(s for t, s, *_ in stack if t not in ("p", "li"))
            node = nodes.get(path) or nodes.setdefault(path, Node(path, *(stack[-1][2:] if stack else (0.0, 0.0, 0))))
            node.blocks.append(words)
            node.at.append(order)
            node.chars += len(words)
            node.linked += min(linked, len(words))
            order += 1
        linked = 0

    def add(part: str) -> None:
        nonlocal linked
        part = html.unescape(part) if "&" in part else part
        text.append(part)
        if links:
            linked += len(part)

    for m in _MARKUP.finditer(page):
        if m.start() > last:
            add(page[last : m.start()])
        last = m.end()
        tag = m[2]
        if not tag:
            if m[1]:
                close_block()
            continue
        tag = tag.lower()
        closing = page[m.start() + 1] == "/"
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            continue
        close_block()
        if tag in VOID:
            continue
        if closing:
            depth = next((d for d in range(len(stack) - 1, -1, -1) if stack[d][0] == tag), -1)
            if depth >= 0:
                del stack[depth:]
            continue
        if stack and stack[-1][0] == "p" or tag == "li" and stack and stack[-1][0] == "li":
            stack.pop()
        if tag == "body" and stack and any(t == "head" for t, *_ in stack):
            del stack[next(d for d, s in enumerate(stack) if s[0] == "head") :]
        serial += 1
        above, otherwise, container = stack[-1][2:] if stack else (0.0, 0.0, 0)
        verdict = place_evidence(tag, m[3], above)
        if container:
            otherwise = place_evidence(tag, m[3], otherwise)
        elif verdict < 0 <= above and tag not in ASIDE:
            container = serial
        else:
            otherwise = verdict
        stack.append((tag, serial, verdict, otherwise, container))
    if last < len(page):
        add(page[last:])
    close_block()
    return without_misnomers(list(nodes.values()))


def without_misnomers(nodes: list[Node]) -> list[Node]:
    """Passes over a class name that speaks against the container of most of the page's prose.

    It stands if anything outside is marked as content, as an article with many comments is.
    """
    prose: dict[int, int] = {}
    for n in nodes:
        prose[n.container] = prose.get(n.container, 0) + n.chars - n.linked
    largest = max(prose, key=prose.__getitem__, default=0)
    if largest and 2 * prose[largest] > sum(prose.values()):
        if not any(n.verdict > 0 for n in nodes if n.container != largest):
            for n in nodes:
                if n.container == largest:
                    n.verdict = n.otherwise
    return nodes


class TextModel(NamedTuple):
    """How strongly words speak for content, and how that, links and length are weighed."""

    words: np.ndarray
    weights: np.ndarray


def word_buckets(nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word of all nodes, and where each node's words begin and end."""
    texts = pa.array([" ".join(n.blocks) for n in nodes], pa.string())
    hashes, bounds = word_hashes(texts, PUNCTUATION)
    return (hashes >> np.uint64(50)).astype(np.int64), np.asarray(bounds)


def node_features(said: np.ndarray, words: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Per node: what its words say in all (``said``), its share of linked text and its length."""
    mean = said / np.maximum(words, 1)
    return np.column_stack([mean, mean * np.sqrt(np.minimum(words, 50)), linked, np.log1p(words), np.ones(len(words))])


def fit_text_model(nodes: pd.DataFrame) -> TextModel | None:
    """A model from nodes of known side: columns content, second, linked and buckets.

    Word counts come from one half of the pages and the weights from the other (``second``), so
    rare words aren't trusted too much. None without examples of both sides in each half.
    """
    counted, weighed = nodes[~nodes["second"]], nodes[nodes["second"]]
    if min(counted["content"].nunique(), weighed["content"].nunique()) < 2:
        return None
    seen = [np.ones(WORD_BUCKETS), np.ones(WORD_BUCKETS)]
    for content, buckets in zip(counted["content"], counted["buckets"]):
        seen[int(content)] += np.bincount(np.unique(buckets), minlength=WORD_BUCKETS)
    sides = counted["content"].value_counts()
    words = np.log(seen[1] / (sides[True] + 2)) - np.log(seen[0] / (sides[False] + 2))
    words[seen[0] + seen[1] == 2] = 0.0
    said = np.array([words[b].sum() for b in weighed["buckets"]])
    x = node_features(said, weighed["buckets"].map(len).to_numpy(), weighed["linked"].to_numpy())
    y = weighed["content"].to_numpy(float)
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (balance * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(curve, x.T @ (balance * (y - p)) - 1e-3 * weights), -2, 2)
    return TextModel(words, weights)


def learn_text_model(pages: DataFrame, html_column: str = "html", training_pages: int = TRAINING_PAGES) -> TextModel | None:
    """What text says about content, from the blocks whose element or class name is clear."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                own = [
                    (n, crc32(page.encode("utf-8", "replace")), place)
                    for page in part.column(0).to_pylist()
                    for place, n in enumerate(nodes_of(page))
                    if abs(n.verdict) >= 3
                ]
                buckets, bounds = word_buckets([n for n, *_ in own])
                columns = [
                    pa.array([page for _, page, _ in own], pa.int64()),
                    pa.array([place for *_, place in own], pa.int64()),
                    pa.array([n.verdict > 0 for n, *_ in own], pa.bool_()),
                    pa.array([n.linked / max(n.chars, 1) for n, *_ in own], pa.float64()),
                    pa.array([buckets[a:b] for a, b in zip(bounds[:-1], bounds[1:])], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["page", "place", "content", "linked", "buckets"])

    # Hashes alone are sorted and find the sample's limit, so only its pages move, one of equal ones.
    hashed = pages.select(F.col(html_column).alias("html"), F.xxhash64(html_column).alias("hash")).where("html is not null")
    limit = hashed.select("hash").distinct().orderBy("hash").limit(training_pages).agg(F.max("hash")).first()[0]
    sample = hashed.where(F.col("hash") <= F.lit(limit)).groupBy("hash").agg(F.first("html").alias("html"))
    schema = "page long, place long, content boolean, linked double, buckets array<long>"
    nodes = sample.select("html").mapInArrow(run, schema).toPandas().sort_values(["page", "place"], ignore_index=True)
    return fit_text_model(nodes.assign(second=nodes["page"] % 2 == 1))


def text_evidence(nodes: list[Node], model: TextModel | None) -> np.ndarray:
    """The log odds that nodes are content by their text; without a model by links and length."""
    linked = np.array([n.linked / max(n.chars, 1) for n in nodes])
    if model is None:
        return 0.5 - 4.0 * linked + np.minimum(np.array([n.chars for n in nodes]) / 90, 2.0)
    buckets, bounds = word_buckets(nodes)
    upto = np.append(0.0, np.cumsum(model.words[buckets]))
    odds = node_features(upto[bounds[1:]] - upto[bounds[:-1]], np.diff(bounds), linked) @ model.weights
    return np.clip(odds, -TEXT_LIMIT, TEXT_LIMIT)


def minimum_cut(source: list[float], sink: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the source when the cheapest cut parts it from the sink."""
    n = len(source)
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for i in range(n):
        through = min(source[i], sink[i])
        room[n][i], room[i][n] = source[i] - through, 0.0
        room[i][n + 1], room[n + 1][i] = sink[i] - through, 0.0
    for (i, j), weight in ties.items():
        room[i][j] = room[i].get(j, 0.0) + weight
        room[j][i] = room[j].get(i, 0.0) + weight
    while True:
        before = {n: n}
        queue = deque([n])
        while queue and n + 1 not in before:
            i = queue.popleft()
            for j, left in room[i].items():
                if left > 1e-9 and j not in before:
                    before[j] = i
                    queue.append(j)
        if n + 1 not in before:
            return [i in before for i in range(n)]
        path, j = [], n + 1
        while j != n:
            path.append((before[j], j))
            j = before[j]
        amount = min(room[i][j] for i, j in path)
        for i, j in path:
            room[i][j] -= amount
            room[j][i] += amount


def closeness(a: Node, b: Node) -> float:
    """From 1 for blocks side by side in one container down with their distance in the tree."""
    common = next((d for d, (x, y) in enumerate(zip(a.path, b.path)) if x != y), min(len(a.path), len(b.path)))
    return 1 / (1 + len(a.path) + len(b.path) - 2 * common)


def main_text(page: str, model: TextModel | None = None) -> str:
    """The content blocks of a page in their order, joined by spaces."""
    nodes = nodes_of(page)
    return content_of(nodes, text_evidence(nodes, model)) if nodes else ""


def main_texts(pages: list[str], model: TextModel | None) -> list[str]:
    """``main_text`` of many pages, whose words are looked up together."""
    split = [nodes_of(p) for p in pages]
    ends = np.cumsum([0, *map(len, split)])
    said = text_evidence([n for nodes in split for n in nodes], model)
    return [content_of(nodes, said[a:b]) for nodes, a, b in zip(split, ends[:-1], ends[1:])]


def content_of(nodes: list[Node], said: np.ndarray) -> str:
    """The text of the nodes on the content side of the cheapest cut."""
    odds = [n.verdict + float(s) for n, s in zip(nodes, said)]
    content = [math.log1p(math.exp(min(o, 50.0))) for o in odds]
    clutter = [math.log1p(math.exp(min(-o, 50.0))) for o in odds]
    ties: dict[tuple[int, int], float] = {}
    in_order = sorted((at, i) for i, n in enumerate(nodes) for at in n.at)
    for (_, i), (_, j) in zip(in_order, in_order[1:]):
        if i != j:
            ties[min(i, j), max(i, j)] = closeness(nodes[i], nodes[j])
    latest: dict[tuple[int, ...], int] = {}
    for i, node in enumerate(nodes):
        container = node.path[:-1]
        if container in latest:
            pair = (latest[container], i)
            ties[pair] = ties.get(pair, 0.0) + closeness(nodes[pair[0]], node) / 2
        latest[container] = i
    kept = minimum_cut(content, clutter, ties)
    blocks = sorted((at, b) for n, keep in zip(nodes, kept) if keep for at, b in zip(n.at, n.blocks))
    return " ".join(b for _, b in blocks)


def with_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Adds ``main_text`` to pages; null and empty pages have an empty one.

    What text says is learned from at most ``TRAINING_PAGES`` of them first. All other columns
    are kept as they are; a column of the new name is replaced.
    """
    model = learn_text_model(pages, html_column)
    shared = pages.sparkSession.sparkContext.broadcast(model and tuple(model))
    kept = [c for c in pages.columns if c not in (html_column, "main_text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value and TextModel(*shared.value)
        for batch in batches:
            for part in slices(batch, 1):
                texts = pa.array(main_texts([p or "" for p in part.column(1).to_pylist()], model), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), texts], ["kept", "main_text"])

    rows = pages.select(F.struct(*kept).alias("kept"), F.col(html_column))
    kind = rows.schema["kept"].dataType.simpleString()
    return rows.mapInArrow(run, f"kept {kind}, main_text string").select("kept.*", "main_text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    out = with_main_text(pages).withColumnRenamed("main_text", "text")
    return out.withColumn("n_chars", F.length("text").cast("long"))
