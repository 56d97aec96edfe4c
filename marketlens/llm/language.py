"""The language of web pages from their text, markup and address, combined by Bayes' rule.

Text likelihoods come from counts of byte trigrams in documents of known language. What a
declared markup language says about the true one, and how common each language is on a
host, are counted over all pages: a host's shares are drawn towards those of its address
suffix, and these towards those of all pages, the more the fewer pages there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.hashing import _FOLD, slices, text_bytes
from marketlens.llm.html_text import main_text
from marketlens.llm.tables import read_table, written

BUCKETS = 2**14
#: A text counts for as much as this many independent trigrams at most.
TEXT_WEIGHT = 40.0
#: Pages that the shares above a host or suffix count for.
PRIOR_WEIGHT = 5.0

_COMMENT_OR_HTML = re.compile(r"<!--.*?(?:-->|$)|<html\b[^>]*>", re.I | re.S)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each byte trigram of all texts, and the number of the text it is in."""
    raw, bounds = text_bytes(texts)
    if len(raw) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    b = _FOLD[raw].astype(np.uint32)
    code = (b[:-2] * np.uint32(65599) + b[1:-1]) * np.uint32(65599) + b[2:]
    bucket = (code * np.uint32(2654435761)) >> np.uint32(18)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[2:] == text[:-2]
    return bucket[inside].astype(np.int64), text[:-2][inside]


def trigram_model(docs: DataFrame, text: str = "text", language: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each trigram bucket in each, from all documents.

    Every task adds up its own counts, so the driver gets one count per language and bucket.
    Documents without a language are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, 1):
                names = np.array(part.column(0).to_pylist(), dtype=object)
                bucket, row = trigrams(part.column(1))
                for name in set(names):
                    own = np.bincount(bucket[(names == name)[row]], minlength=BUCKETS)
                    counts[name] = counts.get(name, 0) + own
        for name, n in counts.items():
            columns = [pa.array([name] * BUCKETS), pa.array(np.arange(BUCKETS)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["language", "bucket", "n"])

    known = docs.select(F.col(language).alias("language"), F.col(text)).where("language is not null")
    counted = known.mapInArrow(run, "language string, bucket long, n long")
    total = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(total["language"].unique())
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[np.searchsorted(languages, total["language"]), total["bucket"]] += total["n"]
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def text_evidence(pages: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """Adds ``evidence``, the log likelihood of a page's main text in each language."""
    shared = pages.sparkSession.sparkContext.broadcast(model.T.copy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                bucket, row = trigrams(pa.array([main_text(p or "") for p in part.column(2).to_pylist()], pa.string()))
                n = np.bincount(row, minlength=part.num_rows)
                scores = np.zeros((part.num_rows, len(languages)))
                for k in range(len(languages)):
                    scores[:, k] = np.bincount(row, shared.value[bucket, k], part.num_rows)
                scores *= (np.minimum(n, TEXT_WEIGHT) / np.maximum(n, 1))[:, None]
                evidence = pa.array(list(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)), pa.list_(pa.float64()))
                declared = [_declared(p or "") for p in part.column(2).to_pylist()]
                columns = [part.column(0), part.column(1), pa.array(declared, pa.string()), evidence]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "declared", "evidence"])

    schema = "page_id long, url string, declared string, evidence array<double>"
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, schema)


def _declared(page: str) -> str | None:
    """The primary part of the lang attribute of the html element, in lower case.

    The element counts wherever it stands in the page, but not inside a comment.
    """
    tag = next((m[0] for m in _COMMENT_OR_HTML.finditer(page) if m[0][1] != "!"), "")
    for part in tag.replace("'", '"').split()[1:]:
        name, _, value = part.partition("=")
        if name.lower() in ("lang", "xml:lang"):
            return value.strip('">').split("-")[0].lower() or None
    return None


def _normal(weights: Column) -> Column:
    """Weights scaled to add up to 1."""
    total = F.aggregate(weights, F.lit(0.0), lambda s, x: s + x)
    return F.transform(weights, lambda x: x / total)


def _shares(pages: DataFrame, by: list[str], size: int) -> DataFrame:
    """Per group the summed probability of each language, as an array ``n``."""
    return pages.groupBy(*by).agg(F.array(*(F.sum(F.col("from_text")[k]) for k in range(size))).alias("n"))


def _drawn(n: Column, towards: Column) -> Column:
    """Shares from counts that start as ``PRIOR_WEIGHT`` pages of the shares above."""
    return _normal(F.zip_with(n, towards, lambda a, b: a + PRIOR_WEIGHT * b))


def page_languages(pages: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """Per page: page_id, url, language, its probability, text_language and declared_language.

    Pages without text are judged by markup and address, pages without these by the shares
    of all pages. A null address counts as a host of its own. Ties go to the language first
    in the alphabet. If no language is known, as without documents, pages have the declared one only.
    """
    size = len(languages)
    if not size:
        unknown = F.lit(None).cast("string")
        return text_evidence(pages, languages, model).select(
            "page_id", "url", unknown.alias("language"), F.lit(None).cast("double").alias("probability"),
            unknown.alias("text_language"), F.col("declared").alias("declared_language"),
        )
    names = F.array(*map(F.lit, languages))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#:]*)", 1))
    read = text_evidence(pages, languages, model).withColumn("host", host)
    read = read.withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("declared", F.coalesce("declared", F.lit("")))
    read = written(read.withColumn("from_text", _normal(F.transform("evidence", F.exp))), "pages")
    hosts = written(_shares(read, ["suffix", "host"], size), "hosts")
    overall = _shares(read, [], size).first()["n"]
    everywhere = F.array(*(F.lit(((x or 0.0) + 1.0)) for x in overall or []))
    add = [F.sum(F.col("n")[k]) for k in range(size)]
    suffixes = hosts.groupBy("suffix").agg(F.array(*add).alias("above"))
    hosts = hosts.join(suffixes, "suffix").select("host", _drawn(F.col("n"), _drawn(F.col("above"), _normal(everywhere))).alias("prior"))
    said = _shares(read, ["declared"], size).withColumnRenamed("n", "said")
    whole = F.array(*(F.lit(float(x or 0.0) + size) for x in overall or []))
    said = written(said.select("declared", F.zip_with("said", whole, lambda a, b: (a + 1.0) / b).alias("said")), "declared")
    joined = read.join(written(hosts, "priors"), "host").join(said, "declared")
    fused = F.transform(F.arrays_zip("evidence", "prior", "said"), lambda x: F.exp(x["evidence"]) * x["prior"] * x["said"])
    best = F.array_max("posterior")
    pick = lambda column: F.element_at(names, F.array_position(column, F.array_max(column)).cast("int"))
    return joined.withColumn("posterior", _normal(fused)).select(
        "page_id",
        "url",
        pick(F.col("posterior")).alias("language"),
        best.alias("probability"),
        F.when(F.array_min("from_text") < F.array_max("from_text"), pick(F.col("from_text"))).alias("text_language"),
        F.nullif("declared", F.lit("")).alias("declared_language"),
    )


def web_page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, with text counts learned from all documents."""
    languages, model = trigram_model(read_table(spark, folder, "documents"))
    return page_languages(read_table(spark, folder, "pages"), languages, model)
