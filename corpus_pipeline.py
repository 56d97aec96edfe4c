"""From raw documents to packed training sequences, in stages that each store their result.

Every stage reads what the one before it kept, so a stopped run loses one stage at most.
All stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.contamination import leaks
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.packing import packed_documents
from marketlens.llm.quality import quality_scores
from marketlens.llm.repeated_text import repeated_passages, text_outside
from marketlens.llm.tables import read_table, unused, written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts, learned from the folder's labels."""
    scored = quality_scores(docs, read_table(spark, folder, "labels"))
    return scored.where("accepted").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates, and all others."""
    groups = near_duplicates(docs, words=5)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of over 50 words that also stand elsewhere; none is dropped."""
    spans = unused(docs, "spans")
    joined = docs.join(repeated_passages(docs).withColumnRenamed("spans", spans), "doc_id", "left")
    joined = joined.withColumn("text", text_outside("text", spans))
    if "n_chars" in docs.columns:
        length = F.when(F.col(spans).isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
        joined = joined.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    leaked = leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each remaining document's pieces with their places in training sequences."""
    # The workers go on to other stages, so they hold fewer words than packing alone would, and none afterwards.
    return packed_documents(spark, docs, memo_pieces=250_000, remember=False)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
