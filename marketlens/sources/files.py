"""Read the marketplace datasets from files against their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schema import SCHEMAS, Tables
from marketlens.sources.storage import path_exists


def dataset_path(source: str, dataset: str, fmt: str = "parquet") -> str:
    """Location of one dataset under ``source``: ``<source>/<dataset>.<fmt>``."""
    return os.path.join(source, f"{dataset}.{fmt}")


def conform_table(df: DataFrame, dataset: str) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type.

    Extra source columns are dropped. Casts run under the session's ANSI setting, so a
    malformed value fails the job instead of silently becoming NULL.
    """
    schema = SCHEMAS[dataset]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_table(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Scan a Parquet dataset; only the declared columns are read, filters reach the scan."""
    return conform_table(spark.read.parquet(path), dataset)


# Datasets whose free text may hold quoted line breaks. Only these are read in multi-line
# mode, which cannot split a file across tasks; every other extract stays splittable.
MULTILINE_DATASETS = frozenset({"order_reviews"})


def read_csv_table(spark: SparkSession, path: str, dataset: str, multiline: bool | None = None) -> DataFrame:
    """Read a CSV extract with a header, as text, then conform it to the declared schema.

    Handles UTF-8 byte-order marks, LF and CRLF line ends, also of different files of one
    extract, a missing final newline and (for
    free-text datasets, or when ``multiline`` is set) quoted fields spanning lines.
    Blank fields become NULL; nothing is trimmed.
    """
    spans_lines = dataset in MULTILINE_DATASETS if multiline is None else multiline
    reader = spark.read
    if spans_lines:
        # One separator for every file, so line breaks inside quoted text are kept as written;
        # where lines end with CRLF, the carriage return is left on the last column.
        reader = reader.option("lineSep", "\n")
    raw = (
        reader.option("header", True)
        .option("multiLine", spans_lines)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    # A byte-order mark can survive in the first header name on some readers.
    raw = raw.toDF(*[c.lstrip("﻿").rstrip("\r") for c in raw.columns])
    if spans_lines:
        last = raw.columns[-1]
        raw = raw.withColumn(last, F.nullif(F.regexp_replace(F.col(last), "\\r$", ""), F.lit("")))
    return conform_table(raw, dataset)


def read_table(spark: SparkSession, source: str, dataset: str, fmt: str = "parquet") -> DataFrame:
    """One dataset under ``source``: ``<dataset>.<fmt>``, or a ``<dataset>`` folder as written by ingest."""
    path = dataset_path(source, dataset, fmt)
    folder = os.path.join(source, dataset)
    if not path_exists(spark, path) and path_exists(spark, folder):
        path = folder
    if fmt == "parquet":
        return read_parquet_table(spark, path, dataset)
    if fmt == "csv":
        return read_csv_table(spark, path, dataset)
    raise ValueError(f"unsupported format {fmt!r}")


def read_tables(spark: SparkSession, source: str, fmt: str = "parquet") -> Tables:
    """The eight datasets under ``source``, each scanned only when a query first uses it."""
    return Tables(loader=lambda name: read_table(spark, source, name, fmt))
