"""Reading input tables and tokenizer files, and naming columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.storage import written

__all__ = ["read_table", "tokenizer_file", "unused", "written"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """The name, behind as many underscores as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names.

    The driver reads it once and hands it to the tasks, so executors need no such folder.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    with open(os.path.join(folder, name), encoding="utf-8") as f:
        return f.read()
