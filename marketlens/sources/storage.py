"""Shared-storage helpers: where jobs keep their work, and atomic folder publication.

Work folders live under the cluster's checkpoint directory (``spark.checkpoint.dir``),
which every executor can reach. Folder moves go through the Hadoop FileSystem of the
target path. They need a file system that renames folders atomically, as HDFS and local disks do.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; a private temporary one only when none is named.

    A cluster names a shared folder in ``spark.checkpoint.dir`` (without one, cluster jobs
    stop with an error); a bare local session, as in tests, gets a fresh temporary folder
    so ``DataFrame.checkpoint`` still works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage every executor can reach")
        current = tempfile.mkdtemp(prefix="marketlens-ckpt-")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/marketlens-{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, computed once, stored under the session's checkpoint folder and read back.

    Later steps survive lost executors without repeating the work that led here.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a folder that a Spark write committed (it has ``_SUCCESS``)."""
    fs, hpath = _fs_and_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(hpath))


def move_into_place(spark: SparkSession, staged: str, final: str) -> bool:
    """Rename a fully written staging folder to its final name, if that name is still free.

    The final folder is therefore either absent or complete: readers never see a
    half-written result. Returns False, leaving the staging folder to its owner, when
    another run published the final folder first.
    """
    fs, src = _fs_and_path(spark, staged)
    _, dst = _fs_and_path(spark, final)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(dst):
        return False
    sc = spark.sparkContext
    files = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    no_options = sc._gateway.new_array(getattr(sc._jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
    try:
        files.rename(fs.makeQualified(src), fs.makeQualified(dst), no_options)
    except Py4JJavaError:
        if fs.exists(src) and fs.exists(dst):
            return False
        raise
    return True


def mark(spark: SparkSession, folder: str, name: str) -> None:
    """Put an empty file into a folder; Spark's readers skip names that begin with ``_``."""
    fs, path = _fs_and_path(spark, f"{folder.rstrip('/')}/{name}")
    fs.create(path).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself in the same run (staging leftovers)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))
