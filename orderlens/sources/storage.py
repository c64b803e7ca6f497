"""Small helpers over the Hadoop file system of the session.

Commit markers and existence checks go through the same file system API Spark
uses for its own output, so they work unchanged on HDFS, object stores and
local disks.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible entries directly inside ``folder``; empty when it does not exist.

    Hidden names (checksums and the like, starting with '.') are skipped.
    """
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    names = (str(s.getPath().getName()) for s in fs.listStatus(p))
    return sorted(n for n in names if not n.startswith("."))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path`` (and its parent folders)."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p.getParent())
    fs.create(p, True).close()


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def remove_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself, with all it holds."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
