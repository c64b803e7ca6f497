"""Reading the text tables and cutting lineage through the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import checkpoint_root
from orderlens.sources import storage


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``; Spark resolves the path, so any store it knows will do."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from files every executor can reach: a lost executor
    costs only its running tasks, and the planner knows the table's real size.
    """
    return _stored(df, _new_path(df.sparkSession, name))


class Scratch:
    """Tables stored like those of ``materialize``, but removed when a step is done with them."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: list[str] = []

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        path = _new_path(self.spark, name)
        self.paths.append(path)
        return _stored(df, path)

    def remove(self) -> None:
        """Remove the tables stored so far; nothing that is still to be computed may read them."""
        while self.paths:
            storage.remove_tree(self.spark, self.paths.pop())


def _new_path(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/orderlens/llm/{name}-{uuid.uuid4().hex}"


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
