"""The bundle of order tables every analysis reads.

Tables are opened lazily, one Parquet scan per table actually used, so an
analysis that touches two tables never lists or validates the other seven.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.schemas import TABLE_NAMES, SchemaDriftError, schema_drift

R = TypeVar("R")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (a file or a folder of parts)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, check_schema: bool = True) -> DataFrame:
    """Read one raw table and reject schema drift in its declared columns."""
    path = table_path(folder, name)
    df = spark.read.parquet(path)
    if check_schema:
        problems = schema_drift(name, df.schema)
        if problems:
            raise SchemaDriftError("; ".join(problems))
    return df


class OrderTables:
    """Lazily opened DataFrames for the nine order tables.

    Build it from a folder with :func:`load_tables`, or from ready DataFrames
    with :meth:`from_frames` (tests and callers with their own catalogs).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        check_schema: bool = True,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.check_schema = check_schema
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "OrderTables":
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        return cls(spark, frames=frames, check_schema=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in TABLE_NAMES:
                raise KeyError(name)
            if self.folder is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.folder, name, self.check_schema)
        return self._frames[name]

    customers = property(lambda self: self.table("customers"))
    sellers = property(lambda self: self.table("sellers"))
    products = property(lambda self: self.table("products"))
    category_names = property(lambda self: self.table("category_names"))
    order_headers = property(lambda self: self.table("order_headers"))
    order_items = property(lambda self: self.table("order_items"))
    payments = property(lambda self: self.table("payments"))
    order_reviews = property(lambda self: self.table("order_reviews"))
    order_status_log = property(lambda self: self.table("order_status_log"))


def load_tables(spark: SparkSession, folder: str, check_schema: bool = True) -> OrderTables:
    """Open the order tables stored as ``{folder}/{name}.parquet``."""
    return OrderTables(spark, folder=folder, check_schema=check_schema)


def table_job(fn: Callable[..., R]) -> Callable[..., R]:
    """Let an analysis be called as ``fn(tables, ...)`` or ``fn(spark, folder, ...)``."""

    @functools.wraps(fn)
    def wrapper(source, *args, **kwargs):
        if isinstance(source, SparkSession):
            folder, *rest = args
            return fn(load_tables(source, folder), *rest, **kwargs)
        return fn(source, *args, **kwargs)

    return wrapper
