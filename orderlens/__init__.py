"""Order analytics for an online marketplace, written as Spark DataFrame jobs.

Every analysis is a function from an :class:`~orderlens.sources.tables.OrderTables`
bundle (or a ``(spark, folder)`` pair) to a lazy DataFrame, so Catalyst sees the
whole plan: filters and column pruning reach the Parquet scans, aggregates run
partial-then-final, and joins are planned (and re-planned by adaptive execution)
by the optimizer.
"""

from orderlens.sources.tables import OrderTables, load_tables

__all__ = ["OrderTables", "load_tables"]
