"""Reading corpus tables, and small helpers for column expressions and joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cirrus.session import materialize

__all__ = ["broadcast_up_to", "let", "materialize", "read_corpus", "total"]


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def broadcast_up_to(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else left to a shuffled join.

    ``df`` should be a materialized table, whose row count comes from file footers.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def total(values: Column) -> Column:
    """Sum of an array of whole numbers; 0 when it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)
