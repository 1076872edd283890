"""Removing landed copies.

Landing can replay a row; replayed rows repeat the whole row under the same
id. Deduplication is a hash shuffle on the id alone, which spreads evenly even
when one station sends a large share of the traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``; rows sharing a key are copies, so any one is kept."""
    return df.dropDuplicates([key])
