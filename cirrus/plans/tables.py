"""Jobs that prepare or change the observation sink tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from cirrus.operators import sinks
from cirrus.operators.dedup import distinct_by
from cirrus.operators.ingest import accepted_rows, ingest_posts
from cirrus.plans.posts import ingest_logger_posts
from cirrus.sources.tables import read_table

REPROCESS_FIRST = "2026-03-10"
REPROCESS_LAST = "2026-03-12"


def sink_schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, extra and mistyped columns of every target table against the observation schema."""
    return sinks.schema_check(read_table(spark, base_dir, "sink_columns"))


def route_to_sink_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target table of each accepted observation, with the columns that table would drop."""
    accepted = accepted_rows(ingest_logger_posts(spark, base_dir))
    return sinks.route_rows(
        accepted, read_table(spark, base_dir, "stations"), read_table(spark, base_dir, "sink_columns")
    )


def observation_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The observation table after merging newly accepted messages by payload_id."""
    target = read_table(spark, base_dir, "landed_obs").dropDuplicates(["payload_id"])
    source = accepted_rows(ingest_logger_posts(spark, base_dir))
    return sinks.merge_new(target, source, "payload_id")


def reingested_days(spark: SparkSession, base_dir: str, first: str, last: str) -> DataFrame:
    """Observation rows of the messages that arrived on the UTC days ``first`` to ``last``; only these are read and parsed."""
    start, end = (dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc) for day in (first, last))
    arrived = F.col("received_at")
    posts = read_table(spark, base_dir, "logger_posts").filter(
        (arrived >= F.lit(start)) & (arrived < F.lit(end + dt.timedelta(days=1)))
    )
    return accepted_rows(ingest_posts(distinct_by(posts, "payload_id")))


def reprocess_day_partitions(
    spark: SparkSession, base_dir: str, first: str = REPROCESS_FIRST, last: str = REPROCESS_LAST
) -> DataFrame:
    """The observation table with the days ``first``..``last`` re-ingested from the landed messages."""
    table = read_table(spark, base_dir, "landed_obs")
    return sinks.replace_days(table, reingested_days(spark, base_dir, first, last), first, last)
