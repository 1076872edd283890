"""Jobs that write what was ingested to tables below ``folder``. Running one again adds nothing."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import SparkSession, functions as F

from cirrus import schemas
from cirrus.operators.ingest import accepted_rows, rejected_rows
from cirrus.operators.sinks import sink_value
from cirrus.plans.history import merged_observation_history
from cirrus.plans.images import asset_store_history
from cirrus.plans.observations import quality_controlled_observations
from cirrus.plans.posts import accepted_observations, ingest_logger_posts, salvage_rejected_messages
from cirrus.plans.records import decode_poll_responses
from cirrus.plans.tables import reingested_days
from cirrus.session import materialize
from cirrus.sinks.tables import append_new, merge_observations, replace_observation_days
from cirrus.sources.tables import read_table


def land_observations(spark: SparkSession, base_dir: str, folder: str) -> None:
    """Accepted messages to ``observations``, rejected ones with their error code to ``quarantine``."""
    ingested = materialize(ingest_logger_posts(spark, base_dir), "ingested-posts")
    merge_observations(spark, accepted_rows(ingested), f"{folder}/observations")
    append_new(rejected_rows(ingested), f"{folder}/quarantine", ["payload_id"])


def land_salvaged(spark: SparkSession, base_dir: str, folder: str) -> None:
    """What could be recovered from rejected messages to ``salvaged``, apart from the accepted observations."""
    append_new(salvage_rejected_messages(spark, base_dir), f"{folder}/salvaged", ["payload_id"])


def land_routed_observations(spark: SparkSession, base_dir: str, folder: str) -> None:
    """Accepted messages to one table per target, ``routed/<table>``, and those without a known station to ``unrouted``.

    A target's table has the columns of its catalogue, in that order and type; those that
    observations do not have are null.
    """
    targets = read_table(spark, base_dir, "stations").select("station_id", "sink_table")
    rows = materialize(accepted_observations(spark, base_dir).join(targets, "station_id", "left"), "routed-observations")
    tables = defaultdict(list)
    # The catalogue lists a few tables' columns.
    for c in read_table(spark, base_dir, "sink_columns").distinct().orderBy("table_name", "ordinal_position").collect():
        tables[c.table_name].append(sink_value(c.column_name, c.data_type, rows.columns))
    for name, columns in tables.items():
        append_new(rows.filter(F.col("sink_table") == name).select(*columns), f"{folder}/routed/{name}", ["payload_id"])
    unknown = rows.filter(~F.coalesce(F.col("sink_table").isin(list(tables)), F.lit(False)))
    append_new(unknown.select(*schemas.OBSERVATION_COLUMNS), f"{folder}/unrouted", ["payload_id"])


def reprocess_days(spark: SparkSession, base_dir: str, folder: str, first: str, last: str) -> None:
    """Ingest the messages of the UTC days ``first`` to ``last`` again and replace these days of ``observations``."""
    fresh = materialize(reingested_days(spark, base_dir, first, last), "reingested-days")
    replace_observation_days(spark, fresh, f"{folder}/observations", first, last)


def land_histories(spark: SparkSession, base_dir: str, folder: str) -> None:
    """The cleaned observations to ``cleaned`` and the history of both ingest paths to ``history``, written anew each time."""
    quality_controlled_observations(spark, base_dir).write.mode("overwrite").parquet(f"{folder}/cleaned")
    merged_observation_history(spark, base_dir).write.mode("overwrite").parquet(f"{folder}/history")


def land_records(spark: SparkSession, base_dir: str, folder: str) -> None:
    """Decoded poll responses, failed ones included, to ``records``."""
    append_new(decode_poll_responses(spark, base_dir), f"{folder}/records", ["response_id"])


def land_images(spark: SparkSession, base_dir: str, folder: str) -> None:
    """Every successful download to ``images``, partitioned by run."""
    append_new(asset_store_history(spark, base_dir), f"{folder}/images", ["page_id", "pos"], ("run_id",))
