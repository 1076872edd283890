"""Jobs over the landed logger messages (``logger_posts``).

Each function takes a session and the folder holding the landed tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cirrus.functions.timecols import seconds_between, utc_day, utc_hour
from cirrus.operators import ingest as ing
from cirrus.operators.dedup import distinct_by
from cirrus.operators.renames import propose_columns
from cirrus.operators.salvage import salvage
from cirrus.operators.series import DAY_COLUMN, bucket_prefix_max, with_lookback_context
from cirrus.sources.tables import read_table


def distinct_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed messages, one row per payload_id."""
    return distinct_by(read_table(spark, base_dir, "logger_posts"), "payload_id")


def ingest_logger_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed observation row or error code for every distinct landed message."""
    return ing.ingest_posts(distinct_posts(spark, base_dir))


def accepted_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted messages as observation rows, one per payload_id."""
    return ing.accepted_rows(ingest_logger_posts(spark, base_dir))


def salvage_rejected_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sound measurements of rejected messages, one row per message that has any."""
    return salvage(distinct_posts(spark, base_dir))


def post_tokens_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token of every decodable message, in order, with its mapped column."""
    return ing.post_tokens(distinct_posts(spark, base_dir))


def unknown_key_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, the keys loggers send that the dictionary does not map."""
    posts = distinct_posts(spark, base_dir)
    tokens = ing.post_tokens(posts, keep=("station_id", "received_at"))
    unknown = tokens.filter(F.col("token_ok") & F.col("column_name").isNull())
    # A key repeated inside one message counts that message once.
    per_message = unknown.groupBy("station_id", "raw_key", "payload_id").agg(F.min("received_at").alias("at"))
    return per_message.groupBy("station_id", "raw_key").agg(
        F.count("*").alias("n_messages"),
        F.min("at").alias("first_seen"),
        F.max("at").alias("last_seen"),
    )


def renamed_sensor_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The observation column each unknown key most likely belongs to, judging by its values."""
    return propose_columns(distinct_posts(spark, base_dir))


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected messages per station, UTC day and error code, with their share of the day."""
    posts = distinct_posts(spark, base_dir)
    rows = ing.error_codes(posts).select("station_id", utc_day(F.col("received_at")).alias("day"), "error_code")
    codes = [ing.BAD_ENCODING, ing.BAD_TOKEN, ing.BAD_NUMBER]
    daily = rows.groupBy("station_id", "day").agg(
        F.count("*").alias("n_all"),
        *[F.count_if(F.col("error_code") == c).alias(c) for c in codes],
    )
    stacked = daily.select(
        "station_id",
        "day",
        "n_all",
        F.inline(F.array(*[F.struct(F.lit(c).alias("error_code"), F.col(c).alias("n_rejected")) for c in codes])),
    )
    return stacked.filter(F.col("n_rejected") > 0).select(
        "station_id",
        "day",
        "error_code",
        "n_rejected",
        (F.col("n_rejected") / F.col("n_all")).alias("share"),
    )


def key_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and measure column, how often accepted messages report it."""
    from cirrus.schemas import MEASURES

    obs = accepted_observations(spark, base_dir).filter(F.col("station_id").isNotNull())
    counts = obs.groupBy("station_id").agg(
        F.count("*").alias("n_accepted"), *[F.count(c).alias(c) for c in MEASURES]
    )
    stacked = counts.select(
        "station_id",
        "n_accepted",
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_reported")) for c in MEASURES])
        ),
    )
    return stacked.filter(F.col("n_reported") >= 1).select(
        "station_id",
        "column_name",
        "n_accepted",
        "n_reported",
        (F.col("n_reported") / F.col("n_accepted")).alias("share"),
    )


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages whose arrival is over 300 s behind the latest earlier-id arrival of their station."""
    posts = distinct_posts(spark, base_dir).filter(F.col("station_id").isNotNull())
    with_high = bucket_prefix_max(
        posts.select("payload_id", "station_id", "received_at"), ["station_id"], "payload_id", "received_at", "high"
    )
    lag = seconds_between(F.col("high"), F.col("received_at"))
    return with_high.filter(F.col("high").isNotNull() & (lag > 300)).select(
        "payload_id", "station_id", "received_at", lag.alias("lag_seconds")
    )


def resend_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages sent again: same station and body bytes within 60 s of an earlier copy.

    Copies are ordered within (station, body digest, day), with the last minute of the
    day before at hand, so a body that repeats for months spreads over many tasks.
    """
    posts = distinct_posts(spark, base_dir).filter(F.col("station_id").isNotNull()).select(
        "payload_id", "station_id", "received_at", F.sha2("body", 256).alias("digest")
    )
    w = Window.partitionBy("station_id", "digest", DAY_COLUMN).orderBy("received_at", "payload_id")
    prev = with_lookback_context(posts, ["station_id", "digest"], "received_at", 60).select(
        "payload_id",
        "station_id",
        "received_at",
        "__ctx",
        F.lag("payload_id").over(w).alias("original_payload_id"),
        F.lag("received_at").over(w).alias("prev_at"),
    )
    gap = seconds_between(F.col("received_at"), F.col("prev_at"))
    return prev.filter(~F.col("__ctx") & F.col("prev_at").isNotNull() & (gap <= 60)).select(
        "payload_id", "station_id", "original_payload_id", gap.alias("seconds_after")
    )


def unknown_station_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages whose sender is missing or not in the station list, per sender id."""
    posts = distinct_posts(spark, base_dir).select("payload_id", "station_id", "received_at")
    stations = read_table(spark, base_dir, "stations").select("station_id")
    unknown = posts.join(stations, "station_id", "left_anti")
    return unknown.groupBy("station_id").agg(
        F.count("*").alias("n_messages"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def posts_after_retirement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations still sending messages at or after their retirement time."""
    posts = distinct_posts(spark, base_dir).select("payload_id", "station_id", "received_at")
    retired = (
        read_table(spark, base_dir, "stations")
        .filter(F.col("retired_at").isNotNull())
        .select("station_id", "retired_at")
    )
    return (
        posts.join(retired, "station_id")
        .filter(F.col("received_at") >= F.col("retired_at"))
        .groupBy("station_id", "retired_at")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("received_at").alias("first_after"),
            F.max("received_at").alias("last_after"),
        )
    )


def station_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """One inventory row per known or heard-from station."""
    posts = (
        distinct_posts(spark, base_dir)
        .filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_posts"),
            F.min("received_at").alias("p_first"),
            F.max("received_at").alias("p_last"),
        )
    )
    polls = (
        distinct_by(read_table(spark, base_dir, "poll_responses"), "response_id")
        .filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_polls"),
            F.min("polled_at").alias("q_first"),
            F.max("polled_at").alias("q_last"),
        )
    )
    known = read_table(spark, base_dir, "stations").select("station_id", F.lit(True).alias("known"))
    return (
        known.join(posts, "station_id", "full")
        .join(polls, "station_id", "full")
        .select(
            "station_id",
            F.coalesce(F.col("known"), F.lit(False)).alias("known"),
            F.coalesce(F.col("n_posts"), F.lit(0)).alias("n_posts"),
            F.coalesce(F.col("n_polls"), F.lit(0)).alias("n_polls"),
            F.least("p_first", "q_first").alias("first_seen"),
            F.greatest("p_last", "q_last").alias("last_seen"),
        )
    )


def approx_active_stations_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct sending stations per UTC hour (HyperLogLog++, 1% target error)."""
    posts = read_table(spark, base_dir, "logger_posts").filter(F.col("station_id").isNotNull())
    return posts.groupBy(utc_hour(F.col("received_at")).alias("hour")).agg(
        F.approx_count_distinct("station_id", 0.01).cast("double").alias("active_estimate")
    )


def approx_distinct_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and UTC day: exact message count and estimated distinct bodies."""
    posts = distinct_posts(spark, base_dir).filter(F.col("station_id").isNotNull())
    return posts.groupBy("station_id", utc_day(F.col("received_at")).alias("day")).agg(
        F.count("*").alias("exact_rows"),
        F.approx_count_distinct(F.xxhash64("body"), 0.01).cast("double").alias("distinct_estimate"),
    )


def approx_unknown_key_counts(spark: SparkSession, base_dir: str, support: float = 0.00075) -> DataFrame:
    """Unmapped keys found in more than about one message in a thousand, with estimated counts.

    Messages are counted with a HyperLogLog++ sketch per key (2% bound), and
    keys are kept when the estimate clears ``support`` of all messages; the
    total comes from a sketch too, so nothing exact is shuffled per key.
    """
    posts = read_table(spark, base_dir, "logger_posts").select("payload_id", "body")
    n_total = posts.agg(F.approx_count_distinct("payload_id", 0.005)).scalar()
    per_key = (
        ing.post_tokens(posts)
        .filter(F.col("token_ok") & F.col("column_name").isNull())
        .groupBy("raw_key")
        .agg(F.approx_count_distinct("payload_id", 0.005).cast("double").alias("est_messages"))
    )
    return per_key.filter(F.col("est_messages") >= F.lit(support) * n_total).select("raw_key", "est_messages")
