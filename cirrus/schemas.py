"""Table schemas and the logger field dictionary."""

from __future__ import annotations

from pyspark.sql import types as T

# Logger key -> observation column, in the logger's own order. These 28 names
# are fixed by the logger program and by the observation tables downstream.
FIELD_MAP: tuple[tuple[str, str], ...] = (
    ("BattV", "batt_v"),
    ("PTemp_C", "logger_temp"),
    ("SlrFD_W", "solar_flux_density_wm2"),
    ("Rain_mm", "precipitation"),
    ("Strikes", "strikes"),
    ("Dist_km", "dist"),
    ("WS_ms", "wind_speed"),
    ("WindDir", "wind_direction"),
    ("MaxWS_ms", "windspdmax"),
    ("AirT_C", "temperature"),
    ("VP_mbar", "vp"),
    ("BP_mbar", "atmospheric_pressure"),
    ("RH", "humidity"),
    ("RHT_C", "rhtemp"),
    ("TiltNS_deg", "tiltns"),
    ("TiltWE_deg", "tiltwe"),
    ("PrecDropCt", "precipdrop"),
    ("PrecTipCt", "preciptip"),
    ("PrecEC", "precipec"),
    ("SingOrientation", "tiltxy"),
    ("TMin", "airtempmin"),
    ("TMax", "airtempmax"),
    ("SlrTF_MJ", "cs320_total_energy_mj"),
    ("SlrW", "cs320_irradiance"),
    ("Raw_mV", "cs320_vout"),
    ("CS320_Temp", "cs320_temp"),
    ("CS320_Angle", "cs320_tilt"),
    ("SlrMJ", "cs320_energy_mj"),
)

LOGGER_KEYS: tuple[str, ...] = tuple(k for k, _ in FIELD_MAP)
MEASURES: tuple[str, ...] = tuple(c for _, c in FIELD_MAP)

# Observation table: ids, the 28 measures, dew point and the arrival second.
OBSERVATION_COLUMNS: tuple[str, ...] = (
    ("payload_id", "station_id") + MEASURES + ("dewpoint_temp", "timestamp_utc")
)

OBSERVATION_SCHEMA = T.StructType(
    [T.StructField("payload_id", T.LongType()), T.StructField("station_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
    + [T.StructField("dewpoint_temp", T.DoubleType()), T.StructField("timestamp_utc", T.TimestampType())]
)

# Ingest output: the observation columns plus the outcome of validation.
INGEST_SCHEMA = T.StructType(
    OBSERVATION_SCHEMA.fields
    + [T.StructField("status", T.StringType()), T.StructField("error_code", T.StringType())]
)

# Column types a relational sink table is expected to declare, as the
# database's information schema spells them.
SINK_TYPES: tuple[tuple[str, str], ...] = (
    (("payload_id", "bigint"), ("station_id", "bigint"))
    + tuple((c, "double precision") for c in MEASURES)
    + (("dewpoint_temp", "double precision"), ("timestamp_utc", "timestamp with time zone"))
)

LOGGER_POSTS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.BinaryType()),
    ]
)

POLL_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

LANDED_OBS = OBSERVATION_SCHEMA

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("tz_name", T.StringType()),
        T.StructField("logger_model", T.StringType()),
        T.StructField("ingest_mode", T.StringType()),
        T.StructField("sink_table", T.StringType()),
        T.StructField("installed_at", T.TimestampType()),
        T.StructField("retired_at", T.TimestampType()),
    ]
)

SINK_COLUMNS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("ordinal_position", T.IntegerType()),
        T.StructField("is_nullable", T.StringType()),
    ]
)

INDEX_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

IMAGE_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

STATION_HISTORY = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("atmospheric_pressure", T.DoubleType()),
    ]
)

# The same readings polled and pushed. ``record_time`` is the logger's own local clock.
_SHARED_MEASURES = [T.StructField(c, T.DoubleType()) for c in ("temperature", "humidity", "atmospheric_pressure")]
DUAL_POLLS = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("record_time", T.TimestampNTZType()),
        T.StructField("no", T.LongType()),
        *_SHARED_MEASURES,
    ]
)
DUAL_PUSHES = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("timestamp_utc", T.TimestampType()),
        *_SHARED_MEASURES,
    ]
)

TABLES: dict[str, T.StructType] = {
    "logger_posts": LOGGER_POSTS,
    "poll_responses": POLL_RESPONSES,
    "landed_obs": LANDED_OBS,
    "stations": STATIONS,
    "sink_columns": SINK_COLUMNS,
    "index_pages": INDEX_PAGES,
    "image_replies": IMAGE_REPLIES,
    "station_history": STATION_HISTORY,
    "dual_polls": DUAL_POLLS,
    "dual_pushes": DUAL_PUSHES,
}

# Image selection rules of the harvest: page kind, rank in fetch order, the
# case-insensitive suffix of src and the exact-case prefix of its file name.
LINK_RULES: tuple[tuple[str, int, str, str | None], ...] = (
    ("chart", 0, ".png", "IDY"),
    ("satellite", 1, ".jpg", None),
)
