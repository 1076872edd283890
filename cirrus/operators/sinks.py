"""Sink-side logic: schema checks against a column catalogue, routing rows to
their station's table, merges keyed by payload_id and day-partition replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cirrus import schemas
from cirrus.functions.timecols import utc_day


# Spark types of the database types in column catalogues.
SPARK_TYPES = {
    "bigint": "bigint",
    "double precision": "double",
    "real": "float",
    "text": "string",
    "timestamp with time zone": "timestamp",
    "timestamp without time zone": "timestamp_ntz",
}


def sink_value(column: str, data_type: str, present: list[str]) -> Column:
    """A target table's ``column`` in its catalogued type, null if it is not among the ``present`` ones.

    Times without a zone are in UTC, whatever the session's zone.
    """
    spark_type = SPARK_TYPES.get(data_type, "string")
    if column not in present:
        value = F.lit(None)
    elif spark_type == "timestamp_ntz":
        value = F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds(`{column}`))")
    else:
        value = F.col(column)
    return value.cast(spark_type).alias(column)


def schema_check(catalogue: DataFrame, expected: tuple[tuple[str, str], ...] = schemas.SINK_TYPES) -> DataFrame:
    """Compare each table's catalogued columns with the expected observation columns.

    One row per table and column name in the union of both sides; status is
    ``missing``, ``extra``, ``type_mismatch`` or ``ok``. Names and type
    names compare exactly. The expected side is generated per table from a
    literal array, so no join other than the keyed outer join is needed.
    """
    cat = catalogue.select("table_name", "column_name", "data_type").dropDuplicates(["table_name", "column_name"])
    wanted = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("expected_type")) for c, t in expected])
    exp = catalogue.select("table_name").distinct().select("table_name", F.inline(wanted))
    joined = exp.join(cat, ["table_name", "column_name"], "full")
    status = (
        F.when(F.col("data_type").isNull(), F.lit("missing"))
        .when(F.col("expected_type").isNull(), F.lit("extra"))
        .when(F.col("expected_type") != F.col("data_type"), F.lit("type_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "table_name", "column_name", "expected_type", F.col("data_type").alias("target_type"), status.alias("status")
    )


def route_rows(accepted: DataFrame, stations: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Target table of each accepted observation and the columns that table would drop.

    ``dropped_columns``: measures and dew point that hold a value (NaN
    counts) but are not catalogued for the table, sorted; NULL without a known
    station. ``n_written``: the row's non-null measures the table keeps. The
    catalogue is small and fixed (one row per table column), so its per-table
    column lists join by key.
    """
    cols = catalogue.groupBy("table_name").agg(F.collect_set("column_name").alias("table_columns"))
    targets = stations.select("station_id", "sink_table")
    routed = accepted.join(targets, "station_id", "left").join(
        cols, F.col("sink_table") == F.col("table_name"), "left"
    )
    valued = F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in schemas.MEASURES + ("dewpoint_temp",)])
    present = F.filter(valued, lambda n: n.isNotNull())
    table_cols = F.coalesce(F.col("table_columns"), F.array().cast("array<string>"))
    dropped = F.array_sort(F.filter(present, lambda n: ~F.array_contains(table_cols, n)))
    measures_present = F.filter(present, lambda n: n != F.lit("dewpoint_temp"))
    kept = F.size(F.filter(measures_present, lambda n: F.array_contains(table_cols, n)))
    return routed.select(
        "payload_id",
        "station_id",
        "sink_table",
        F.when(F.col("sink_table").isNotNull(), dropped).alias("dropped_columns"),
        F.when(F.col("sink_table").isNotNull(), kept).otherwise(F.lit(0)).cast("int").alias("n_written"),
    )


def merge_new(target: DataFrame, source: DataFrame, key: str = "payload_id") -> DataFrame:
    """Target rows unchanged plus the source rows whose key the target lacks."""
    fresh = source.join(target.select(key).distinct(), key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def replace_days(table: DataFrame, fresh: DataFrame, first: str, last: str, ts: str = "timestamp_utc") -> DataFrame:
    """``table`` with rows of UTC days ``first``..``last`` replaced by the rows of ``fresh`` in that range."""
    day_t = utc_day(F.col(ts))
    in_range = day_t.between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    keep = table.filter(~in_range | F.col(ts).isNull())
    return keep.unionByName(fresh.filter(in_range).select(*table.columns))
