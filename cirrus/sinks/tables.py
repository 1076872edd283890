"""Writers for observation tables, and for any table by its key.

Tables are Parquet folders. The observation table is partitioned by UTC
date (``obs_date``) so day-range jobs rewrite only their partitions.
Writers are idempotent where the job needs it: merges add only unseen keys
and day replacement uses dynamic partition overwrite.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from cirrus import schemas
from cirrus.functions.timecols import utc_day

DATE_PARTITION = "obs_date"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def target_columns(spark: SparkSession, path: str) -> DataFrame:
    """Column catalogue of an existing Parquet table: ``column_name, data_type, ordinal_position``.

    Read from the table's schema only (no data scanned), in the shape of a
    database column catalogue, so it can be compared with the expected
    observation columns before a first write.
    """
    fields = spark.read.parquet(path).schema.fields
    rows = [(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "column_name string, data_type string, ordinal_position int")


def check_target_columns(target_columns: list[str], rows: DataFrame) -> None:
    """Fail before writing when the target lacks a column the rows carry."""
    missing = [c for c in rows.columns if c not in target_columns]
    if missing:
        raise ValueError(f"target table lacks columns: {missing}")


def append_observations(df: DataFrame, path: str) -> None:
    """Append observation rows, partitioned by UTC date."""
    spark = df.sparkSession
    if _exists(spark, path):
        existing = spark.read.parquet(path).columns
        check_target_columns([c for c in existing if c != DATE_PARTITION], df.select(*schemas.OBSERVATION_COLUMNS))
    (
        df.select(*schemas.OBSERVATION_COLUMNS)
        .withColumn(DATE_PARTITION, utc_day(F.col("timestamp_utc")))
        .write.mode("append")
        .partitionBy(DATE_PARTITION)
        .parquet(path)
    )


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """The observation table without its partition column."""
    schema = T.StructType(schemas.OBSERVATION_SCHEMA.fields + [T.StructField(DATE_PARTITION, T.DateType())])
    return spark.read.schema(schema).parquet(path).drop(DATE_PARTITION)


def append_new(df: DataFrame, path: str, key: list[str], partition_by: tuple[str, ...] = ()) -> None:
    """Append the rows of ``df`` whose key the table at ``path`` lacks, so that a rerun adds nothing.

    ``df`` holds each key once. Only the table's key columns are read.
    """
    spark = df.sparkSession
    if _exists(spark, path):
        known = spark.read.parquet(path).select(*[F.col(k).alias(f"known_{k}") for k in key])
        df = df.join(known, [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in key], "left_anti")
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def merge_observations(spark: SparkSession, source: DataFrame, path: str) -> None:
    """Insert the source rows whose payload_id the table lacks; reruns add nothing.

    Only the date partitions the source touches are read to find existing
    ids, so the merge scales with the new data, not the table.
    """
    if not _exists(spark, path):
        append_observations(source.dropDuplicates(["payload_id"]), path)
        return
    days = source.select(utc_day(F.col("timestamp_utc")).alias(DATE_PARTITION)).distinct()
    current = spark.read.parquet(path).join(days, DATE_PARTITION, "left_semi").select("payload_id")
    fresh = source.dropDuplicates(["payload_id"]).join(current, "payload_id", "left_anti")
    append_observations(fresh, path)


def replace_observation_days(spark: SparkSession, fresh: DataFrame, path: str, first: str, last: str) -> None:
    """Replace the date partitions ``first``..``last`` with the ``fresh`` rows of those days.

    Dynamic partition overwrite rewrites every day that has fresh rows and
    leaves other days untouched; a day of the range without fresh rows is
    overwritten with no rows. Reruns write the same partitions again, so the
    job is idempotent.
    """
    import datetime as dt

    rows = (
        fresh.select(*schemas.OBSERVATION_COLUMNS)
        .withColumn(DATE_PARTITION, utc_day(F.col("timestamp_utc")))
        .filter(F.col(DATE_PARTITION).between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    )
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DATE_PARTITION).parquet(path)
    # The days present in the range are at most its length, so listing them is cheap.
    written = {r[0] for r in rows.select(DATE_PARTITION).distinct().collect()}
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    empty = spark.createDataFrame([], schemas.OBSERVATION_SCHEMA)
    day = start
    while day <= end:
        part = os.path.join(path, f"{DATE_PARTITION}={day.isoformat()}")
        if day not in written and _exists(spark, part):
            empty.write.mode("overwrite").parquet(part)
        day += dt.timedelta(days=1)


def export_latest_assets(latest: DataFrame, folder: str) -> None:
    """Write the latest content of each name as a loose file in ``folder``.

    Names are reduced to their last path segment and must be non-empty and
    not ``.``/``..``; each task writes its own partition's files.
    """

    def write_partition(rows):
        os.makedirs(folder, exist_ok=True)
        for row in rows:
            name = os.path.basename(row["name"] or "")
            if name in ("", ".", "..") or row["content"] is None:
                continue
            with open(os.path.join(folder, name), "wb") as fh:
                fh.write(bytes(row["content"]))

    latest.select("name", "content").foreachPartition(write_partition)
