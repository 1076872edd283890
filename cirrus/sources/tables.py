"""Readers for the landed telemetry tables.

Every table is read with its declared schema, so a job never pays for schema
inference and a drifted file fails loudly instead of changing types. Column
pruning and filter pushdown reach the Parquet scan because nothing here
materialises the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cirrus import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one landed table; new Parquet files become new micro-batches.

    A table stored as a folder is watched as a whole; a table stored as one
    file is watched through its parent folder with a file-name filter, since
    the file source needs a folder.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
