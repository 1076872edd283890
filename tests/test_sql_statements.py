"""Each query with a DuckDB statement of its result returns what DuckDB computes."""

from __future__ import annotations

import glob
import importlib
import os

import duckdb
import pytest

from compare import assert_same_rows, frame, spark_frame

PLANS = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "cirrus", "plans")
MODULES = ["posts", "observations", "records", "images", "tables"]
TABLES = ["logger_posts", "poll_responses", "landed_obs", "stations", "sink_columns", "index_pages", "image_replies"]
SQL_FILES = sorted(glob.glob(os.path.join(PLANS, "*.sql")))


def _query(name):
    for mod in MODULES:
        module = importlib.import_module(f"cirrus.plans.{mod}")
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return frame(rel.columns, rel.fetchall())


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[os.path.basename(p)[:-4] for p in SQL_FILES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, data_root, sql_file, scale):
    name = os.path.basename(sql_file)[:-4]
    base = os.path.join(data_root, scale)
    with open(sql_file) as fh:
        expected = duck(base, fh.read())
    actual = spark_frame(_query(name)(spark, base))
    assert_same_rows(actual, expected)
