"""A stored daily summary that is kept up to date: only station days with new messages are computed again.

The table is a folder with ``days``, the station days each run computed, and
``runs``, the greatest payload_id each run took. A run counts once its row in
``runs`` is there, which is written last; one that stopped halfway leaves
nothing that counts, and the next run takes its number and overwrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cirrus.functions.timecols import utc_day
from cirrus.operators import climate
from cirrus.operators.dedup import distinct_by
from cirrus.session import materialize, scratch_dir
from cirrus.sources.tables import read_table

DAYS = (
    "station_id long, day date, n_rows long, temp_min double, temp_max double, temp_mean double, humidity_mean double, "
    "rain_total double, gust_max double, pressure_mean double"
)
KEY = ["station_id", "day"]


def _read(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    path = f"{folder}/{name}"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/run=0")
    return spark.read.schema(f"{schema}, run int").parquet(path)


def refresh_days(obs: DataFrame, folder: str, up_to: int) -> bool:
    """Take the observations above the stored mark and up to payload_id ``up_to``; False if there are none.

    Their station days are computed from all observations up to that id. Only rows between
    the first and the last of these days are read for it.
    """
    spark = obs.sparkSession
    last = _read(spark, folder, "runs", "mark long").agg(F.max("run").alias("run"), F.max("mark").alias("mark")).first()
    run = (last.run or 0) + 1
    fresh = obs.filter(F.col("payload_id") <= up_to)
    if last.mark is not None:
        fresh = fresh.filter(F.col("payload_id") > last.mark)
    touched = fresh.groupBy("station_id", utc_day(F.col("timestamp_utc")).alias("day")).agg(
        F.max("payload_id").alias("mark"), F.min("timestamp_utc").alias("first"), F.max("timestamp_utc").alias("last")
    )
    touched = materialize(touched, "touched-days")
    span = touched.agg(
        F.max("mark").alias("mark"),
        F.date_trunc("day", F.min("first")).alias("first"),
        F.date_trunc("day", F.max("last") + F.expr("interval 1 day")).alias("end"),
    )
    mark = span.first().mark
    if mark is None:
        return False
    # A day more on either side, so that the session's time zone does not matter.
    first, end = span.select(F.col("first") - F.expr("interval 1 day"), F.col("end") + F.expr("interval 1 day")).first()
    near = obs.filter((F.col("payload_id") <= up_to) & F.col("timestamp_utc").between(F.lit(first), F.lit(end)))
    rows = near.withColumn("day", utc_day(F.col("timestamp_utc"))).join(touched.select(*KEY), KEY, "left_semi").drop("day")
    climate.daily_summary(distinct_by(rows, "payload_id")).write.mode("overwrite").parquet(f"{folder}/days/run={run}")
    spark.createDataFrame([(mark,)], "mark long").coalesce(1).write.mode("overwrite").parquet(f"{folder}/runs/run={run}")
    return True


def read_days(spark: SparkSession, folder: str) -> DataFrame:
    """The current table: every station day as its latest run left it, which is ``last_run``."""
    done = _read(spark, folder, "runs", "mark long").select("run")
    days = _read(spark, folder, "days", DAYS)
    values = [c for c in days.columns if c not in (*KEY, "run")]
    latest = days.join(F.broadcast(done), "run").groupBy(*KEY).agg(F.max_by(F.struct(*values), "run").alias("v"), F.max("run").alias("last_run"))
    return latest.select(*KEY, "v.*", "last_run")


def id_steps(ids: DataFrame, steps: int) -> list[int]:
    """The values at each of ``steps`` equal shares of the distinct values of ``ids``, in ascending order.

    Ranks come from the sizes of the sorted partitions, so no task sees all ids.
    """
    (name,) = ids.columns
    placed = ids.distinct().orderBy(name).select(name, F.monotonically_increasing_id().alias("place"))
    placed = materialize(placed, "ranked-ids")
    sizes = sorted(placed.groupBy(F.shiftright("place", 33).alias("part")).count().collect())
    total = sum(n for _, n in sizes)
    wanted = []
    for i in range(1, steps + 1):
        rank = -(-i * total // steps) - 1
        for part, n in sizes:
            if 0 <= rank < n:
                wanted.append((part << 33) + rank)
                break
            rank -= n
    return sorted(r[0] for r in placed.filter(F.col("place").isin(wanted)).select(name).collect())


def refresh_daily_summary(spark: SparkSession, base_dir: str, runs: int = 10) -> DataFrame:
    """The daily summary after the landed observations came in over ``runs`` runs, on a new table."""
    obs = read_table(spark, base_dir, "landed_obs")
    folder = scratch_dir(spark, "daily-summary")
    for up_to in id_steps(obs.select("payload_id"), runs):
        refresh_days(obs, folder, up_to)
    return read_days(spark, folder)
