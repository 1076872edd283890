"""From index pages to stored images over the network, in steps that a stopped run can resume.

Every request ends as a row of the ``attempts`` table, in the shape of the
landed image replies and with the bytes of good ones. What is there already is
not requested again, and the image store is read from that table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from cirrus.plans.images import harvest_chart_images, links_to_fetch
from cirrus.session import materialize
from cirrus.sources.fetch import Transport, fetch_urls

ATTEMPTS = (
    "reply_id long, run_id long, url string, requested_at timestamp, status int, content binary, error string, attempt int"
)


def read_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """All requests made so far, each with its status, or an error when no reply came."""
    path = f"{folder}/attempts"
    spark.createDataFrame([], ATTEMPTS).write.mode("ignore").parquet(path)
    return spark.read.schema(ATTEMPTS).parquet(path)


def _open_links(links: DataFrame, attempts: DataFrame, max_attempts: int) -> DataFrame:
    """Links without a final answer, with the number of their next attempt.

    An answer below 500 is final, and so is a host that may not be contacted.
    """
    final = (F.col("status") < 500) | (F.col("error") == "host_not_allowed")
    tried = attempts.groupBy("run_id", "url").agg(
        F.max("attempt").alias("tried"), F.coalesce(F.bool_or(final), F.lit(False)).alias("answered")
    )
    left = links.join(tried, ["run_id", "url"], "left").withColumn("attempt", F.coalesce("tried", F.lit(0)) + 1)
    return left.filter(~F.coalesce("answered", F.lit(False)) & (F.col("attempt") <= max_attempts)).select("run_id", "url", "attempt")


def fetch_images(
    spark: SparkSession,
    base_dir: str,
    folder: str,
    allow_hosts: Iterable[str],
    transport: Transport | None = None,
    steps: int = 16,
    max_attempts: int = 3,
    timeout: float = 10.0,
    concurrency: int = 32,
    per_host: int = 2,
) -> None:
    """Request every selected image link that has no final answer yet, once, and store the answers below ``folder``.

    Links are dealt to ``steps`` parts, and each part's answers are written before the next one
    starts: a run that stops loses the part it was in and no more. Links of several runs to
    one address are served by one request. Calling this again repeats only what failed for the
    moment, up to ``max_attempts`` times. No more than ``per_host`` requests run at a host at once.
    """
    hosts = list(allow_hosts)
    links = materialize(links_to_fetch(spark, base_dir), "links-to-fetch")
    for step in range(steps):
        part = links.filter(F.pmod(F.xxhash64("url"), F.lit(steps)) == step)
        wanted = materialize(_open_links(part, read_attempts(spark, folder), max_attempts), "open-links")
        if wanted.isEmpty():
            continue
        answers = fetch_urls(wanted, hosts, transport, timeout, concurrency, per_host=per_host)
        answers = answers.withColumn("requested_at", F.current_timestamp())
        # Requests must not be repeated when their answers are used twice.
        answers = materialize(answers, "fetched")
        rows = wanted.join(answers, "url").withColumn("reply_id", F.xxhash64("run_id", "url", "attempt"))
        rows.select(*spark.createDataFrame([], ATTEMPTS).columns).write.mode("append").parquet(f"{folder}/attempts")


def fetched_images(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """The image store: per file name, the content of the last successful download in fetch order."""
    return harvest_chart_images(spark, base_dir, read_attempts(spark, folder))
