"""The image harvest as a stream: index pages arrive in any order, and the store shows the newest images.

Each micro-batch appends two logs, in a folder of its own that a repeated
batch overwrites: ``pages``, the status of every index page, and ``downloads``,
what the image servers answered, bytes included. The store is read from both.
So when a late page turns out to have failed, its run no longer counts, the
run's images disappear and those of earlier runs stand again; a run that
arrives late takes its place by its own time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from cirrus.operators import images as img
from cirrus.operators.dedup import distinct_by
from cirrus.session import scratch_dir
from cirrus.sources.tables import read_stream, read_table
from cirrus.streaming.jobs import BATCH, run_until_idle

PAGES = "page_id long, run_id long, status int, fetched_at timestamp"
DOWNLOADS = (
    "page_id long, pos int, run_id long, kind string, url string, name string, status int, requested_at timestamp, content binary"
)


def _log(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, {BATCH} long").parquet(os.path.join(root, name))


def image_stream(
    pages: DataFrame, replies: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start harvesting the images of a stream of index pages into the logs below ``root``.

    ``replies`` answers for the image servers. Pages that came before are skipped by their
    logged ids, so no state grows in executor memory, and pages of runs that are known to
    have failed download nothing. Failed downloads are logged with their status, or none
    when there was no reply. Without ``available_now`` the query looks for new pages every
    10 seconds until it is stopped.
    """
    spark = pages.sparkSession
    for name, schema in (("pages", PAGES), ("downloads", DOWNLOADS)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(os.path.join(root, name, f"{BATCH}=-1"))

    def write(batch: DataFrame, batch_id: int) -> None:
        known = _log(spark, root, "pages", PAGES).filter(F.col(BATCH) < batch_id)
        fresh = distinct_by(batch, "page_id").join(known.select("page_id"), "page_id", "left_anti").persist()
        try:
            fresh.select("page_id", "run_id", "status", "fetched_at").write.mode("overwrite").parquet(
                os.path.join(root, "pages", f"{BATCH}={batch_id}")
            )
            failed = known.select("run_id", "status").union(fresh.select("run_id", "status")).filter("status != 200")
            open_pages = fresh.join(failed.select("run_id").distinct(), "run_id", "left_anti")
            links = img.select_links(img.image_refs(open_pages).drop("status"))
            answers = replies.join(fresh.select("run_id").distinct(), "run_id", "left_semi")
            outcomes = links.join(img.latest_replies(answers.drop("content")), ["run_id", "url"], "left")
            stored = outcomes.join(answers.filter("status = 200").select("reply_id", "content"), "reply_id", "left")
            columns = spark.createDataFrame([], DOWNLOADS).columns
            stored.select(*columns).write.mode("overwrite").parquet(os.path.join(root, "downloads", f"{BATCH}={batch_id}"))
        finally:
            fresh.unpersist()

    writer = pages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_images(spark: SparkSession, root: str) -> DataFrame:
    """The store: per file name, the last successful download of all runs whose pages so far are good.

    The winners are chosen without image bytes, which are read for them alone.
    """
    runs = img.run_status(_log(spark, root, "pages", PAGES)).filter("run_ok").select("run_id", "run_started")
    downloads = _log(spark, root, "downloads", DOWNLOADS)
    chosen = downloads.drop("content").filter("status = 200").join(runs, "run_id").groupBy("name").agg(
        F.max_by(F.struct("url", "run_id", "page_id", "pos"), img.fetch_order()).alias("last")
    )
    content = downloads.filter("status = 200").select("page_id", "pos", "content")
    return chosen.select("name", "last.*").join(content, ["page_id", "pos"]).select(
        "name", "url", "run_id", "content", F.length("content").cast("int").alias("n_bytes")
    )


def stream_image_harvest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The image store after all landed index pages came in as a stream."""
    root = scratch_dir(spark, "stream_image_harvest")
    pages = read_stream(spark, base_dir, "index_pages")
    run_until_idle(image_stream(pages, read_table(spark, base_dir, "image_replies"), root, os.path.join(root, "_checkpoint")))
    return read_images(spark, root)
