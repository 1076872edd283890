"""The streamed image store against the batch harvest, whatever order pages arrive in."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from cirrus import schemas
from cirrus.sources.tables import read_stream
from cirrus.streaming.images import image_stream, read_images
from cirrus.streaming.jobs import run_until_idle


def harvested(rows) -> list:
    return sorted((r.name, r.url, r.run_id, bytes(r.content) if r.content is not None else None, r.n_bytes) for r in rows.collect())


def test_late_failure_brings_back_earlier_images(spark, workdir):
    # Made-up pages and replies: run 2 replaces the image of run 1 until its second page turns out to have failed.
    start = dt.datetime(2026, 3, 2)

    def page(page_id, run, kind, status, html):
        return (page_id, run, kind, "http://a.example/i/", start + dt.timedelta(hours=run, minutes=page_id), status, html)

    chart = '<img src="IDY1.png"><img src="IDY2.png"><img src="http://[bad/IDY3.png">'
    waves = [[page(3, 2, "chart", 200, chart)], [page(1, 1, "chart", 200, chart)], [page(4, 2, "satellite", 500, "")], [page(5, 3, "chart", 200, "")]]
    replies = spark.createDataFrame(
        [(10 * run + i, run, f"http://a.example/i/IDY{i}.png", start, 404 if i == 2 else 200, "image/png", bytearray([run])) for run in (1, 2) for i in (1, 2)],
        schemas.TABLES["image_replies"],
    )
    seen = []
    for wave in waves:
        spark.createDataFrame(wave, schemas.TABLES["index_pages"]).write.mode("append").parquet(f"{workdir}/landing/index_pages.parquet")
        stream = read_stream(spark, f"{workdir}/landing", "index_pages")
        run_until_idle(image_stream(stream, replies, f"{workdir}/store", f"{workdir}/checkpoint"))
        seen.append([(r.name, r.run_id, bytes(r.content)) for r in read_images(spark, f"{workdir}/store").collect()])
    assert seen == [[("IDY1.png", 2, b"\x02")]] * 2 + [[("IDY1.png", 1, b"\x01")]] * 2
    failed = spark.read.parquet(f"{workdir}/store/downloads").filter("run_id = 1 and not status <=> 200").collect()
    assert sorted((r.name, r.status) for r in failed if r.name == "IDY2.png") == [("IDY2.png", 404)]
    assert os.path.isdir(f"{workdir}/checkpoint")
