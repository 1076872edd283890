"""Image harvest jobs against a plain-Python run of the harvest rules."""

from __future__ import annotations

import hashlib
import os
from urllib.parse import urlsplit

import pytest

RANK = {"chart": 0, "satellite": 1}


def _len(b):
    return None if b is None else len(b)


def _bytes(b):
    return None if b is None else bytes(b)


def _selected(kind, src):
    base = src.rsplit("/", 1)[-1]
    if kind == "chart":
        return src.lower().endswith(".png") and base.startswith("IDY")
    if kind == "satellite":
        return src.lower().endswith(".jpg")
    return False


def test_fetch_with_fake_transport(spark):
    from cirrus.sources.fetch import fetch_urls

    links = spark.createDataFrame(
        [("https://ok.example/a.png",), ("https://ok.example/b.png",), ("https://bad.example/c.png",)], "url string"
    )

    def fake(url, timeout):
        return (404, b"", None) if url.endswith("b.png") else (200, url.encode(), None)

    got = {r.url: (r.status, r.content, r.error) for r in fetch_urls(links, ["ok.example"], fake, 1.0, 2).collect()}
    assert got["https://ok.example/a.png"] == (200, b"https://ok.example/a.png", None)
    assert got["https://ok.example/b.png"][0] == 404
    assert got["https://bad.example/c.png"] == (None, None, "host_not_allowed")
