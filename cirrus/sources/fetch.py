"""Distributed URL fetch with ``mapInPandas``.

Each task fetches the URLs of its partition through a transport: the
default uses ``urllib`` with a timeout; tests pass a fake transport. The
number of partitions bounds concurrency (tasks) and each task fetches
sequentially; the URLs of one host are dealt to a limited number of tasks. Hosts outside the allow-list are never contacted, since the
URLs come from untrusted pages. Task retries repeat requests, so callers
persist or write the result before using it twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import HTTPRedirectHandler, Request, build_opener

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from cirrus.functions.text import url_host

FETCH_SCHEMA = "url string, host string, status int, content binary, error string"

Transport = Callable[[str, float], tuple[int | None, bytes | None, str | None]]


class HostNotAllowed(ValueError):
    """A request would leave the allowed hosts or the web's own schemes."""


def web_host(url: str) -> str:
    """Host of an ``http`` or ``https`` URL, lower-cased; empty for any other text."""
    try:
        parts = urlsplit(url)
        return (parts.hostname or "").lower() if parts.scheme in ("http", "https") else ""
    except ValueError:
        return ""


class _AllowedRedirects(HTTPRedirectHandler):
    """Follows a redirect only to an allowed host."""

    def __init__(self, allowed: frozenset[str]):
        self.allowed = allowed

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        if web_host(newurl) not in self.allowed:
            raise HostNotAllowed(newurl)
        return super().redirect_request(req, fp, code, msg, headers, newurl)


def http_transport(
    allow_hosts: Iterable[str], headers: dict[str, str] | None = None, max_bytes: int = 64 << 20
) -> Transport:
    """A transport doing a plain GET: returns (status, body, error).

    Redirects to other hosts end with the error ``host_not_allowed``, bodies of more than
    ``max_bytes`` with ``too_large``, and anything else that goes wrong with the exception's name.
    """
    hdrs = dict(headers or {})
    allowed = frozenset(h.lower() for h in allow_hosts)

    def read(resp) -> tuple[int | None, bytes | None, str | None]:
        body = resp.read(max_bytes + 1)
        return (resp.status, None, "too_large") if len(body) > max_bytes else (resp.status, body, None)

    def get(url: str, timeout: float) -> tuple[int | None, bytes | None, str | None]:
        try:
            with build_opener(_AllowedRedirects(allowed)).open(Request(url, headers=hdrs), timeout=timeout) as resp:
                return read(resp)
        except HostNotAllowed:
            return None, None, "host_not_allowed"
        except HTTPError as exc:
            return exc.code, None, None
        except (OSError, ValueError, HTTPException) as exc:
            return None, None, type(exc).__name__

    return get


def fetch_urls(
    links: DataFrame,
    allow_hosts: Iterable[str],
    transport: Transport | None = None,
    timeout: float = 10.0,
    concurrency: int = 8,
    url_col: str = "url",
    per_host: int = 8,
) -> DataFrame:
    """Fetch the distinct URLs of ``links``; one output row per URL.

    Output columns: ``url, host, status, content, error``. A host not in
    ``allow_hosts``, or a text that is no web address, gets error
    ``host_not_allowed`` and no request; a connection failure gets a NULL status
    and the exception name. Only replies below 300 have content. ``concurrency``
    is the number of tasks, each of which fetches one URL at a time; at most ``per_host``
    of them contact the same host.
    """
    allowed = frozenset(h.lower() for h in allow_hosts)
    send = transport or http_transport(allowed)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for url in pdf["url"]:
                host = web_host(url)
                if host not in allowed:
                    out.append((url, host, None, None, "host_not_allowed"))
                    continue
                status, body, error = send(url, timeout)
                out.append((url, host, status, body, error))
            yield pd.DataFrame(out, columns=["url", "host", "status", "content", "error"])

    urls = links.select(F.col(url_col).alias("url")).filter(F.col("url").isNotNull()).distinct()
    share = F.pmod(F.xxhash64("url"), F.lit(per_host))
    return urls.repartition(concurrency, url_host(F.col("url")), share).mapInPandas(run, FETCH_SCHEMA)
