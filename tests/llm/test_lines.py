"""Dropping common lines, against plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from cirrus.llm.lines import drop_common_lines, line_digests

SPACE = " \t\n\x0b\x0c\r"


def key_of(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def expected(texts: list[str | None], min_docs: int, min_chars: int = 1) -> list[tuple[str, int, int]]:
    lines = [(t or "").split("\n") for t in texts]
    seen = Counter(k for some in lines for k in {key_of(x) for x in some})
    common = {k for k, n in seen.items() if n >= min_docs and len(k) >= min_chars}
    out = []
    for some in lines:
        kept = [x for x in some if key_of(x) not in common]
        out.append(("\n".join(kept), len(some), len(some) - len(kept)))
    return out


TEXTS = [None, "", "\n", "Menu\ntext one", " menu \r\nMENU\n", "menu", "É menu\né menu\nmenu", "\x85menu\nÉ Menu", "a\n\n\nb\nmenu\t",
         "one line\nmenu", "\U0001f600\nx\nmenu", "menu\n\U0001f600", "menu\nmenu\nmenu", "x" * 50_000 + "\nMenu"]


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_small_texts(spark, max_broadcast):
    docs = spark.createDataFrame([(i % 5 or None, t, "k", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, kept string, n_lines int")
    for min_docs, min_chars in ((2, 1), (3, 2), (10, 1), (2, 0)):
        rows = drop_common_lines(docs, min_docs=min_docs, min_chars=min_chars, max_broadcast=max_broadcast)
        assert rows.select("doc.*").columns == ["doc_id", "kept", "n_lines"]
        got = Counter((r.doc.doc_id, r.kept, r.n_lines, r.n_dropped) for r in rows.collect())
        assert got == Counter((i % 5 or None, *e) for i, e in enumerate(expected(TEXTS, min_docs, min_chars)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{base}/documents.parquet").collect()
    want = Counter(
        (d.doc_id, n, dropped, hashlib.sha256(text.encode()).hexdigest())
        for d, (text, n, dropped) in zip(docs, expected([d.text for d in docs], 10))
    )
    assert Counter(map(tuple, line_digests(spark, base).collect())) == want and any(k[2] for k in want)


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
