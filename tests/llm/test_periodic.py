"""Periodic runs against a search of every period."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from cirrus.llm.periodic import collapse_runs, find_runs, repetitive_stretches, run_digests


def expected(words: list, least: int = 24) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            size = j - i + q
            if j > i and size >= max(least, 3 * q):
                stretch = words[i : i + size]
                if all(stretch[p:] != stretch[:-p] for p in range(1, q)):
                    found.append((i, size, q))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_of_random_words():
    rng, total = random.Random(1), 0
    for _ in range(500):
        words = [rng.randrange(3) for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            period = [rng.randrange(3) for _ in range(rng.randrange(1, 12))]
            words += (period * rng.randrange(1, 9))[: rng.randrange(1, 80)]
        for least in (3, 9, 24):
            want = expected(words, least)
            total += len(want)
            assert find_runs(words, least) == want
            stretches = repetitive_stretches(np.array(words, np.int32), np.zeros(len(words), int), least)
            inside = [(a + x, n, q) for a, e in zip(*(s.tolist() for s in stretches)) for x, n, q in find_runs(words[a:e], least)]
            assert inside == want
    assert total > 1000


def digests(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = expected(words)
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    dropped = {i for start, size, q in runs for i in range(start + q, start + size)}
    listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
    kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
    best_columns = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    return (len(runs), *best_columns, *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, kept)))


def test_digests_of_odd_texts(spark):
    rng = random.Random(2)
    passage = " ".join(f"w{rng.randrange(50)}" for _ in range(90))
    texts = [None, "", " \n\t", "a " * 23, "a " * 24, "a b " * 30, "A a " * 12, f"{passage} {passage}", f"x {passage} {passage}\x0b{passage} y",
             f"{'b ' * 40}{'a b ' * 30}", "\x0c".join("abc" * 9), f"{passage} {'é '* 30}{passage} {'é ' * 30}{passage} {'é ' * 31}", "z " * 4_000]
    rows = [(i % 7 or None, t, "k") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    want = [(i, *digests(t)) for i, t, _ in rows]
    assert sorted(map(tuple, run_digests(docs).collect()), key=str) == sorted(want, key=str)
    assert sum(w[1] for w in want) > 8


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").filter("length(text) < 9000 or text is null")
    want = sorted((r.doc_id, len(expected(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")))) for r in docs.collect())
    assert sorted((r.doc_id, len(r.runs)) for r in collapse_runs(docs).collect()) == want


def test_empty_table(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
