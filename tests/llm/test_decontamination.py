"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cirrus.llm import decontamination
from cirrus.llm.decontamination import contamination, drop_contaminated, find_items
from cirrus.llm.words import find_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def windows(items, size=10):
    out = {}
    for item, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - size + 1) if words else 0):
            out.setdefault(tuple(words[i : i + size]), set()).add(item)
    return out


def expected(text, patterns):
    words = WORD.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for size in {len(p) for p in patterns}:
        for i in range(len(words) - size + 1):
            if items := patterns.get(tuple(words[i : i + size])):
                hit.update(range(i, i + size))
                found |= items
    return len(words), hit, {str(x) for x in found if x is not None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_equal_plain_search(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    patterns = windows([tuple(r) for r in spark.read.parquet(f"{base}/benchmark.parquet").select("item_id", "text").collect()])
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    n = 0
    for r in contamination(spark, base).collect():
        n_words, hit, items = expected(texts[r.doc_id], patterns)
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n_words, len(hit), len(items), digest, bool(hit))
        n += r.contaminated
    assert n


@pytest.mark.parametrize("max_bytes", [1, 1000])
def test_odd_texts_and_offsets(spark, max_bytes):
    rng = random.Random(5)
    items = [(1, "a b c d e f g h i j k"), (2, "É b"), (3, None), (4, "!!"), (None, "q q"), (5, "b c d e f g h i j k"), (5, "z")]
    parts = ["a", "b", "C", "d", "e", "f", "g", "h", "i", "j", "k", "É", "é", "q", "\xa0", "\x85", "\U0001f600", "Z", "zz"]
    texts = [None, "", "--", "A, b-c d/e F g h i j!", "É b"]
    texts += [rng.choice([" ", ", ", "\n"]).join(rng.choices(parts, k=30)) for _ in range(200)]
    texts += ["\U0001f600 É a b c d e f g h i j k q " * 20 + "x " * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, hits string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    patterns = windows(items)
    for r in find_items(docs, benchmark, max_bytes=max_bytes).collect():
        text = texts[r.doc["doc_id"]]
        n_words, hit, found = expected(text, patterns)
        assert r.n_words == n_words and set(r["items"]) == found
        assert {w for h in r.hits for w in range(h.first_word, h.first_word + h.n_words)} == hit
        for h in r.hits:
            lower = text.translate(LOWER)
            whole = WORD.findall(lower)[h.first_word : h.first_word + h.n_words]
            assert WORD.findall(lower[h.start : h.end]) == whole and lower[h.start : h.end].startswith(whole[0])
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    passages = {p: found for p, found in patterns.items() if len(p) == 10}
    assert {r.doc_id for r in clean.collect()} == {i for i, t in enumerate(texts) if not expected(t, passages)[1]}
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_short_answers_drop_no_documents(spark):
    docs = spark.createDataFrame([(1, "yes it is blue and so on"), (2, "x a b c d e f g h i j y")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "blue"), (2, "it is"), (3, "a b c d e f g h i j")], "item_id long, text string")
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).collect()] == [1]
    assert {r.doc.doc_id: r["items"] for r in find_items(docs, benchmark).collect()} == {1: ["1", "2"], 2: ["3"]}


def test_benchmark_is_fetched_in_bounded_groups(spark, monkeypatch):
    sizes, fetched = [], decontamination._fetched

    def watched(group):
        items = fetched(group)
        sizes.append(sum(len(text) for _, text in items))
        return items

    monkeypatch.setattr(decontamination, "_fetched", watched)
    benchmark = spark.createDataFrame([(i, f"word{i:03} " * 10) for i in range(40)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"word{i:03} " * 10) for i in range(0, 80, 13)], "doc_id long, text string")
    found = {r.doc.doc_id: r["items"] for r in find_items(docs, benchmark, max_bytes=1000).collect()}
    assert found == {i: [str(i)] if i < 40 else [] for i in range(0, 80, 13)}
    assert sum(sizes) == 40 * 80 and max(sizes) <= 1080


def test_word_hashes_tell_words_apart():
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("abé\U0001f600", k=rng.choice([1, 3, 7, 8, 9, 16, 17, 300]))) for _ in range(50)) for _ in range(40)]
    words = find_words(pa.array([*texts, None, "", " x"]).slice(3))
    want = [w for t in [*texts, "", "", " x"][3:] for w in t.split()]
    got = words.hashes().tolist()
    assert len(got) == len(want) and len(set(zip(want, got))) == len(set(want)) == len(set(got))
    assert np.diff(words.bounds).tolist() == [len(t.split()) for t in [*texts, "", "", " x"][3:]]
