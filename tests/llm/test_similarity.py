"""Similar groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from cirrus.llm import similarity
from cirrus.llm.similarity import SEEN_BITS, Likeness, Lists, keep_one_of_each, similar_documents, similar_groups
from cirrus.llm.tables import materialize


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def expected(texts: dict, like: Likeness) -> dict:
    sets = {k: shingles(t, like.width) for k, t in texts.items()}
    by = defaultdict(list)
    for k, s in sets.items():
        for x in s:
            by[x].append(k)
    root = {k: k for k in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in {(a, b) for ks in by.values() for a in ks for b in ks if a < b}:
        shared = len(sets[a] & sets[b])
        if like.den * shared >= like.num * (len(sets[a]) + len(sets[b]) - shared):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {k: (len(sets[k]), find(k)) for k in texts}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_equal_all_pairs(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark, base).collect()}
    want = expected(texts, Likeness(4, 85))
    assert got == want and len({c for _, c in want.values()}) < len(want)


def near(words, rng, edits, vocabulary):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words) + 1)
        words[at : at + rng.randrange(2)] = rng.choices(vocabulary, k=rng.randrange(2))
    return words


def test_edited_copies_equal_all_pairs(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = rng.choices(vocabulary, k=60)
    texts = ["", None, " \n", "A b", "a B", "a b c", "ÀB c", "àb c"]
    for size in [1, 2, 3, 5, 7, 8, 9, 11, 12, 13, 14, 15, 16, 18, 20, 25, 40, 90, 300]:
        for _ in range(3):
            word = rng.choices(vocabulary, k=size)
            for _ in range(12):
                texts.append(" ".join(word))
                word = near(word, rng, rng.randrange(1, 3 + size // 25), vocabulary)
    texts += [" ".join(passage + rng.choices(vocabulary, k=rng.randrange(10, 80))) for _ in range(150)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    for like in (Likeness(4, 85), Likeness(5, 80), Likeness(1, 60)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, like).collect()}
        assert got == expected(dict(enumerate(texts)), like)
    kept = keep_one_of_each(docs)
    groups = expected(dict(enumerate(texts)), Likeness())
    assert {r.doc_id for r in kept.collect()} == {c for _, c in groups.values()} and kept.columns == docs.columns


@pytest.mark.parametrize("like", [Likeness(4, 85), Likeness(5, 80), Likeness(5, 50)])
def test_similar_sets_share_a_key(like):
    rng = np.random.default_rng(10)
    lists, seen = Lists(like), rng.integers(0, 5, 2**SEEN_BITS)
    for _ in range(3000):
        n = int(rng.integers(1, 150))
        a = np.unique(rng.integers(0, 2**64, n, np.uint64))
        m = int(rng.integers(-(-like.num * n // like.den), like.largest_partner(n) + 1))
        shared = min(like.least_shared(n, m), n, m)
        b = np.concatenate([rng.permutation(a)[:shared], rng.integers(0, 2**64, m - shared, np.uint64)])
        assert np.isin(lists.keys(a, seen), lists.keys(np.sort(b), seen)).any(), (n, m, shared)


def test_common_passage_makes_no_pairs(spark, monkeypatch):
    """Texts that share most of their words, but not enough to be similar, do not meet in lists."""
    rng, made = random.Random(6), []
    passage = " ".join(f"p{i}" for i in range(150))

    def counted(table, purpose):
        table = materialize(table, purpose)
        if purpose == "similar-pairs":
            made.append(table.count())
        return table

    monkeypatch.setattr(similarity, "materialize", counted)
    texts = [f"{passage} {' '.join(f'w{rng.randrange(10**9)}' for _ in range(80))}" for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.doc_id == r.component_id for r in similar_groups(docs).collect())
    assert sum(made) < len(texts)


def test_repeated_and_empty_tables(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, None), (3, ""), (None, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in similar_groups(docs).collect())
    assert got == [(0, 2, 0), (1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3), (3, 0, 3)]
    kept = sorted((r.doc_id, r.text or "") for r in keep_one_of_each(docs).collect())
    assert kept == [(1, "a b c d e f"), (3, ""), (3, "")]
    assert similar_groups(docs.limit(0)).count() == 0


def test_one_copy_stays_whatever_its_id(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (None, "g h i j k l"), (4, "m n o p q r"), (4, "s t u v w x"),
            (5, "s t u v w x"), (6, "y z a b c d"), (6, "y z a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.text, r.doc_id) for r in keep_one_of_each(docs).collect())
    assert kept == [("a b c d e f", None), ("g h i j k l", None), ("m n o p q r", 4), ("s t u v w x", 5), ("y z a b c d", 6)]
    assert keep_one_of_each(docs.limit(0)).count() == 0
