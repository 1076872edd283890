"""Vector codes against plain Python with whole numbers."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from cirrus.llm.vector_codes import compress, nearest, transformed, vector_codes


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def expected(vectors: dict[int, list[float]], n_parts: int, n_entries: int, rounds: int):
    """Codes and errors by id, and the codebooks."""
    width = len(next(iter(vectors.values()))) // n_parts
    whole = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    parts = {i: [v[p * width : (p + 1) * width] for p in range(n_parts)] for i, v in whole.items()}
    books = [[parts[i][p] for i in list(parts)[:n_entries]] for p in range(n_parts)]

    def code(part, book):
        return min(range(len(book)), key=lambda e: (squared(part, book[e]), e))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in parts.values():
                members[code(v[p], book)].append(v[p])
            books[p] = [[sum(c) // len(members[e]) for c in zip(*members[e])] if e in members else book[e] for e in range(len(book))]
    codes = {i: [code(v[p], books[p]) for p in range(n_parts)] for i, v in parts.items()}
    return codes, {i: sum(squared(parts[i][p], books[p][c]) for p, c in enumerate(cs)) for i, cs in codes.items()}, books


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{base}/embeddings.parquet").collect()
    good = [r for r in rows if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    codes, errors, books = expected({r.vec_id: r.embedding for r in good}, 16, 64, 2)
    sums = defaultdict(int)
    for r in good:
        sums[r.label] += errors[r.vec_id]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    want = sorted((r.vec_id, bytes(codes[r.vec_id]).hex(), errors[r.vec_id], sums[r.label], digest) for r in good)
    assert sorted(map(tuple, vector_codes(spark, base).collect())) == want


def test_nearest_entry_has_lowest_index_of_ties():
    rng = np.random.default_rng(5)
    for width in (1, 3, 4, 7):
        parts, entries = rng.integers(-4, 4, (500, width)), rng.integers(-4, 4, (40, width))
        distance = ((parts[:, None] - entries) ** 2).sum(axis=2)
        code, scaled = nearest(transformed(parts), transformed(entries))
        assert (code == distance.argmin(axis=1)).all()
        assert (scaled == distance.min(axis=1) * (1 << (width - 1).bit_length())).all()


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [nan, 0.0], [inf, 0.0], [0.0, -inf], [None, 1.0], [0.5, 0.5], [0.5, 0.5], [1e30, -1e30], [0.25]]
    rows = spark.createDataFrame([(i, v, "c") for i, v in enumerate(vectors)], "id long, embedding array<double>, code string")
    coded, books = compress(rows, order="id", n_parts=2, rounds=1)
    got = {r.row.id: (list(r.code), r.error) for r in coded.collect()}
    # An empty vector counts as zeros, a short one ends in zeros, and huge components as the largest ones.
    assert got == {1: ([0, 0], 0), 6: ([1, 1], 0), 7: ([1, 1], 0), 8: ([3, 3], 0), 9: ([4, 0], 0)}
    assert books.shape == (2, 5, 1) and books[0].ravel().tolist() == [0, 128, 128, 2**20, 64]
    assert coded.select("row.*").columns == ["id", "code"]


def test_no_usable_vector(spark):
    rows = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    for table in (rows, rows.limit(0)):
        assert compress(table, order="vec_id")[0].count() == 0
