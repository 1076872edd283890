"""Toxicity on held-out labels, and segments against a search of all segments."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cirrus.llm.toxicity import DRIFT, score_toxicity, segments, toxicity_scores


def test_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    rows = toxicity_scores(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").filter("held_out").collect()
    toxic = [r for r in rows if r.toxic == 1]
    found = [r for r in rows if r.predicted == 1]
    right = sum(r.toxic for r in found)
    assert len(toxic) > 30 and right >= 0.9 * len(toxic) and right >= 0.9 * len(found)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def brute(scores):
    """Maximal segments by definition: the best one, then those left and right of it."""
    best = max(
        ((sum(scores[a:b]), -(b - a), -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,)
    )
    if best[0] <= 1e-12:
        return []
    a, b = best[3:]
    left, right = brute(scores[:a]), brute(scores[b:])
    return left + [(a, b - 1, best[0])] + [(x + b, y + b, s) for x, y, s in right]


def test_segments_equal_search_of_all():
    rng = random.Random(7)
    for _ in range(200):
        scores = [rng.random() * 0.7 if rng.random() < 0.3 else -DRIFT for _ in range(rng.randrange(1, 25))]
        places = [i for i, s in enumerate(scores) if s > 0]
        got = segments(places, [scores[i] for i in places])
        assert [(a, b, round(s, 9)) for a, b, s in got] == [(a, b, round(s, 9)) for a, b, s in brute(scores)]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (2, "word " * 40_000, "z")], "doc_id long, text string, toxic string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    some = spark.createDataFrame([(1, 1), (2, None), (2, 0), (None, 1)], none.schema)
    for labels in (none, some):
        rows = score_toxicity(docs, labels).collect()
        assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)
    assert score_toxicity(docs.limit(0), some).count() == 0
