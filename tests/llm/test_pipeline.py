"""The stages together: each returns documents, and their decisions take effect."""

from __future__ import annotations

import re

import corpus_pipeline
from cirrus.llm.tables import materialize


def test_stages_on_documents(spark, data_root):
    base = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, base), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0.5 * counts[0]
    texts = {r.doc_id: r for r in docs.collect()}
    assert not any(re.search("AKIA[A-Z0-9]{16}|[0-9a-f]{24}", r.text) for r in texts.values())
    assert all(r.n_chars == len(r.text) for r in texts.values())
    packed = {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, base).select("doc_id").distinct().collect()}
    assert packed == set(texts)


def test_empty_table(spark, data_root):
    base = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, base), name)
    assert docs.count() == 0
