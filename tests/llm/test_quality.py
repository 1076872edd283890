"""Quality measures against plain Python, and the limits' behaviour on odd tables."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from cirrus.llm.quality import keep_good, judged, limits, measured, quality_verdicts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def expected(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    out = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }
    return out | {"base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_measures_equal_plain_python(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    rows = quality_verdicts(spark, base).collect()
    assert len(rows) >= len(texts)
    for r in rows:
        want = expected(texts[r.doc_id])
        assert {k: r[k] for k in want} == want, r.doc_id
        assert not (r.base_failed and r.kept)


def test_odd_texts(spark):
    phrase = "one two three four five six seven eight"
    texts = [None, "", " \t\n", "a", "\x85  x y", f"{phrase} {phrase}", f"{phrase} nine {phrase} ten {phrase}",
             "a\n\na\n \na \na", "x " * 30_000, "\U0001f600 é" * 5, "a\r\nb\r\na\r\n", "same " * 8, "same " * 9]
    df = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    for r in judged(measured(df), limits(measured(df))).collect():
        want = expected(texts[r.doc["doc_id"]])
        assert {k: r[k] for k in want} == want, texts[r.doc["doc_id"]]


def test_limits_follow_the_group(spark):
    words = [f"w{i}" for i in range(40)]
    table = [(i, " | ".join(words[i % 7 :]), "en", "tables", 0) for i in range(300)]
    prose = [(300 + i, " ".join(words[i % 7 :]), "en", "prose", 0) for i in range(300)]
    stray = [(900, " | ".join(words), "en", "prose", 0)]
    kept = {r.doc_id for r in keep_good(spark.createDataFrame(table + prose + stray, SCHEMA)).collect()}
    assert kept == set(range(600))


def test_words_said_many_times_in_a_row(spark):
    prose = [(i, " ".join(f"w{(i + j) % 90}" for j in range(40)), "en", "prose", 0) for i in range(300)]
    stutter = (900, " ".join(f"w{j // 6}" for j in range(240)), "en", "prose", 0)
    rows = measured(spark.createDataFrame([*prose, stutter], SCHEMA))
    out = {r.doc["doc_id"]: r for r in judged(rows, limits(rows)).collect()}
    assert [i for i, r in out.items() if not r.kept] == [900]
    assert out[900].n_stutters == 200 and out[900].reasons == ["stutter_share"]


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([], SCHEMA + ", n_words string, kept string")
    out = keep_good(df)
    assert out.columns == df.columns and out.count() == 0
    text = " ".join(map(str, range(50)))
    df = spark.createDataFrame([(1, text, "en", "a", 0, "x", "y")] * 2, df.schema)
    assert [tuple(r) for r in keep_good(df).collect()] == [(1, text, "en", "a", 0, "x", "y")] * 2


def test_labelled_documents(spark, data_root):
    base = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = quality_verdicts(spark, base).join(labels, "doc_id").filter("not base_failed").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.5 * len(bad)
