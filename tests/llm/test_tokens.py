"""Token ids, token files, packing and piece counts against the tokenizer itself."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cirrus.llm.packing import deal, fit, pack, packed_pieces
from cirrus.llm.token_counts import END, PieceCounter, count_pieces
from cirrus.llm.token_files import pack_bits, read_documents, token_file_digests, unpack_bits, write_blocks
from cirrus.llm.tokens import encode_with_end, load_tokenizer, tokenizer_path

ODD = [None, "", " ", "a\x85b c", "it's DON'T we'll 'tis,,, a.b,c!!", "<|endoftext|> x<|startoftext|>y", "é É ́",
       "ΑΣ Σ", "İI", "ß ẞ Å K", "１２3 4", "a" * 5000, "x'", "'", "''s", "ñ!!", "\x00 \x01a", "word***", "À½ª", "日本語 テスト",
       "ÿŸ", "l’été", "a`b", "_a_", "×÷", "long text " * 3000, "one", "one"]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, start string")


def ids_of(plain, text, end):
    return plain.encode(text or "", add_special_tokens=False).ids + [end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_ids_equal_the_library(plain):
    ids, bounds = load_tokenizer(tokenizer_path()).encode(pa.array(ODD))
    for i, text in enumerate(ODD):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == ids_of(plain, text, 0)[:-1]


@pytest.mark.parametrize("bits", [1, 5, 8, 15, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    rng = np.random.default_rng(bits)
    ids = rng.integers(0, 2**bits, 1001).astype(np.uint32)
    payload = pack_bits(ids, bits)
    assert len(payload) == -(-1001 * bits // 8)
    for start, stop in [(0, 1001), (0, 0), (7, 8), (500, 777), (1000, 1001)]:
        assert (unpack_bits(payload, bits, start, stop) == ids[start:stop]).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_token_files_of_documents(spark, data_root, plain, folder):
    base = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{base}/documents.parquet").orderBy("doc_id").collect()
    rows = sorted(token_file_digests(spark, base).collect(), key=lambda r: (r.doc_id, r.start))
    start = 0
    for doc, row in zip(docs, rows, strict=True):
        ids = ids_of(plain, doc.text, 2)
        assert tuple(row) == (doc.doc_id, start, len(ids), crc(ids))
        start += len(ids)


def test_token_files_of_odd_rows(spark, odd_docs, plain):
    rows = read_documents(write_blocks(odd_docs, tokenizer_path(), 2, block_tokens=50, partitions=3)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == sorted(
        (i // 2, len(ids_of(plain, t, 2)), crc(ids_of(plain, t, 2))) for i, t in enumerate(ODD)
    )
    ordered = sorted(rows, key=lambda r: r.start)
    assert [r.doc_id for r in ordered] == sorted(r.doc_id for r in rows)
    assert [r.start for r in ordered] == np.cumsum([0] + [r.n_tokens for r in ordered])[:-1].tolist()
    assert read_documents(write_blocks(odd_docs.limit(0), tokenizer_path(), 2)).count() == 0


def check_pieces(rows, want, capacity=2048):
    by_sequence = defaultdict(list)
    got = defaultdict(int)
    for r in rows:
        ids = want[r.doc_id]
        assert r.doc_tokens == len(ids) and r.ids_crc32 == crc(ids[r.start : r.start + r.length])
        got[r.doc_id] += r.length
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert got == {k: len(v) for k, v in want.items()}
    for pieces in by_sequence.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0] + [n for _, n in pieces])[:-1].tolist()
        assert sum(n for _, n in pieces) <= capacity
    return sum(map(len, want.values())) / (capacity * len(by_sequence))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_packing_of_documents(spark, data_root, plain, folder):
    base = f"{data_root}/{folder}"
    docs = {r.doc_id: ids_of(plain, r.text, 1) for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    assert check_pieces(packed_pieces(spark, base).collect(), docs) > 0.98


def test_packing_of_odd_rows(spark, odd_docs):
    rows = pack(odd_docs, tokenizer_path(), 1, capacity=64, max_piece=16).collect()
    assert sum(r.length for r in rows) == sum(r.doc_tokens for r in rows if r.start == 0)
    assert pack(odd_docs.limit(0), tokenizer_path(), 1).count() == 0


def test_long_texts_in_parts(plain):
    words = ["Word", "don't", "É,", "x" * 40, "\U0001f600", "1,000"]
    text = "".join(random.Random(3).choice(words) + " \n\t"[i % 3] * (1 + i % 2) for i in range(3000))
    for one in (text, text.strip(), "y" * 500, f" {'y' * 500} z"):
        ids, bounds = encode_with_end(pa.array([one]), tokenizer_path(), 1, max_chars=100)
        assert ids.tolist() == ids_of(plain, one, 1) and bounds.tolist() == [0, len(ids)]


def test_dealing_is_even():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 100, 500)
    of, sums = deal(sizes, 20)
    assert (np.bincount(of, sizes, 20) == sums).all() and sums.max() - sums.min() <= 2
    assert np.bincount(fit(np.array([60, 60, 60]), 100)).tolist() == [1, 1, 1]
    assert fit(np.array([7]), 100).tolist() == [0]


def greedy(word, vocabulary):
    word, n = word + END, 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in vocabulary), 0)
        if not size:
            return 1
        word, n = word[size:], n + 1
    return n


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(4)
    for _ in range(60):
        vocabulary = {"".join(rng.choices("abc", k=rng.randrange(1, 6))) + rng.choice(["", END]) for _ in range(rng.randrange(1, 40))}
        counter = PieceCounter(sorted(vocabulary))
        for _ in range(100):
            word = "".join(rng.choices("abcd" if rng.random() < 0.1 else "abc", k=rng.randrange(1, 15)))
            assert counter.count(word) == greedy(word, vocabulary), (word, vocabulary)


def test_piece_counts_of_rows(spark, odd_docs):
    rows = count_pieces(odd_docs, tokenizer_path()).collect()
    assert len(rows) == len(ODD)
    assert [(r.n_words, r.n_pieces) for r in rows if r.doc_id == 0] == [(0, 0)] * 2
    assert [(r.n_words, r.n_pieces) for r in rows if r.doc_id == 13] == [(1, 1)] * 2
    assert count_pieces(odd_docs.limit(0), tokenizer_path()).count() == 0
