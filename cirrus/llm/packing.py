"""Packing documents into sequences of a fixed number of tokens with little padding.

Documents are cut into pieces, and pieces are dealt to sequences by multiway
Karmarkar-Karp differencing: the two most uneven partial partitions are merged,
the fullest sequences of one with the emptiest of the other, until one
partition is left. If its fullest sequence is over capacity, the number of
sequences rises and the pieces are dealt again.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from cirrus.llm.tables import read_corpus
from cirrus.llm.tokens import encode_with_end, slices, tokenizer_path

SLICE_BYTES = 2 << 20
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def deal(sizes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Split ``sizes`` into ``n`` sets of nearly equal sums: the set of each size, and the sums."""
    heap, links, made = [], [], len(sizes)
    for i, size in enumerate(sizes.tolist()):
        sums, sets = np.zeros(n, np.int64), np.full(n, -1)
        sums[0], sets[0] = size, i
        heap.append((-size, i, sums, sets))
    heapq.heapify(heap)
    for turn in range(len(sizes) - 1):
        _, _, sums, sets = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        sums, others = sums + more[::-1], others[::-1]
        both = np.flatnonzero((sets >= 0) & (others >= 0))
        union = np.arange(made, made + len(both))
        links.append((sets[both], others[both], union))
        made += len(both)
        sets = np.where(sets >= 0, sets, others)
        sets[both] = union
        order = np.argsort(-sums, kind="stable")
        sums, sets = sums[order], sets[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), len(sizes) + turn, sums, sets))
    _, _, sums, sets = heap[0]
    of = np.empty(made, np.int64)
    of[sets[sets >= 0]] = np.flatnonzero(sets >= 0)
    for one, other, union in reversed(links):
        of[one] = of[other] = of[union]
    return of[: len(sizes)], sums


def fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece, none over ``capacity``, in as few near-equal sequences as differencing finds."""
    n = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        of, sums = deal(sizes, n)
        if sums.max() <= capacity:
            return of
        n += max(1, n // 200)


def _cut(bounds: np.ndarray, capacity: int, max_piece: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and length of every piece: whole sequences first, the rest in pieces of ``max_piece``."""
    sizes = np.diff(bounds)
    full = sizes // capacity
    short = -(-(sizes % capacity) // max_piece)
    doc = np.repeat(np.arange(len(sizes)), full + short)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(full + short) - full - short, full + short)
    start = np.minimum(nth, full[doc]) * capacity + np.maximum(nth - full[doc], 0) * max_piece
    return doc, start, np.minimum(sizes[doc] - start, np.where(nth < full[doc], capacity, max_piece))


def pack(
    docs: DataFrame, path: str, end_id: int, capacity: int = 2048, max_piece: int = 512, group: int = 256
) -> DataFrame:
    """One row per piece of every document: where its tokens lie in the document and in its sequence.

    ``docs`` needs ``doc_id`` and ``text``; a null text is an empty one, of which
    only ``end_id`` is left. Repeated rows are packed as documents of their own.
    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit integers.
    Nothing is shuffled: each task packs what it reads, in groups of about
    ``group`` sequences, and numbers its sequences from its partition's number. A task holds
    a few MB of text at a time, or one longer text whole, whose tokens are made part by part.
    """

    def run(batches):
        next_id = TaskContext.get().partitionId() << 40
        for part in (p for batch in batches for p in slices(batch, "text", SLICE_BYTES)):
            ids, bounds = encode_with_end(part.column("text"), path, end_id)
            doc, start, length = _cut(bounds, capacity, max_piece)
            sequence = np.empty(len(doc), np.int64)
            whole = length == capacity
            sequence[whole] = next_id + np.arange(whole.sum())
            next_id += int(whole.sum())
            rest = np.flatnonzero(~whole)
            n_groups = max(1, round(int(length[rest].sum()) / (capacity * group)))
            for some in np.array_split(rest, n_groups):
                if len(some):
                    of = fit(length[some], capacity)
                    sequence[some] = next_id + of
                    next_id += int(of.max()) + 1
            order = np.argsort(sequence, kind="stable")
            before = np.cumsum(length[order]) - length[order]
            first = np.concatenate([[True], np.diff(sequence[order]) > 0])
            offset = np.empty(len(doc), np.int64)
            offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
            data = memoryview(ids.astype("<u4").tobytes())
            at = (bounds[doc] + start) * 4
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(doc)).cast(pa.int64()),
                    pa.array(start),
                    pa.array(length),
                    pa.array([data[a : a + n] for a, n in zip(at.tolist(), (length * 4).tolist())], pa.binary()),
                    pa.array(np.diff(bounds)[doc]),
                    pa.array(sequence),
                    pa.array(offset),
                ],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, each piece with a checksum in place of its tokens."""
    pieces = pack(read_corpus(spark, base_dir, "documents"), tokenizer_path(), end_id=1)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
