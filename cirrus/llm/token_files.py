"""Token ids in compact files: every id takes as many bits as the vocabulary needs.

A file row is a block of whole documents with the packed ids, their width and
the documents' offsets. A document is read by unpacking only its own bytes,
and its place in the corpus follows from the blocks' sizes.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cirrus.llm.tables import materialize, read_corpus
from cirrus.llm.tokens import encode_with_end, load_tokenizer, slices, tokenizer_path

BLOCKS = "part int, block int, doc_ids array<long>, offsets array<long>, bits int, payload binary"


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` as consecutive big-endian numbers of ``bits`` bits, filled up to a whole byte."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    places = np.arange(bits - 1, -1, -1, dtype=np.uint32)
    return np.packbits(((ids[:, None] >> places) & 1).astype(np.uint8)).tobytes()


def unpack_bits(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a payload; other bytes are not touched."""
    if bits == 16:
        return np.frombuffer(payload, ">u2", stop - start, start * 2).astype(np.uint32)
    first = start * bits // 8
    own = np.frombuffer(payload, np.uint8, -(-stop * bits // 8) - first, first)
    flat = np.unpackbits(own)[start * bits - first * 8 :][: (stop - start) * bits].reshape(-1, bits)
    return flat.astype(np.uint32) @ (1 << np.arange(bits - 1, -1, -1, dtype=np.uint32))


def write_blocks(docs: DataFrame, path: str, end_id: int, block_tokens: int = 1 << 20, partitions: int | None = None) -> DataFrame:
    """Blocks of all documents' ids in ascending ``doc_id`` order, each document followed by ``end_id``.

    A null text is an empty one; rows with equal ids stay separate and adjacent,
    rows without an id come first. Blocks hold about ``block_tokens`` ids, or one longer document.
    """
    spark = docs.sparkSession
    bits = max(1, (max(load_tokenizer(path).full.get_vocab_size() - 1, end_id)).bit_length())

    def run(batches):
        part, block = TaskContext.get().partitionId(), 0
        for rows in (p for batch in batches for p in slices(batch, "text")):
            ids, bounds = encode_with_end(rows.column("text"), path, end_id)
            doc_ids = rows.column("doc_id").to_numpy(zero_copy_only=False) if rows.column("doc_id").null_count == 0 else None
            first = 0
            while first < len(rows):
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + block_tokens, "right")) - 1)
                own = doc_ids[first:last] if doc_ids is not None else rows.column("doc_id").slice(first, last - first).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([block], pa.int32()),
                        pa.array([own], pa.list_(pa.int64())),
                        pa.array([bounds[first : last + 1] - bounds[first]], pa.list_(pa.int64())),
                        pa.array([bits], pa.int32()),
                        pa.array([pack_bits(ids[bounds[first] : bounds[last]], bits)], pa.binary()),
                    ],
                    names=["part", "block", "doc_ids", "offsets", "bits", "payload"],
                )
                first, block = last, block + 1

    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, BLOCKS)


def block_starts(blocks: DataFrame) -> DataFrame:
    """Number of ids before each block: sums within a part, on top of the parts before it."""
    sizes = blocks.select("part", "block", F.element_at("offsets", -1).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "block", F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("start"))
    return starts.join(parts, "part").select("part", "block", (F.col("start") + F.col("part_start")).alias("start"))


def read_documents(blocks: DataFrame) -> DataFrame:
    """Every document of the blocks: ``doc_id``, ``start`` in the corpus, ``n_tokens`` and a checksum of its ids."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends, n = row["offsets"], len(row["doc_ids"])
                ids = memoryview(unpack_bits(row["payload"], row["bits"], 0, ends[-1]).astype("<u4").tobytes())
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["block"]] * n, pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1], pa.int64()),
                     pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                    names=["part", "block", "doc_id", "at", "n_tokens", "ids_crc32"],
                )

    read = blocks.mapInArrow(run, "part int, block int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return read.join(block_starts(blocks), ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' ids to block files and read every document back."""
    docs = read_corpus(spark, base_dir, "documents")
    return read_documents(materialize(write_blocks(docs, tokenizer_path(), end_id=2), "token-blocks"))
