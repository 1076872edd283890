"""Compressing vectors to one byte per part: the index of the nearest entry in that part's codebook.

All arithmetic is on whole numbers, so codes do not depend on the order of
additions. Distances are compared after a Walsh-Hadamard transform, which
gathers most of a difference in its first coefficients: entries whose
distance over these is already too large are left out of the rest.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cirrus.llm.tables import broadcast_up_to, materialize, read_corpus

SCALE = 256
LARGEST = 2**20


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, whose length is a power of two, in natural order and without scaling."""
    n = rows.shape[-1]
    half = 1
    while half < n:
        pairs = rows.reshape(*rows.shape[:-1], n // (2 * half), 2, half)
        one, other = pairs[..., 0, :], pairs[..., 1, :]
        rows = np.stack([one + other, one - other], axis=-2).reshape(rows.shape)
        half *= 2
    return rows


@functools.lru_cache
def sequency_order(n: int) -> np.ndarray:
    """Coefficients of a transform of length ``n``, those whose pattern changes sign least often first."""
    return np.argsort((np.diff(walsh_hadamard(np.eye(n, dtype=np.int64))) != 0).sum(axis=1), kind="stable")


def transformed(parts: np.ndarray) -> np.ndarray:
    """Parts padded with zeros to a power of two and transformed, in sequency order.

    Squared distances grow by that length, exactly.
    """
    n = 1 << (parts.shape[-1] - 1).bit_length()
    padded = np.zeros((*parts.shape[:-1], n), np.int64)
    padded[..., : parts.shape[-1]] = parts
    return walsh_hadamard(padded)[..., sequency_order(n)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every transformed part, its nearest entry (the lowest of equally near ones) and their scaled distance."""
    n = parts.shape[1]
    done = max(1, n // 2)
    so_far = np.zeros((len(parts), len(entries)), np.int64)
    for i in range(done):
        so_far += (parts[:, i, None] - entries[None, :, i]) ** 2
    guess = so_far.argmin(axis=1)
    bound = ((parts - entries[guess]) ** 2).sum(axis=1)
    row, entry = np.nonzero(so_far <= bound[:, None])
    distance = so_far[row, entry]
    for i in range(done, n):
        distance += (parts[row, i] - entries[entry, i]) ** 2
        near = distance <= bound[row]
        row, entry, distance = row[near], entry[near], distance[near]
    least = np.full(len(parts), np.iinfo(np.int64).max)
    np.minimum.at(least, row, distance)
    best = np.flatnonzero(distance == least[row])
    _, first = np.unique(row[best], return_index=True)
    return entry[best[first]], least


def _usable(vector: Column) -> Column:
    """Whether a vector is there and has finite components only."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd


def _parts(vectors: pa.Array, n_parts: int, width: int) -> np.ndarray:
    """Whole-number components by vector, part and position; missing ones at the end are 0."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), n_parts * width), np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    out[np.arange(n_parts * width) < sizes[:, None]] = np.clip(values, -LARGEST, LARGEST)
    return out.reshape(len(vectors), n_parts, width)


def _encoded(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared errors by vector and part."""
    codes = np.empty(parts.shape[:2], np.int64)
    errors = np.empty(parts.shape[:2], np.int64)
    entries = transformed(books)
    for p in range(parts.shape[1]):
        codes[:, p], scaled = nearest(transformed(parts[:, p]), entries[p])
        errors[:, p] = scaled // entries.shape[2]
    return codes, errors


def _refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks after one round: every entry becomes the mean, rounded down, of the parts nearest to it.

    Each task adds up its own parts; what reaches the driver is one row per entry.
    """
    n_parts, n_entries, width = books.shape

    def add_up(batches):
        sums = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            parts = _parts(batch.column(0), n_parts, width)
            codes, _ = _encoded(parts, books)
            for p in range(n_parts):
                np.add.at(sums[p], codes[:, p], np.pad(parts[:, p], ((0, 0), (0, 1)), constant_values=1))
        part, entry, at = (x.ravel() for x in np.indices(sums.shape))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, at, sums.ravel())], names=["part", "entry", "at", "total"])

    totals = vectors.select("vector").mapInArrow(add_up, "part long, entry long, at long, total long")
    sums = np.zeros((n_parts, n_entries, width + 1), np.int64)
    for r in totals.groupBy("part", "entry", "at").agg(F.sum("total").alias("total")).collect():
        sums[r.part, r.entry, r.at] = r.total
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)


def compress(
    rows: DataFrame, order: str, vector: str = "embedding", n_parts: int = 16, n_entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Every usable row's ``row``, ``code`` and ``error``, and the codebooks (part, entry, position).

    ``row`` is a struct of all columns but the vector; ``code`` has a byte per part; ``error`` is the
    squared distance to what the code stands for, in units of 1/256 of a component. Rows whose vector
    is null or has null or non-finite components are left out. Codebooks start from the vectors that
    come first by ``order`` (at most 256; nulls last, ties by vector) and are refined in ``rounds``
    passes; fewer rows give fewer entries. Vectors that are too short are filled up with zeros, and
    components beyond 4096 count as 4096, so that distances fit in 64 bits.
    """
    usable = rows.filter(_usable(F.col(vector))).select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != vector]).alias("row"), F.col(vector).alias("vector")
    )
    size = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-size // n_parts)
    first = usable.orderBy(F.col(f"row.{order}").asc_nulls_last(), "vector").limit(n_entries).select("vector").collect()
    start = pa.array([r.vector for r in first], pa.list_(pa.float64()))
    books = _parts(start, n_parts, width).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = _refined(usable, books)

    def encode(batches):
        for batch in batches:
            codes, errors = _encoded(_parts(batch.column("vector"), n_parts, width), books)
            raw = codes.astype(np.uint8).tobytes()
            cut = [raw[i : i + n_parts] for i in range(0, len(raw), n_parts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(cut, pa.binary()), pa.array(errors.sum(axis=1))], names=["row", "code", "error"]
            )

    schema = usable.select("row", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return usable.mapInArrow(encode, schema), books


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all embeddings, with the summed error of each label and a digest of the codebooks."""
    rows, books = compress(read_corpus(spark, base_dir, "embeddings"), order="vec_id")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = materialize(rows.select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    totals = broadcast_up_to(materialize(totals, "label-errors"), 1_000_000)
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
