"""Documents linked by the Jaccard similarity of their word shingles, without comparing all pairs.

The join treats sets by size. Small sets are listed under all their subsets of
the sizes that a similar set must share. For large sets that would be too many:
they are entered in the inverted lists of single shingles, and only in those of
their rarest ones, as many as two similar sets cannot all differ in. A passage
that many documents share is frequent, so it makes no long lists. Either way,
similar sets meet in a list. The size from which inverted lists are cheaper is
computed from both costs.

Long lists are not expanded into pairs. Every member is compared with the
list's first one; members that this links need no comparison among each other,
and only the others are compared with the rest of their list.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cirrus.llm.tables import broadcast_up_to, materialize, read_corpus
from cirrus.llm.tokens import slices
from cirrus.llm.words import find_words, mix
from cirrus.operators.components import connected_components

SKETCH_WORDS = 8
SEEN_BITS = 20
SLICE_BYTES = 16 << 20
SIGNATURE = "doc_id long, n long, set_a long, set_b long, sketch array<long>, fine array<long>, keys array<long>"


@dataclass(frozen=True)
class Likeness:
    """Shingles of ``width`` words; sets are similar if ``den`` x shared >= ``num`` x all of both."""

    width: int = 5
    num: int = 80
    den: int = 100

    def most_apart(self, sizes: int) -> int:
        """How many elements two similar sets with ``sizes`` elements in total can differ in."""
        return (self.den - self.num) * sizes // (self.den + self.num)

    def least_shared(self, a: int, b: int) -> int:
        """How many elements similar sets of two sizes share at least."""
        return -(-self.num * (a + b) // (self.den + self.num))

    def largest_partner(self, n: int) -> int:
        """The largest size of a set similar to one of ``n`` elements."""
        return self.den * n // self.num


class Lists:
    """Under which keys a set is listed."""

    def __init__(self, like: Likeness, scan_cost: int = 4):
        self.like = like
        self.small = 0
        while self.subset_cost(self.small + 1) <= scan_cost * self.n_rarest(self.small + 1):
            self.small += 1

    def subset_sizes(self, n: int, largest: int) -> set[int]:
        """Sizes of the subsets that a set of ``n`` shares with similar sets of up to ``largest`` elements."""
        others = range(-(-self.like.num * n // self.like.den), min(self.like.largest_partner(n), largest) + 1)
        return {min(self.like.least_shared(n, m), n, m) for m in others}

    def subset_cost(self, n: int) -> int:
        """Keys of a small set."""
        return sum(math.comb(n, size) for size in self.subset_sizes(n, n + n))

    def n_rarest(self, n: int) -> int:
        """How many of its rarest shingles a set of ``n`` is listed under, to meet all similar sets that are large.

        Sets that share ``k`` elements share one of the first ``n - k + 1`` in any common order.
        """
        least = -(-self.like.num * n // self.like.den)
        if n <= self.small:
            least = max(least, self.small + 1)
        return 0 if least > self.like.largest_partner(n) else n - self.like.least_shared(n, least) + 1

    def keys(self, values: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Keys of a set, given as ascending, evenly spread 64-bit numbers; ``seen`` counts sets by a shingle's first bits."""
        n = len(values)
        if not n:
            return np.empty(0, np.uint64)
        rarest = np.lexsort((values, seen[_bucket(values)]))[: self.n_rarest(n)]
        found = [mix(values[rarest])]
        if n <= self.small:
            sums = []
            for size in self.subset_sizes(n, self.small):
                for chosen in itertools.combinations(mix(values).tolist(), size):
                    sums.append((sum(chosen) + size) % 2**64)
            found.append(mix(np.array(sums, np.uint64) ^ np.uint64(1)))
        return np.concatenate(found)


def _bucket(values: np.ndarray) -> np.ndarray:
    """The first ``SEEN_BITS`` bits of each number."""
    return (values >> np.uint64(64 - SEEN_BITS)).astype(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text, the hashes of its distinct shingles in ascending order.

    Words are runs outside ASCII white space, lower-cased A-Z. A text of fewer words has
    one shingle with all of them; one without words, or null, has none.
    """
    words = find_words(texts)
    hashes, bounds = words.hashes(), words.bounds
    sizes = np.diff(bounds)
    rolled = np.zeros(len(hashes), np.uint64)
    for i in range(width):
        rolled[: len(hashes) - i] = mix(rolled[: len(hashes) - i] + hashes[i:] + np.uint64(i + 1))
    out = []
    for first, n in zip(bounds.tolist(), sizes.tolist()):
        if n >= width:
            out.append(np.unique(rolled[first : first + n - width + 1]))
        else:
            whole = np.zeros(min(n, 1), np.uint64)
            for i in range(n):
                whole = mix(whole + hashes[first + i] + np.uint64(i + 1))
            out.append(mix(whole + np.uint64(n)) if n else whole)
    return out


def _sketch(values: np.ndarray, n_words: int = SKETCH_WORDS) -> np.ndarray:
    """One bit per hash bucket: whether the set has an odd number of elements there.

    Two sets differ in at least as many elements as their sketches differ in bits. A sketch of
    twice the length turns into a shorter one when its halves are combined by exclusive or.
    """
    odd = np.bincount((mix(values) % np.uint64(64 * n_words)).astype(np.int64), minlength=64 * n_words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _fine_sketch(values: np.ndarray) -> np.ndarray:
    """A sketch with two to four bits per element, in a power of two of 64-bit words."""
    return _sketch(values, max(SKETCH_WORDS, 1 << (len(values) // 32).bit_length()))


def times_seen(docs: DataFrame, like: Likeness, blocks: int = 64) -> np.ndarray:
    """In how many rows of ``docs`` the shingles of each of 2 ** ``SEEN_BITS`` buckets occur.

    This orders shingles from rare to frequent. Sharing a bucket only makes a rare one look more
    frequent, which costs time but loses no link. The table has the same size for any corpus.
    """

    def count(batches):
        seen = np.zeros(2**SEEN_BITS, np.int64)
        for part in (p for batch in batches for p in slices(batch, "text", SLICE_BYTES)):
            found = np.concatenate([np.empty(0, np.uint64), *shingle_sets(part.column("text"), like.width)])
            seen += np.bincount(_bucket(found), minlength=2**SEEN_BITS)
        cut = [block.tobytes() for block in np.split(seen.astype(np.uint32), blocks)]
        yield pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int32()), pa.array(cut)], names=["block", "seen"])

    def add_up(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, seen in zip(batch.column("block").to_pylist(), batch.column("seen")):
                sums[block] = sums.get(block, 0) + np.frombuffer(seen.as_buffer(), np.uint32).astype(np.uint64)
        packed = pa.array([s.tobytes() for s in sums.values()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), packed], names=["block", "seen"])

    schema = "block int, seen binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add_up, schema).collect()
    out = np.zeros((blocks, 2**SEEN_BITS // blocks), np.uint64)
    for r in rows:
        out[r.block] = np.frombuffer(r.seen, np.uint64)
    return out.ravel()


def signatures(docs: DataFrame, like: Likeness) -> DataFrame:
    """Per row of ``docs``: its set's size, two checksums, a short and a fine sketch and the keys it is listed under."""
    seen = times_seen(docs, like)

    def run(batches):
        lists = Lists(like)
        for part in (p for batch in batches for p in slices(batch, "text", SLICE_BYTES)):
            sets = shingle_sets(part.column("text"), like.width)
            keys = [lists.keys(s, seen).view(np.int64) for s in sets]
            flat = np.concatenate(keys) if keys else np.empty(0, np.int64)
            ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            sketches = np.concatenate([_sketch(s) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([mix(s ^ np.uint64(1)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, len(sketches) + 1, SKETCH_WORDS, dtype=np.int32)), pa.array(sketches)),
                    pa.array([_fine_sketch(s) for s in sets], pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                names=["doc_id", "n", "set_a", "set_b", "sketch", "fine", "keys"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, SIGNATURE)


def _verified(pairs: DataFrame, fine: DataFrame, docs: DataFrame, like: Likeness, max_broadcast: int) -> DataFrame:
    """The pairs whose sets are similar: by their fine sketches, then by their full shingle sets."""
    pairs = materialize(pairs, "similar-pairs")
    for end in ("a", "b"):
        pairs = pairs.join(fine.select(F.col("doc_id").alias(end), F.struct("n", "fine").alias(f"{end}_set")), end)
    pairs = materialize(pairs.filter(_fine_sketches_agree(like, "a_set", "b_set")).select("a", "b"), "similar-candidates")
    wanted = materialize(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "similar-documents")

    def run(batches):
        for part in (p for batch in batches for p in slices(batch, "text", SLICE_BYTES)):
            sets = [s.view(np.int64) for s in shingle_sets(part.column("text"), like.width)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"]
            )

    chosen = docs.select("doc_id", "text").join(broadcast_up_to(wanted, max_broadcast), "doc_id", "left_semi")
    sets = materialize(chosen.mapInArrow(run, "doc_id long, shingles array<long>"), "similar-sets")
    joined = pairs.join(sets.withColumnsRenamed({"doc_id": "a", "shingles": "x"}), "a").join(
        sets.withColumnsRenamed({"doc_id": "b", "shingles": "y"}), "b"
    )
    shared = F.size(F.array_intersect("x", "y"))
    similar = like.den * shared >= like.num * (F.size("x") + F.size("y") - shared)
    return materialize(joined.filter(similar).select("a", "b").distinct(), "similar-links")


def _may_be_similar(like: Likeness, a: str, b: str) -> Column:
    """False only for sets that cannot be similar, judged by sizes and sketches."""
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    apart = sum(
        (F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0)
    )
    return (like.den * small >= like.num * large) & (
        apart * (like.den + like.num) <= (like.den - like.num) * (small + large)
    )


def _fine_sketches_agree(like: Likeness, a: str, b: str) -> Column:
    """False only for sets that cannot be similar, judged by fine sketches of any two lengths."""
    x, y = F.col(f"{a}.fine"), F.col(f"{b}.fine")
    length = F.least(F.size(x), F.size(y))

    def shortened(sketch: Column) -> Column:
        halves = F.zip_with(F.slice(sketch, F.lit(1), length), F.slice(sketch, length + 1, length), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(sketch) == length, sketch).when(F.size(sketch) == 2 * length, halves)

    bits = F.zip_with(shortened(x), shortened(y), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    apart = F.aggregate(bits, F.lit(0), lambda n, more: n + more)
    most = (like.den - like.num) * (F.col(f"{a}.n") + F.col(f"{b}.n"))
    return F.coalesce(apart * (like.den + like.num) <= most, F.lit(True))


def similar_groups(docs: DataFrame, like: Likeness = Likeness(), max_broadcast: int = 2_000_000) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    A component holds all documents that chains of similar pairs connect; its id is the
    smallest ``doc_id``. Documents without words are linked with nothing. Rows with equal
    ids count as one document, and rows without an id, which stay apart, have no component.
    Up to ``max_broadcast`` numbers of copies, or document ids when texts are read again, are
    sent to all executors; beyond that the same joins are shuffled.
    """
    numbered = signatures(docs, like).withColumn("row", F.monotonically_increasing_id())
    found = materialize(numbered, "similar-signatures")
    same = ["n", "set_a", "set_b"]
    real = found.filter("n > 0 and doc_id is not null")
    firsts = real.groupBy(*same).agg(F.min(F.struct("doc_id", "row")).alias("first"))
    copies = real.select("doc_id", "row", *same).join(materialize(firsts, "similar-exact"), same).filter("row != first.row")
    copies = materialize(copies.select("row", "doc_id", F.col("first.doc_id").alias("first")), "similar-copies")

    # From here on, one row stands for all with the same set. The others are left out by their
    # numbers, so that the long key arrays need not be shuffled to find them.
    single = real.join(broadcast_up_to(copies.select("row"), max_broadcast), "row", "left_anti")
    listed = single.select("doc_id", F.explode("keys").alias("key"))
    members = _shared_lists(listed)
    fine = single.select("doc_id", "n", "fine")
    about = single.select("doc_id", F.struct("n", "sketch").alias("set"))

    def described(table: DataFrame, column: str) -> DataFrame:
        return table.join(about.withColumnsRenamed({"doc_id": column, "set": f"{column}_set"}), column)

    stars = members.filter("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    stars = described(described(stars, "a"), "b").filter(_may_be_similar(like, "a_set", "b_set")).select("a", "b")
    links = _verified(stars.distinct(), fine, docs, like, max_broadcast)

    labels = connected_components(links)
    placed = members.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.withColumn("label", F.coalesce("label", "doc_id"))
    mixed = placed.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    mixed = mixed.join(placed.filter("doc_id = hub").select("key", F.col("label").alias("hub_label")).distinct(), "key")
    open_lists = described(placed.join(mixed.filter("low != high"), "key").select("key", "doc_id", "label", "hub", "hub_label"), "doc_id")
    open_lists = materialize(open_lists, "similar-open-lists")
    others = open_lists.filter("label != hub_label").select(
        "key", F.col("doc_id").alias("a"), F.col("label").alias("a_label"), F.col("doc_id_set").alias("a_set")
    )
    rest = open_lists.filter("doc_id != hub").select(
        "key", F.col("doc_id").alias("b"), F.col("label").alias("b_label"), F.col("doc_id_set").alias("b_set"),
        (F.col("label") == F.col("hub_label")).alias("with_hub"),
    )
    late = others.join(rest, "key").filter("a_label != b_label and (with_hub or a < b)")
    late = late.filter(_may_be_similar(like, "a_set", "b_set")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = _verified(late.distinct(), fine, docs, like, max_broadcast)

    every = links.union(more).union(copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    labels = connected_components(every).withColumnsRenamed({"node": "doc_id", "label": "component_id"})
    return found.select("doc_id", F.col("n").alias("n_shingles")).join(labels, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _shared_lists(listed: DataFrame) -> DataFrame:
    """Members of all lists with two documents or more: ``key``, ``doc_id`` and the list's first document ``hub``."""
    whole = Window.partitionBy("key")
    ends = listed.withColumn("hub", F.min("doc_id").over(whole)).withColumn("last", F.max("doc_id").over(whole))
    return materialize(ends.filter("hub != last").drop("last").distinct(), "similar-lists")


def _with_own_ids(docs: DataFrame, max_broadcast: int) -> DataFrame:
    """Rows of ``docs`` as ``doc``, with their ``text`` and a ``doc_id`` that no two different texts share.

    It is the row's own id, or a hash above all usual ids where that is missing or stands for several texts.
    """
    content = F.xxhash64("text")
    texts = docs.filter("doc_id is not null").groupBy(F.col("doc_id").alias("shared_id")).agg(
        F.min(content).alias("low"), F.max(content).alias("high")
    )
    shared = materialize(texts.filter("low != high").select("shared_id"), "similar-shared-ids")
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc"))
    rows = rows.join(broadcast_up_to(shared, max_broadcast), F.col("doc.doc_id") == F.col("shared_id"), "left")
    hashed = F.xxhash64("doc.doc_id", "doc.text").bitwiseAND(2**62 - 1).bitwiseOR(2**62)
    usual = F.col("doc.doc_id").isNotNull() & F.col("shared_id").isNull()
    return rows.select("doc", "doc.text", F.when(usual, F.col("doc.doc_id").cast("long")).otherwise(hashed).alias("doc_id"))


def keep_one_of_each(docs: DataFrame, like: Likeness = Likeness(), max_broadcast: int = 2_000_000) -> DataFrame:
    """``docs`` without near copies: one row of each group of similar documents stays.

    It is the one with the smallest id. Rows without an id, and those whose id
    stands for several texts, stay only if their group has no other.
    """
    rows = _with_own_ids(docs, max_broadcast)
    groups = similar_groups(rows.select("doc_id", "text"), like, max_broadcast).filter("n_shingles > 0")
    copied = groups.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
    copied = copied.filter("first < doc_id or n > 1").select("doc_id", (F.col("first") == F.col("doc_id")).alias("stays"))
    copied = materialize(copied, "similar-dropped")
    kept = rows.join(broadcast_up_to(copied.select("doc_id"), max_broadcast), "doc_id", "left_anti").select("doc.*")
    repeated = copied.filter("stays").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = rows.join(broadcast_up_to(repeated, max_broadcast), "doc_id", "left_semi").groupBy("doc_id").agg(F.first("doc").alias("doc"))
    return kept.union(once.select("doc.*"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_groups(read_corpus(spark, base_dir, "documents"), Likeness(width=4, num=85))
