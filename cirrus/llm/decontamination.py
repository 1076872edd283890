"""Finding benchmark questions and answers inside documents.

Every run of ten words of a benchmark item is a passage to find. One Aho-Corasick
automaton reads the documents' words once and finds where a passage may be; a
table of all passages settles it. Matches are mapped back to places in the original
text. Words and passages are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cirrus.llm.tables import materialize, read_corpus
from cirrus.llm.tokens import slices
from cirrus.llm.words import Words, find_words, mix

# ASCII characters other than digits and letters.
NOT_WORD = bytes(b for b in range(128) if not chr(b).isalnum())
DIGITS = 3
SCAN_WORDS = 1 << 20
SLICE_BYTES = 8 << 20
HITS = "array<struct<start:long,end:long,first_word:long,n_words:long>>"


@dataclass
class Passages:
    """What to search for: benchmark windows, and whole items that are shorter.

    The automaton knows words by number, written as ``DIGITS`` characters each. It holds
    the short items and, of the windows, only blocks of ``block`` words spaced so that every window
    contains one; ``windows`` are the sorted hashes of all windows, which decide after a block was found.
    ``owners[first[k] : first[k + 1]]`` are the items of passage ``k``: the windows, then the short items.
    """

    automaton: ahocorasick.Automaton
    vocabulary: np.ndarray
    windows: np.ndarray
    window: int
    block: int
    short_words: np.ndarray
    first: np.ndarray
    owners: np.ndarray

    def numbers(self, words: Words) -> np.ndarray:
        """The number of every word; 0 for those that no item has."""
        hashes = words.hashes()
        at = np.searchsorted(self.vocabulary, hashes)
        known = self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == hashes if len(self.vocabulary) else np.zeros(len(hashes), bool)
        return np.where(known, at + 1, 0).astype("<u4")


def _as_text(numbers: np.ndarray) -> str:
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :DIGITS].tobytes().decode("latin-1")


def _window_hashes(numbers: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    out = np.zeros(len(starts), np.uint64)
    for i in range(window):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + numbers[starts + i])
    return out


def build_passages(items: list[tuple[object, str | None]], window: int, short: bool = True) -> Passages:
    """All windows of the items, and items of fewer words if ``short`` is set. An item without words has no passage."""
    found = find_words(pa.array([text for _, text in items], pa.string()), NOT_WORD)
    block = min(3, window)
    hashes = found.hashes()
    out = Passages(ahocorasick.Automaton(ahocorasick.STORE_INTS), np.unique(hashes), np.zeros(0, np.uint64), window, block, *[np.zeros(0, np.int64)] * 3)
    numbers = out.numbers(found)
    bounds = found.bounds
    item_of = np.repeat(np.arange(len(items), dtype=np.int32), np.diff(bounds))
    starts = np.flatnonzero(np.arange(len(numbers)) + window <= bounds[1:][item_of])
    out.windows, place = np.unique(_window_hashes(numbers, starts, window), return_inverse=True)
    owners = item_of[starts]

    text = _as_text(numbers)
    lengths = np.diff(bounds)
    place_in_item = np.arange(len(numbers)) - bounds[:-1][item_of]
    spaced = (place_in_item % (window - block + 1) == 0) & (place_in_item + block <= lengths[item_of]) & (lengths[item_of] >= window)
    for i in np.flatnonzero(spaced).tolist():
        out.automaton.add_word(text[i * DIGITS : (i + block) * DIGITS], 0)
    whole: dict[str, int] = {}
    holders = []
    for i in np.flatnonzero((lengths > 0) & (lengths < window)).tolist() if short else []:
        pattern = text[bounds[i] * DIGITS : bounds[i + 1] * DIGITS]
        holders.append((whole.setdefault(pattern, len(whole)), i))
    for pattern, k in whole.items():
        # Odd values also stand for a block.
        out.automaton.add_word(pattern, 2 * (k + 1) + (out.automaton.get(pattern, 1) == 0))
    out.short_words = np.array([len(p) // DIGITS for p in whole], np.int64)
    place = np.concatenate([place, np.array([k for k, _ in holders], np.int64) + len(out.windows)])
    owners = np.concatenate([owners, np.array([i for _, i in holders], np.int32)])
    order = np.argsort(place, kind="stable")
    out.owners = owners[order]
    out.first = np.searchsorted(place[order], np.arange(len(out.windows) + len(whole) + 1))
    if len(out.automaton):
        out.automaton.make_automaton()
    return out


def _matches(words: Words, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and passage of every occurrence inside one of the texts."""
    numbers = passages.numbers(words)
    blocks, starts, found = [], [], []
    for at in range(0, len(numbers) if len(passages.automaton) else 0, SCAN_WORDS):
        for end, value in passages.automaton.iter(_as_text(numbers[at : at + SCAN_WORDS + passages.window])):
            if (end + 1) % DIGITS == 0:
                last = at + end // DIGITS
                if value < 2 or value % 2:
                    blocks.append(last - passages.block + 1)
                if value >= 2:
                    starts.append(last - passages.short_words[value // 2 - 1] + 1)
                    found.append(value // 2 - 1)
    near = np.unique(np.array(blocks, np.int64))[:, None] - np.arange(passages.window - passages.block + 1)
    near = np.unique(near[(near >= 0) & (near + passages.window <= len(numbers))])
    hashes = _window_hashes(numbers, near, passages.window)
    place = np.searchsorted(passages.windows, hashes)
    real = passages.windows[np.minimum(place, len(passages.windows) - 1)] == hashes if len(passages.windows) else np.zeros(len(near), bool)
    start = np.concatenate([near[real], np.array(starts, np.int64)])
    passage = np.concatenate([place[real], np.array(found, np.int64) + len(passages.windows)])
    size = np.concatenate([np.full(real.sum(), passages.window), passages.short_words[np.array(found, np.int64)]])
    inside = start + size <= words.bounds[np.searchsorted(words.bounds, start, side="right")]
    return start[inside], size[inside], passage[inside]


def _code_points(data: bytes, places: np.ndarray) -> np.ndarray:
    """Code points before each byte place of a UTF-8 text."""
    starts = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
    return np.concatenate([[0], np.cumsum(starts)])[places]


def _search(words: Words, passages: Passages) -> dict[int, tuple[list[dict], np.ndarray]]:
    """Per text with matches: merged runs of hit words, and the numbers of the items found."""
    start, size, passage = _matches(words, passages)
    out = {}
    text = np.searchsorted(words.bounds, start, side="right") - 1
    order = np.argsort(text, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(text[order])) + 1) if len(order) else []:
        i = int(text[part[0]])
        at, base = words.bounds[i], words.text_start[i]
        depth = np.zeros(words.bounds[i + 1] - at + 1, np.int64)
        np.add.at(depth, start[part] - at, 1)
        np.add.at(depth, start[part] + size[part] - at, -1)
        hit = np.diff(np.cumsum(depth) > 0, prepend=False)
        first, stop = np.flatnonzero(hit).reshape(-1, 2).T
        data = words.data[base : words.text_start[i + 1]]
        begin = _code_points(data, words.start[at + first] - base)
        end = _code_points(data, words.end[at + stop - 1] - base)
        rows = zip(begin.tolist(), end.tolist(), first.tolist(), (stop - first).tolist())
        owners = [passages.owners[passages.first[k] : passages.first[k + 1]] for k in np.unique(passage[part])]
        out[i] = [dict(zip(("start", "end", "first_word", "n_words"), r)) for r in rows], np.unique(np.concatenate(owners))
    return out


def find_items(
    docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, window: int = 10, max_bytes: int = 16 << 20,
    short: bool = True,
) -> DataFrame:
    """The columns ``keep`` of ``docs``, by default all, as one struct column ``doc``, with ``n_words``, the ``hits`` and the ``items`` found.

    ``hits`` are runs of hit words: their place in the text (code points, end
    exclusive) and among its words. ``items`` are distinct item ids as sorted strings.
    Null texts have no words; items without an id add hits but are not listed.
    Items of fewer than ``window`` words are searched for whole, or not at all unless ``short`` is set.
    The benchmark is read in groups of about ``max_bytes`` of text, one automaton
    each; usually there is one group. More are fetched, searched and released one after the other.
    """
    spark = docs.sparkSession
    kept = [f"`{c}`" for c in keep or docs.columns]
    rows = docs.select(F.struct(*kept).alias("doc"), F.col("text"), F.lit(0).cast("long").alias("n_words"),
                       F.array().cast(HITS).alias("hits"), F.array().cast("array<string>").alias("items"))
    *earlier, last = _groups(benchmark, max_bytes)
    for group in earlier:
        items = spark.sparkContext.broadcast(_fetched(group))
        rows = materialize(_searched(rows, items, window, short), "benchmark-hits")
        items.destroy()
    return _searched(rows, spark.sparkContext.broadcast(_fetched(last)), window, short, keep_text=False)


def _groups(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """The benchmark's items in groups of at most ``max_bytes`` and one item; at least one group, which may be empty.

    Items are dealt to as many parts as there are groups to expect, and parts that got too much are cut.
    """
    size = F.greatest(F.coalesce(F.octet_length("text"), F.lit(0)), F.lit(1)).cast("long")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text", size.alias("size"))
    n_bytes = items.agg(F.sum("size")).first()[0] or 0
    if n_bytes <= max_bytes:
        return [items]
    part = F.pmod(F.monotonically_increasing_id(), F.lit(-(-n_bytes // max_bytes)))
    numbered = items.withColumn("row", F.monotonically_increasing_id()).withColumn("part", part)
    before = F.sum("size").over(Window.partitionBy("part").orderBy("row")) - F.col("size")
    numbered = materialize(numbered.withColumn("cut", F.floor(before / max_bytes)), "benchmark-groups")
    found = numbered.select("part", "cut").distinct().collect()
    return [numbered.filter((F.col("part") == g.part) & (F.col("cut") == g.cut)) for g in found]


def _fetched(group: DataFrame) -> list[tuple[str | None, str | None]]:
    """Ids and texts of one group."""
    return [(r.item_id, r.text) for r in group.select("item_id", "text").collect()]


def _merged(old: list[dict], new: list[dict]) -> list[dict]:
    """Two lists of runs as one, with overlapping and adjacent runs joined."""
    out: list[dict] = []
    for r in sorted([*old, *new], key=lambda r: r["first_word"]):
        if out and r["first_word"] <= out[-1]["first_word"] + out[-1]["n_words"]:
            last = out[-1]
            stop = max(last["first_word"] + last["n_words"], r["first_word"] + r["n_words"])
            out[-1] = last | {"end": max(last["end"], r["end"]), "n_words": stop - last["first_word"]}
        else:
            out.append(r)
    return out


def _searched(rows: DataFrame, items, window: int, short: bool, keep_text: bool = True) -> DataFrame:
    """``rows`` with the matches of one group of items added."""
    names = [c for c in rows.columns if keep_text or c != "text"]

    def run(batches):
        names_of = [item for item, _ in items.value]
        passages = build_passages(items.value, window, short)
        for part in (p for batch in batches for p in slices(batch, "text", SLICE_BYTES)):
            words = find_words(part.column("text"), NOT_WORD)
            hits, found = part.column("hits").to_pylist(), part.column("items").to_pylist()
            for i, (new, ids) in _search(words, passages).items():
                hits[i] = _merged(hits[i], new)
                found[i] = sorted({*found[i], *(names_of[n] for n in ids if names_of[n] is not None)})
            new = {
                "n_words": pa.array(np.diff(words.bounds)),
                "hits": pa.array(hits, part.schema.field("hits").type),
                "items": pa.array(found, part.schema.field("items").type),
            }
            yield pa.RecordBatch.from_arrays([new.get(c, part.column(c)) for c in names], names=names)

    return rows.mapInArrow(run, rows.select(*names).schema)


def n_hit_words(hits: Column) -> Column:
    """How many words the runs cover."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, r: n + r["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any ten-word passage of the benchmark, unchanged.

    Shorter items, such as answers of one word, are also found in texts that have nothing to do with the benchmark.
    """
    return find_items(docs, benchmark, short=False).filter(F.size("hits") == 0).select("doc.*")


def contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's hit words and the benchmark items found in it."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read_corpus(spark, base_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc.doc_id", "n_words", n_hit_words(F.col("hits")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "hits",
    )
