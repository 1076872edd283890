"""Finding and collapsing periodic runs: stretches of text that say the same words over and over.

A suffix automaton of the words knows, for every ending, where each of its
suffixes ended last. These places are kept as colours of paths in the
automaton's link tree: reading a word colours the path from its state to the
root, in the way of a link-cut tree, and meets the segments of earlier colours.
A segment whose longest suffix reaches back to its previous occurrence or
further is a square, and it is the end of a run if the next word breaks the period.

Only words that can lie in a run enter the automaton: within a run of at least
24 words and three periods, all windows of 8 words occur twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from cirrus.llm.tokens import slices
from cirrus.llm.words import mix

PERIODS = 3
RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class SuffixStates:
    """The suffix automaton of a word sequence: each state's longest suffix and its link to the next shorter one."""

    def __init__(self, words: list[int]):
        self.size, self.link, self.prefixes = [0, 0], [0, 0], []
        steps: list[dict[int, int]] = [{}, {}]
        last = 1
        for word in words:
            state = len(steps)
            steps.append({})
            self.size.append(self.size[last] + 1)
            self.link.append(1)
            at = last
            while at and word not in steps[at]:
                steps[at][word] = state
                at = self.link[at]
            if at:
                to = steps[at][word]
                if self.size[to] != self.size[at] + 1:
                    to = self._split(steps, at, word, to)
                self.link[state] = to
            self.prefixes.append(state)
            last = state

    def _split(self, steps: list[dict[int, int]], at: int, word: int, old: int) -> int:
        """A new state for those suffixes of ``old`` that are not longer than one word past ``at``."""
        new = len(steps)
        steps.append(dict(steps[old]))
        self.size.append(self.size[at] + 1)
        self.link.append(self.link[old])
        self.link[old] = new
        while at and steps[at].get(word) == old:
            steps[at][word] = new
            at = self.link[at]
        return new


class ColouredPaths:
    """Paths of one colour in a tree, each held in a splay tree ordered by depth, as in a link-cut tree.

    State 0 stands for no state. A path's colour is kept at the root of its splay tree.
    """

    def __init__(self, parents: list[int]):
        self.up = list(parents)
        self.above, self.below = [0] * len(parents), [0] * len(parents)
        self.colour = [-1] * len(parents)

    def _rotate(self, x: int, y: int, is_top: bool) -> None:
        """Put ``x`` in the place of ``y``, the node over it in their splay tree."""
        up, above, below = self.up, self.above, self.below
        z = up[y]
        if above[y] == x:
            inner = above[y] = below[x]
            below[x] = y
        else:
            inner = below[y] = above[x]
            above[x] = y
        if inner:
            up[inner] = y
        up[y], up[x] = x, z
        if is_top:
            self.colour[x] = self.colour[y]
        elif above[z] == y:
            above[z] = x
        else:
            below[z] = x

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        up, above, below = self.up, self.above, self.below
        while (y := up[x]) and (above[y] == x or below[y] == x):
            z = up[y]
            if not z or (above[z] != y and below[z] != y):
                self._rotate(x, y, True)
                return
            top = up[z]
            is_top = not top or (above[top] != z and below[top] != z)
            if (above[y] == x) == (above[z] == y):
                self._rotate(y, z, is_top)
                self._rotate(x, y, is_top)
            else:
                self._rotate(x, y, False)
                self._rotate(x, z, is_top)

    def recolour(self, state: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from ``state`` to the root; returns its former segments as lowest state and colour."""
        found, lower, x = [], 0, state
        while x:
            self._splay(x)
            before = self.colour[x]
            if before >= 0:
                found.append((x, before))
            if self.below[x]:
                self.colour[self.below[x]] = before
            self.below[x] = lower
            lower, x = x, self.up[x]
        self._splay(state)
        self.colour[state] = colour
        return found


def find_runs(words: list[int], least: int = 24) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs of at least ``least`` words and three periods, by start and period."""
    states = SuffixStates(words)
    paths = ColouredPaths(states.link)
    runs = []
    for end, state in enumerate(states.prefixes):
        for lowest, before in paths.recolour(state, end):
            period, suffix = end - before, states.size[lowest]
            if suffix >= (PERIODS - 1) * period and suffix + period >= least:
                if end + 1 == len(words) or words[end + 1] != words[end + 1 - period]:
                    runs.append((end + 1 - suffix - period, suffix + period, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repetitive_stretches(words: np.ndarray, text_of: np.ndarray, least: int = 24, passes: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of all stretches that may hold runs.

    ``words`` are word numbers, ``text_of`` the text of each word. Every run lies whole in
    one stretch. More ``passes`` leave less, since windows must then recur within a stretch.
    """
    width = max(1, least // PERIODS)
    rolled = mix(words.astype(np.uint64) + np.uint64(1))
    single, n = rolled.copy(), len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    rolled = rolled[:n]
    for i in range(1, width):
        rolled = mix(rolled + single[i : n + i])
    group = np.asarray(text_of, np.int64)
    at = np.flatnonzero(group[:n] == group[width - 1 :])
    start = end = np.empty(0, np.int64)
    for _ in range(passes):
        key = mix(rolled[at] ^ mix(group[at].astype(np.uint64)))
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        repeated = np.zeros(len(at), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        at = at[repeated]
        if not len(at):
            return at, at
        # Windows that overlap or touch within a text make one stretch.
        breaks = np.flatnonzero((np.diff(at) > width) | (np.diff(text_of[at]) != 0))
        start, end = at[np.concatenate([[0], breaks + 1])], at[np.concatenate([breaks, [len(at) - 1]])] + width
        long = end - start >= least
        held = np.repeat(long, np.diff(np.concatenate([[0], breaks + 1, [len(at)]])))
        group = group.copy()
        group[at] = np.repeat(np.arange(len(start)), np.diff(np.concatenate([[0], breaks + 1, [len(at)]])))
        start, end, at = start[long], end[long], at[held]
        if repeated.all() and long.all():
            break
    return start, end


def collapse_runs(docs: DataFrame, least: int = 24) -> DataFrame:
    """Per row of ``docs``, its periodic runs and its text with only the first period of each.

    ``docs`` needs ``doc_id`` and ``text``. Words are runs of characters outside ASCII white space,
    numbered from 0, and equal only in equal case. A run is a stretch of at least ``least`` words and
    three periods that cannot be extended; ``runs`` lists them by start and period. ``collapsed``
    joins the words by single spaces, without those that any run holds after its first period.
    A null text has no words. Repeated rows each give a row. A text is handled whole in one task.
    """

    def run(batches):
        for part in (p for batch in batches for p in slices(batch, "text", 8 << 20)):
            split = pc.ascii_split_whitespace(pc.fill_null(part.column("text"), "").cast(pa.large_string()))
            flat = split.flatten()
            real = pc.not_equal(flat, "")
            bounds = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
            bounds = bounds[split.offsets.to_numpy() - split.offsets[0].as_py()]
            flat = flat.filter(real)
            words = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False)
            text_of = np.repeat(np.arange(len(part)), np.diff(bounds))
            dropped = np.zeros(len(words) + 1, np.int64)
            runs: list[list[dict[str, int]]] = [[] for _ in range(len(part))]
            for start, end in zip(*(x.tolist() for x in repetitive_stretches(words, text_of, least))):
                text = text_of[start]
                for first, length, period in find_runs(words[start:end].tolist(), least):
                    runs[text].append({"start": start + first - bounds[text], "length": length, "period": period})
                    dropped[start + first + period] += 1
                    dropped[start + first + length] -= 1
            kept = np.cumsum(dropped)[:-1] == 0
            ends = np.concatenate([[0], np.cumsum(kept)])[bounds]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat.filter(pa.array(kept)))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").cast(pa.int64()),
                    pa.array(np.diff(bounds)),
                    pa.array(runs, pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))),
                    pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string()),
                ],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, RUNS)


def strongest(runs: Column) -> Column:
    """The run with the most periods, compared exactly; the first of equal ones, null without runs."""
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    return F.aggregate(
        runs, none, lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the strongest one, and digests of all runs and of the collapsed text, per row of ``docs``."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = collapse_runs(docs).withColumn("best", strongest(F.col("runs")))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
