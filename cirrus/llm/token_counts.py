"""Numbers of word pieces per text, by greedy longest match in linear time.

The vocabulary is a trie. Where the next character has no branch, the failure
link leads to the node that stands for what is left once the longest pieces
are taken off, and the node knows how many those are. So every character is
read once and no piece is ever built.
"""

from __future__ import annotations

import functools
import itertools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from cirrus.llm.tables import read_corpus
from cirrus.llm.tokens import byte_alphabet, slices, tokenizer_path

WORD = regex.compile(r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
END = "\0"


class PieceCounter:
    """Counts the greedy pieces of words over ``vocabulary``, whose word-final pieces end in ``END``."""

    def __init__(self, vocabulary):
        self.next: list[dict[str, int]] = [{}]
        ends = set()
        for piece in vocabulary:
            node = 0
            for c in piece:
                node = self.next[node].setdefault(c, len(self.next))
                if node == len(self.next):
                    self.next.append({})
            ends.add(node)
        ends.discard(0)
        self.fail = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [0]
        while level:
            for node in level:
                for c, child in self.next[node].items():
                    if child in ends:
                        self.fail[child], self.popped[child] = 0, 1
                    else:
                        back, count = self.fail[node], self.popped[node]
                        while back >= 0 and c not in self.next[back]:
                            count += self.popped[back]
                            back = self.fail[back]
                        if back >= 0:
                            self.fail[child], self.popped[child] = self.next[back][c], count
            level = [child for node in level for child in self.next[node].values()]

    def count(self, word: str) -> int:
        """Pieces of ``word``; 1, the unknown piece, if the vocabulary does not cover it."""
        node, count = 0, 0
        for c in itertools.chain(word, END):
            while (to := self.next[node].get(c)) is None:
                count += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = to
        return count + self.popped[node]


@functools.lru_cache(maxsize=2)
def load_counter(path: str) -> PieceCounter:
    """The counter over a tokenizer file's vocabulary, built once per Python worker."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    mark = model["end_of_word_suffix"]
    return PieceCounter(v.removesuffix(mark) + END if v.endswith(mark) else v for v in model["vocab"])


def count_pieces(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_pieces`` of every row; null texts have neither.

    Words are lower-cased runs of letters, single digits and runs of signs. Each
    distinct white-space separated word of a batch is counted once.
    """

    def run(batches):
        counter, shown = load_counter(path), byte_alphabet()

        def both(word: str) -> tuple[int, int]:
            parts = WORD.findall(word.lower())
            return len(parts), sum(
                counter.count(p if p.isalpha() and p.isascii() else p.encode().decode("latin-1").translate(shown)) for p in parts
            )

        for part in (p for batch in batches for p in slices(batch, "text")):
            words = pc.ascii_split_whitespace(pc.fill_null(part.column("text"), "").cast(pa.large_string()))
            flat = words.flatten().dictionary_encode()
            each = np.array([both(w) for w in flat.dictionary.to_pylist()], np.int64).reshape(-1, 2)
            sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(each[flat.indices.to_numpy()], 0)])
            bounds = words.offsets.to_numpy()
            found = np.diff(sums[bounds - bounds[0]], axis=0)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(found[:, 0]), pa.array(found[:, 1])],
                names=["doc_id", "n_words", "n_pieces"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_pieces long")


def document_piece_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-piece counts of every document."""
    return count_pieces(read_corpus(spark, base_dir, "documents"), tokenizer_path())
