"""Token ids of whole text columns with a public word-level tokenizer.

Tokenizers that drop white space encode each word on its own, so a batch of
texts needs every distinct word encoded only once.
"""

from __future__ import annotations

import functools
import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

PLAIN = "^([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\\[-`{-~]*)$"


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """The file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[int, str]:
    """The printable stand-in of every byte in byte-level vocabularies: itself, or the next free one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _lists(values, sizes: np.ndarray) -> pa.Array:
    """``values`` cut into lists of the given sizes."""
    return pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)])), pa.array(values))


class WordTokenizer:
    """Ids of texts, equal to those of ``Tokenizer.encode`` without added special tokens."""

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        self.model = self.full.model
        self.bytes = byte_alphabet()
        one, other = self._encode(["déjà Vu,", "déjà"])[0], self._encode(["déjà"])[0] + self._encode(["Vu,"])[0]
        if one != other:
            raise ValueError(f"{path} does not encode words on their own")
        probe = "ÀÖØÞßàöøÿAZaz"
        self.has_plain_words = self._plain(probe) == self._encode([probe])[0]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.full.encode_batch(texts, add_special_tokens=False)]

    def _plain(self, part: str) -> list[int]:
        """Ids of letters only or signs only: the model's own step, without the costly normalization."""
        part = part.lower()
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(self.bytes)
        return [t.id for t in self.model.tokenize(part)]

    def _words(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """A list of ids for each distinct word, and the lists' lengths.

        A plain word is letters and then signs; either part is encoded once.
        """
        plain = np.zeros(len(words), bool)
        if self.has_plain_words:
            plain = pc.match_substring_regex(words, PLAIN).to_numpy(zero_copy_only=False)
        chosen = words.filter(pa.array(plain))
        letters = pc.utf8_lower(pc.replace_substring_regex(chosen, PLAIN, "\\1")).dictionary_encode()
        signs = pc.replace_substring_regex(chosen, PLAIN, "\\2").dictionary_encode()
        parts = [[]] + self._encode(words.filter(pa.array(~plain)).to_pylist())
        first, second = np.zeros((2, len(words)), np.int64)
        first[~plain] = np.arange(1, len(parts))
        first[plain] = letters.indices.to_numpy() + len(parts)
        parts += map(self._plain, letters.dictionary.to_pylist())
        second[plain] = signs.indices.to_numpy() + len(parts)
        parts += [self._plain(x) if x else [] for x in signs.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        ids = np.fromiter(itertools.chain.from_iterable(parts), np.uint32, int(sizes.sum()))
        pairs = np.stack([first, second], 1).ravel()
        return _lists(_lists(ids, sizes).take(pa.array(pairs)).flatten(), sizes := sizes[first] + sizes[second]), sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and where each text's ids start (one more entry than texts). Null is empty."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        flat = words.flatten().dictionary_encode()
        lists, sizes = self._words(flat.dictionary)
        at = flat.indices.to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        bounds = words.offsets.to_numpy()
        return lists.take(flat.indices).flatten().to_numpy(zero_copy_only=False), ends[bounds - bounds[0]]


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, read once per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = 64 << 20):
    """Parts of ``batch`` with at most ``max_bytes`` of ``text`` each, or a single longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if held and held + n > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if len(batch) > start:
        yield batch.slice(start)


def _in_parts(text: str, size: int) -> list[str]:
    """``text`` cut at white space into parts of about ``size`` characters; a longer word stays whole."""
    cuts = [0]
    while (space := re.compile("[ \t-\r]").search(text, cuts[-1] + size)) is not None:
        cuts.append(space.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def encode_with_end(texts: pa.Array, path: str, end_id: int, max_chars: int = 2 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by ``end_id``, and where each text starts (one more entry than texts).

    A single text of more than ``max_chars`` is encoded part by part, which bounds memory.
    """
    tokenizer = load_tokenizer(path)
    if len(texts) == 1 and len(text := texts[0].as_py() or "") > max_chars:
        ids = np.concatenate([tokenizer.encode(pa.array([part]))[0] for part in _in_parts(text, max_chars)])
        bounds = np.array([0, len(ids)])
    else:
        ids, bounds = tokenizer.encode(texts)
    n = len(bounds) - 1
    out = np.full(len(ids) + n, end_id, np.uint32)
    held = np.ones(len(out), bool)
    held[bounds[1:] + np.arange(n)] = False
    out[held] = ids
    return out, bounds + np.arange(n + 1)
