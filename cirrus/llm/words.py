"""Words of whole text columns as numpy arrays: where they are, and a 64-bit hash of each."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = bytes([32, *range(9, 14)])
LONG_WORD = 256


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(blank: bytes) -> bytes:
    """A translation table for UTF-8 bytes: A-Z to lower case, and every byte of ``blank`` to a space."""
    return bytes(32 if b in blank else b + 32 if 65 <= b <= 90 else b for b in range(256))


@dataclass
class Words:
    """Words of many texts: the translated bytes, each word's bytes, and each text's words and bytes."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    text_start: np.ndarray

    def _lanes(self) -> np.ndarray:
        """The eight bytes from every place of the data on, as one number each."""
        padded = np.frombuffer(self.data + bytes(8), np.uint8)
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def prefixes(self, n: int) -> np.ndarray:
        """A hash of each word's first ``n`` bytes (at most 7); 0 for words that are not longer."""
        first = self._lanes()[self.start] & np.uint64(2 ** (8 * n) - 1)
        return np.where(self.end - self.start > n, mix(first + np.uint64(n << 56)), np.uint64(0))

    def hashes(self) -> np.ndarray:
        """A hash per word, taken eight bytes at a time over all words at once."""
        lanes = self._lanes()
        size = self.end - self.start
        out = mix(size.astype(np.uint64) + np.uint64(1))
        live = np.flatnonzero(size <= LONG_WORD)
        done = 0
        while len(live):
            left = np.minimum(size[live] - done, 8).astype(np.uint64)
            lane = lanes[self.start[live] + done] & (np.uint64(2**64 - 1) >> (np.uint64(64) - left * np.uint64(8)))
            out[live] = mix(out[live] * np.uint64(0x9E3779B97F4A7C15) ^ lane)
            done += 8
            live = live[size[live] > done]
        for i in np.flatnonzero(size > LONG_WORD).tolist():
            out[i] = xxhash.xxh3_64_intdigest(self.data[self.start[i] : self.end[i]])
        return out


def find_words(texts: pa.Array, blank: bytes = SPACE) -> Words:
    """The runs of bytes outside ``blank`` in every text, lower-cased A-Z. Null texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = (raw.to_pybytes() if raw else b"")[offsets[0] : offsets[-1]].translate(byte_table(blank))
    offsets = offsets - offsets[0]
    word = np.frombuffer(data, np.uint8) != 32
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], word[:-1]]) if len(data) else word
    after = np.concatenate([word[1:], [False]]) if len(data) else word
    start = np.flatnonzero(word & (~before | edge[:-1]))
    end = np.flatnonzero(word & (~after | edge[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), offsets)
