"""Word hashes of whole texts, computed on the raw UTF-8 bytes of Arrow batches.

Words are maximal runs of bytes other than space and the control characters
tab to carriage return, with ``A-Z`` lower-cased. A word's 64-bit hash is a
polynomial over its bytes, taken as a difference of prefix sums, so a chunk of
many documents needs a few array passes and no loop over words. Hashes are the
same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at a time; a longer single text is a chunk of its own.
CHUNK_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    h = np.asarray(h, np.uint64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))[LOWER]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, up to exponent ``n - 1``."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


@dataclass
class Words:
    """The words of a chunk of texts, in order."""

    data: np.ndarray  # bytes of the texts, one after another
    text_starts: np.ndarray  # first byte of each text, and the end of the last
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first_word: np.ndarray  # first word of each text, and the number of words
    prefix: np.ndarray  # running polynomial sums over the bytes

    def span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the lower-cased byte spans."""
        return mix((self.prefix[ends] - self.prefix[starts]) * _power_tables(len(self.prefix))[1][starts])

    def hashes(self) -> np.ndarray:
        """One hash per word."""
        return self.span_hash(self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first_word) - 1), np.diff(self.first_word))


def split_words(data: np.ndarray, text_starts: np.ndarray) -> Words:
    """Find and index the words of texts laid end to end in ``data``."""
    n = len(data)
    is_word = np.zeros(n + 2, bool)
    is_word[1:-1] = IS_WORD[data]
    begins = is_word[1:-1] & ~is_word[:-2]
    finishes = is_word[1:-1] & ~is_word[2:]
    edges = text_starts[(text_starts > 0) & (text_starts < n)]  # words never cross texts
    begins[edges] = is_word[1:-1][edges]
    finishes[edges - 1] = is_word[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_tables(n + 1)[0][:n], out=prefix[1:])
    return Words(data, text_starts, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, text_starts), prefix)


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Words of an Arrow column of texts in chunks: first row, row after the last, words.

    A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield row, end, split_words(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end
