"""Words and lines of whole batches of texts, found and hashed on their UTF-8 bytes with NumPy.

The operators that compare word sequences or lines across documents all start from 64-bit
hashes of words.  Hashing word by word in Python would cost more than the rest of the job, so
a batch of texts is treated as one byte array: white space marks the words, and a running
polynomial over the bytes gives the hash of any slice as one subtraction and one product.

White space is the six ASCII characters space, tab, line feed, vertical tab, form feed and
carriage return everywhere in this package.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from roadflow.llm.worker_memory import release

WHITE_SPACE = b" \t\n\v\f\r"
BASE = 0x9E3779B97F4A7C15 | 1
STEP_BYTES = 1 << 18

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(WHITE_SPACE)] = True


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    """A fixed random number for each byte; with ``fold_case``, A-Z count as a-z."""
    values = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)
    values = values * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers after which every bit depends on all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class TextBatch:
    """``bounds`` are the byte offsets of the texts in ``data``; ``starts`` and ``ends`` those of all words;
    text ``i`` has the words ``first_word[i]`` to ``first_word[i + 1]``."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray
    first_row: int

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def slice_hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
        """The hash of each slice of bytes; equal slices have equal hashes wherever they stand."""
        n = len(self.data)
        size = 1 << max(19, n.bit_length())
        running = np.zeros(n + 1, dtype=np.uint64)
        terms = _byte_values(fold_case)[self.data]
        terms *= _powers(BASE, size)[:n]
        np.cumsum(terms, out=running[1:])
        return mix((running[ends] - running[starts]) * _powers(pow(BASE, -1, 1 << 64), size)[starts])

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        return self.slice_hashes(self.starts, self.ends, fold_case)

    def word_row(self) -> np.ndarray:
        """For each word, the number of its text in this batch."""
        return np.repeat(np.arange(len(self), dtype=np.int64), np.diff(self.first_word))


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts and each text's bounds in them; a null counts as an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_batches(texts: pa.Array, step: int = STEP_BYTES) -> Iterator[TextBatch]:
    """The texts in groups of about ``step`` bytes, each text whole."""
    release()
    data, bounds = _buffer(texts)
    row, n = 0, len(texts)
    while row < n:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + step, side="right")) - 1)
        end = min(end, n)
        yield _batch(data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row], row)
        row = end


def _batch(data: np.ndarray, bounds: np.ndarray, first_row: int) -> TextBatch:
    n = len(data)
    inked = np.zeros(n + 2, dtype=bool)
    np.logical_not(_IS_SPACE[data], out=inked[1:-1])
    edge = np.zeros(n + 1, dtype=bool)
    edge[bounds] = True
    starts = np.flatnonzero(inked[1:-1] & (edge[:-1] | ~inked[:-2]))
    ends = np.flatnonzero(inked[1:-1] & (edge[1:] | ~inked[2:])) + 1
    return TextBatch(data, bounds, starts, ends, np.searchsorted(starts, bounds), first_row)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive words, by the run's first word.

    Runs that start in one text and end in the next are included; callers mask them.
    """
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[: len(hashes) - size + 1].copy()
    for i in range(1, size):
        out *= np.uint64(BASE)
        out += hashes[i : len(hashes) - size + 1 + i]
    return mix(out)


def whole_windows(batch: TextBatch, size: int) -> np.ndarray:
    """Whether the run of ``size`` words from each word on lies in one text."""
    last = batch.first_word[1:] - size
    keep = np.arange(len(batch.starts)) <= np.repeat(last, np.diff(batch.first_word))
    return keep[: max(0, len(batch.starts) - size + 1)]


@dataclass
class Lines:
    """All lines of a batch: the text each stands in, and the slice of bytes that is its key.

    A line's key is the line without white space at its ends; ``chars`` counts its characters.
    """

    row: np.ndarray
    key_starts: np.ndarray
    key_ends: np.ndarray
    chars: np.ndarray


def lines_of(batch: TextBatch) -> Lines:
    breaks = np.flatnonzero(batch.data == ord("\n"))
    starts = np.sort(np.concatenate([batch.bounds[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, batch.bounds[1:]]), kind="stable")
    per_text = np.searchsorted(breaks, batch.bounds[1:]) - np.searchsorted(breaks, batch.bounds[:-1]) + 1
    first = np.searchsorted(batch.starts, starts)
    last = np.searchsorted(batch.ends, ends, side="right") - 1
    inked = first <= last
    key_starts, key_ends = starts.copy(), starts.copy()
    key_starts[inked] = batch.starts[first[inked]]
    key_ends[inked] = batch.ends[last[inked]]
    inner = np.zeros(len(batch.data) + 1, dtype=np.int32)
    np.cumsum((batch.data & 0xC0) == 0x80, out=inner[1:])
    chars = (key_ends - key_starts) - (inner[key_ends] - inner[key_starts])
    return Lines(np.repeat(np.arange(len(batch), dtype=np.int64), per_text), key_starts, key_ends, chars)
