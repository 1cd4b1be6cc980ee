"""Words of many texts at once, as byte ranges and 64-bit hashes.

A word is a run of ASCII digits, ASCII letters and bytes of non-ASCII
characters; A-Z count as a-z. A whole Arrow column is cut with a few numpy
passes, which costs far less than a Python call per word. Hashes are
polynomials over the bytes modulo 2**64, taken from running sums, so equal
words have equal hashes in every process. Callers for which a collision would
matter compare the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)
_IS_WORD = (
    ((_BYTES >= ord("0")) & (_BYTES <= ord("9")))
    | ((_LOWER >= ord("a")) & (_LOWER <= ord("z")))
    | (_BYTES >= 0x80)
)
_BASE = 0x9E3779B97F4A7C15
#: Values that are summed up at once, so that working arrays stay small.
_BLOCK = 1 << 16


def _powers(base: int) -> np.ndarray:
    """The first powers of a number modulo 2**64, one more than a block has values."""
    steps = np.full(_BLOCK + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


@dataclass(frozen=True)
class Words:
    """Words of a column: those of text i are ``first[i]`` to ``first[i + 1]``.
    Its bytes, ``at[i]`` to ``at[i + 1]`` of ``data``, have A-Z as a-z."""

    data: np.ndarray
    at: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _range_sum(values: np.ndarray, plus: int) -> int:
    """The sum behind the hash of one long range, a block at a time."""
    total = 0
    for at in range(0, len(values), _BLOCK):
        part = values[at : at + _BLOCK].astype(np.uint64) + np.uint64(plus)
        total += int((part * _POWERS[: len(part)]).sum(dtype=np.uint64)) * pow(_BASE, at, 2**64)
    return total % 2**64


def _range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, plus: int = 0) -> np.ndarray:
    """Hash of ``values[start:end]``, each ``plus`` a number, for every pair; both grow
    along the pairs. Takes time linear in the input, and memory for a block of it."""
    hashes = np.empty(len(start), dtype=np.uint64)
    done = 0
    while done < len(start):
        base = start[done]
        stop = int(np.searchsorted(end, base + _BLOCK, side="right"))
        if stop == done:  # one range that is longer than a block
            hashes[done] = _range_sum(values[base : end[done]], plus)
            done += 1
            continue
        part = values[base : end[stop - 1]].astype(np.uint64) + np.uint64(plus)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * _POWERS[: len(part)], out=sums[1:])
        first = start[done:stop] - base
        hashes[done:stop] = (sums[end[done:stop] - base] - sums[first]) * _INVERSE[first]
        done = stop
    return mix(hashes)


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offset; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def hash_words(texts: pa.Array) -> Words:
    """Cut every text of the column into words and hash each of them."""
    data, at = column_bytes(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.take(_IS_WORD, data, out=inside[1:-1])
    # A word also starts at the first byte of a text and ends at its last.
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[at] = True
    start = np.flatnonzero(inside[1:] & (breaks | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (breaks | ~inside[1:]))
    return Words(data, at, np.searchsorted(start, at), start, end, _range_hashes(data, start, end, plus=1))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words inside one text."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    inside = np.ones(n, dtype=bool)
    # The last words of a text, fewer than ``size``, start no run of their own.
    ends = words.first[1:, None] - np.arange(1, size)
    inside[ends[(ends >= words.first[:-1, None]) & (ends < n)]] = False
    start = np.flatnonzero(inside)
    return start, _range_hashes(words.hashes, start, start + size)


def bounded_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` text bytes at most, so that
    working arrays stay small; a longer text is a slice of its own."""
    for batch in batches:
        ends = column_bytes(batch.column(column))[1][1:]
        row = 0
        while row < batch.num_rows:
            done = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(row, stop - row)
            row = stop
    # The process may serve other jobs next, which need the memory.
    pa.default_memory_pool().release_unused()
