"""Words and word shingles of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return. Texts are handled as one UTF-8 buffer, so the cost of
a word does not depend on how texts are cut into rows. Words and shingles are
represented by 64-bit hashes that depend only on their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        size = max(n, CHUNK_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[int(base)] = have
    return have[:n]


@dataclass
class Texts:
    """UTF-8 bytes of several texts, text ``i`` at ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a text column into runs of rows of about ``most`` bytes; a longer text is a run of its own.

    Yields the first row, the row after the last, and the texts; null is an empty text.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, raw, data = column.buffers()
    offsets = np.frombuffer(raw, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last, Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of bytes ``data[start:end]``."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[np.minimum(starts, len(data) - 1)])


@dataclass
class Words:
    """Words of several texts in order: hash, first and end byte, and the text each is in."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    counts: np.ndarray


def words_of(texts: Texts, lower: bool = True) -> Words:
    """Find and hash the words; ``lower`` folds A-Z only."""
    data, n = texts.data, len(texts.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none, np.zeros(len(texts), np.int64))
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = texts.offsets[1:-1]
    edges = edges[edges < n]
    first[edges] = inside[edges]
    final = inside.copy()
    final[:-1] &= ~inside[1:]
    final[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(final) + 1
    hashes = hash_spans(_LOWER[data] if lower else data, starts, ends)
    counts = np.diff(np.searchsorted(starts, texts.offsets))
    return Words(hashes, starts, ends, np.repeat(np.arange(len(texts)), counts), counts)


def shingles_of(words: Words, width: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words and the text it is in, in order.

    With ``short``, a text of fewer words (but at least one) has its whole word
    sequence as its only shingle, placed after those of the other texts.
    """
    n = len(words.hashes) - width + 1
    runs = np.zeros(max(n, 0), np.uint64)
    for k in range(width if n > 0 else 0):
        runs = runs * _BASE + words.hashes[k : k + n]
    text = words.text[: max(n, 0)]
    whole = text == words.text[width - 1 :] if n > 0 else np.zeros(0, bool)
    runs, text = mix(runs[whole]), text[whole]
    if short:
        few = np.flatnonzero((words.counts > 0) & (words.counts < width))
        firsts = np.concatenate([[0], np.cumsum(words.counts)])[few]
        value = np.zeros(len(few), np.uint64)
        for k in range(width - 1):
            more = words.counts[few] > k
            value[more] = value[more] * _BASE + words.hashes[firsts[more] + k]
        runs = np.concatenate([runs, mix(value + words.counts[few].astype(np.uint64) + np.uint64(1))])
        text = np.concatenate([text, few])
    return runs, text


def distinct_by_text(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each of ``n`` texts, end to end, and the ``n + 1`` offsets of the texts."""
    if (text[1:] < text[:-1]).any():
        order = np.argsort(text, kind="stable")
        hashes, text = hashes[order], text[order]
    hashes = hashes.copy()
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))])
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=n))])
