"""Hashing the words of many texts at once with NumPy.

A word is a run of bytes other than ASCII white space; ``A-Z`` count as lower case. Every word gets
a 64-bit polynomial hash from one prefix sum over the bytes of a batch, so no Python object is made
per word. Texts of any length pass through in windows of about a megabyte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_WINDOW = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


_tables: dict[str, np.ndarray] = {"up": _powers(_BASE, 1), "down": _powers(_INVERSE, 1)}


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each text's offsets into them; NULL is an empty text."""
    texts = texts.fill_null("")
    _, ends, data = texts.buffers()
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    ends = np.frombuffer(ends, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.empty(0, np.uint8)
    return held, ends - ends[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one entry more than texts)."""
    data, ends = text_bytes(texts)
    hashes, starts, at = [], [], 0
    while at < len(data):
        to = min(at + _WINDOW, len(data))
        while to < len(data) and not _SPACE[data[to]]:  # end the window between two words or texts
            ahead = np.flatnonzero(_SPACE[data[to : to + _WINDOW]])
            edge = ends[np.searchsorted(ends, to)]
            found = to + ahead[0] if len(ahead) else min(to + _WINDOW, len(data))
            to = min(edge, found)
            if to == edge:
                break
        part = data[at:to]
        space = _SPACE[part]
        cut = np.zeros(len(part) + 1, bool)
        cut[ends[np.searchsorted(ends, at) : np.searchsorted(ends, to, "right")] - at] = True
        cut[0] = cut[-1] = True
        first = ~space
        first[1:] &= space[:-1] | cut[1:-1]
        last = ~space
        last[:-1] &= space[1:] | cut[1:-1]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        if len(_tables["up"]) < len(part):
            _tables.update(up=_powers(_BASE, len(part)), down=_powers(_INVERSE, len(part)))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _tables["up"][: len(part)], out=sums[1:])
        hashes.append(mix((sums[last + 1] - sums[first]) * _tables["down"][first]))
        starts.append(first + at)
        at = to
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each ``n`` words in a row."""
    if n == 0 or len(words) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total += words[k : len(words) - n + 1 + k] * _PLACE[k]
    return mix(total + np.uint64(n))


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``n``-word shingles, sorted; a shorter text is one shingle, a wordless one none."""
    words, starts = word_hashes(texts)
    runs = sequence_hashes(words, n)
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        yield np.unique(runs[a : b - n + 1]) if b - a >= n else sequence_hashes(words[a:b], b - a)


def slices(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts in ``column`` hold about ``most`` bytes, or one longer text."""
    _, ends = text_bytes(batch.column(column))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
