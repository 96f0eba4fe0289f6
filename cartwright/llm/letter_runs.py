"""Hashed counts of short runs of characters, as features of whole texts of any length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SPREAD = np.random.default_rng(11).integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WINDOW = 1 << 18
_tables: dict[str, np.ndarray] = {}


def is_letter(codes: np.ndarray) -> np.ndarray:
    """Which code points are letters of any script."""
    if "letter" not in _tables:
        _tables["letter"] = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _tables["letter"][codes]


def windows(text: str, overlap: int) -> Iterator[tuple[np.ndarray, int]]:
    """A text's code points in windows, and how many at the start of each were in the last one."""
    for at in range(0, len(text), _WINDOW):
        before = min(at, overlap)
        yield np.frombuffer(text[at - before : at + _WINDOW].encode("utf-32-le", "surrogatepass"), np.uint32), before


def count_runs(codes: np.ndarray, longest: int, bits: int) -> np.ndarray:
    """Counts of all runs of 1 to ``longest`` code points in ``2 ** bits`` hashed places."""
    total, run = np.zeros(1 << bits, np.float64), np.zeros(len(codes), np.uint64)
    wide = codes.astype(np.uint64)
    for n in range(min(longest, len(codes))):
        run = (run[: len(codes) - n] << np.uint64(21)) + wide[n:]
        total += np.bincount((run * _SPREAD[n] >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return total


def unit(counts: np.ndarray) -> np.ndarray:
    """Square roots of counts, scaled to length 1."""
    root = np.sqrt(counts)
    return (root / (np.linalg.norm(root) or 1.0)).astype(np.float32)
