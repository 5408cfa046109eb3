"""Hashed words and word shingles of whole texts, computed on UTF-8 bytes with numpy.

These helpers run inside Spark tasks over Arrow batches.  A word is a run of
bytes other than the space and the control characters 9 to 13; only the
letters A-Z are lower-cased.  Hashes are 64 bits wide, deterministic across
processes, and stand for the words in every later comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1


def _mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_FOLDED = np.arange(256)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_CODE = {True: _mix(_FOLDED.astype(np.uint64) + np.uint64(1)), False: _mix(np.arange(1, 257, dtype=np.uint64))}
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(name: str, base: int, length: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for ``i < length``; kept for the next text."""
    if len(_powers[name]) < length:
        steps = np.full(max(length, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:length]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end, in bytes."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """One 64-bit hash per word of a text given as UTF-8 bytes, in text order."""
    if not len(data):
        return np.empty(0, np.uint64)
    starts, ends = word_bounds(data)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[fold_case][data] * _power_table("up", _BASE, len(data)), out=sums[1:])
    shift = _power_table("down", _INVERSE, len(data))[starts]
    return _mix((sums[ends] - sums[starts]) * shift)


def shingle_set(words: np.ndarray, width: int = 3) -> np.ndarray:
    """The sorted distinct hashes of all ``width``-word shingles.

    A shorter text gives its whole word sequence as one shingle; a text
    without words gives an empty set.
    """
    if not len(words):
        return np.empty(0, np.uint64)
    size = min(width, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total += words[k : k + count] * np.uint64(_BASE ** (k + 1) & _MASK)
    total = np.sort(_mix(total))
    return total[np.flatnonzero(np.append(True, total[1:] != total[:-1]))]


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow string column; a null text has none."""
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    for missing, start, end in zip(column.is_null().to_pylist(), ends[:-1], ends[1:], strict=True):
        yield data[start : start if missing else end]
