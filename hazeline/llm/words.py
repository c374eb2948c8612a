"""Vectorised word kernels over the byte buffers of Arrow string columns.

Words are the runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  A slice of many texts is handled in one go:
every word gets a 64-bit hash from prefix sums of a polynomial over its
bytes, so no Python object is made per word.  Two different words share a
hash with a probability of about 2**-57.

These functions run in Python workers inside Spark tasks; a worker holds one
slice (about ``SLICE_BYTES`` or one longer text) at a time.
"""

from __future__ import annotations

import ctypes
import gc
import sys
import types
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Ship this module by value so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_BYTES = 1 << 20

_SPACES = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15 | 5
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class Slice(NamedTuple):
    """Some neighbouring texts: their bytes, and where each begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """The words of a slice: text index, first and last byte (exclusive), and hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of an Arrow string column in slices of about ``limit`` bytes; null texts are empty."""
    column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield Slice(first, raw[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _table(flags: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(flags)] = True
    return table


_IS_SPACE = _table(_SPACES)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


def worker_store() -> dict:
    """Tables that last as long as this Python worker.

    Modules sent by value are built anew for every task; what they held would
    be made again each time, and stay in memory until Python collects cycles.
    """
    return vars(sys.modules.setdefault("_hazeline_worker", types.ModuleType("_hazeline_worker")))


def release_memory() -> None:
    """Give freed memory back to the system: idle workers stay, with all they hold, beside those of later stages."""
    gc.collect()  # modules sent by value hold cycles
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, ``n`` or more of each."""

    def table(base: int, size: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, out=steps)

    store = worker_store()
    if n > SLICE_BYTES + 4096:  # one long text: not worth keeping
        return table(_BASE, n), table(pow(_BASE, -1, 1 << 64), n)
    if "powers" not in store:
        store["powers"] = tuple(table(base, SLICE_BYTES + 4096) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    return store["powers"]


class Hasher:
    """Hashes of any spans of one slice's bytes, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        up, self.down = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _CODES)[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def split_words(part: Slice, hasher: Hasher) -> Words:
    """Every word of the slice; texts never share a word."""
    data, bounds = part.data, part.bounds
    solid = ~_IS_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = solid
    before[bounds] = False
    start = np.flatnonzero(solid & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = solid
    after[bounds] = False
    end = np.flatnonzero(solid & ~after[1:]) + 1
    return Words(np.searchsorted(bounds, start, "right") - 1, start, end, hasher(start, end))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the index of each run's first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    total = np.zeros(len(first), np.uint64)
    for i in range(size):
        total = mix(total + words.hash[first + i] * _ODD[i % len(_ODD)])
    return total, first


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(twice, keys)
    return twice[np.minimum(at, len(twice) - 1)] == keys


def per_text(part: Slice, flags: np.ndarray) -> np.ndarray:
    """How many flagged bytes each text has."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[part.bounds[1:]] - sums[part.bounds[:-1]]


def distinct(text: np.ndarray, keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of each of ``n`` texts in ascending order, and where each text's keys begin.

    ``text`` (the owner of each key) must be in ascending order.
    """
    keys = keys.copy()
    bounds = np.searchsorted(text, np.arange(n + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        keys[a:b].sort()
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    sums = np.zeros(len(keys) + 1, np.int64)
    np.cumsum(new, out=sums[1:])
    return sums[bounds], keys[new]
