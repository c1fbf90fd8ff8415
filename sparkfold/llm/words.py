"""Words, word hashes and word windows of many texts at once.

A *slice* is a run of consecutive documents, about a megabyte of text. All
functions here work on a slice as arrays, so the cost per word is that of a
few NumPy operations. Words are maximal runs of bytes other than space and
``\\x09`` to ``\\x0D``, and never cross from one document to the next.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: For each byte value, whether it is white space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_SAME = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER = _SAME.copy()
_LOWER[65:91] = _SAME[97:123]

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


class Slice(NamedTuple):
    """Documents ``ids`` whose texts are ``data[bounds[i]:bounds[i + 1]]``."""
    ids: np.ndarray
    data: bytes
    bounds: np.ndarray
    extra: dict[str, list]

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]]


class Words(NamedTuple):
    """Byte spans of a slice's words, and each document's first word."""
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def slices(batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut Arrow batches with columns ``doc_id`` and ``text`` (binary; null
    counts as empty) into slices of about ``size`` bytes. A longer document is
    a slice of its own. Other columns come along as lists in ``extra``."""
    for batch in batches:
        names = [n for n in batch.schema.names if n not in ("doc_id", "text")]
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        lengths = np.array(pc.binary_length(batch.column("text")).fill_null(0), np.int64)
        ends = np.cumsum(lengths)
        at = 0
        while at < len(ids):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            part = batch.column("text").slice(at, stop - at).to_pylist()
            yield Slice(ids[at:stop], b"".join(t for t in part if t),
                        np.concatenate(([0], ends[at:stop] - before)),
                        {n: batch.column(n).slice(at, stop - at).to_pylist() for n in names})
            at = stop


def find_words(part: Slice, between: np.ndarray = SPACE) -> Words:
    """The words of every document of a slice, in order. ``between`` tells for
    each byte value whether it separates words."""
    space = between[np.frombuffer(part.data, np.uint8)]
    if not len(space):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(part.bounds), np.int64))
    opens, closes = ~space, ~space
    opens[1:] &= space[:-1]
    closes[:-1] &= space[1:]
    inner = part.bounds[(part.bounds > 0) & (part.bounds < len(space))]
    opens[inner] = ~space[inner]
    closes[inner - 1] = ~space[inner - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, part.bounds))


def _powers(count: int, base: int = _BASE) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``count``, kept for reuse."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.cumprod(steps)
    return known[:count]


_POWERS: dict[int, np.ndarray] = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits; a bijection."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each ``values[start:end]``, from running sums."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(len(values) + 1, _UNBASE)[starts])


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of byte spans; ``lower`` reads A-Z as a-z."""
    return _spans((_LOWER if lower else _SAME)[np.frombuffer(data, np.uint8)], starts, ends)


def hash_windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start words and hashes of all windows of ``size`` consecutive words
    that lie within one document. ``first``: each document's first word."""
    if len(hashes) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = np.ones(len(hashes) - size + 1, bool)
    for back in range(1, size):
        cut = first[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    starts = np.flatnonzero(inside)
    return starts, _spans(hashes, starts, starts + size)
