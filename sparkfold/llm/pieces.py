"""Token ids of many texts, encoding each distinct piece of text once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pandas as pd

#: Distinct pieces one worker remembers before it starts afresh.
REMEMBERED = 1_000_000


class PieceIds:
    """Remembers the ids of pieces of text, such as words, by their hash.

    ``encode`` turns a list of pieces into all their ids, one piece after the
    other, and the number of ids of each."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)

    def _learn(self, hashes: list[int], pieces: list[bytes]) -> None:
        ids, counts = self.encode(pieces)
        n, used = len(self.known), self.ends[len(self.known)]
        ends = used + np.cumsum(counts)
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.ends) < n + len(pieces) + 1:
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[used:ends[-1]] = ids
        self.ends[n + 1:n + 1 + len(pieces)] = ends
        self.known.update(zip(hashes, range(n, n + len(pieces))))

    def look_up(self, data: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pieces' ids, one after the other, and each piece's id count."""
        ids, counts, codes = self.distinct(data, starts, ends, hashes)
        offsets = np.cumsum(counts) - counts
        return gather(ids, offsets[codes], counts[codes]), counts[codes]

    def distinct(self, data: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids and id counts of the distinct pieces, and for every piece
        which of them it is."""
        codes, values = pd.factorize(hashes)
        first = np.zeros(len(values), np.int64)
        first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        if len(self.known) + len(values) > REMEMBERED:
            self._clear()
        keys = values.tolist()
        rows = np.fromiter(map(self.known.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(rows < 0)
        if len(new):
            at = first[new]
            rows[new] = np.arange(len(self.known), len(self.known) + len(new))
            self._learn(values[new].tolist(), [data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        counts = self.ends[rows + 1] - self.ends[rows]
        return gather(self.ids, self.ends[rows], counts), counts, codes


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values[start:start + count]`` for every start, one after the other."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - ends + counts, counts)]
