"""Remove passages that occur more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm import shared, words

#: Positions modulo PERIOD at which anchors start. The differences of two of
#: them give every number modulo 21, so any two places share an aligned anchor
#: start within 21 words.
PERIOD = 21
COVER = (0, 1, 4, 14, 16)

DEDUPED = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _anchors(window: int, ranges: int):
    """Pack the hashes of the anchors that start at cover positions."""
    aligned = np.isin(np.arange(PERIOD), COVER)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for part in words.slices(batches):
                w = words.find_words(part)
                starts, hashes = words.hash_windows(words.hash_spans(part.data, w.starts, w.ends), w.first, window - PERIOD + 1)
                doc = np.searchsorted(w.first, starts, "right") - 1
                place = starts - w.first[doc]
                use = aligned[place % PERIOD]
                yield len(part.data), part.ids[doc[use]], place[use], hashes[use]
        return shared.pack_hashes(found(), ranges)

    return read


def _places(packed: list[list[bytes] | None]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and places of the packed places of each row."""
    joined = [b"".join(x or ()) for x in packed]
    return np.repeat(np.arange(len(joined)), [len(x) // 4 for x in joined]), np.frombuffer(b"".join(joined), "<i4").astype(np.int64)


def _windows(window: int, ranges: int):
    """Extend each shared anchor to all windows around it and pack those."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for part in words.slices(batches):
                w = words.find_words(part)
                starts, hashes = words.hash_windows(words.hash_spans(part.data, w.starts, w.ends), w.first, window)
                doc, place = _places(part.extra["places"])
                inside = place < w.counts[doc]
                doc, place = doc[inside], place[inside]
                near = np.zeros(len(w.starts) + 1, np.int64)
                np.add.at(near, np.maximum(w.first[doc], w.first[doc] + place - PERIOD + 1), 1)
                np.add.at(near, w.first[doc] + place + 1, -1)
                use = np.cumsum(near)[starts] > 0
                starts, hashes = starts[use], hashes[use]
                doc = np.searchsorted(w.first, starts, "right") - 1
                yield len(part.data), part.ids[doc], starts - w.first[doc], hashes
        return shared.pack_hashes(found(), ranges)

    return read


def _remove(window: int, with_text: bool):
    """Drop the words covered by a repeated window."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            rows = []
            for i, packed in enumerate(part.extra["places"]):
                tokens = part.text(i).split()
                n = len(tokens)
                if packed:
                    cover = np.zeros(n + 1, np.int64)
                    starts = np.frombuffer(b"".join(packed), "<i4")
                    starts = starts[starts + window <= n]
                    np.add.at(cover, starts, 1)
                    np.add.at(cover, starts + window, -1)
                    tokens = list(compress(tokens, np.cumsum(cover[:n]) == 0))
                kept = b" ".join(tokens)
                rows.append((part.extra["own_id"][i], n, n - len(tokens), hashlib.sha256(kept).hexdigest(), kept.decode() if with_text else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return read


def remove_repeats(documents: DataFrame, window: int = 35, with_text: bool = True) -> DataFrame:
    """Remove every word that lies in a repeated window of ``window`` words.

    A window is repeated if its words also start at another place, in the same
    document or another. Anchors (shorter windows) are hashed only at the
    positions of a difference cover; two equal windows always share an aligned
    anchor, so only windows around anchors found twice are compared in full.
    Counting is by hash, without pairs, so a passage in very many documents
    costs no more than its own length per document.

    Returns ``doc_id, n_words, n_removed, kept_sha256, kept_text`` per
    document; the kept words are joined by one space. ``with_text=False``
    leaves ``kept_text`` null. A null or empty text has no words. Every row is a
    document of its own, also where rows repeat, share a ``doc_id`` or have
    none.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    ranges = shared.hash_ranges(documents)
    texts = documents.select(F.xxhash64("doc_id", "text").alias("doc_id"), F.col("doc_id").cast("long").alias("own_id"), F.col("text").cast("binary").alias("text"))

    # Both joins read the same columns of ``texts``, so its shuffle is made once.
    def with_places(packed: DataFrame) -> DataFrame:
        places = shared.shared_places(packed, ranges).groupBy("doc_id").agg(F.collect_list("places").alias("places"))
        return texts.join(places.hint("shuffle_hash"), "doc_id", "left")

    anchors = texts.drop("own_id").mapInArrow(_anchors(window, ranges), shared.PACKED)
    windows = with_places(anchors).where("places is not null").mapInArrow(_windows(window, ranges), shared.PACKED)
    return with_places(windows).mapInArrow(_remove(window, with_text), DEDUPED)
