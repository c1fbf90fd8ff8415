"""Find hashes that occur at several places of a corpus.

Each task packs the hashes of its own documents into one row per hash range
and sends only one place of each distinct hash, so a passage found in a third
of all documents costs one entry per task, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.words import mixed

#: Bytes of text whose hashes one task packs together, or one range gathers.
RANGE_BYTES = 32 << 20

#: Tasks that the ranges are dealt over at most; beyond, a task takes several
#: ranges one after the other.
MOST_TASKS = 10_000

#: Settled places that travel together.
SETTLED = 1 << 16

#: Stands for no leader; no document may have this id.
NONE = np.iinfo(np.int64).min

PACKED = "part int, pack long, owners binary, places binary, leaders binary, hashes binary"

_PACKED_TYPE = pa.schema([("part", pa.int32()), ("pack", pa.int64()), *((n, pa.binary()) for n in ("owners", "places", "leaders", "hashes"))])


def hash_ranges(documents: DataFrame) -> int:
    """Into how many ranges to split the hashes of these documents' texts."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0]
    return (total or 0) // RANGE_BYTES + 1


def _groups(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each entry: the smallest owner of its hash, how often the hash
    occurs, and whether the entry is the one that stands for it."""
    order = np.lexsort((owners, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    group = np.cumsum(new) - 1
    leaders, counts, stands = (np.empty(len(order), t) for t in (np.int64, np.int64, bool))
    leaders[order] = owners[order][new][group]
    counts[order] = np.bincount(group)[group]
    stands[order] = new
    return leaders, counts, stands


def pack_hashes(found: Iterable[tuple[int, np.ndarray, np.ndarray, np.ndarray]], ranges: int) -> Iterator[pa.RecordBatch]:
    """Pack ``(bytes read, owners, places, hashes)`` of consecutive slices for
    the shuffle. Places whose hash stands for them elsewhere in the same pack
    are settled here and travel without their hash, dealt evenly over the
    ranges, so a hash with very many places loads no range more than others."""
    held, size, pack = [], 0, TaskContext.get().partitionId() << 32
    for step in found:
        held.append(step[1:])
        size += step[0]
        if size >= RANGE_BYTES:
            yield from _pack(held, ranges, pack)
            held, size, pack = [], 0, pack + 1
    if held:
        yield from _pack(held, ranges, pack)


def _pack(held: list[tuple], ranges: int, pack: int) -> Iterator[pa.RecordBatch]:
    owners, places, hashes = (np.concatenate(x) for x in zip(*held))
    if not len(hashes):
        return
    leaders, counts, stands = _groups(hashes, owners)
    leaders[stands & (counts == 1)] = NONE
    spread = mixed(np.arange(len(hashes), dtype=np.uint64) // np.uint64(SETTLED) + np.uint64(pack))
    part = (np.where(stands, hashes, spread) % np.uint64(ranges)).astype(np.int32)
    order = np.argsort(part * 2 + stands, kind="stable")
    key = (part * 2 + stands)[order]
    cuts = np.flatnonzero(np.diff(key)) + 1
    rows = []
    for own in np.split(order, cuts):
        rows.append({"part": part[own[0]], "pack": pack, "owners": owners[own].astype("<i8").tobytes(),
                     "places": places[own].astype("<i4").tobytes(), "leaders": leaders[own].tobytes(),
                     "hashes": hashes[own].tobytes() if stands[own[0]] else b""})
    yield pa.RecordBatch.from_pylist(rows, schema=_PACKED_TYPE)


def _entries(table: pa.Table, *names: str) -> list[np.ndarray]:
    """The packed columns of all rows, put together."""
    types = {"owners": "<i8", "places": "<i4", "leaders": "<i8", "hashes": "<u8"}
    return [np.frombuffer(b"".join(table[n].to_pylist()), types[n]) for n in names]


def _meet(table: pa.Table) -> pa.Table:
    """The places of one hash range whose hash occurs at two places or more,
    packed by where they came from."""
    whole = pc.equal(pc.binary_length(table["hashes"]), 0)
    settled, waiting = table.filter(whole), table.filter(pc.invert(whole))
    owners, places, several, hashes = _entries(waiting, "owners", "places", "leaders", "hashes")
    leaders, counts, _ = _groups(hashes, owners)
    packs = np.repeat(waiting["pack"].to_numpy(), np.array(pc.binary_length(waiting["places"])) // 4)
    found = np.flatnonzero((counts > 1) | (several != NONE))
    found = found[np.argsort(packs[found], kind="stable")]
    rows = [{"pack": packs[own[0]], "owners": owners[own].tobytes(), "places": places[own].tobytes(), "leaders": leaders[own].tobytes()}
            for own in np.split(found, np.flatnonzero(np.diff(packs[found])) + 1) if len(own)]
    names = ["pack", "owners", "places", "leaders"]
    return pa.concat_tables([settled.select(names), pa.Table.from_pylist(rows, schema=settled.select(names).schema)])


def _by_document(table: pa.Table) -> pa.Table:
    """One row for each document of a pack."""
    owners, places, leaders = _entries(table, "owners", "places", "leaders")
    order = np.argsort(owners, kind="stable")
    owners = owners[order]
    cuts = np.flatnonzero(np.diff(owners, prepend=owners[0] - 1))

    def packed(values: np.ndarray) -> pa.Array:
        offsets = np.append(cuts, len(values)) * values.itemsize
        return pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(values.tobytes())])

    return pa.table({"doc_id": pa.array(owners[cuts], pa.int64()), "places": packed(places[order]), "leaders": packed(leaders[order])})


def shared_places(packed: DataFrame, ranges: int) -> DataFrame:
    """Places whose hash occurs at two or more places, from ``pack_hashes``
    with so many ranges. The ranges are dealt out in turn, so that no task
    gets more of them than others.

    Returns rows of ``doc_id``, ``places`` (packed 32-bit numbers) and, beside
    each place, a document in ``leaders`` (packed 64-bit ids) that holds the
    same hash. A document read by two tasks, as copies of a row are, may have
    several rows."""
    met = packed.repartitionById(min(ranges, MOST_TASKS), "part").groupBy("part").applyInArrow(_meet, "pack long, owners binary, places binary, leaders binary")
    return met.groupBy("pack").applyInArrow(_by_document, "doc_id long, places binary, leaders binary")
