"""Groups of documents with nearly the same words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.llm import shared, words
from sparkfold.llm.components import components
from sparkfold.llm.storage import stored

SHINGLE_WORDS = 5

#: Registers per document, and the share of pairs just at the limit that may
#: agree in no band of them.
REGISTERS = 256
MISSED = 5e-6

#: Mantissa bits kept beside the leading-zero count, and the chance that two
#: different minima still give the same register.
MANTISSA_BITS = 10
COLLISION = 1 / (3 << MANTISSA_BITS)

#: Bytes of text of one family that one task compares.
BLOCK_BYTES = 8 << 20

SKETCHED = "doc_id long, n_shingles long, n_bytes long, set_key long, bands binary"

_BORROW = np.argsort(words.mixed(np.arange(REGISTERS ** 2, dtype=np.uint64)).reshape(REGISTERS, REGISTERS), axis=1)
_WEIGHTS = words.mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def band_rows(percent: int) -> int:
    """Registers per band: as many as ``MISSED`` allows, as wider bands bring
    fewer unlike documents together. That is 7 at 85 % and 6 at 80 %."""
    return max([1, *(n for n in range(2, REGISTERS + 1) if (1 - (percent / 100) ** n) ** (REGISTERS // n) <= MISSED)])


def shingle_sets(part: words.Slice) -> list[np.ndarray]:
    """Sorted distinct hashes of each document's word shingles. A text with
    fewer words than a shingle has its whole word sequence as the only one."""
    w = words.find_words(part)
    hashes = words.hash_spans(part.data, w.starts, w.ends, lower=True)
    starts, windows = words.hash_windows(hashes, w.first, SHINGLE_WORDS)
    cuts = np.searchsorted(starts, w.first)
    sets = [np.unique(windows[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    for i in np.flatnonzero((w.counts > 0) & (w.counts < SHINGLE_WORDS)):
        sets[i] = words.hash_windows(hashes[w.first[i]:w.first[i + 1]], np.array([0, w.counts[i]]), int(w.counts[i]))[1]
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set: per bucket, the smallest hash as its
    count of leading zeros and the bits after the first one. Empty buckets
    borrow from the first filled one in an order fixed for each bucket."""
    bucket = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    mantissa, exponent = np.frexp((shingles[first] << np.uint64(8)).astype(np.float64) + 1.0)
    sketch = np.zeros(REGISTERS, np.uint16)
    sketch[bucket[first]] = ((64 - exponent) << MANTISSA_BITS) + ((mantissa - 0.5) * (2 << MANTISSA_BITS)).astype(np.int64) + 1
    filled = sketch > 0
    order = _BORROW[~filled]
    sketch[~filled] = sketch[np.take_along_axis(order, filled[order].argmax(1)[:, None], 1)[:, 0]]
    return sketch


def similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of a sketch with each row of others,
    corrected for registers that agree by chance."""
    return ((others == one).mean(1) - COLLISION) / (1 - COLLISION)


def _sketch(width: int):
    used = REGISTERS // width * width

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            sets = shingle_sets(part)
            keys, bands = [], []
            for s in sets:
                keys.append(int(words.mixed(s).sum(dtype=np.uint64).astype(np.int64)) if len(s) else None)
                rows = (registers(s)[:used].astype(np.uint64) * _WEIGHTS[:used]).reshape(-1, width) if len(s) else None
                bands.append(words.mixed(rows.sum(1, dtype=np.uint64)).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(np.diff(part.bounds), pa.int64()),
                 pa.array(keys, pa.int64()), pa.array(bands, pa.binary())],
                names=["doc_id", "n_shingles", "n_bytes", "set_key", "bands"])

    return read


def _bands(ranges: int, bands: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                ids = np.repeat(batch.column("doc_id").to_numpy(), bands)
                yield (int(pc.sum(batch.column("n_bytes")).as_py() or 0), ids, np.tile(np.arange(bands), batch.num_rows),
                       np.frombuffer(b"".join(batch.column("bands").to_pylist()), np.uint64))
        return shared.pack_hashes(found(), ranges)

    return read


def _leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document and other document found in a band."""
    for batch in batches:
        found = [np.unique(np.frombuffer(x, "<i8")) for x in batch.column("leaders").to_pylist()]
        ids = np.repeat(batch.column("doc_id").to_numpy(), [len(x) for x in found])
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64), pa.int64())], names=["a", "b"])


def least_likely(percent: int) -> float:
    """The estimated similarity from which full sets are compared: six standard
    errors under the limit, which fewer than one pair in ten million miss."""
    return percent / 100 - 6 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5


def _confirm(percent: int):
    """Links that join the documents of one block, checked on full sets.
    Documents with the same ``known`` count as joined already."""
    cut = least_likely(percent)

    def compare(table: pa.Table) -> pa.Table:
        sets, ids, known = [], [], []
        for part in words.slices(table.select(["doc_id", "text", "known"]).to_batches()):
            sets += shingle_sets(part)
            ids += part.ids.tolist()
            known += part.extra["known"]
        sketches, sizes = np.stack([registers(s) for s in sets]), np.array([len(s) for s in sets])
        group, links = np.unique(known, return_inverse=True)[1], []
        for i in range(len(sets) - 1):
            rest = i + 1 + np.flatnonzero(group[i + 1:] != group[i])
            rest = rest[100 * np.minimum(sizes[i], sizes[rest]) >= percent * np.maximum(sizes[i], sizes[rest])]
            likely = similarity(sketches[i], sketches[rest])
            order = np.argsort(-likely, kind="stable")
            for j in rest[order[likely[order] >= cut]]:
                if group[i] != group[j]:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                        group[group == group[j]] = group[i]
                        links.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return compare


def _blocks(n_bytes: Column) -> Column:
    """Into how many blocks to split so much text."""
    return F.greatest(F.ceil(n_bytes / BLOCK_BYTES), F.lit(1)).cast("int")


def _block(blocks: Column) -> Column:
    """A document's block among so many."""
    return F.pmod(F.xxhash64("doc_id"), blocks).cast("int")


def _one_by_one(members: DataFrame) -> DataFrame:
    """Deal each family's documents over blocks. Its first document is in all
    of them, so a family of copies of one text is joined whole."""
    blocks = members.groupBy("family").agg(_blocks(F.sum("n_bytes")).alias("blocks"))
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    return (members.join(blocks, "family")
            .select("doc_id", "family", F.col("doc_id").alias("known"), F.lit(0).alias("low"),
                    F.explode(F.when(F.expr("doc_id = family"), everywhere).otherwise(F.array(_block(F.col("blocks"))))).alias("high")))


def _remaining(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Pairs of blocks that may hold further links of families of several
    blocks. Most of a large family is one group by now; only the documents
    outside its largest group still meet all others."""
    known = members.join(joined, "doc_id", "left").withColumn("known", F.coalesce("component_id", "doc_id"))
    groups = known.groupBy("family", "known").agg(F.sum("n_bytes").alias("n_bytes"))
    largest = (groups.groupBy("family").agg(F.max(F.struct("n_bytes", "known")).alias("top"), F.sum("n_bytes").alias("total"), F.count("*").alias("groups"))
               .where((F.col("groups") > 1) & (_blocks(F.col("total")) > 1))
               .select("family", F.col("top.known").alias("main"), _blocks(F.col("top.n_bytes")).alias("inner"),
                       _blocks(F.col("total") - F.col("top.n_bytes")).alias("outer")))
    inside, last = F.expr("known = main"), F.col("inner") + F.col("outer") - 1
    return (known.join(largest, "family")
            .withColumn("own", F.when(inside, _block(F.col("inner"))).otherwise(F.col("inner") + _block(F.col("outer"))))
            .withColumn("other", F.explode(F.sequence(F.when(inside, F.col("inner")).otherwise(0), last)))
            .select("doc_id", "family", "known", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))


def near_copies(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose word shingles agree in ``percent`` of their union.

    Every document gets a sketch of 256 registers (leading zeros and mantissa
    of the smallest hash per bucket). Documents with equal sets are merged
    first. Those that agree in a band of registers form families; within a
    family the sketches' corrected similarity picks the pairs whose full sets
    are compared, and pairs already joined are skipped. A large family is
    split into blocks over several tasks. Each block is joined by itself first;
    then documents still outside the family's largest group meet all its
    blocks, so blocks lose no link and copies of one text cost no pairs of
    blocks. Of pairs just at the limit, sketches miss about one in a million at
    85 % and three at 80 %.

    Returns ``doc_id, n_shingles, component_id, kept`` per document:
    ``component_id`` is the smallest ``doc_id`` reachable over such links and
    ``kept`` marks that document. Letters A-Z count as lower case. Texts that
    are null, empty or without words are linked with nothing. Rows without
    ``doc_id`` are left out; copies of a row each get the same answer.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    width = band_rows(percent)
    sketches = stored(texts.mapInArrow(_sketch(width), SKETCHED), "sketches")
    sets = stored(sketches.where("set_key is not null").groupBy("set_key", "n_shingles")
                  .agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands"), F.min_by("n_bytes", "doc_id").alias("n_bytes")), "sets")
    singles = sets.select(F.col("first_id").alias("doc_id"), "n_bytes", "bands")
    ranges = shared.hash_ranges(documents)
    meetings = shared.shared_places(singles.mapInArrow(_bands(ranges, REGISTERS // width), shared.PACKED), ranges)
    families = components(meetings.mapInArrow(_leaders, "a long, b long"))
    members = (families.union(families.select("component_id", "component_id").distinct()).toDF("doc_id", "family")
               .join(singles.select("doc_id", "n_bytes"), "doc_id"))
    members = stored(members, "families")

    def links(placed: DataFrame) -> DataFrame:
        return texts.join(placed, "doc_id").groupBy("family", "low", "high").applyInArrow(_confirm(percent), "a long, b long")

    joined = components(links(_one_by_one(members).hint("shuffle_hash")))
    # Written first, so that its size is known: it is mostly empty, and then no text moves.
    further = links(stored(_remaining(members, joined), "remaining"))
    grouped = components(joined.toDF("a", "b").union(further)).toDF("first_id", "component_id")

    named = (sets.select("set_key", "n_shingles", "first_id").join(grouped, "first_id", "left")
             .select("set_key", "n_shingles", F.coalesce("component_id", "first_id").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(named, ["set_key", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id = component_id")))
