"""Score whole texts with a causal self-attention model trained on the corpus,
beside the plain word frequencies of the same corpus.

Documents are packed once, several megabytes of text to a row, with every
distinct word encoded once. Word counts, subword counts, training windows and
scores all come from these packs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm import words
from sparkfold.llm.attention import WINDOW, Attention, Trainer
from sparkfold.llm.byte_pieces import SPLIT, read_ranks
from sparkfold.llm.pieces import PieceIds, gather
from sparkfold.llm.storage import stored

#: Bytes of text in one pack; a longer document is a pack of its own.
PACK_BYTES = 8 << 20

#: Packs whose word counts one task adds up.
PACKS_PER_RANGE = 8

#: Tokens that each window after a document's first repeats as context.
OVERLAP = 4

#: Subwords seen less often share one code.
RARE = 5

#: Windows that are scored together, go to one copy of the model together, and
#: train one copy; copies and weights that are averaged at a time.
SCORED, BLOCK, TRAINER_WINDOWS = 512, 1 << 12, 1 << 18
FAN_IN, PIECE = 32, 1 << 16

#: Least and most windows of one training step, and steps a copy should make
#: before its steps grow. Larger steps cost less per window.
STEP, LARGE_STEP, STEPS = 64, 512, 256

_PACKS = ("pack long, doc_ids binary, held binary, sizes binary, words binary, hashes binary, checks binary, seen binary, "
          "id_counts binary, ids binary")
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceIds:
    """Subword ids of words, each with the space before it."""
    encoding = tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(read_ranks(path))}, special_tokens={})

    def encode(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [encoding.encode_ordinary(" " + word.decode()) for word in found]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum())), counts

    return PieceIds(encode)


def _write(values: np.ndarray) -> bytes:
    """An array as bytes: first all lowest bytes, then all next ones, and so
    on. Small numbers then take little room."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _read(data: bytes, kind: type) -> np.ndarray:
    count, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], count * width, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).ravel()


class _Found(NamedTuple):
    """The distinct words of a slice: their hashes, a second check and subword
    ids; which of them each word is, and which documents hold them."""
    hashes: np.ndarray
    checks: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray
    own: list[int | None]
    held: list[bool]
    size: int


def _find(part: words.Slice, encoder: PieceIds) -> _Found:
    part = part._replace(data=part.data.lower())
    found = words.find_words(part)
    hashes = words.hash_spans(part.data, found.starts, found.ends)
    ids, counts, codes = encoder.distinct(part.data, found.starts, found.ends, hashes)
    first = np.zeros(len(counts), np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    checks = [xxhash.xxh32_intdigest(part.data[a:b]) for a, b in zip(found.starts[first].tolist(), found.ends[first].tolist())]
    return _Found(hashes[first], np.array(checks, np.uint32), ids.astype(np.uint32), counts, codes, found.counts, part.extra["own_id"], part.extra["held"], len(part.data))


def _join(parts: list[_Found]) -> pa.RecordBatch:
    """Slices as one pack. Distinct words go by hash, so each range of hashes is
    one run."""
    hashes, checks, counts, sizes = (np.concatenate([getattr(p, n) for p in parts]) for n in ("hashes", "checks", "counts", "sizes"))
    distinct, first, codes = np.unique(hashes, return_index=True, return_inverse=True)
    offsets = (np.cumsum(counts) - counts)[first]
    before = np.cumsum([0, *(len(p.hashes) for p in parts)])
    codes = np.concatenate([codes[b:][p.codes] for b, p in zip(before, parts)])
    own, held = [i for p in parts for i in p.own], np.array([h for p in parts for h in p.held], bool)
    learnt = codes[np.repeat(~held, sizes)]
    arrays = (np.array([i or 0 for i in own], np.int64), held + 2 * np.array([i is None for i in own], np.int8), sizes.astype(np.int64), codes.astype(np.int32),
              distinct, checks[first], np.bincount(learnt, minlength=len(distinct)).astype(np.int32), counts[first].astype(np.int32),
              gather(np.concatenate([p.ids for p in parts]), offsets, counts[first]))
    return pa.RecordBatch.from_arrays([pa.array([0], pa.int64()), *(pa.array([_write(a)]) for a in arrays)], names=[f.split()[0] for f in _PACKS.split(", ")])


def _pack(path: str, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held = _encoder(path), []
        for part in words.slices(batches, min(size, words.SLICE_BYTES)):
            held.append(_find(part, encoder))
            if sum(p.size for p in held) >= size:
                yield _join(held)
                held = []
        if held:
            yield _join(held)

    return pack


class _Pack:
    """A row of packs as arrays."""

    TYPES = {"doc_ids": np.int64, "held": np.int8, "sizes": np.int64, "words": np.int32, "hashes": np.uint64, "checks": np.uint32,
             "seen": np.int32, "id_counts": np.int32, "ids": np.uint32}

    def __init__(self, row: dict):
        for name, kind in self.TYPES.items():
            if name in row:
                setattr(self, name, _read(row[name], kind))
        self.pack = row.get("pack")
        if "held" in row:
            self.missing, self.held = self.held >= 2, self.held % 2 == 1

    def sequence(self, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The subword ids of all documents, each closed by ``end``, and where
        each document begins and the last one ends."""
        counts = np.insert(self.id_counts[self.words], np.cumsum(self.sizes), 1)
        offsets = np.insert((np.cumsum(self.id_counts, dtype=np.int64) - self.id_counts)[self.words], np.cumsum(self.sizes), len(self.ids))
        ends = np.cumsum(counts, dtype=np.int64)
        last = np.cumsum(self.sizes + 1) - 1
        return gather(np.append(self.ids, np.uint32(end)), offsets, counts), np.concatenate(([0], ends[last]))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, _Pack]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row, _Pack(row)


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and first token of all windows over documents that begin at
    ``bounds``. Each window but a document's first repeats ``OVERLAP`` tokens."""
    step = WINDOW - OVERLAP
    each = np.maximum(1, -(-(np.diff(bounds) - OVERLAP) // step))
    doc = np.repeat(np.arange(len(each)), each)
    return doc, bounds[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(each) - each, each)) * step


def _cut(codes: np.ndarray, bounds: np.ndarray, doc: np.ndarray, start: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows as the model takes them: the codes before, the codes wanted, and
    which of these count here and not in the window before."""
    at = start[:, None] + np.arange(WINDOW)
    inside = at < bounds[doc + 1][:, None]
    at = np.minimum(at, len(codes) - 1)
    before = np.where(at == bounds[doc][:, None], end, codes[at - 1])
    new = (np.arange(WINDOW) >= OVERLAP) | (start == bounds[doc])[:, None]
    return before, codes[at], inside & new


def _keep_memory() -> None:
    """Let the process keep the memory of arrays up to this size, so that it is
    not returned to the system and cleared again at every step."""
    np.empty(31 << 20, np.uint8)


# ------------------------------------------------------------ word counts

def _deal(ranges: int):
    """Send each pack's distinct words to the task that counts their range."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = [-(-(part << 64) // ranges) for part in range(1, ranges)]
        for _, pack in _rows(batches):
            cuts = [0, *np.searchsorted(pack.hashes, np.array(borders, np.uint64)).tolist(), len(pack.hashes)]
            rows = [{"part": part, "pack": pack.pack, **{n: _write(getattr(pack, n)[a:b]) for n in ("hashes", "checks", "seen")}}
                    for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("part", pa.int32()), ("pack", pa.int64()), *((n, pa.binary()) for n in ("hashes", "checks", "seen"))]))

    return deal


def _count(table: pa.Table) -> pa.Table:
    """Add up one range's words over all packs, and send each pack its own."""
    rows = table.to_pylist()
    hashes, checks, seen = ([_read(r[n], _Pack.TYPES[n]) for r in rows] for n in ("hashes", "checks", "seen"))
    sizes = [len(x) for x in seen]
    hashes, checks, seen = map(np.concatenate, (hashes, checks, seen))
    order = np.lexsort((checks, hashes))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(checks[order]) != 0)
    totals = np.add.reduceat(seen[order].astype(np.int64), np.flatnonzero(new))
    counts = np.empty(len(order), np.int64)
    counts[order] = totals[np.cumsum(new) - 1]
    parts = np.split(counts, np.cumsum(sizes)[:-1])
    out = [{"pack": r["pack"], "part": r["part"], "counts": _write(c), "known": 0, "tokens": 0} for r, c in zip(rows, parts)]
    out[0] |= {"known": int((totals > 0).sum()), "tokens": int(totals.sum())}
    return pa.Table.from_pylist(out, schema=pa.schema([("pack", pa.int64()), ("part", pa.int32()), ("counts", pa.binary()), ("known", pa.int64()), ("tokens", pa.int64())]))


# ------------------------------------------------------------ training

def _subwords(size: int):
    """How often each subword occurs in the documents to learn from."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for _, pack in _rows(batches):
            total += np.bincount(pack.ids, np.repeat(pack.seen, pack.id_counts), size).astype(np.int64)
            total[-1] += int((~pack.held).sum())
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], names=["id", "count"])

    return count


def _choose(codes: np.ndarray, share: float, trainers: int, turn: int, rounds: int, seed: int):
    """Blocks of windows to train on in one of the rounds, dealt to trainers:
    ``share`` of those of every document to learn from. A block holds each
    window's code before and its codes, and bits for those that count."""
    end = len(codes) - 1

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pack in _rows(batches):
            ids, bounds = pack.sequence(end)
            own = codes.take(ids)
            doc, start = _windows(bounds)
            drawn = words.mixed(start.astype(np.uint64) + words.mixed(np.array([pack.pack + seed], np.uint64)))
            use = np.flatnonzero(~pack.held[doc] & (drawn % np.uint64(rounds) == turn) & (drawn < np.uint64(min(share, 1) * (2 ** 64 - 2048))))
            use = use[np.argsort(drawn[use])]
            for at in range(0, len(use), BLOCK):
                part = use[at:at + BLOCK]
                before, wanted, counts = _cut(own, bounds, doc[part], start[part], codes[end])
                block = np.concatenate([before[:, :1], wanted], 1).astype(np.uint16)
                trainer = int(words.mixed(drawn[part[:1]])[0] % np.uint64(trainers))
                yield pa.RecordBatch.from_arrays([pa.array([trainer]), pa.array(drawn[part[:1]].view(np.int64)), pa.array([_write(block.ravel())]), pa.array([_write(np.packbits(counts))])],
                                                 names=["trainer", "turn", "codes", "counts"])

    return choose


def _train(weights: np.ndarray, codes: int, turn: int, rounds: int):
    """One trainer's steps over its windows of this round."""
    def train(table: pa.Table) -> pa.Table:
        _keep_memory()
        table = table.sort_by("turn")
        blocks = np.concatenate([_read(b, np.uint16) for b in table["codes"].to_pylist()]).reshape(-1, WINDOW + 1)
        counts = np.unpackbits(np.concatenate([_read(b, np.uint8) for b in table["counts"].to_pylist()])).reshape(-1, WINDOW).astype(bool)
        order = np.random.default_rng(turn).permutation(len(blocks))
        step = min(max(len(blocks) // STEPS, STEP), LARGE_STEP)
        model = Attention(codes, weights.copy())
        trainer = Trainer(model)
        for at in range(0, len(blocks), step):
            part = order[at:at + step]
            some = blocks[part].astype(np.int64)
            trainer.step(some[:, :-1], some[:, 1:], counts[part], rate=1 - 0.9 * (turn + at / len(blocks)) / rounds)
        pieces = range(0, len(weights), PIECE)
        return pa.table({"trainer": [table["trainer"][0].as_py()] * len(pieces), "piece": list(pieces), "trained": [len(blocks)] * len(pieces),
                         "weights": [model.weights[p:p + PIECE].tobytes() for p in pieces]})

    return train


def _average(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The mean of one piece of several copies' weights, by windows trained on."""
    trained = table["trained"].to_numpy()
    weights = sum(np.frombuffer(w, np.float32) * (n / trained.sum()) for w, n in zip(table["weights"].to_pylist(), trained))
    return pa.table({"trainer": [key[0].as_py()], "piece": [key[1].as_py()], "trained": [int(trained.sum())], "weights": [weights.astype(np.float32).tobytes()]})


_TRAINED = "trainer long, piece long, trained long, weights binary"


def train_model(packs: DataFrame, vocabulary: int, share: float, least: int, rounds: int, seed: int) -> tuple[Attention, np.ndarray, np.ndarray]:
    """Train on windows of all documents to learn from. Returns the model, the
    code of each subword id, and what each id's log probability is to be
    changed by where several share a code."""
    counts = np.zeros(vocabulary + 1, np.int64)
    for row in packs.select("pack", "held", "seen", "id_counts", "ids").mapInArrow(_subwords(vocabulary + 1), "id long, count long").groupBy("id").agg(F.sum("count").alias("count")).collect():
        counts[row["id"]] = row["count"]
    order = np.argsort(-counts, kind="stable")
    own = int((counts >= RARE).sum())
    codes = np.full(len(counts), own)
    codes[order[:own]] = np.arange(own)
    codes = codes.astype(np.uint16)
    within = np.zeros(len(counts))
    rare = counts[order[own:]] + 1
    within[order[own:]] = np.log(rare / rare.sum())
    model = Attention.fresh(np.append(counts[order[:own]], counts[order[own:]].sum()), seed)

    windows = int(counts.sum()) // (WINDOW - OVERLAP) + 1
    share = max(share, least / windows)
    trainers = int(windows * min(share, 1)) // TRAINER_WINDOWS + 1
    for turn in range(rounds):
        chosen = packs.select("pack", "held", "sizes", "words", "id_counts", "ids").mapInArrow(
            _choose(codes, share, trainers, turn, rounds, seed), "trainer long, turn long, codes binary, counts binary")
        weights = chosen.groupBy("trainer").applyInArrow(_train(model.weights, model.codes, turn, rounds), _TRAINED)
        copies = trainers
        while copies > 1:
            weights = weights.groupBy((F.col("trainer") / FAN_IN).cast("long").alias("group"), "piece").applyInArrow(_average, _TRAINED)
            copies = -(-copies // FAN_IN)
        for row in weights.collect():
            model.weights[row["piece"]:row["piece"] + PIECE] = np.frombuffer(row["weights"], np.float32)
    return model, codes, within


# ------------------------------------------------------------ scores

def _score(weights: np.ndarray, size: int, codes: np.ndarray, within: np.ndarray, tokens: int, known: int, learnt: int):
    end = len(codes) - 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _keep_memory()
        model = Attention(size, weights)
        for row, pack in _rows(batches):
            ids, bounds = pack.sequence(end)
            own, docs = codes.take(ids), len(pack.sizes)
            owner = np.repeat(np.arange(docs), np.diff(bounds))
            total = np.bincount(owner, within.take(ids), docs)
            doc, start = _windows(bounds)
            for at in range(0, len(doc), SCORED):
                part = slice(at, at + SCORED)
                before, wanted, use = _cut(own, bounds, doc[part], start[part], codes[end])
                total += np.bincount(np.repeat(doc[part], use.sum(1)), model.score(before, wanted, use), docs)
            met = np.concatenate([np.zeros(0, np.int64), *(_read(p["counts"], np.int64) for p in sorted(row["met"] or (), key=lambda p: p["part"]))])
            owner, counts = np.repeat(np.arange(docs), pack.sizes), met[pack.words]
            base = np.bincount(owner, np.log10(counts + 1), docs) + np.log10(learnt + 1) - (pack.sizes + 1) * np.log10(tokens + known + 1)
            columns = (pa.array(pack.doc_ids, mask=pack.missing), pa.array(pack.held), pa.array(pack.sizes + 1),
                       pa.array(np.bincount(owner[counts > 0], minlength=docs) + int(learnt > 0)), pa.array(np.full(docs, tokens)), pa.array(base), pa.array(total / np.log(10)))
            yield pa.RecordBatch.from_arrays(list(columns), names=[f.split()[0] for f in _SCORES.split(", ")])

    return score


def score_texts(documents: DataFrame, ranks: str, share: float = 1, least: int = 100_000, rounds: int = 2, seed: int = 11) -> DataFrame:
    """Log probabilities (base 10) of all texts under two models of the corpus.

    Texts count as lower-case (A-Z) words and one end. The documents for which
    crc32 of the ``doc_id`` as text leaves 2 when divided by 7 are held out;
    both models learn from all others. ``base_score`` comes from the words'
    frequencies, with one added to each. ``score`` comes from a causal
    self-attention model over subwords; overlapping windows score each subword
    once. ``ranks`` names the file with the subwords.

    The attention model's weights are fitted on every window of the documents
    to learn from, and so are its first estimates and all counts. A ``share``
    below 1 fits the weights on fewer windows, but on ``least`` if there are as
    many. Large corpora train copies of the model side by side, which are
    averaged after each of ``rounds``.

    Returns ``doc_id, held_out, n_tokens`` (with the end), ``n_known`` (tokens
    seen while learning), ``train_tokens, base_score, score``. A null or empty
    text is an end alone. Every row is a document of its own, also where rows
    repeat; a null ``doc_id`` is not held out.
    """
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    texts = documents.select(F.lit(0).cast("long").alias("doc_id"), F.col("doc_id").cast("long").alias("own_id"), held.alias("held"), F.col("text").cast("binary").alias("text"))
    packs = stored(texts.mapInArrow(_pack(ranks, PACK_BYTES), _PACKS).withColumn("pack", F.monotonically_increasing_id()), "packs")
    vocabulary = len(read_ranks(ranks))
    if vocabulary >= 1 << 16:
        raise ValueError("codes must fit two bytes: use a vocabulary of fewer than 65,536 subwords")
    ranges = packs.count() // PACKS_PER_RANGE + 1
    met = stored(packs.select("pack", "hashes", "checks", "seen").mapInArrow(_deal(ranges), "part int, pack long, hashes binary, checks binary, seen binary")
                 .groupBy("part").applyInArrow(_count, "pack long, part int, counts binary, known long, tokens long"), "word-counts")
    model, codes, within = train_model(packs, vocabulary, share, least, rounds, seed)
    known, tokens = (x or 0 for x in met.agg(F.sum("known"), F.sum("tokens")).first())
    learnt = documents.where(~held).count()
    each = met.groupBy("pack").agg(F.collect_list(F.struct("part", "counts")).alias("met"))
    scored = packs.select("pack", "doc_ids", "held", "sizes", "words", "id_counts", "ids").join(each, "pack", "left").drop("pack")
    return scored.mapInArrow(_score(model.weights, model.codes, codes, within, tokens + learnt, known + int(learnt > 0), learnt), _SCORES)
