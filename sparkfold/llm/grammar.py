"""Token ids of a corpus in files compressed by a Re-Pair grammar."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkfold.llm import words
from sparkfold.llm.pieces import PieceIds, gather

#: Text per shard. Each shard has a grammar of its own.
SHARD_BYTES = 3 << 20

#: One round replaces the most frequent pair and all that occur at least one
#: in so many times as often.
ROUND_SPAN = 16

#: Words per call of the tokenizer, and the character that ends each of them.
CALL_WORDS = 100
STOP = "\x01"

#: A pair must be replaced this often to save more than its rule takes.
LEAST_COUNT = 8

_STOPS, _LETTERS = np.zeros(256, bool), np.zeros(256, bool)
_STOPS[[44, 46]] = True
_LETTERS[[*range(65, 91), *range(97, 123)]] = True

SHARDS = ("part int, block int, tokens long, doc_ids binary, doc_tokens binary, alphabet binary, "
          "rounds binary, rules binary, lengths binary, width int, symbols binary")


class Grammar(NamedTuple):
    """The first symbols stand for the ids in ``alphabet``. Rule ``i`` writes
    symbol ``len(alphabet) + i`` as two earlier symbols. ``rounds`` has the
    number of rules after each round of replacement."""
    alphabet: np.ndarray
    rounds: np.ndarray
    rules: np.ndarray

    def expansions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all symbols one after the other, and each symbol's
        offset and length there."""
        ids = self.alphabet.astype(np.uint32)
        offsets, lengths = np.arange(len(ids)), np.ones(len(ids), np.int64)
        for a, b in zip(np.concatenate(([0], self.rounds[:-1])), self.rounds):
            pair = self.rules[a:b].astype(np.int64)
            parts = gather(ids, offsets[pair].ravel(), lengths[pair].ravel())
            own = lengths[pair].sum(1)
            offsets = np.concatenate([offsets, len(ids) + np.cumsum(own) - own])
            lengths = np.concatenate([lengths, own])
            ids = np.concatenate([ids, parts])
        return ids, offsets, lengths


def _replaceable(at: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which of the pairs at these ascending places go first among those they
    overlap with. A lower rank goes first; in a row of equal ones, every other
    pair goes."""
    beside = np.diff(at) == 1
    after = np.append(~beside | (rank[:-1] <= rank[1:]), True)
    before = np.append(True, ~beside | (rank[1:] <= rank[:-1]))
    first = np.flatnonzero(np.append(True, ~beside | (rank[1:] != rank[:-1])))
    odd = (np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))) & 1
    return before & after & (odd == 0)


def _maybe_frequent(pairs: np.ndarray) -> np.ndarray:
    """Which pairs can occur ``LEAST_COUNT`` times, as so many share their
    hash. This spares the exact count most of the rare ones."""
    bits = min(20, max(8, len(pairs).bit_length()))
    buckets = pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    buckets >>= np.uint64(64 - bits)
    buckets = buckets.view(np.int64)
    return (np.bincount(buckets) >= LEAST_COUNT).take(buckets)


def repair(ids: np.ndarray, end_id: int) -> tuple[Grammar, np.ndarray]:
    """Build a grammar for a stream of ids and write the stream in its symbols.

    Each round counts all adjacent pairs, gives the most frequent ones a symbol
    and replaces them, until no pair can be replaced ``LEAST_COUNT`` times.
    ``end_id`` is in no pair, so no rule reaches over the end of a document."""
    alphabet = np.flatnonzero(np.bincount(ids, minlength=end_id + 1))
    place = np.zeros(max(int(ids.max(initial=0)), end_id) + 1, np.int64)
    place[alphabet] = np.arange(len(alphabet))
    symbols, end, rules, rounds, made = place[ids].astype(np.int32), int(place[end_id]), [], [], len(alphabet)
    # Pairs only get rarer, so those found rare are not counted again.
    waiting, limit = np.arange(len(symbols) - 1), None
    while True:
        left, right = symbols.take(waiting), symbols[1:].take(waiting)
        found = left.astype(np.int64)
        found <<= 32
        found |= right
        use = np.flatnonzero((left != end) & (right != end) & _maybe_frequent(found))
        waiting = waiting.take(use)
        if not len(waiting):
            break
        codes, pairs = pd.factorize(found.take(use))
        often = np.bincount(codes)
        limit = max(LEAST_COUNT, min(often.max(), limit or often.max()) // ROUND_SPAN)
        best = np.flatnonzero(often >= limit)
        # Equal ones go in mixed order, so a repeated passage shrinks everywhere
        # at once and not from its start.
        best = best[np.lexsort((words.mixed(pairs[best].view(np.uint64)), -often[best]))]
        ranks = np.full(len(often), -1)
        ranks[best] = np.arange(len(best))
        rank = ranks.take(codes)
        chosen = np.flatnonzero(rank >= 0)
        at, rank = waiting.take(chosen), rank.take(chosen)
        first = _replaceable(at, rank)
        at, rank = at[first], rank[first]
        paying = np.bincount(rank, minlength=len(best)) >= LEAST_COUNT
        if not paying.any() and limit == LEAST_COUNT:
            break
        at, rank = at[paying[rank]], rank[paying[rank]]
        symbols[at] = made + (np.cumsum(paying) - 1)[rank]
        again, keep = np.zeros(len(symbols), bool), np.ones(len(symbols), bool)
        again[waiting[(often >= LEAST_COUNT).take(codes)]] = True
        again[at], again[np.maximum(at, 1) - 1], keep[at + 1] = True, True, False
        symbols, waiting = symbols[keep], np.flatnonzero(again[keep][:-1])
        own = pairs[best[paying]]
        rules.append(np.stack([own >> 32, own & 0xFFFFFFFF], 1))
        made += len(own)
        rounds.append(made - len(alphabet))
    return Grammar(alphabet, np.array(rounds, np.int64), np.concatenate([*rules, np.zeros((0, 2), np.int64)])), symbols


def encode_words(tokenizer: Tokenizer, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the words, and each word's number of ids. Many words go into
    one call, each followed by a word of its own that no other contains."""
    mark = tokenizer.encode(STOP, add_special_tokens=False).ids
    groups = [[w.decode() for w in found[at:at + CALL_WORDS]] for at in range(0, len(found), CALL_WORDS)]
    texts = [f" {STOP} ".join([*group, ""]) for group in groups]
    if len(mark) > 1 or any(text.count(STOP) > len(group) for text, group in zip(texts, groups)):
        ids = [tokenizer.encode(w.decode(), add_special_tokens=False).ids for w in found]
        counts = np.array([len(x) for x in ids])
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum())), counts
    ids = np.concatenate([np.array(x.ids, np.uint32) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
    stops = ids == mark[0]
    return ids[~stops], np.diff(np.flatnonzero(stops), prepend=-1) - 1


@lru_cache(maxsize=2)
def _word_ids(path: str) -> PieceIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    whole, *parts = (tokenizer.encode(x, add_special_tokens=False).ids for x in ("Word.,x word", "word", ".,x", "Word"))
    if whole != [i for ids in parts for i in ids]:
        raise ValueError("the tokenizer must drop white space and case, and keep letters apart from punctuation")
    return PieceIds(partial(encode_words, tokenizer))


def _tokenized_apart(part: words.Slice) -> words.Words:
    """Words, cut once more before a full stop or comma that follows a letter:
    the tokenizer cuts there too, and far fewer distinct pieces remain."""
    w, data = words.find_words(part), np.frombuffer(part.data, np.uint8)
    cuts = np.flatnonzero(_STOPS[data[1:]] & _LETTERS[data[:-1]]) + 1
    cuts = cuts[~np.isin(cuts, part.bounds)]
    starts, ends = np.sort(np.concatenate([w.starts, cuts])), np.sort(np.concatenate([w.ends, cuts]))
    return words.Words(starts, ends, np.searchsorted(starts, part.bounds))


def _shard(part: words.Slice, tokenizer: str, end_id: int) -> dict:
    """Encode a slice, end each document and compress all its ids."""
    w = _tokenized_apart(part)
    ids, lengths, codes = _word_ids(tokenizer).distinct(part.data, w.starts, w.ends, words.hash_spans(part.data, w.starts, w.ends, lower=True))
    ends = np.concatenate(([0], np.cumsum(lengths[codes])))[w.first]
    stream = np.insert(gather(ids, (np.cumsum(lengths) - lengths)[codes], lengths[codes]), ends[1:], end_id)
    grammar, symbols = repair(stream, end_id)
    width = 2 if len(grammar.alphabet) + len(grammar.rules) <= 1 << 16 else 4
    return {"tokens": len(stream), "doc_ids": part.ids.astype("<i8").tobytes(), "doc_tokens": (np.diff(ends) + 1).astype("<i8").tobytes(),
            "alphabet": grammar.alphabet.astype("<u4").tobytes(), "rounds": grammar.rounds.astype("<i4").tobytes(), "rules": grammar.rules.astype("<u4").tobytes(),
            "lengths": grammar.expansions()[2][len(grammar.alphabet):].astype("<u4").tobytes(), "width": width, "symbols": symbols.astype(f"<u{width}").tobytes()}


def read_tokens(shard: dict, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard. The stored expansion lengths tell
    which symbols hold them; only those are expanded."""
    symbols = np.frombuffer(shard["symbols"], f"<u{shard['width']}").astype(np.int64)
    grammar = Grammar(*(np.frombuffer(shard[name], "<u4") for name in ("alphabet", "rounds")), np.frombuffer(shard["rules"], "<u4").reshape(-1, 2))
    stored = np.concatenate([np.ones(len(grammar.alphabet), np.int64), np.frombuffer(shard["lengths"], "<u4").astype(np.int64)])
    ends = np.cumsum(stored[symbols])
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    ids, offsets, lengths = grammar.expansions()
    skipped = int(ends[a - 1]) if a else 0
    return gather(ids, offsets[symbols[a:b]], lengths[symbols[a:b]])[start - skipped:stop - skipped]


def write_tokens(documents: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Encode every text, end it with ``end_id`` and write the ids to
    ``path`` in ascending order of ``doc_id``.

    ``tokenizer`` names a file of the tokenizers library, readable on every
    executor, that drops white space and case and keeps letters apart from
    punctuation. The files are Parquet; each row is a
    shard of about 3 MB of text with its own Re-Pair grammar: rules, the
    length each rule expands to, and the symbols. ``part`` and ``block`` give
    the order of shards. A null text counts as empty; rows without ``doc_id``
    are left out; copies of a row are written as often as they occur.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        for block, part in enumerate(words.slices(batches, SHARD_BYTES)):
            yield pa.RecordBatch.from_pylist([{"part": number, "block": block, **_shard(part, tokenizer, end_id)}], schema=_SHARD_TYPE)

    (documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SHARDS).write.parquet(path))


_SHARD_TYPE = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (x.split() for x in SHARDS.split(", "))])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the files that ``write_tokens`` wrote: per document ``doc_id``,
    ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` over its ids as little-endian unsigned 32-bit numbers."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                data = memoryview(read_tokens(shard).astype("<u4").tobytes())
                counts = np.frombuffer(shard["doc_tokens"], "<i8")
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), shard["part"]), pa.int32()), pa.array(np.full(len(counts), shard["block"]), pa.int32()),
                     pa.array(np.frombuffer(shard["doc_ids"], "<i8")), pa.array(ends - counts), pa.array(counts),
                     pa.array([zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), counts.tolist())], pa.int64())],
                    names=["part", "block", "doc_id", "within", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SHARDS).parquet(path)
    sizes = shards.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.select("part", before.alias("part_start"))
    earlier = F.sum("tokens").over(Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = (shards.select("part", "block", "tokens").withColumn("earlier", F.coalesce(earlier, F.lit(0)))
              .join(parts, "part").select("part", "block", (F.col("part_start") + F.col("earlier")).alias("shard_start")))
    return (shards.mapInArrow(decode, "part int, block int, doc_id long, within long, n_tokens long, ids_crc32 long")
            .join(blocks, ["part", "block"])
            .select("doc_id", (F.col("shard_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))
