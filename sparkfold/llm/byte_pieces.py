"""Byte-level BPE through a SentencePiece model written from the vocabulary."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm import words
from sparkfold.llm.pieces import PieceIds, gather

#: How text is split before merging; no merge crosses these matches.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Byte b is written as the character FIRST_CHARACTER + b in the model.
FIRST_CHARACTER = 0x4E00

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary, decoded binary"


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by id."""
    with open(path, "rb") as lines:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in pairs]


def _field(number: int, value: bytes | int) -> bytes:
    """One protocol-buffer field: a length-delimited value or a small number."""
    def varint(n: int) -> bytes:
        out = b""
        while n > 127:
            out += bytes([n & 127 | 128])
            n >>= 7
        return out + bytes([n])

    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def _mapped(token: bytes) -> str:
    return "".join(chr(FIRST_CHARACTER + b) for b in token)


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose piece ``i + 1`` is token
    ``i``: bytes mapped to characters, scored by negative rank, and text taken
    as it is. Piece 0 stands for unknown text, which bytes never are."""
    pieces = [_field(1, _field(1, b"<unk>") + _field(3, 2))]
    pieces += [_field(1, _field(1, _mapped(t).encode()) + b"\x15" + struct.pack("<f", -rank)) for rank, t in enumerate(tokens)]
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, 0)
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteCodec:
    """Encodes and decodes text with the tokens of a rank file."""

    def __init__(self, path: str):
        self.tokens = read_ranks(path)
        self.ids = {token: i for i, token in enumerate(self.tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=piece_model(self.tokens))
        self.split = regex.compile(SPLIT)
        self.pieces = PieceIds(self._encode)
        self.lengths = np.array([len(t) for t in self.tokens])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)

    def _encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of text. A match that is a token as a whole is that
        token, even where merging by rank would not build it."""
        found = [self.split.findall(p.decode()) for p in pieces]
        known = {m: self.ids.get(m.encode()) for row in found for m in row}
        merge = [m for m, i in known.items() if i is None]
        merged = dict(zip(merge, self.model.encode([_mapped(m.encode()) for m in merge], num_threads=1)))
        ids = [[i for m in row for i in ([known[m]] if known[m] is not None else (x - 1 for x in merged[m]))] for row in found]
        counts = np.array([len(x) for x in ids])
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum())), counts

    def encode(self, part: words.Slice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a slice's documents, and where each document's begin.

        The text is cut before white space that follows other text: what the
        split pattern matches from there on doesn't depend on what precedes."""
        data = np.frombuffer(part.data, np.uint8)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(part.bounds), np.int64)
        space = words.SPACE[data]
        cut = space.copy()
        cut[1:] &= ~space[:-1] & ~_ends_in_space(data)[:-1]
        cut[part.bounds[:-1][np.diff(part.bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        ids, counts = self.pieces.look_up(part.data, starts, ends, words.hash_spans(part.data, starts, ends))
        return ids, np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(starts, part.bounds)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return gather(self.bytes, self.offsets[ids], self.lengths[ids]).tobytes()


def _ends_in_space(data: np.ndarray) -> np.ndarray:
    """Where a character beyond ASCII ends that is, or may be, white space:
    U+0085, U+00A0, and all that start like U+1680, U+2000, U+2040 or U+3000."""
    ends = np.zeros(len(data), bool)
    ends[1:] = (data[:-1] == 0xC2) & ((data[1:] == 0x85) | (data[1:] == 0xA0))
    ends[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3) & ((data[1:-1] == 0x9A) | (data[1:-1] == 0x80) | (data[1:-1] == 0x81))
    return ends


@lru_cache(maxsize=2)
def byte_codec(path: str) -> ByteCodec:
    """One codec for all tasks of a worker."""
    return ByteCodec(path)


def encode_bytes(documents: DataFrame, ranks: str, with_content: bool = True) -> DataFrame:
    """Encode each text by the byte-level BPE ranks in file ``ranks``, decode
    the ids again and return a digest of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256, ids, decoded`` per
    row, ``ids`` as little-endian unsigned 32-bit numbers; without
    ``with_content`` the last two are null. A null text counts as empty and
    has no ids. Rows are independent, so copies and null ids are kept. The
    file must be readable under this path on every executor.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_codec(ranks)
        for part in words.slices(batches):
            ids, first = codec.encode(part)
            rows = []
            for i, doc in enumerate(part.ids):
                own = ids[first[i]:first[i + 1]]
                packed, decoded = own.astype("<u4").tobytes(), codec.decode(own)
                rows.append((doc, len(own), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest(),
                             *((packed, decoded) if with_content else (None, None))))
            columns = list(zip(*rows))
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t, from_pandas=True) for c, t in zip(columns, types)],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(read, ENCODED)
