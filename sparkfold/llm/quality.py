"""Keep or reject documents by rules and by how unusual their statistics are."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm import words
from sparkfold.llm.storage import hashed_sample, stored

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

#: Trees, documents each tree sees, and documents the trees draw from.
TREES = 100
TREE_ROWS = 256
SAMPLE_ROWS = 8192

#: How many wrongly rejected good documents weigh as much as a bad one kept.
GOOD_WEIGHT = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_same_words", "n_capitals", "n_marks")

#: Shares up to which ordinary text goes: symbols, repeated lines, words in
#: repeated windows, words equal to the one before and marks, all per word;
#: capitals per character; and how far the mean word length is from six
#: characters, as a logarithm.
USUAL = {"symbols": 0.1, "dup_lines": 0.05, "repeat_words": 0.2, "same_words": 0.05, "capitals": 0.2, "marks": 0.3, "word_length": 0.8}


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOLS = _table(b"#*$%&|<>")
_CAPITALS = _table(bytes(range(65, 91)))
_MARKS = _table(b"!?\"'()[]{}/\\=+~^_@:;")
_LATER = _table(bytes(range(0x80, 0xC0)))


def text_counts(part: words.Slice) -> dict[str, np.ndarray]:
    """The statistics named in ``COUNTS`` for each document of a slice."""
    w = words.find_words(part)
    data = np.frombuffer(part.data, np.uint8)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[part.bounds])

    hashes = words.hash_spans(part.data, w.starts, w.ends)
    same = np.zeros(len(hashes), np.int64)
    same[1:] = hashes[1:] == hashes[:-1]
    same[w.first[:-1][w.counts > 0]] = 0
    starts, windows = words.hash_windows(hashes, w.first, REPEAT_WINDOW)
    cuts = np.searchsorted(starts, w.first)
    repeated, lines = [], []
    for i, n in enumerate(w.counts.tolist()):
        own = windows[cuts[i]:cuts[i + 1]]
        values, codes, counts = np.unique(own, return_inverse=True, return_counts=True)
        again = np.flatnonzero(counts[codes] > 1) if len(values) < len(own) else own[:0]
        cover = np.zeros(n + 1, np.int64)
        if len(again):
            again = again.astype(np.int64)
            np.add.at(cover, again, 1)
            np.add.at(cover, again + REPEAT_WINDOW, -1)
        repeated.append(int((np.cumsum(cover) > 0).sum()))
        full = [x for x in part.text(i).split(b"\n") if x.strip(b" \t\n\x0b\x0c\r")]
        lines.append(len(full) - len(set(full)))
    return {"n_words": w.counts, "word_chars": per_text(~words.SPACE[data] & ~_LATER[data]), "n_symbols": per_text(_SYMBOLS[data]),
            "n_dup_lines": np.array(lines), "n_repeat_words": np.array(repeated), "n_same_words": np.diff(np.concatenate(([0], np.cumsum(same)))[w.first]),
            "n_capitals": per_text(_CAPITALS[data]), "n_marks": per_text(_MARKS[data])}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in words.slices(batches):
        counts = text_counts(part)
        yield pa.RecordBatch.from_arrays([pa.array(part.ids, pa.int64(), from_pandas=True), *(pa.array(counts[c], pa.int64()) for c in COUNTS),
                                          *(pa.array(x, pa.int64()) for x in part.extra.values())], names=["doc_id", *COUNTS, *part.extra])


def rule_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """By how much each statistic exceeds what ordinary text has, in the order
    of ``USUAL``. Ordinary texts are zero nearly everywhere and so hard to
    isolate, whatever their length or language."""
    size = np.maximum(counts["n_words"], 1)
    shares = {"symbols": counts["n_symbols"] / size, "dup_lines": counts["n_dup_lines"] / size, "repeat_words": counts["n_repeat_words"] / size,
              "same_words": counts["n_same_words"] / size, "capitals": counts["n_capitals"] / np.maximum(counts["word_chars"], 1),
              "marks": counts["n_marks"] / size, "word_length": np.abs(np.log(np.maximum(counts["word_chars"], 1) / size / 6))}
    return np.stack([np.maximum(shares[name] - usual, 0) for name, usual in USUAL.items()], 1)


class Forest(NamedTuple):
    """Trees as arrays over (tree, node): the feature to split on or -1, the
    value to split at, and the expected path length at a leaf. The children of
    node ``i`` are ``2 i + 1`` and ``2 i + 2``."""
    feature: np.ndarray
    value: np.ndarray
    length: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores from 0 to 1; shorter paths score higher."""
        total = np.zeros(len(rows))
        for feature, value, length in zip(*self):
            node = np.zeros(len(rows), np.int64)
            for _ in range(TREE_ROWS.bit_length()):
                inner = feature[node] >= 0
                right = rows[np.arange(len(rows)), feature[node]] >= value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / _usual_depth(TREE_ROWS))


def _usual_depth(rows: int) -> float:
    """Mean depth of an unsuccessful search in a random tree of so many rows."""
    return 0.0 if rows < 2 else 1.0 if rows == 2 else 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows


def isolation_forest(sample: np.ndarray, seed: int = 7) -> Forest:
    """Grow trees that split random rows at random values."""
    random, depth = np.random.default_rng(seed), TREE_ROWS.bit_length() - 1
    nodes = (2 << depth) - 1
    feature, value, length = np.full((TREES, nodes), -1), np.zeros((TREES, nodes)), np.zeros((TREES, nodes))
    for tree in range(TREES):
        waiting = [(0, 0, sample[random.choice(len(sample), min(TREE_ROWS, len(sample)), replace=False)])]
        while waiting:
            node, level, rows = waiting.pop()
            varies = np.flatnonzero(np.ptp(rows, axis=0)) if len(rows) > 1 else ()
            if level == depth or not len(varies):
                length[tree, node] = level + _usual_depth(len(rows))
                continue
            f = random.choice(varies)
            cut = random.uniform(rows[:, f].min(), rows[:, f].max())
            cut = cut if cut > rows[:, f].min() else rows[:, f].max()
            feature[tree, node], value[tree, node] = f, cut
            waiting += [(2 * node + 1, level + 1, rows[rows[:, f] < cut]), (2 * node + 2, level + 1, rows[rows[:, f] >= cut])]
    return Forest(feature, value, length)


def _score(forest: Forest):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = forest.scores(rule_features({c: batch.column(c).to_numpy() for c in COUNTS}))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "anomaly"])

    return read


def anomaly_limit(scored: DataFrame, labels: DataFrame) -> float:
    """The score from which documents are rejected: the one that tells the
    labelled good (1) and bad (0) documents apart best, over all of them. With
    no bad ones labelled, nothing is rejected."""
    steps = (scored.where("not base_failed").join(labels.select(F.col("doc_id").cast("long"), "quality").where("quality is not null"), "doc_id")
             .groupBy(F.floor(F.col("anomaly") * 1000).alias("step"))
             .agg(F.count_if(F.expr("quality = 0")).alias("bad"), F.count_if(F.expr("quality = 1")).alias("good")).collect())
    bad, good = np.zeros(1002), np.zeros(1002)
    for row in steps:
        bad[row.step], good[row.step] = row.bad, row.good
    gain = np.cumsum((bad - GOOD_WEIGHT * good)[::-1])[::-1]
    best = len(gain) - 1 - int(np.argmax(gain[::-1]))
    return best / 1000 if gain[best] > 0 else 2.0


def judge_quality(documents: DataFrame, labels: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Judge every document by base rules and an isolation forest.

    The base rules reject texts of under 20 words and those with over 30 % of
    their words in repeated 8-word windows. The forest is grown on a bounded
    sample of documents; its limit is set on all rows of ``labels`` (``doc_id,
    quality`` with 1 for good and 0 for bad).

    Returns ``doc_id``, the counts in ``COUNTS``, ``base_failed``, ``anomaly``
    and ``kept``. A null or empty text has no words and fails. Rows are judged
    one by one, so copies and null ids keep their rows. ``carried`` names
    columns of longs that are returned as well.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), *carried)
    counts = stored(texts.mapInArrow(_count, "doc_id long, " + ", ".join(f"{c} long" for c in (*COUNTS, *carried))), "counts")
    fails = F.expr(f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words")
    sample = hashed_sample(counts.where(~fails), SAMPLE_ROWS, "doc_id", *COUNTS).toPandas()
    if not len(sample):
        return counts.withColumns({"base_failed": fails, "anomaly": F.lit(0.0), "kept": ~fails})
    forest = isolation_forest(rule_features({c: sample[c].to_numpy() for c in COUNTS}))
    scored = stored(counts.mapInArrow(_score(forest), f"{', '.join(f'{n} long' for n in counts.columns)}, anomaly double").withColumn("base_failed", fails), "scores")
    limit = anomaly_limit(scored, labels)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < limit))
