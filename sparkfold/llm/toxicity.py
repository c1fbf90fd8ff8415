"""Grade the severity of toxic language by ordinal regression."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm import words
from sparkfold.llm.storage import hashed_sample

#: Labelled documents of each kind, toxic or not, that the model is fitted on.
SAMPLE_ROWS = 4000

#: Words that the model may use at most, those that tell toxic documents best.
FEATURES = 2048

#: Severity grades: 0 is not toxic.
GRADES = 4

#: Everything that is not an ASCII letter or a byte of another letter parts words.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _distinct_words(part: words.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and hashes of each document's words, in lower case."""
    w = words.find_words(part, _BETWEEN)
    return np.repeat(np.arange(len(w.counts)), w.counts), words.hash_spans(part.data, w.starts, w.ends, lower=True)


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in words.slices(batches):
        rows, hashes = _distinct_words(part)
        cuts = np.searchsorted(rows, np.arange(len(part.ids) + 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.extra["toxic"], pa.int32()), pa.array([np.unique(hashes[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
            names=["toxic", "words"])


class Severity(NamedTuple):
    """P(grade > k) is the logistic function of ``score - cuts[k]``, where the
    score adds the weights of a document's known words."""
    known: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For each document, the chance of a grade above 0, 1, ..."""
        return 1 / (1 + np.exp(np.clip(self.cuts - scores[:, None], -40, 40)))


def telling_words(sets: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words whose share of toxic documents differs from chance by over five
    standard errors, and whether they speak for toxic text."""
    hashes, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(toxic, [len(s) for s in sets])
    seen, bad = np.bincount(codes), np.bincount(codes, owner)
    share = toxic.mean()
    score = (bad - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
    best = np.sort(np.argsort(-np.abs(score), kind="stable")[:FEATURES])
    best = best[np.abs(score[best]) > 5]
    return hashes[best], score[best] > 0


def fit_severity(sets: list[np.ndarray], grades: np.ndarray, known: np.ndarray, steps: int = 400, decay: float = 0.01) -> Severity:
    """Fit a cumulative-link model: one weight per word for all grades, and
    ordered cuts between them, by gradient steps on the mean log loss."""
    rows = np.concatenate([np.full(len(s), i) for i, s in enumerate(sets)])
    columns, found = _match(np.concatenate(sets), known)
    rows = rows[found]
    weights, first, gaps = np.zeros(len(known)), 2.0, np.zeros(GRADES - 2)
    moment = [np.zeros(len(known)), np.zeros(1), np.zeros(GRADES - 2)]
    for _ in range(steps):
        cuts = first + np.concatenate(([0], np.cumsum(np.exp(gaps))))
        scores = np.bincount(rows, weights[columns], len(grades))
        cumulative = np.concatenate([np.ones((len(grades), 1)), Severity(known, weights, cuts).above(scores), np.zeros((len(grades), 1))], 1)
        own = np.arange(len(grades)), grades
        chance = np.maximum(cumulative[own] - cumulative[own[0], grades + 1], 1e-9)
        slope = cumulative * (1 - cumulative)
        by_score = (slope[own] - slope[own[0], grades + 1]) / chance / len(grades)
        by_cut = np.zeros((len(grades), GRADES + 1))
        by_cut[own] -= slope[own] / chance / len(grades)
        by_cut[own[0], grades + 1] += slope[own[0], grades + 1] / chance / len(grades)
        cut_slope = by_cut[:, 1:-1].sum(0)
        slopes = [np.bincount(columns, by_score[rows], len(known)) - decay * weights / len(grades), np.array([cut_slope.sum()]),
                  np.cumsum(cut_slope[::-1])[::-1][1:] * np.exp(gaps)]
        moment = [0.95 * m + 0.05 * s ** 2 for m, s in zip(moment, slopes)]
        move = [0.05 * s / (np.sqrt(m) + 1e-8) for s, m in zip(slopes, moment)]
        weights, first, gaps = weights + move[0], first + move[1][0], gaps + move[2]
    return Severity(known, weights, first + np.concatenate(([0], np.cumsum(np.exp(gaps)))))


def _match(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the hashes that are known stand in ``known``, and which they are."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    found = known[at] == hashes
    return at[found], found


def _grade(model: Severity):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            rows, hashes = _distinct_words(part)
            columns, found = _match(hashes, model.known)
            pairs = np.unique(rows[found] * len(model.known) + columns)
            scores = np.bincount(pairs // max(1, len(model.known)), model.weights[pairs % max(1, len(model.known))], len(part.ids))
            above = model.above(scores)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.ids, pa.int64(), from_pandas=True), pa.array(above.sum(1)), pa.array((above > 0.5).sum(1), pa.int32()), pa.array(above[:, 0] > 0.5)],
                names=["doc_id", "severity", "grade", "toxic"])

    return read


def train_severity(documents: DataFrame, labels: DataFrame) -> Severity:
    """Fit the model on up to ``SAMPLE_ROWS`` toxic and as many other labelled
    documents, chosen by a hash.

    The labels only say whether a text is toxic. Toxic texts get a grade from
    1 to 3 by how many different words they hold that speak for toxic text:
    one or none, two or three, or more."""
    marked = labels.where("toxic is not null").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    chosen = None
    for kind in (0, 1):
        own = hashed_sample(marked.where(F.col("toxic") == kind), SAMPLE_ROWS, "doc_id")
        chosen = own if chosen is None else chosen.union(own)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = texts.mapInArrow(_word_sets, "toxic int, words binary").toPandas()
    sets, toxic = [np.frombuffer(x, np.uint64) for x in rows["words"]], rows["toxic"].to_numpy(np.int64)
    if len(set(toxic.tolist())) < 2 or not sum(map(len, sets)):
        return Severity(np.zeros(0, np.uint64), np.zeros(0), np.arange(GRADES - 1) + 4.0)
    known, speaks = telling_words(sets, toxic)
    several = np.array([int(speaks[_match(s, known)[0]].sum()) for s in sets])
    return fit_severity(sets, toxic * (1 + np.minimum(several // 2, GRADES - 2)), known)


def grade_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Expected severity of every document, from 0 (none) to 3.

    Returns ``doc_id``, ``severity`` (the expected grade), ``grade`` (the
    median one) and ``toxic`` (whether a grade above 0 is likelier than not).
    Features are the distinct words of the whole text, without case or
    punctuation. A null or empty text has none and gets the lowest severity.
    Rows are graded one by one, so copies and null ids keep their rows. Without
    labels of both kinds nothing is called toxic.
    """
    model = train_severity(documents, labels)
    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(_grade(model), "doc_id long, severity double, grade int, toxic boolean"))
