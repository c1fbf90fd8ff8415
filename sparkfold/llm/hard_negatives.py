"""Mine hard negatives: rows of other labels that score almost as high as a
positive, found by threshold joins over vectors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.llm.pivots import exact_scores, whole_vectors
from sparkfold.session import cut_lineage

#: Rows of one block and anchors of one pack. A pack meets a block in a task.
BLOCK_ROWS = 1 << 16
PACK_ROWS = 1 << 14

#: Dimensions of one posting list, and anchors that read the lists together.
SLICE = 8
TOGETHER = 64

#: Parts of the largest possible score tried one after the other when looking
#: for positives, and steps by which a window of negatives is opened.
POSITIVE_STEPS = (0.9, 0.7, 0.5, 0.25)
WINDOW_STEPS = 3


class Postings:
    """An inverted index over one block of vectors.

    Dimensions are sorted by how much they hold and cut into slices. For a
    threshold, a row is listed under its leading slices only: the rest is left
    out as soon as the norms of what remains, on both sides, cannot reach the
    threshold. Sorted by the number of slices, every list is a run of rows."""

    def __init__(self, vectors: np.ndarray):
        width = -(-max(1, vectors.shape[1]) // SLICE) * SLICE
        vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
        self.order = np.argsort(-(vectors ** 2).sum(0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.rest = _rest(self.vectors)
        self.largest = float(np.abs(vectors).max(initial=0))

    def above(self, anchors: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of every pair that reaches its anchor's floor."""
        anchors = np.pad(anchors, ((0, 0), (0, self.vectors.shape[1] - anchors.shape[1])))
        if self.largest * float(np.abs(anchors).max(initial=0)) * anchors.shape[1] >= 1 << 52:
            scores = np.stack([exact_scores(self.vectors, a[self.order]) for a in anchors])
            found = np.nonzero(scores >= floors[:, None])
            return *found, scores[found]
        anchors = anchors[:, self.order]
        rest = _rest(anchors)
        covered = self.rest * rest.max(0, initial=0) * (1 + 1e-9) < floors.min(initial=np.inf)
        slices = np.where(covered.any(1), covered.argmax(1), self.rest.shape[1] - 1)
        rows = np.argsort(-slices, kind="stable")
        slices = slices[rows]
        rows, slices = rows[slices > 0], slices[slices > 0]
        vectors = self.vectors[rows]
        scores = np.zeros((len(anchors), len(rows)))
        for j in range(int(slices.max(initial=0))):
            listed, dims = np.searchsorted(-slices, -j), slice(j * SLICE, (j + 1) * SLICE)
            scores[:, :listed] += anchors[:, dims] @ vectors[:listed, dims].T
        bounds = scores + rest[:, slices] * self.rest[rows, slices] * (1 + 1e-9)
        hopeful = np.flatnonzero((bounds >= floors[:, None]).any(0))
        scores, vectors, slices = scores[:, hopeful], vectors[hopeful], slices[hopeful]
        for j in range(int(slices.min(initial=0)), vectors.shape[1] // SLICE):
            missing, dims = np.searchsorted(-slices, -j), slice(j * SLICE, (j + 1) * SLICE)
            scores[:, missing:] += anchors[:, dims] @ vectors[missing:, dims].T
        anchor, at = np.nonzero(scores >= floors[:, None])
        return anchor, rows[hopeful[at]], scores[anchor, at].astype(np.int64)


def _rest(vectors: np.ndarray) -> np.ndarray:
    """The norm of what is left of each vector after each number of slices."""
    sizes = (vectors ** 2).reshape(len(vectors), -1, SLICE).sum(2)
    return np.sqrt(np.pad(np.cumsum(sizes[:, ::-1], 1)[:, ::-1], ((0, 0), (0, 1))))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, padded with zeros to a common width."""
    out = np.zeros((len(column), width))
    for i, row in enumerate(column.to_pylist()):
        out[i, :len(row)] = row
    return out


def _first(pairs: tuple[np.ndarray, ...], ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Of pairs of anchor, row and score, each anchor's first ``k``."""
    anchor, row, score = pairs
    order = np.lexsort((ids[row], -score, anchor))
    anchor, row, score = anchor[order], row[order], score[order]
    rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    return tuple(x[rank < k] for x in (anchor, row, score))


def _width(*tables: pa.Table) -> int:
    return max((len(v) for t in tables for v in t["vector"].to_pylist()), default=1)


def _positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Each anchor's ``k`` highest scores among a block's rows of its label:
    the threshold goes down until ``k`` rows reach it."""
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        width = _width(rows, anchors)
        vectors, asked = _matrix(rows["vector"], width), _matrix(anchors["vector"], width)
        ids, own, labels, wanted = (t[c].to_numpy() for t, c in ((rows, "vec_id"), (anchors, "vec_id"), (rows, "label"), (anchors, "label")))
        found = []
        for label in np.intersect1d(labels, wanted):
            at = np.flatnonzero(labels == label)
            listed = Postings(vectors[at])
            everyone = np.flatnonzero(wanted == label)
            for begin in range(0, len(everyone), TOGETHER):
                waiting = everyone[begin:begin + TOGETHER]
                for step in (*POSITIVE_STEPS, -np.inf):
                    floors = step * np.sqrt((asked[waiting] ** 2).sum(1)) * listed.rest[:, 0].max() if step > 0 else np.full(len(waiting), step)
                    anchor, row, score = listed.above(asked[waiting], floors)
                    others = ids[at[row]] != own[waiting[anchor]]
                    anchor, row, score = _first((anchor[others], row[others], score[others]), ids[at], k)
                    done = np.bincount(anchor, minlength=len(waiting)) >= (k if step > 0 else 0)
                    use = done[anchor]
                    found.append((own[waiting[anchor[use]]], ids[at[row[use]]], score[use]))
                    waiting = waiting[~done]
                    if not len(waiting):
                        break
        return _table(found, "anchor_id", "positive_id", "positive_score")

    return search


def _negatives(k: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each anchor and positive, the first ``k`` rows of a block with
    another label and a score in the positive's window. Windows open from the
    top, and only as far as it takes to fill them."""
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        width = _width(rows, anchors)
        vectors, asked = _matrix(rows["vector"], width), _matrix(anchors["vector"], width)
        ids, own, labels, wanted = (t[c].to_numpy() for t, c in ((rows, "vec_id"), (anchors, "vec_id"), (rows, "label"), (anchors, "label")))
        positives = anchors["positives"].to_pylist()
        slots = max((len(p) for p in positives), default=0)
        score_of, id_of = np.full((len(own), slots), -1), np.zeros((len(own), slots), np.int64)
        for i, row in enumerate(positives):
            score_of[i, :len(row)] = [p["positive_score"] for p in row]
            id_of[i, :len(row)] = [p["positive_id"] for p in row]
        top, bottom = _percent(score_of, high, np.floor_divide), _percent(score_of, low, lambda a, b: -(-a // b))
        listed, found = Postings(vectors), []
        for begin in range(0, len(own), TOGETHER):
            here = slice(begin, begin + TOGETHER)
            open_ = (score_of[here] >= 0) & (bottom[here] <= top[here])
            for step in range(1, WINDOW_STEPS + 1):
                least = top[here] - (top[here] - bottom[here]) // WINDOW_STEPS * step if step < WINDOW_STEPS else bottom[here]
                waiting = np.flatnonzero(open_.any(1))
                if not len(waiting):
                    break
                floors = np.where(open_, least, np.iinfo(np.int64).max).min(1)[waiting]
                anchor, row, score = listed.above(asked[here][waiting], floors.astype(np.float64) * (1 - 1e-15))
                anchor = waiting[anchor]
                other = labels[row] != wanted[here][anchor]
                anchor, row, score = anchor[other], row[other], score[other]
                for slot in range(slots):
                    use = open_[anchor, slot] & (score >= least[anchor, slot]) & (score <= top[here][anchor, slot])
                    a, r, s = _first((anchor[use], row[use], score[use]), ids, k)
                    done = np.bincount(a, minlength=len(open_)) >= (k if step < WINDOW_STEPS else 0)
                    use = done[a]
                    a, r, s = a[use], r[use], s[use]
                    found.append((own[here][a], id_of[here][a, slot], score_of[here][a, slot], ids[r], s))
                    open_[done, slot] = False
        return _table(found, "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")

    return search


def _percent(scores: np.ndarray, percent: int, divide: Callable) -> np.ndarray:
    """``percent`` of whole numbers, rounded by ``divide``, without overflow."""
    return scores // 100 * percent + divide(scores % 100 * percent, 100)


def _table(found: list[tuple[np.ndarray, ...]], *names: str) -> pa.Table:
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
    return pa.table({n: pa.array(x.astype(np.int64)) for n, x in zip(names, columns)})


def _ranked(found: DataFrame, by: Sequence[str], score: str, row: str, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                        scale: int = 256, vector: str = "embedding") -> DataFrame:
    """For each anchor and each of its best positives, the highest-scoring rows
    of other labels whose score is ``low`` to ``high`` percent of the positive's.

    Scores are inner products of vectors whose components count as
    ``floor(scale * x)``; equal scores go by the smaller ``vec_id``. An
    anchor's positives are its ``positives`` highest-scoring other rows of the
    same label. ``anchors`` is the condition that picks the anchors; each pack
    of them meets every block of rows once for the positives and once for the
    negatives, and brings the threshold that its windows need.

    Rows with a null id, label or vector, or with a null or non-finite
    component take no part. Rows that share a ``vec_id`` count as one, the
    first by label and vector. A positive with a score below 0 has no negatives.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.
    """
    usable = (embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole_vectors(embeddings, vector, scale).alias("vector"),
                                F.coalesce(anchors, F.lit(False)).alias("asks"))
              .where("vec_id is not null and label is not null and vector is not null"))
    rows = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("vec_id", "row.*")
    count, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = max(count // BLOCK_ROWS + 1, embeddings.sparkSession.sparkContext.defaultParallelism)
    packs = asked // PACK_ROWS + 1

    def spread(table: DataFrame, own: str, size: int, other: str, others: int) -> DataFrame:
        # Both sides stem from ``rows``; new column names keep them apart.
        return table.toDF(*table.columns).withColumns({own: F.pmod(F.xxhash64(F.lit(2), "vec_id"), F.lit(size)).cast("int"),
                                  other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})

    def meet(asking: DataFrame, search: Callable, schema: str) -> DataFrame:
        given = spread(rows.drop("asks"), "block", blocks, "pack", packs)
        return given.groupBy("block", "pack").cogroup(spread(asking, "pack", packs, "block", blocks).groupBy("block", "pack")).applyInArrow(search, schema)

    asking = rows.where("asks").drop("asks")
    best = _ranked(meet(asking, _positives(positives), "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive_score", "positive_id", positives)
    paired = cut_lineage(best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    found = meet(asking.join(paired, "vec_id"), _negatives(negatives, low, high),
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
