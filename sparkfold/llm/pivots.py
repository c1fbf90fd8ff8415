"""Exact top-k search by inner product with bounds from pivot distances."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of one block, of queries or candidates. Two blocks meet in a task.
BLOCK_ROWS = 8192

#: Scores and scaled components must be smaller than this to fit a long.
LARGEST = 1 << 63

#: Candidates whose score is computed at a time, in order of their bounds.
STEP = 512


def whole_vectors(rows: DataFrame, vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of each component, null for vectors with a null or
    non-finite one. Components too large for a long are an error."""
    def whole(x: Column) -> Column:
        return F.when(F.abs(x.cast("double") * scale) < float(LARGEST), F.floor(x.cast("double") * scale).cast("double")).otherwise(
            F.raise_error(F.lit("a vector's component is too large for exact scores")).cast("double"))

    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, whole))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows padded with zeros to a common width."""
    out = np.zeros((len(column), width))
    for i, row in enumerate(column.to_pylist()):
        out[i, :len(row)] = row
    return out


def exact_scores(candidates: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, in the fastest type that is exact."""
    most = float(np.abs(candidates).max(initial=0)) * float(np.abs(query).max(initial=0)) * len(query)
    if most < 1 << 52:
        return (candidates @ query).astype(np.int64)
    if most < 1 << 62:
        return candidates.astype(np.int64) @ query.astype(np.int64)
    scores = [sum(int(a) * int(b) for a, b in zip(row, query)) for row in candidates]
    if any(abs(s) >= LARGEST for s in scores):
        raise ValueError("a score is too large for a long")
    return np.array(scores, np.int64)


def _search(pivots: np.ndarray, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        width = pivots.shape[1]
        q, c = _matrix(queries["vector"], width), _matrix(candidates["vector"], width)
        ids = candidates["vec_id"].to_numpy()
        far = np.stack([np.sqrt(((c - p) ** 2).sum(1)) for p in pivots], 1) if len(c) else np.zeros((0, len(pivots)))
        norms, reach = (c ** 2).sum(1), np.sqrt((pivots ** 2).sum(1).max())
        found = []
        for query_id, vector in zip(queries["vec_id"].to_pylist(), q):
            own = vector @ vector
            rounding = 1e-12 * (reach + np.sqrt(own) + np.sqrt(norms))
            near = np.maximum(np.abs(far - np.sqrt(((pivots - vector) ** 2).sum(1))).max(1) - rounding, 0)
            bounds = (own + norms - near ** 2) / 2 + 1e-6 * (1 + norms) + 1e-12 * own
            order = np.argsort(-bounds)
            best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for at in range(0, len(order), STEP):
                if len(best) == k and bounds[order[at]] < best[-1]:
                    break
                step = order[at:at + STEP]
                step = step[ids[step] != query_id]
                all_ids, scores = np.concatenate([best_ids, ids[step]]), np.concatenate([best, exact_scores(c[step], vector)])
                top = np.lexsort((all_ids, -scores))[:k]
                best_ids, best = all_ids[top], scores[top]
            found.append((np.full(len(best), query_id), best_ids, best))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table({n: pa.array(x, pa.int64()) for n, x in zip(("query_id", "vec_id", "score"), columns)})

    return search


def nearest(embeddings: DataFrame, queries: Column, k: int = 5, scale: int = 256, pivots: int = 32, vector: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query vector with all others.

    Components count as ``floor(scale * x)``. Distances to ``pivots`` vectors
    bound the distance of query and candidate from below, and so their inner
    product from above. Each query looks at candidates in order of that bound
    and stops when it falls under the k-th score found. ``queries`` is the
    condition that picks the query rows; blocks of queries meet blocks of
    candidates, so no task holds more than two blocks.

    Returns ``query_id, rank, vec_id, score``; equal scores go by the smaller
    ``vec_id``. Rows with a null id or vector, or with a null or non-finite
    component take no part; a score that does not fit a long is an error. Shorter vectors are padded with zeros. A query
    never finds rows that carry its own id; copies of a row each count.
    """
    rows = (embeddings.select(F.col("vec_id").cast("long"), whole_vectors(embeddings, vector, scale).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
            .where("vec_id is not null and vector is not null"))
    n, asked, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()
    fixed = np.zeros((max(1, len(chosen)), max(1, width or 0)))
    for i, row in enumerate(chosen):
        fixed[i, :len(row.vector)] = row.vector

    def blocks(count: int) -> int:
        return count // BLOCK_ROWS + 1

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks(count))).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks(count) - 1)))

    ask = rows.where("asks").select("vec_id", "vector", block(asked).alias("q"), each(n).alias("c"))
    give = rows.select("vec_id", "vector", each(asked).alias("q"), block(n).alias("c"))
    found = ask.groupBy("q", "c").cogroup(give.groupBy("q", "c")).applyInArrow(_search(fixed, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
