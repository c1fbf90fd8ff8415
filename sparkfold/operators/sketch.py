"""Count-Min frequency sketches stored as (row, bucket, count) cells.

Width is ceil(e / eps) and depth ceil(ln(1 / delta)) with
delta = 1 - probability / 100 (Cormode and Muthukrishnan, 2005). Row r
hashes an item x with ((a_r * x + b_r) mod p) mod width, p = 2^31 - 1,
after mapping x into [0, p) through xxhash64 so that keys equal modulo p do
not collide in every row. The coefficients come from the seed, so sketches
built with the same parameters are cell-compatible and merge by addition.

Building is one aggregate with partial counts per task: no task ever holds
more than depth x width cells, whatever the skew of the items.
"""

from __future__ import annotations

import json
import math
import random
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PRIME = 2 ** 31 - 1


@dataclass(frozen=True)
class SketchParams:
    eps: float = 0.01
    probability: float = 90
    seed: int = 1

    def __post_init__(self):
        if not 0 < self.probability < 100:
            raise ValueError("probability must lie strictly between 0 and 100")
        if not self.eps > 0:
            raise ValueError("eps must be positive")

    @property
    def delta(self) -> float:
        return 1 - self.probability / 100

    @property
    def width(self) -> int:
        return math.ceil(math.e / self.eps)

    @property
    def depth(self) -> int:
        return math.ceil(math.log(1 / self.delta))

    def coefficients(self) -> list[tuple[int, int]]:
        """(a, b) per row, drawn from the seed: 1 <= a < p, 0 <= b < p."""
        rng = random.Random(self.seed)
        return [(rng.randrange(1, PRIME), rng.randrange(0, PRIME)) for _ in range(self.depth)]

    def describe(self) -> dict:
        return {**asdict(self), "width": self.width, "depth": self.depth}


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch: its parameters and its cells (row int, bucket int, count bigint).

    The parameters also travel in the metadata of the ``count`` column, so a
    written sketch carries them."""
    params: SketchParams
    cells: DataFrame

    @property
    def total(self) -> Column:
        return F.sum("count")


def bucket_columns(item: Column, params: SketchParams) -> Column:
    """Array of the item's bucket in each row."""
    x = F.pmod(F.xxhash64(item), F.lit(PRIME))
    return F.array(*[F.pmod(F.pmod(F.lit(a) * x + F.lit(b), F.lit(PRIME)), F.lit(params.width)).cast("int")
                     for a, b in params.coefficients()])


def params_text(params: SketchParams) -> str:
    """The parameters as text, to be stored beside a sketch."""
    return json.dumps(params.describe(), sort_keys=True)


def typed_cells(cells: DataFrame, params: SketchParams) -> DataFrame:
    """(row int, bucket int, count bigint) cells typed for a sketch of
    ``params``, with the parameters kept in the metadata of ``count``."""
    meta = {"count_min_sketch": json.dumps(params.describe())}
    return cells.select(F.col("row").cast("int").alias("row"), F.col("bucket").cast("int").alias("bucket"),
                        F.col("count").cast("long").alias("count", metadata=meta))


def cms_cells(items: DataFrame, key: str, params: SketchParams, by: list[str] | None = None,
              weight: str | None = None) -> DataFrame:
    """(by..., row, bucket, count) for the non-NULL ``key`` values.

    Each item adds 1 to its cell in every row, or its ``weight`` when given:
    a sketch is linear in the item counts, so the sketch of a table of
    (key, count) rows equals the sketch of the items they count."""
    by = by or []
    w = [F.col(weight)] if weight else []
    exploded = (items.where(F.col(key).isNotNull())
                .select(*by, *w, F.posexplode(bucket_columns(F.col(key), params)).alias("row", "bucket")))
    add = F.sum(F.col(weight)).cast("long") if weight else F.count(F.lit(1))
    return exploded.groupBy(*by, "row", "bucket").agg(add.alias("count"))


def cms_build(items: DataFrame, key: str, params: SketchParams = SketchParams(),
              weight: str | None = None) -> CountMinSketch:
    """The Count-Min sketch of the non-NULL ``key`` values, each counted once or by ``weight``."""
    return CountMinSketch(params, typed_cells(cms_cells(items, key, params, weight=weight), params))


def cms_merge(*sketches: CountMinSketch, params: SketchParams | None = None) -> CountMinSketch:
    """Cell-wise sum of sketches with identical parameters. With no sketch,
    the empty sketch of ``params`` (the identity) is returned."""
    if not sketches:
        if params is None:
            raise ValueError("merging nothing needs the parameters of the empty sketch")
        spark = SparkSession.getActiveSession()
        empty = spark.createDataFrame([], "row int, bucket int, count bigint")
        return CountMinSketch(params, typed_cells(empty, params))
    first = sketches[0].params
    for s in sketches[1:]:
        if s.params.describe() != first.describe():
            raise ValueError(f"cannot merge sketches with parameters {first.describe()} and {s.params.describe()}")
    if params is not None and params.describe() != first.describe():
        raise ValueError("the sketches do not have the requested parameters")
    cells = sketches[0].cells
    for s in sketches[1:]:
        cells = cells.unionByName(s.cells)
    merged = cells.groupBy("row", "bucket").agg(F.sum("count").alias("count"))
    return CountMinSketch(first, typed_cells(merged.where(F.col("count") > 0), first))


def cms_merge_parts(parts: DataFrame, params: SketchParams, part: str | list[str]) -> CountMinSketch:
    """Merge a table of sketches, one per value of ``part``: the cell-wise sum
    over the parts. Their column ``params`` (see :func:`params_text`) says how
    each was built; the merge fails on any other parameters than ``params``.
    The plan does not grow with the number of parts and nothing is gathered on
    the driver."""
    parts_cols = [part] if isinstance(part, str) else list(part)
    missing = [c for c in [*parts_cols, "params", "row", "bucket", "count"] if c not in parts.columns]
    if missing:
        raise ValueError(f"a table of sketches needs the columns {missing}")
    refused = F.raise_error(F.concat(F.lit(f"cannot merge sketches with parameters {params_text(params)} and "), F.coalesce("params", F.lit("none"))))
    count = F.when(F.col("params").eqNullSafe(params_text(params)), F.col("count")).otherwise(refused.cast("long"))
    merged = parts.groupBy("row", "bucket").agg(F.sum(count).alias("count"))
    return CountMinSketch(params, typed_cells(merged.where(F.col("count") > 0), params))


def cms_estimate(sketch: CountMinSketch, keys: DataFrame, key: str, out: str = "estimate") -> DataFrame:
    """``keys`` plus the estimate of each key: the minimum over rows of its
    cell (0 for an empty cell).

    The cells are at most depth x width rows, a bound fixed by the
    parameters, so they are broadcast. When ``keys`` is already grouped by
    ``key`` the estimate needs no further shuffle."""
    p = sketch.params
    cells = F.broadcast(sketch.cells.select("row", "bucket", "count"))
    exploded = keys.select("*", F.posexplode(bucket_columns(F.col(key), p)).alias("row", "bucket"))
    hit = exploded.join(cells, ["row", "bucket"], "left")
    others = [c for c in keys.columns if c != key]
    return hit.groupBy(key, *others).agg(F.min(F.coalesce("count", F.lit(0))).cast("long").alias(out))
