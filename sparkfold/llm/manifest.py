"""A Merkle manifest of a dataset as a persistent tree.

The leaves of each tree, such as those of one language, are combined in pairs,
level by level, until one node remains; the trees' tops, in order of the trees'
names, are combined likewise into the root. A changed leaf makes a new version
of the tree that shares every untouched node with the first and copies only the
nodes from the leaf to the root.

Levels are cut into aligned blocks of ``2 ** BITS`` nodes. A task builds a block
or copies paths inside it, and continues each version with the few siblings
that lie above its block, so no task holds more than one block, and no version
waits for a common top.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.operators.ordering import global_position, position_within
from sparkfold.session import cut_lineage

#: Levels of one block; a block holds up to 4,096 nodes.
BITS = 12

#: Digits of a digest in hexadecimal.
DIGITS = 64

_TOPS = "tree string, position long, nodes long, hash string"
_PATHS = ("tree string, position long, doc_id long, hash string, sides string, siblings string, "
          "folded string, version string, subroot string, root string")


def digest(text: str) -> str:
    """SHA-256 of ``text`` in lowercase hexadecimal."""
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields' texts, each led by its length in bytes; ``-``
    stands for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _height(nodes: int, level: int, bits: int) -> int:
    """Levels that the blocks of ``level`` add to a tree of ``nodes`` leaves."""
    return min(bits, max(0, (nodes - 1).bit_length() - bits * level))


def _levels(hashes: list[str], height: int) -> list[list[str]]:
    """A block's nodes level by level, the given ones first, its top last."""
    levels = [hashes]
    for _ in range(height):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def fold(leaf: str, sides: str, siblings: str) -> list[str]:
    """The nodes from ``leaf`` to the root, given the siblings on the way.
    ``sides`` has a letter for each level: ``l`` or ``r`` for a sibling on the
    left or right, ``-`` for none."""
    path, at = [leaf], 0
    for side in sides:
        if side == "-":
            path.append(digest(path[-1]))
            continue
        sibling = siblings[at:at + DIGITS]
        at += DIGITS
        path.append(digest(sibling + path[-1] if side == "l" else path[-1] + sibling))
    return path


def _build(level: int, bits: int):
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        nodes = table["nodes"][0].as_py()
        top = _levels(table["hash"].to_pylist(), _height(nodes, level, bits))[-1][0]
        return pa.table({"tree": table["tree"][:1], "position": [table["position"][0].as_py() >> bits], "nodes": [nodes], "hash": [top]})

    return build


def _prove(level: int, bits: int):
    def prove(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        up = above.to_pylist()[0]
        levels = _levels(nodes["hash"].to_pylist(), _height(nodes["nodes"][0].as_py(), level, bits))
        rows = []
        for i, row in enumerate(nodes.select(["tree", "position", "doc_id", "hash", "changed"]).to_pylist()):
            sides, siblings = [], []
            for j, nodes_here in enumerate(levels[:-1]):
                beside = i >> j ^ 1
                if beside < len(nodes_here):
                    siblings.append(nodes_here[beside])
                sides.append("-" if beside >= len(nodes_here) else "l" if beside < i >> j else "r")
            changed = row.pop("changed")
            row |= {"sides": "".join(sides) + up["sides"], "siblings": "".join(siblings) + up["siblings"],
                    "subroot": up["subroot"], "root": up["root"], "folded": None, "version": None}
            if level == 0:
                path = fold(changed or row["hash"], row["sides"], row["siblings"])
                row |= {"folded": path[-1], "version": "".join(path) if changed else None}
            rows.append(row)
        return pa.Table.from_pylist(rows, schema=_ARROW_PATHS)

    return prove


_ARROW_PATHS = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (f.split() for f in _PATHS.split(", "))])


def _block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("position", BITS))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The nodes at the foot of each level of blocks, up to the trees' tops."""
    largest = nodes.agg(F.max("nodes")).first()[0] or 1
    levels = [nodes]
    while len(levels) == 1 or _height(largest, len(levels) - 1, BITS):
        tops = _block(levels[-1]).select("tree", "block", "position", "nodes", "hash").groupBy("tree", "block").applyInArrow(_build(len(levels) - 1, BITS), _TOPS)
        levels.append(cut_lineage(tops))
    return levels


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Paths of the nodes at the foot, from those above the trees' tops."""
    for level in range(len(levels) - 2, -1, -1):
        nodes = _block(levels[level])
        for name, kind in {"doc_id": "long", "changed": "string"}.items():
            if name not in nodes.columns:
                nodes = nodes.withColumn(name, F.lit(None).cast(kind))
        up = above.select("tree", F.col("position").alias("block"), "sides", "siblings", "subroot", "root")
        above = nodes.groupBy("tree", "block").cogroup(up.groupBy("tree", "block")).applyInArrow(_prove(level, BITS), _PATHS)
    return above


def build_manifest(rows: DataFrame) -> DataFrame:
    """Hash all rows into one root and prove each row's place under it.

    ``rows`` has ``name`` (string: the row's tree; null is a tree of its own and
    comes first), ``doc_id`` (the order within the tree; null first, ties by
    hash), ``hash`` (see ``row_digest``) and ``changed``: the hash after a
    change, or null. Repeated rows are leaves of their own. No rows give no rows.

    Returns ``doc_id, hash, subroot, root``, the proof as ``sides`` and
    ``siblings`` (see ``fold``; the tree's levels first, then those above), the
    top ``folded`` from the changed, else the original, hash and that proof, and
    ``version``: the copied nodes of a changed leaf from the leaf to the new
    root, written one after the other.
    """
    named = rows.select(F.coalesce(F.concat(F.lit("="), "name"), F.lit("")).alias("tree"), F.col("doc_id").cast("long"), "hash", "changed")
    placed = position_within(named, ["tree"], [F.col("doc_id"), F.col("hash")]).withColumn("position", F.col("position") - 1)
    sizes = placed.groupBy("tree").agg(F.count("*").alias("nodes"))
    trees = _grow(placed.join(sizes, "tree"))

    tops = global_position(trees[-1].select(F.col("tree").alias("name"), "hash"), [F.col("name")])
    tops = cut_lineage(tops.select("name", F.lit("").alias("tree"), (F.col("position") - 1).alias("position"), "hash"))
    upper = _grow(tops.drop("name").withColumn("nodes", F.lit(tops.count())))
    root = upper[-1].select("tree", "position", F.lit("").alias("sides"), F.lit("").alias("siblings"), F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root"))
    paths = _descend(upper, root).drop("tree", "subroot")
    above = paths.join(tops.select("name", "position"), "position").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "sides", "siblings", F.col("hash").alias("subroot"), "root")
    return _descend(trees, above).select("doc_id", "hash", "subroot", "root", "sides", "siblings", "folded", "version")
