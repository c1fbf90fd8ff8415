"""The manifest's roots, proofs and versions equal a tree built in one piece."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sparkfold.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(hashes):
    out = [hashes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + 2])) for i in range(0, len(out[-1]), 2)])
    return out


def whole(rows):
    """name -> sorted (doc_id, hash, changed) as one tree, and the tree of tops."""
    by = {}
    for name, doc_id, leaf, changed in rows:
        by.setdefault(name, []).append((doc_id, leaf, changed))
    names = sorted(by, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: levels([r[1] for r in sorted(by[n], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))]) for n in names}
    return names, by, trees, levels([trees[n][-1][0] for n in names])


# Made-up rows: trees of 1 to 21 leaves, a null name, null and repeated ids.
ROWS = [(name, i if i != 3 else None, digest(f"{name}{i}"), digest(f"{name}{i}!") if i % 4 == 1 else None)
        for name, size in ((None, 5), ("", 1), ("de", 21), ("én", 8), ("z", 2)) for i in range(size)]
ROWS += [("de", 4, digest("de4"), None)] * 2


@pytest.mark.parametrize("bits", [1, 2, 12])
def test_matches_one_tree(spark, monkeypatch, bits):
    monkeypatch.setattr(manifest, "BITS", bits)
    df = spark.createDataFrame(ROWS, "name string, doc_id long, hash string, changed string")
    got = manifest.build_manifest(df.withColumn("root", F.lit("clash"))).collect()
    names, by, trees, top = whole(ROWS)
    assert len(got) == len(ROWS)
    assert {r.root for r in got} == {top[-1][0]}
    want = {leaf: (trees[n][-1][0], changed) for n, rows in by.items() for _, leaf, changed in rows}
    for r in got:
        subroot, changed = want[r.hash]
        assert r.subroot == subroot
        assert manifest.fold(r.hash, r.sides, r.siblings)[-1] == r.root
        if changed:
            path = manifest.fold(changed, r.sides, r.siblings)
            assert r.folded == path[-1] != r.root and r.version == "".join(path)
        else:
            assert r.folded == r.root and r.version is None


def test_no_rows(spark):
    empty = spark.createDataFrame([], "name string, doc_id long, hash string, changed string")
    assert manifest.build_manifest(empty).collect() == []


def test_row_digest_tells_null_from_text(spark):
    df = spark.createDataFrame([(1, None), (1, "-"), (1, ""), (1, "é")], "a int, b string")
    got = [r[0] for r in df.select(manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [digest("1:1-"), digest("1:11:-"), digest("1:10:"), digest("1:12:é")]
