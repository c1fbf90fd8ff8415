"""From raw documents to token ids, in five stages.

Every stage is a function ``(spark, docs, root)`` on all documents that the
one before it kept; ``root`` is the folder with the tables that some stages
read beside them. ``run`` writes each stage's result to the shared folder, so
a lost executor never costs more than the stage at work.

A ``doc_id`` may be null or stand in several rows. Each row counts as a
document of its own.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm import byte_pieces, mixing, near_copies, quality, secret_scan
from sparkfold.llm.storage import scratch
from sparkfold.session import run_dir


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """The names, with underscores added where the documents already have one."""
    taken = {c.lower() for c in docs.columns}
    found = []
    for name in names:
        while name in taken:
            name += "_"
        found.append(name)
    return found


def row_hashes(docs: DataFrame) -> dict[str, Column]:
    """Two hashes of a row's content. Rows with the same ones are equal, so any
    of them can stand for the others."""
    one, two = free_names(docs, "row_hash", "row_hash_2")
    return {one: F.xxhash64(*docs.columns), two: F.xxhash64(F.lit(1), *reversed(docs.columns))}


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality rules or the forest reject. Equal
    rows get equal verdicts."""
    hashes = row_hashes(docs)
    rows = docs.withColumns(hashes)
    verdicts = quality.judge_quality(rows, spark.read.parquet(f"{root}/labels.parquet"), carried=list(hashes))
    return rows.join(verdicts.where("kept").select(*hashes), list(hashes), "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies: 80 % of their shingles.
    It is the one with the smallest ``doc_id``. A hash of the row names it, and
    of equal rows one is left before the groups are looked up, so texts move
    once."""
    hashes = row_hashes(docs)
    rows, name = docs.withColumns(hashes), next(iter(hashes))
    groups = near_copies.near_copies(rows.select(F.col(name).alias("doc_id"), "text"), percent=80)
    groups = groups.select(F.col("doc_id").alias(name), F.col("component_id").alias("near_group")).distinct()
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *hashes))
    kept = rows.select("doc_id", *hashes).join(groups, name).groupBy("near_group").agg(first.alias("first")).select(*(F.col("first")[h].alias(h) for h in hashes))
    return rows.dropDuplicates(list(hashes)).join(kept, list(hashes), "left_semi").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts by a mark. Findings belong to a hash of
    the row; should two rows share one, each is searched for the other's too."""
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", F.struct("*").alias("row"))
    hidden = secret_scan.redact_secrets(rows, secret_scan.scan_secrets(rows))
    return hidden.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the mix says, in the order of the mix.
    Equal rows share their places in it, so one of them takes them all."""
    hashes = row_hashes(docs)
    rows, time = docs.withColumns(hashes), free_names(docs, "mix_time")[0]
    taken = mixing.mix_sources(rows, carried=list(hashes)).select(*hashes, F.explode("times").alias(time))
    mixed = rows.dropDuplicates(list(hashes)).join(taken, list(hashes))
    return mixed.repartitionByRange(time).sortWithinPartitions(time, *hashes).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts as byte-level token ids. ``TOKENIZER_DIR`` names the
    folder with the vocabulary."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_pieces.encode_bytes(docs, ranks).drop("decoded")


STAGES = [
    ("keep_good", keep_good),
    ("drop_near_copies", drop_near_copies),
    ("hide_secrets", hide_secrets),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = run_dir(spark, name)
        with scratch(spark):
            result = stage(spark, docs, root)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
