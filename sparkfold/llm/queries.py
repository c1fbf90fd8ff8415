"""The operators applied to whole tables under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm import byte_pieces, grammar, lm_scores, mixing, near_copies, pivots, pseudonyms, quality, repeats, secret_scan, toxicity
from sparkfold.session import run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as grammar-compressed token ids and index them."""
    path = run_dir(spark, "tokens")
    grammar.write_tokens(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), path)
    return grammar.token_index(spark, path)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 35 words that occur more than once."""
    return repeats.remove_repeats(_table(spark, root, "documents"), with_text=False).drop("kept_text")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document's quality."""
    return quality.judge_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def personal_values(spark: SparkSession, root: str) -> DataFrame:
    """Replace personal values. The key is the setting
    ``spark.sparkfold.pseudonym.key``; without it pseudonyms are the same for
    everyone and hide nothing from those who know this library."""
    key = spark.conf.get("spark.sparkfold.pseudonym.key", "unkeyed")
    return pseudonyms.hide_personal_values(_table(spark, root, "documents"), key.encode())


def toxicity_grades(spark: SparkSession, root: str) -> DataFrame:
    """Grade every document's toxicity."""
    return toxicity.grade_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Score every candidate secret."""
    return secret_scan.scan_secrets(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector."""
    return pivots.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share 85 % of their shingles."""
    return near_copies.near_copies(_table(spark, root, "documents"))


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document at byte level."""
    found = byte_pieces.encode_bytes(_table(spark, root, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"), with_content=False)
    return found.drop("ids", "decoded")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all sources by weights 3, 1 and 2 to one and a half times the corpus."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a language model of the corpus."""
    return lm_scores.score_texts(_table(spark, root, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))
