"""Streaming jobs over a folder of message-line tables, run to completion
over what has arrived (``availableNow``) and read back as tables.

Each call without explicit folders works in a fresh folder under the
shared folder; passing the same ``out`` and ``checkpoint`` again resumes
where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfold.session import run_dir
from sparkfold.streaming import messages as streams

SOURCE_GLOB = "tweet_lines*.parquet"


def _folders(spark: SparkSession, name: str, out: str | None, checkpoint: str | None):
    base = run_dir(spark, name) if (out is None or checkpoint is None) else None
    return out or f"{base}/out", checkpoint or f"{base}/checkpoint"


def message_stream_ingest(spark: SparkSession, root: str, out: str | None = None,
                          checkpoint: str | None = None, glob: str = SOURCE_GLOB,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse message lines as files arrive and append them to a table, rejected lines set aside; returns
    the table."""
    out, checkpoint = _folders(spark, "message-stream", out, checkpoint)
    streams.ingest_stream(streams.line_stream(spark, root, glob, max_files_per_trigger), out, checkpoint)
    return spark.read.parquet(f"{out}/table").drop("batch")


def cashtag_routing_stream(spark: SparkSession, root: str, out: str | None = None,
                           checkpoint: str | None = None, glob: str = SOURCE_GLOB,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Route tagged messages to per-ticker outputs and a combined table as files arrive, exactly once
    across restarts; returns the combined table."""
    out, checkpoint = _folders(spark, "routing-stream", out, checkpoint)
    streams.routing_stream(streams.line_stream(spark, root, glob, max_files_per_trigger), out, checkpoint)
    return spark.read.parquet(f"{out}/all").drop("batch")


def ticker_mention_stream(spark: SparkSession, root: str, out: str | None = None,
                          checkpoint: str | None = None, glob: str = SOURCE_GLOB,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running mention counts per ticker over the arriving messages."""
    out, checkpoint = _folders(spark, "mention-stream", out, checkpoint)
    streams.mention_count_stream(streams.line_stream(spark, root, glob, max_files_per_trigger), out, checkpoint)
    return spark.read.parquet(out)


def streaming_user_sketch(spark: SparkSession, root: str, out: str | None = None,
                          checkpoint: str | None = None, glob: str = SOURCE_GLOB,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The user-id sketch kept current as message files arrive; returns its cells."""
    out, checkpoint = _folders(spark, "sketch-stream", out, checkpoint)
    streams.user_sketch_stream(streams.line_stream(spark, root, glob, max_files_per_trigger), out, checkpoint)
    return spark.read.parquet(out)


def trending_ticker_stream(spark: SparkSession, root: str, out: str | None = None,
                           checkpoint: str | None = None, glob: str = SOURCE_GLOB,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The ten most discussed tickers of each hour, corrected as late and
    redelivered messages arrive."""
    out, checkpoint = _folders(spark, "trending-stream", out, checkpoint)
    streams.trending_stream(streams.line_stream(spark, root, glob, max_files_per_trigger), out, checkpoint)
    return spark.read.schema("hour timestamp, place int, ticker string, messages bigint, slot bigint").parquet(f"{out}/board").drop("slot")
