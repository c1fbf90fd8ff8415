"""Continuous message jobs with Structured Streaming.

Message lines arrive as files in a folder. Every job reads them with a
file-stream source, applies the same parsing as the batch jobs and writes
through ``foreachBatch``. Each micro-batch overwrites its own ``batch=<id>``
folder, so a batch replayed after a failure replaces its earlier attempt: no
row is lost or written twice.
Aggregating jobs keep their state in the checkpoint (bounded by the number
of keys or sketch cells) and rewrite the whole, small result each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sparkfold.functions.dates import hour_of, message_time
from sparkfold.operators.sketch import SketchParams, bucket_columns, params_text, typed_cells
from sparkfold.plans.messages import ROUTED_COLUMNS, render_routed_line
from sparkfold.sources import messages as msg_src

LINE_SCHEMA = "file string, line string"


def line_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming (file, line) rows from parquet tables arriving in ``folder``.
    A table whose name matches ``glob`` is one file or a folder of files."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{glob}")


def _append_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                  partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch to ``<path>/batch=<id>/<partition_by...>/``. The
    folder is the batch's own and is replaced as a whole, whatever the number
    of keys in it."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy(*partition_by).format(fmt).save(f"{path}/batch={batch_id}"))


def _replace(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
         output_mode: str = "append"):
    """Start ``stream`` through ``handler`` with its progress in
    ``checkpoint``; with ``available_now``, process what has arrived and
    wait for it to finish."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if stream.isStreaming and available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_stream(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Parse streaming lines; append accepted rows to ``out/table`` and
    rejected lines with their reason to ``out/quarantine``.

    The lines are read for each output, as a batch can hold more of them than
    memory; finding the rejected ones takes no parsing of their fields."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = msg_src.classify_messages(batch)
        _append_batch(msg_src.accepted_messages(classified), f"{out}/table", batch_id)
        _append_batch(msg_src.rejected_messages(classified), f"{out}/quarantine", batch_id)
    return _run(lines, handle, checkpoint, available_now)


def routing_stream(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Route tagged messages: padded lines to the per-ticker outputs
    ``out/by_ticker/batch=<id>/output=<T>/`` and the combined rows to
    ``out/all/batch=<id>/``, batch by batch. The padded lines are made from the
    combined rows just written, so lines are parsed once and none stay in memory."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = msg_src.parse_messages(batch).where(F.col("ticker").isNotNull()).select(*ROUTED_COLUMNS)
        _append_batch(rows, f"{out}/all", batch_id)
        routed = batch.sparkSession.read.schema(rows.schema).parquet(f"{out}/all/batch={batch_id}")
        lines_out = render_routed_line(routed).hint("rebalance", "output")
        _append_batch(lines_out, f"{out}/by_ticker", batch_id, fmt="text", partition_by=("output",))
    return _run(lines, handle, checkpoint, available_now)


def mention_count_stream(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Running mentions per ticker; the result table is rewritten each batch."""
    counts = (msg_src.parse_messages(lines).where(F.col("ticker").isNotNull())
              .groupBy("ticker").agg(F.count(F.lit(1)).alias("mentions")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _replace(batch, out)
    return _run(counts, handle, checkpoint, available_now, output_mode="complete")


def trending_stream(lines: DataFrame, out: str, checkpoint: str, top: int = 10, available_now: bool = True):
    """Keep ``out/board``, the ``top`` most discussed tickers of each hour.

    Messages count in the hour they were written, whenever their line arrives,
    and copies of a message count once. The ids of the last three days are the
    stream's state; lines written longer before the newest may be left out. Each
    batch adds its new messages to ``out/counts`` and places the tickers of the
    hours it touched anew. A replayed batch replaces its own counts, and so
    gives the same board."""
    said = msg_src.parse_messages(lines).where(F.col("ticker").isNotNull()).select(hour_of(message_time(F.col("created_at"))).alias("hour"), "ticker", "id").where("hour is not null")
    # An hour more than three days: rows right on the border are kept.
    new = said.withWatermark("hour", "73 hours").dropDuplicates(["hour", "ticker", "id"])
    slot = F.unix_timestamp("hour").alias("slot")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("hour", "ticker").agg(F.count("*").alias("messages"))
        _append_batch(counts.select("*", slot), f"{out}/counts", batch_id, partition_by=("slot",))
        every = batch.sparkSession.read.schema("hour timestamp, ticker string, messages bigint, batch bigint, slot bigint").parquet(f"{out}/counts")
        # One entry per hour, so the scan reads only the hours touched.
        touched = [r["slot"] for r in every.where(F.col("batch") == batch_id).select("slot").distinct().collect()]
        totals = every.where(F.col("slot").isin(touched)).groupBy("slot", "hour", "ticker").agg(F.sum("messages").alias("messages"))
        place = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("messages"), "ticker"))
        (totals.withColumn("place", place).where(F.col("place") <= top).select("hour", "place", "ticker", "messages", "slot")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(f"{out}/board"))
    return _run(new, handle, checkpoint, available_now)


def _same_params(spark: SparkSession, path: str, params: str) -> None:
    """Store ``params`` under ``path``, or compare them with those stored."""
    try:
        stored = [r["value"] for r in spark.read.text(path).collect()]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        spark.createDataFrame([(params,)], "value string").coalesce(1).write.text(path)
        return
    if stored != [params]:
        raise ValueError(f"the stream was started with sketch parameters {stored}, not {params}")


def user_sketch_stream(lines: DataFrame, out: str, checkpoint: str,
                       params: SketchParams = SketchParams(), available_now: bool = True):
    """Keep the user-id Count-Min sketch current. The streaming state is one
    counter per (row, bucket), so it never exceeds depth x width entries. The
    parameters are kept in the checkpoint; resuming with others is refused."""
    _same_params(lines.sparkSession, f"{checkpoint}/sketch_params", params_text(params))
    msgs = msg_src.parse_messages(lines)
    uid = F.when(F.col("user_id").rlike("^[0-9]+\\z"), F.col("user_id").try_cast("bigint"))
    items = msgs.select(uid.alias("u")).where(F.col("u").isNotNull())
    cells = (items.select(F.posexplode(bucket_columns(F.col("u"), params)).alias("row", "bucket"))
             .groupBy("row", "bucket").agg(F.count(F.lit(1)).alias("count")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _replace(typed_cells(batch, params), out)
    return _run(cells, handle, checkpoint, available_now, output_mode="complete")
