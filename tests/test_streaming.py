"""Streams over arriving files equal the batch jobs, across a restart."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkfold.operators.sketch import SketchParams, cms_build
from sparkfold.plans import streams as jobs
from sparkfold.plans.messages import ROUTED_COLUMNS, render_routed_line
from sparkfold.sources import messages as msg_src
from sparkfold.streaming import messages as streams

# Made-up message lines for the test, two hourly files per day.
LINES = {
    "20140106/09.tsv": ["1\t10\tbuy $abc\tMon Jan 06 09:00:00 +0000 2014",
                        "2\t11\tno tag\tMon Jan 06 09:01:00 +0000 2014", "", "x\tbad\tline\tc"],
    "20140106/10.tsv": ["3\t10\t$ABC and $XY\tMon Jan 06 10:00:00 +0000 2014",
                        "1\t10\tbuy $abc\tMon Jan 06 09:00:00 +0000 2014"],
    "20140107/09.tsv": ["4\t12\t$xy up\tTue Jan 07 09:00:00 +0000 2014\r", "0\t1\t$ZERO\tc"],
    "20140107/10.tsv": ["5\t\t$QQ\tTue Jan 07 10:00:00 +0000 2014", "6\t10\t$abc\tTue Jan 07 10:05:00 +0000 2014"],
}


def drop_file(folder, i, name):
    table = pa.table({"file": [name] * len(LINES[name]), "line": LINES[name]})
    tmp = os.path.join(folder, f".tmp-{i}")
    pq.write_table(table, tmp)
    os.rename(tmp, os.path.join(folder, f"tweet_lines-{i:02d}.parquet"))


def all_lines(spark):
    rows = [(f, line) for f, ls in LINES.items() for line in ls]
    return spark.createDataFrame(rows, "file string, line string")


def run_twice(spark, job, read):
    """Two files, stop, the other two, resume, then a run with nothing new."""
    src = tempfile.mkdtemp(prefix="run-src-")
    work = tempfile.mkdtemp(prefix="run-out-")
    out, ck = f"{work}/out", f"{work}/ck"
    names = list(LINES)
    for i, n in enumerate(names[:2]):
        drop_file(src, i, n)
    job(streams.line_stream(spark, src, "tweet_lines*.parquet", 1), out, ck)
    first = read(out)
    for i, n in enumerate(names[2:], start=2):
        drop_file(src, i, n)
    job(streams.line_stream(spark, src, "tweet_lines*.parquet", 1), out, ck)
    job(streams.line_stream(spark, src, "tweet_lines*.parquet", 1), out, ck)
    return first, read(out)


def bag(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_stream_exactly_once(spark):
    first, final = run_twice(spark, streams.ingest_stream,
                             lambda out: spark.read.parquet(f"{out}/table").drop("batch"))
    cols = ["file", "id", "user_id", "tweet", "created_at", "ticker"]
    assert len(bag(first, cols)) == 4
    assert bag(final, cols) == bag(msg_src.parse_messages(all_lines(spark)), cols)


def test_routing_stream_exactly_once(spark):
    holder = {}

    def job(lines, out, ck):
        holder["out"] = out
        return streams.routing_stream(lines, out, ck)

    _, final = run_twice(spark, job, lambda out: spark.read.parquet(f"{out}/all").drop("batch"))
    cols = ["id", "user_id", "tweet", "created_at", "ticker"]
    want = msg_src.parse_messages(all_lines(spark)).where(F.col("ticker").isNotNull())
    assert bag(final, cols) == bag(want, cols)
    routed = spark.read.option("lineSep", "\n").text(f"{holder['out']}/by_ticker")
    assert sorted(routed.columns) == ["batch", "output", "value"]
    tickers = sorted({d for _, folders, _ in os.walk(f"{holder['out']}/by_ticker") for d in folders if d.startswith("output=")})
    assert tickers == ["output=ABC", "output=QQ", "output=XY"]
    want_lines = render_routed_line(want.select(*ROUTED_COLUMNS))
    assert bag(routed, ["output", "value"]) == bag(want_lines, ["output", "line"])


def test_replayed_batch_is_written_once(spark):
    """A batch whose commit was lost is run again under the same id and
    replaces its own output instead of adding to it."""
    src = tempfile.mkdtemp(prefix="run-src-")
    work = tempfile.mkdtemp(prefix="run-out-")
    out, ck = f"{work}/out", f"{work}/ck"
    for i, n in enumerate(LINES):
        drop_file(src, i, n)
    streams.routing_stream(streams.line_stream(spark, src, "tweet_lines*.parquet", 2), out, ck)
    commits = sorted(int(f) for f in os.listdir(f"{ck}/commits") if f.isdigit())
    assert commits == [0, 1]
    os.remove(f"{ck}/commits/1")
    if os.path.exists(f"{ck}/commits/.1.crc"):
        os.remove(f"{ck}/commits/.1.crc")
    streams.routing_stream(streams.line_stream(spark, src, "tweet_lines*.parquet", 2), out, ck)
    assert os.path.exists(f"{ck}/commits/1")
    want = msg_src.parse_messages(all_lines(spark)).where(F.col("ticker").isNotNull())
    cols = ["id", "user_id", "tweet", "created_at", "ticker"]
    assert bag(spark.read.parquet(f"{out}/all"), cols) == bag(want, cols)
    assert spark.read.text(f"{out}/by_ticker").count() == want.count()


def test_mention_stream(spark):
    _, final = run_twice(spark, streams.mention_count_stream, lambda out: spark.read.parquet(out))
    assert bag(final, ["ticker", "mentions"]) == [("$ABC", 4), ("$QQ", 1), ("$XY", 1)]


def test_sketch_stream_equals_batch(spark):
    _, final = run_twice(spark, streams.user_sketch_stream, lambda out: spark.read.parquet(out))
    msgs = msg_src.parse_messages(all_lines(spark))
    items = msgs.select(F.col("user_id").try_cast("bigint").alias("u")).where(F.col("u").isNotNull())
    batch = cms_build(items, "u", SketchParams())
    assert bag(final, ["row", "bucket", "count"]) == bag(batch.cells, ["row", "bucket", "count"])


def test_sketch_stream_refuses_other_parameters(spark):
    src, work = tempfile.mkdtemp(prefix="run-src-"), tempfile.mkdtemp(prefix="run-out-")
    drop_file(src, 0, "20140106/09.tsv")
    lines = streams.line_stream(spark, src, "tweet_lines*.parquet")
    streams.user_sketch_stream(lines, f"{work}/out", f"{work}/ck", SketchParams(seed=1))
    with pytest.raises(ValueError, match="parameters"):
        streams.user_sketch_stream(lines, f"{work}/out", f"{work}/ck", SketchParams(seed=2))


@pytest.mark.parametrize("name", ["cashtag_routing_stream", "message_stream_ingest", "streaming_user_sketch", "ticker_mention_stream", "trending_ticker_stream"])
def test_table_kept_as_a_folder_gives_the_same_rows(spark, name):
    one, many = tempfile.mkdtemp(prefix="run-src-"), tempfile.mkdtemp(prefix="run-src-")
    all_lines(spark).coalesce(1).write.parquet(f"{many}/tweet_lines.parquet")
    all_lines(spark).repartition(3).write.mode("append").parquet(f"{many}/tweet_lines.parquet")
    for i, n in enumerate([*LINES, *LINES]):
        drop_file(one, i, n)
    job = getattr(jobs, name)
    got, want = job(spark, many), job(spark, one)
    assert got.count() > 0
    assert bag(got, want.columns) == bag(want, want.columns)


@pytest.mark.parametrize("job", [streams.ingest_stream, streams.routing_stream])
def test_a_batch_is_never_held_in_memory(spark, monkeypatch, job):
    src, work = tempfile.mkdtemp(prefix="run-src-"), tempfile.mkdtemp(prefix="run-out-")
    for i, n in enumerate(LINES):
        drop_file(src, i, n)

    def persist(*_):
        raise AssertionError("a batch can be larger than memory")
    monkeypatch.setattr(type(spark.range(0)), "persist", persist)
    job(streams.line_stream(spark, src), f"{work}/out", f"{work}/ck")
    assert os.listdir(f"{work}/out")
