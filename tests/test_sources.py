"""Parsers and sinks on small rows built here, odd rows included."""

import os
import tempfile

from pyspark.sql import functions as F

from sparkfold.functions.cashtags import first_cashtag
from sparkfold.functions.dates import message_day, parse_day_month_year
from sparkfold.sources import census, messages, typed_text
from sparkfold.sources.text import read_tsv, write_by_key, write_tsv


def lines_df(spark, lines, file="f"):
    return spark.createDataFrame([(file, s) for s in lines], "file string, line string")


def test_census_record_decodes(spark):
    df = census.read_population(lines_df(spark, ["2011ZZ01001991010500001234"]))
    row = df.collect()[0]
    assert tuple(row)[1:] == (2011, "ZZ", "01001", True, False, False, True, 20, 1234)


def test_census_rejects_and_edge_codes(spark):
    good_tail = "2011ZZ01001991020000000007xyz\r"
    lines = ["", "2011ZZ0100199", "2011ZZ01001991010500001a34", "2011ZZ01001991x10500001234",
             good_tail, "2011ZZ01001993029900000005"]
    c = census.classify_lines(lines_df(spark, lines))
    reasons = [r["reason"] for r in c.collect()]
    assert reasons == ["empty", "short", "not_digits", "not_digits", None, None]
    recs = census.decode_records(c).collect()
    assert recs[0]["age"] == -5 and recs[0]["is_male"] is False and recs[0]["is_white"] is True
    assert recs[1]["age"] == 490 and not recs[1]["is_white"] and not recs[1]["is_black"]


def test_first_cashtag_examples(spark):
    texts = ["buy $goog and $AAPL", "$TOOLONG $fb", "$GOOG, up", "a$IBM", "$5 off", "$BRK.B",
             "($ABC)", "tab\t$qzx\r", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(first_cashtag(F.col("t"))).collect()]
    assert got == ["$GOOG", "$FB", None, None, None, None, None, "$QZX", None, None]


def test_message_parser_rules(spark):
    # Made-up message lines for the test.
    lines = [
        "1\tu\tthree fields only",
        "2\tu\ttext\t\t",
        "0\tu\t$ABC\tMon Jan 06 09:00:00 +0000 2014",
        "-0\tu\t$ABC\tMon Jan 06 09:00:00 +0000 2014",
        "x1\tu\t$ABC\tMon",
        "99999999999999999999\tu\tt\tc",
        "id\tuser_id\ttweet\tcreated_at",
        "7\t\tbuy $abc now\tMon Jan 06 09:00:00 +0000 2014\r",
        "+8\tu\ta\ttab $x\tlate\textra",
        "",
    ]
    c = messages.classify_messages(lines_df(spark, lines))
    got = [(r["reason"], r["id"]) for r in c.collect()]
    assert [g[0] for g in got] == ["few_fields", "few_fields", "zero_id", "zero_id", "bad_id", "bad_id",
                                   "bad_id", None, None, "few_fields"]
    acc = messages.accepted_messages(c).collect()
    assert acc[0]["id"] == 7 and acc[0]["user_id"] == "" and acc[0]["ticker"] == "$ABC"
    assert acc[0]["created_at"].endswith("\r")
    assert acc[1]["id"] == 8 and acc[1]["tweet"] == "a" and acc[1]["created_at"] == "tab $x"
    assert acc[1]["ticker"] is None


def test_day_month_year_parsing(spark):
    texts = ["3-Jan-13", "03-JAN-13", "31-feb-13", "Date", "003-Jan-13", "29-Feb-12"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [str(r[0]) if r[0] else None for r in df.select(parse_day_month_year(F.col("t"))).collect()]
    assert got == ["2013-01-03", "2013-01-03", None, None, None, "2012-02-29"]


def test_message_day(spark):
    texts = [" Mon Jan 06 23:59:59 +0000 2014\r", "Mon Jan 06 09:00:00 +0100 2014", "junk",
             "Xyz Jan 06 09:00:00 +0000 2014", "Tue Jan 06 09:00:00 +0000 2014"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [str(r[0]) if r[0] else None for r in df.select(message_day(F.col("t"))).collect()]
    assert got == ["2014-01-06", None, None, None, None]


def test_staff_typed_text(spark):
    lines = ["Ana 21 54780.29", "  Bo   26   1e3  extra", "Cy twenty 1.0", "Di 24.5 1.0",
             "Ed 22 52,000.50", "Fa 23", "", "Gu\t21 5.0", "Hi -3 -2.5"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [tuple(r) for r in typed_text.staff_records(df).collect()]
    assert got == [("Ana", 21, 54780.29), ("Bo", 26, 1000.0), ("Hi", -3, -2.5)]


def test_vectors(spark):
    lines = ["1\t2\t3\t4", "3.0\t 0\t5\t1", "1\tx\t2\t3", "", "1\t2\t", "-2\t4\t2\t4\t9"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    rows = typed_text.classify_vectors(df).where(F.col("reason").isNull()).collect()
    assert [(r["vector"], r["size"]) for r in rows] == [
        ([1.0, 2.0, 3.0, 4.0], 4), ([3.0, 0.0, 5.0, 1.0], 4), ([-2.0, 4.0, 2.0, 4.0, 9.0], 5)]


def test_tsv_round_trip_keeps_spaces(spark):
    rows = [(" lead", "trail "), ("ünï", None), ("", "x"), ("a\"b", "'q'")]
    df = spark.createDataFrame(rows, "name string, team string")
    path = tempfile.mkdtemp(prefix="run-") + "/t"
    write_tsv(df, path)
    back = sorted(read_tsv(spark, path, "name string, team string").collect(), key=str)
    assert sorted([(" lead", "trail "), ("ünï", None), (None, "x"), ("a\"b", "'q'")], key=str) == \
        sorted([tuple(r) for r in back], key=str)


def test_write_by_key_layout(spark):
    df = spark.createDataFrame([("QZX", "l1"), ("QZX", "l2"), ("AB", "l3")], "output string, line string")
    path = tempfile.mkdtemp(prefix="run-") + "/k"
    write_by_key(df, path, "output", "line")
    folders = sorted(d for d in os.listdir(path) if d.startswith("output="))
    assert folders == ["output=AB", "output=QZX"]
    text = "".join(open(os.path.join(path, "output=QZX", f)).read()
                   for f in os.listdir(os.path.join(path, "output=QZX")) if f.startswith("part-"))
    assert sorted(text.split()) == ["l1", "l2"]


def test_ingest_writes_records_and_quarantine_covering_every_line(spark, odd):
    import tempfile

    from sparkfold.plans import census, messages

    base = tempfile.mkdtemp(prefix="ingest-")
    census.census_ingest(spark, odd, out=f"{base}/recs", quarantine=f"{base}/bad")
    lines = spark.read.parquet(f"{odd}/census_lines.parquet").count()
    recs = spark.read.parquet(f"{base}/recs")
    bad = spark.read.parquet(f"{base}/bad")
    assert recs.count() + bad.count() == lines and bad.count() > 0
    assert set(bad.columns) == {"file", "line", "reason"}
    messages.message_ingest(spark, odd, out=f"{base}/msgs", quarantine=f"{base}/mbad")
    tlines = spark.read.parquet(f"{odd}/tweet_lines.parquet").count()
    assert spark.read.parquet(f"{base}/msgs").count() + spark.read.parquet(f"{base}/mbad").count() == tlines
