"""What jobs write beside their result: text tables, set-aside rows, boards."""

import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkfold.plans import allocations, census, dashboards, markets, messages, numbers, prices, staff, streams, talk
from sparkfold.sources.text import read_tsv, write_tsv


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="run-out-") + "/out"


def lines(spark, path):
    return sorted(r.value for r in spark.read.option("lineSep", "\n").text(path).collect())


def as_text(df):
    return sorted(df.select(F.concat_ws("\t", *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns))).toPandas().iloc[:, 0])


def test_carriage_returns_survive_a_round_trip(spark, out):
    rows = [(1, "a\r", "b"), (2, "\rc", ""), (3, None, "d\r"), (4, ' "e" \\ ', "\r")]
    df = spark.createDataFrame(rows, "id int, x string, y string")
    write_tsv(df, out)
    assert lines(spark, out) == sorted(f"{i}\t{x or ''}\t{y}" for i, x, y in rows)
    back = read_tsv(spark, out, "id int, x string, y string").collect()
    assert sorted((r.id, r.x or "", r.y or "") for r in back) == [(i, x or "", y) for i, x, y in rows]


def test_combined_routing_table_holds_the_rows_as_parsed(spark, odd, out):
    result = messages.cashtag_routing(spark, odd, out=out)
    assert lines(spark, f"{out}/all") == as_text(result)


@pytest.mark.parametrize("query", [census.population_subtotals, census.county_growth, census.county_sex_ratio, census.county_white_share, census.county_black_share,
                                   staff.staff_income_script, dashboards.team_dashboard_counts, prices.yearly_direction_counts, numbers.pythagorean_triples],
                         ids=lambda q: q.__name__)
def test_written_table_equals_the_result(spark, odd, out, query):
    result = query(spark, odd, out=out)
    if query is census.county_growth:
        result = result.select("state", "county", "growth")
    assert lines(spark, out) == as_text(result)


def test_rejected_rows_and_results_add_up(spark, odd, out):
    bars = prices.daily_prices(spark, odd).count()
    assert prices.price_ingest(spark, odd, rejects=f"{out}1").count() + spark.read.parquet(f"{out}1").count() == bars
    given = allocations.allocation_lines(spark, odd).count()
    assert allocations.allocation_ingest(spark, odd, rejects=f"{out}2").count() + spark.read.parquet(f"{out}2").count() == given


def test_conflicting_closes_are_set_aside(spark, out):
    # Made-up bars: a date with two closes, copies of a bar, a year of the last century.
    rows = [("A", "2-Jan-13", 1.0), ("A", "3-Jan-13", 2.0), ("A", "3-Jan-13", 3.0), ("A", "4-Jan-13", 4.0), ("A", "04-JAN-13", 4.0),
            ("B", "3-Jan-13", 9.0), ("A", "31-Feb-13", 1.0), ("B", "5-Jan-13", float("inf")), ("B", "6-Jan-13", None), ("C", "29-Feb-96", 7.0)]
    root = tempfile.mkdtemp(prefix="run-in-")
    spark.createDataFrame(rows, "symbol string, date string, close double").write.parquet(f"{root}/daily_prices.parquet")
    got = sorted((r.symbol, str(r.trade_date), r.close, r.traded, r.idle_days) for r in markets.price_history(spark, root, last_year=2049, quarantine=f"{out}1", rejects=f"{out}2").collect())
    assert got == [("A", "2013-01-02", 1.0, True, 0), ("A", "2013-01-03", 1.0, False, 1), ("A", "2013-01-04", 4.0, True, 0),
                   ("B", "2013-01-03", 9.0, True, 0), ("C", "1996-02-29", 7.0, True, 0)]
    assert sorted(r.close for r in spark.read.parquet(f"{out}1").collect()) == [2.0, 3.0]
    assert Counter(r.reason for r in spark.read.parquet(f"{out}2").collect()) == {"bad_date": 1, "bad_close": 2}


def test_feed_without_campaigns(spark, sf001, out):
    found = talk.message_campaigns(spark, sf001, feed=out)
    campaigns = {r.template for r in found.collect()}
    rows = messages.messages(spark, sf001).withColumn("template", F.array_join(talk.message_template(F.col("tweet")), " "))
    want = [tuple(r)[:-1] for r in rows.collect() if r.template not in campaigns]
    assert campaigns and Counter(map(tuple, spark.read.parquet(out).select(rows.columns[:-1]).collect())) == Counter(want)


def test_board_is_corrected_by_late_lines_across_restarts(spark, out):
    # Made-up lines: copies, a late line for the first hour, a batch of only copies.
    def line(i, tag, hour, minute=0):
        return f"{i}\t1\t${tag} up\tMon Jan 06 {hour:02d}:{minute:02d}:00 +0000 2014"

    files = [[line(1, "A", 9), line(2, "B", 9), line(3, "B", 9)], [line(4, "A", 10), line(2, "B", 9)], [line(5, "A", 9, 59), line(6, "A", 9)], [line(1, "A", 9), line(4, "A", 10)]]
    source = tempfile.mkdtemp(prefix="run-in-")
    boards = []
    for i, rows in enumerate(files):
        pq.write_table(pa.table({"file": [f"{i}"] * len(rows), "line": rows}), os.path.join(source, f"tweet_lines-{i}.parquet"))
        df = streams.trending_ticker_stream(spark, source, out=out, checkpoint=f"{out}-checkpoint")
        boards.append(sorted((r.hour.hour, r.place, r.ticker, r.messages) for r in df.collect()))
    assert boards[0] == [(9, 1, "$B", 2), (9, 2, "$A", 1)]
    assert boards[1] == boards[0] + [(10, 1, "$A", 1)]
    assert boards[2] == boards[3] == [(9, 1, "$A", 3), (9, 2, "$B", 2), (10, 1, "$A", 1)]
    # A batch whose commit was lost runs again and changes nothing.
    last = max(int(f) for f in os.listdir(f"{out}-checkpoint/commits") if f.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{out}-checkpoint/commits/{name}")
    df = streams.trending_ticker_stream(spark, source, out=out, checkpoint=f"{out}-checkpoint")
    assert sorted((r.hour.hour, r.place, r.ticker, r.messages) for r in df.collect()) == boards[3]
