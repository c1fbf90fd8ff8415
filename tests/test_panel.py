"""Growth folds and cohort ratios, checked on hand cases and against a
sequential model of the same rules."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from sparkfold.operators import panel


def totals_df(spark, series):
    rows = [(f, y, v) for f, pts in series.items() for y, v in pts]
    return spark.createDataFrame(rows, "fips string, year int, population bigint")


def test_endpoint_growth_cases(spark):
    series = {"a": [(1969, 100), (2011, 150)], "b": [(1969, 0), (1980, 50), (2011, 100)],
              "c": [(1969, 10)], "d": [(2011, 5)], "e": [(1970, 0), (2011, 3)]}
    got = {r["fips"]: r["growth"] for r in panel.endpoint_growth(
        totals_df(spark, series), "fips", "year", "population", 1969, 2011).collect()}
    assert got == {"a": 0.5, "b": 1.0, "c": None, "d": None, "e": None}


def summary(spark, series, base):
    tot = totals_df(spark, series)
    s = panel.growth_summary(tot, "fips", "year", "population", base)
    return {r["fips"]: (r["upyears"], r["avg"]) for r in s.collect()}


def test_growth_summary_cases(spark):
    series = {"a": [(1969, 100), (1970, 110), (1971, 110), (1972, 132)],
              "b": [(1969, 100), (1970, 0), (1971, 50), (1972, 100)],
              "c": [(1990, 7)]}
    got = summary(spark, series, 1969)
    assert got["a"][0] == 2 and abs(got["a"][1] - 0.15) < 1e-12
    assert got["b"] == (1, 1.0)
    assert got["c"] == (0, None)


def sequential_rates(points, base):
    """The rules walked one year at a time."""
    history = []
    prev = None
    for year, value in sorted(points):
        if prev is None or year == base or prev == 0:
            history = []
        else:
            history.append((year, (value - prev) / prev))
        prev = value
    return history


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(
    st.sampled_from(["01001", "01003", "02005"]),
    st.lists(st.tuples(st.integers(1965, 1975), st.integers(0, 5)), min_size=1, max_size=8,
             unique_by=lambda t: t[0]),
    min_size=1))
def test_period_growth_matches_sequential_model(spark, series):
    tot = totals_df(spark, series)
    got = sorted((r["fips"], r["year"], round(r["rate"], 9))
                 for r in panel.period_growth(tot, "fips", "year", "population", 1969).collect())
    want = sorted((f, y, round(r, 9)) for f, pts in series.items() for y, r in sequential_rates(pts, 1969))
    assert got == want


def test_cohort_ratio_and_share(spark):
    rows = [("a", True, False, 10), ("a", False, True, 5), ("b", True, True, 3), ("c", False, False, 0),
            ("c", True, False, 4)]
    df = spark.createDataFrame(rows, "fips string, is_male boolean, is_white boolean, population int")
    ratio = {r["fips"]: r["ratio"] for r in panel.cohort_ratio(df, "fips", "population", F.col("is_male")).collect()}
    assert ratio == {"a": 2.0, "b": None, "c": None}
    share = {r["fips"]: (r["share"], r["population"])
             for r in panel.cohort_share(df, "fips", "population", F.col("is_white")).collect()}
    assert share == {"a": (5 / 15, 15), "b": (1.0, 3)}


def test_subtotals_shape(spark):
    rows = [(1969, True, 3), (1969, False, 4), (1970, True, 5)]
    df = spark.createDataFrame(rows, "year int, is_male boolean, population int")
    label = F.when(F.col("is_male"), "Male").otherwise("Female")
    got = [tuple(r) for r in panel.subtotals(df, ["year"], label, "population").collect()]
    assert got == [(1969, "ALL", 7), (1969, "Female", 4), (1969, "Male", 3), (1970, "ALL", 5), (1970, "Male", 5)]


@settings(max_examples=20, deadline=None)
@given(st.dictionaries(
    st.sampled_from(["01001", "01003", "02005"]),
    st.lists(st.tuples(st.integers(1965, 1975), st.integers(0, 5)), min_size=1, max_size=8,
             unique_by=lambda t: t[0]),
    min_size=1))
def test_growth_summary_matches_sequential_model(spark, series):
    got = summary(spark, series, 1969)
    want = {}
    for f, pts in series.items():
        rates = [r for _, r in sequential_rates(pts, 1969)]
        nonzero = [r for r in rates if r != 0]
        want[f] = (sum(1 for r in rates if r > 0), sum(nonzero) / len(nonzero) if nonzero else None)
    assert set(got) == set(want)
    for f, (up, avg) in want.items():
        assert got[f][0] == up
        assert (got[f][1] is None) == (avg is None)
        if avg is not None:
            assert abs(got[f][1] - avg) < 1e-9


def test_rollup_growth_cases(spark):
    # Made-up county series: base is the first non-zero total in [1969, 2011).
    series = {"a1": [(1969, 100), (2011, 150)], "a2": [(1969, 0), (1980, 200), (2011, 100)],
              "a3": [(1969, 10)], "b1": [(2011, 5)], "b2": [(1970, 40), (2011, 40)]}
    tot = totals_df(spark, series).withColumn("state", F.substring("fips", 1, 1))
    ends = panel.endpoint_values(tot, ["state", "fips"], "year", "population", 1969, 2011)
    got = {r["state"]: r.asDict() for r in panel.rollup_growth(ends, "state").collect()}
    a = got["a"]
    assert (a["members"], a["shrinking"], a["growing"]) == (2, 1, 1)
    assert (a["min_growth"], a["max_growth"], a["mean_growth"]) == (-0.5, 0.5, 0.0)
    assert (a["base"], a["final"]) == (300, 250)
    assert abs(a["weighted_growth"] - (250 - 300) / 300) < 1e-12
    b = got["b"]
    assert (b["members"], b["shrinking"], b["growing"], b["weighted_growth"]) == (1, 0, 0, 0.0)


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.sampled_from(["a", "b", "c"]),
                       st.lists(st.tuples(st.integers(1, 60), st.integers(0, 9)), min_size=1, max_size=6,
                                unique_by=lambda t: t[0]),
                       min_size=1))
def test_ordered_fold_is_an_order_sensitive_left_fold(spark, groups):
    from sparkfold.operators.series import ordered_fold

    rows = [(g, t, v) for g, pts in groups.items() for t, v in pts]
    df = spark.createDataFrame(rows, "g string, t int, v int")
    # acc * 10 + v depends on the order in which the values arrive.
    got = {r["g"]: r["result"] for r in ordered_fold(
        df, ["g"], ["t"], ["v"], F.lit(0).cast("bigint"), lambda acc, e: acc * 10 + e["v"]).collect()}
    want = {}
    for g, pts in groups.items():
        acc = 0
        for _, v in sorted(pts):
            acc = acc * 10 + v
        want[g] = acc
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.dictionaries(st.sampled_from(["X", "Y"]),
                       st.dictionaries(st.integers(0, 40), st.sampled_from([1.0, 1.05, 1.2, 2.0, 0.5, 0.9]),
                                       min_size=1, max_size=15),
                       min_size=1))
def test_close_pairs_within_matches_brute_force(spark, series):
    import datetime
    import math

    from sparkfold.operators.series import close_pairs_within

    start = datetime.date(2013, 12, 20)
    rows = [(s, start + datetime.timedelta(days=d), c) for s, pts in series.items() for d, c in pts.items()]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, close double")
    got = sorted((r["symbol"], r["d1"], r["d2"], round(r["move"], 9))
                 for r in close_pairs_within(df, 7, 0.1).collect())
    want = sorted((s, d1, d2, round(math.log(c2) - math.log(c1), 9))
                  for s, d1, c1 in rows for s2, d2, c2 in rows
                  if s == s2 and 0 < (d2 - d1).days <= 7 and abs(math.log(c2) - math.log(c1)) >= 0.1)
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.dictionaries(st.sampled_from(["X", "Y", "Z"]),
                       st.dictionaries(st.integers(0, 30), st.integers(1, 6), min_size=1, max_size=14),
                       min_size=1))
def test_longest_rising_runs_match_brute_force(spark, series):
    import datetime

    from sparkfold.operators.series import longest_rising_runs

    start = datetime.date(2013, 1, 1)
    rows = [(s, start + datetime.timedelta(days=d), float(c)) for s, pts in series.items() for d, c in pts.items()]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, close double")
    got = {r["symbol"]: (r["days"], r["first_date"], r["last_date"]) for r in longest_rising_runs(df).collect()}
    want = {}
    for s, pts in series.items():
        days = sorted(pts)
        best, run = None, []
        for prev, cur in zip(days, days[1:]):
            if pts[cur] > pts[prev]:
                run.append(cur)
                if best is None or len(run) > best[0]:
                    best = (len(run), run[0], run[-1])
            else:
                run = []
        if best:
            want[s] = (best[0], start + datetime.timedelta(days=best[1]), start + datetime.timedelta(days=best[2]))
    assert got == want


def test_cohort_operators_with_two_keys(spark):
    # Made-up rows for two states sharing a county code.
    rows = [("AL", "001", True, True, 6), ("AL", "001", False, False, 3), ("TX", "001", True, False, 4),
            ("TX", "001", False, True, 2)]
    df = spark.createDataFrame(rows, "state string, county string, is_male boolean, is_white boolean, population int")
    ratio = {(r["state"], r["county"]): r["ratio"]
             for r in panel.cohort_ratio(df, ["state", "county"], "population", F.col("is_male")).collect()}
    assert ratio == {("AL", "001"): 2.0, ("TX", "001"): 2.0}
    share = {(r["state"], r["county"]): (r["share"], r["population"])
             for r in panel.cohort_share(df, ["state", "county"], "population", F.col("is_white")).collect()}
    assert share == {("AL", "001"): (6 / 9, 9), ("TX", "001"): (2 / 6, 6)}


def test_series_operators_with_two_group_columns(spark):
    import datetime

    from sparkfold.operators.series import close_pairs_within, log_returns, longest_rising_runs, total_log_return

    # Made-up closes: the same symbol on two exchanges must stay separate series.
    d = [datetime.date(2014, 1, i) for i in (2, 3, 6)]
    rows = [("N", "A", d[0], 10.0), ("N", "A", d[1], 11.0), ("N", "A", d[2], 12.1),
            ("L", "A", d[0], 20.0), ("L", "A", d[1], 10.0)]
    df = spark.createDataFrame(rows, "venue string, symbol string, trade_date date, close double")
    by = ["venue", "symbol"]
    assert log_returns(df, by).count() == 3
    totals = {r["venue"]: r["returns"] for r in total_log_return(df, by).collect()}
    assert totals == {"N": 2, "L": 1}
    moves = sorted((r["venue"], r["d1"], r["d2"]) for r in close_pairs_within(df, 7, 0.5, by).collect())
    assert moves == [("L", d[0], d[1])]
    runs = {r["venue"]: r["days"] for r in longest_rising_runs(df, by).collect()}
    assert runs == {"N": 2}
