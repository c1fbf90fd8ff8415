import glob
import os
import tempfile

import pytest

from sparkfold.plans import census, census_sql
from tests.oracle import duck

# Each written output and the statement giving its rows in file order.
OUTPUTS = {
    "subtotals": census_sql.POPULATION_SUBTOTALS_SQL,
    "growth": f"SELECT state, county, growth FROM ({census_sql.COUNTY_GROWTH_SQL})",
    "steady_1969": census_sql.GROWTH_SUMMARY_1969_SQL,
    "steady_2001": census_sql.GROWTH_SUMMARY_2001_SQL,
    "sexratio": census_sql.COUNTY_SEX_RATIO_SQL,
    "white": census_sql.COUNTY_WHITE_SHARE_SQL,
    "black": census_sql.COUNTY_BLACK_SHARE_SQL,
}


def read_tsv_in_order(folder):
    rows = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            rows.extend(line.rstrip("\n").split("\t") for line in fh if line.strip("\n"))
    return rows


def as_text(v):
    if v is None:
        return ""
    if isinstance(v, float):
        return v
    return str(v)


def same_cell(got, want):
    if isinstance(want, float):
        return got != "" and abs(float(got) - want) <= 1e-9 * max(1.0, abs(want))
    return got == want


@pytest.fixture(scope="module", params=["sf001", "odd"])
def written(spark, request):
    root = request.getfixturevalue(request.param)
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "out")
    listing = census.population_report(spark, root, out=out).collect()
    return root, out, {r["output"] for r in listing}


def test_report_lists_nine_outputs(written):
    _, out, names = written
    assert names == {"subtotals", "growth", "steady_1969", "average_1969", "steady_2001",
                     "average_2001", "sexratio", "white", "black"}
    for name in names:
        assert os.path.isdir(os.path.join(out, name))


@pytest.mark.parametrize("name", sorted(OUTPUTS))
def test_output_rows_in_order(written, name):
    root, out, _ = written
    got = read_tsv_in_order(os.path.join(out, name))
    want = [[as_text(v) for v in r] for r in duck(root).execute(OUTPUTS[name]).fetchall()]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(same_cell(a, b) for a, b in zip(g, w)), (g, w)


@pytest.mark.parametrize("base", [1969, 2001])
def test_average_outputs_sorted_by_avg(written, base):
    root, out, _ = written
    got = read_tsv_in_order(os.path.join(out, f"average_{base}"))
    steady = read_tsv_in_order(os.path.join(out, f"steady_{base}"))
    assert sorted(map(tuple, got)) == sorted(map(tuple, steady))
    avgs = [float(r[4]) if r[4] != "" else None for r in got]
    present = [a for a in avgs if a is not None]
    assert present == sorted(present)


def test_report_frames_equal_written_outputs(spark, written):
    root, out, _ = written
    frames = census.population_report_frames(spark, root)
    assert set(frames) == {"subtotals", "growth", "steady_1969", "average_1969", "steady_2001",
                           "average_2001", "sexratio", "white", "black"}
    for name, df in frames.items():
        got = [[as_text(v) for v in r] for r in df.collect()]
        written_rows = read_tsv_in_order(os.path.join(out, name))
        assert len(got) == len(written_rows)
        for g, w in zip(got, written_rows):
            assert all(same_cell(b, a) if isinstance(a, float) else b == a for a, b in zip(g, w)), (g, w)
