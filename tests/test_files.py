"""File readers give the same rows as the table-based parsers."""

import os
import tempfile

from sparkfold.sources import census, messages
from sparkfold.sources.files import (range_source, read_fixed_width, read_lookup, read_messages,
                                     read_population, read_typed_text, read_vectors)


def write_files(files):
    folder = tempfile.mkdtemp(prefix="files-")
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    return folder


def record(year, state, fips, race, origin, sex, age_code, population, registry="00"):
    """A fixed-width census line from its fields."""
    return f"{year:04d}{state}{fips}{registry}{race}{origin}{sex}{age_code:02d}{population:08d}"


# Made-up census lines: two records, one short line, one with a letter in the population.
CENSUS = [record(2011, "AL", "01001", 1, 0, 1, 5, 1234), record(1969, "AL", "01003", 2, 1, 3, 1, 42),
          "2011AL0100", record(2011, "AL", "01001", 1, 0, 1, 5, 1234)[:22] + "x234"]


def test_fixed_width_and_population_files(spark):
    folder = write_files({"pop.al.txt": CENSUS})
    fields = sorted(tuple(r)[1:] for r in read_fixed_width(spark, folder).collect())
    assert fields == [(1969, "AL", "01003", "2", "1", "3", 1, 42), (2011, "AL", "01001", "1", "0", "1", 5, 1234)]
    from_files = sorted(tuple(r)[1:] for r in read_population(spark, folder).collect())
    lines = spark.createDataFrame([("pop.al.txt", line) for line in CENSUS], "file string, line string")
    from_table = sorted(tuple(r)[1:] for r in census.read_population(lines).collect())
    assert from_files == from_table and len(from_files) == 2


def test_lookup_file(spark):
    # Made-up lookup lines; the second has too few fields.
    folder = write_files({"codes.csv": ["Alabama,Autauga County,01,001", "Alabama,Baldwin", "Texas, Bee ,48,025"]})
    got = sorted(tuple(r) for r in read_lookup(spark, folder).collect())
    assert got == [("Alabama", "Autauga County", "01001"), ("Texas", " Bee ", "48025")]


def test_typed_text_and_vector_files(spark):
    # Made-up records: one bad age, extra spaces and an extra token.
    folder = write_files({"staff.txt": ["ann 22 1000.5", "bob  x 7", "cy   30  20 extra"]})
    got = sorted(tuple(r) for r in read_typed_text(
        spark, folder, [("name", "string"), ("age", "int"), ("income", "double")]).collect())
    assert got == [("ann", 22, 1000.5), ("cy", 30, 20.0)]
    vfolder = write_files({"invest.txt": ["1\t2\t3\t4", "5\tx\t6\t7", " 8 \t9\t10\t11"]})
    vecs = sorted((list(r["vector"]), r["size"]) for r in read_vectors(spark, vfolder).collect())
    assert vecs == [([1.0, 2.0, 3.0, 4.0], 4), ([8.0, 9.0, 10.0, 11.0], 4)]


def test_message_files(spark):
    # Made-up message lines in two hourly files.
    files = {"09.tsv": ["1\t10\tbuy $abc now\tMon Jan 06 09:00:00 +0000 2014", "x\tbad"],
             "10.tsv": ["2\t11\tno tag\tMon Jan 06 10:00:00 +0000 2014\t\t"]}
    folder = write_files(files)
    got = sorted((r["id"], r["ticker"]) for r in read_messages(spark, folder).collect())
    assert got == [(1, "$ABC"), (2, None)]
    rows = [(k, line) for k, ls in files.items() for line in ls]
    table = messages.parse_messages(spark.createDataFrame(rows, "file string, line string"))
    assert sorted((r["id"], r["ticker"]) for r in table.collect()) == got


def test_range_source(spark):
    assert [r["x"] for r in range_source(spark, "x", 1, 10, 3).collect()] == [1, 4, 7, 10]
    assert [r["x"] for r in range_source(spark, "x", 0, 1, 0.25).collect()] == [0.0, 0.25, 0.5, 0.75, 1.0]
    assert range_source(spark, "x", 0.0, 69.9, 23.3).count() == 4
    assert range_source(spark, "x", 5, 4).count() == 0
    assert range_source(spark, "x", 1.5, 1.0, 0.5).count() == 0


def test_routing_message_files(spark):
    import glob

    from sparkfold.plans.messages import route_message_files

    # Made-up message lines in two hourly files.
    folder = write_files({"09.tsv": ["1\t10\tbuy $abc now\tMon Jan 06 09:00:00 +0000 2014", "2\t11\tnone\tx"],
                          "10.tsv": ["3\t12\t$xy and $abc\tMon Jan 06 10:00:00 +0000 2014"]})
    out = os.path.join(tempfile.mkdtemp(prefix="route-"), "out")
    routed = route_message_files(spark, folder, out)
    assert sorted((r["id"], r["ticker"]) for r in routed.collect()) == [(1, "$ABC"), (3, "$XY")]
    assert sorted(os.path.basename(d) for d in glob.glob(os.path.join(out, "by_ticker", "output=*"))) == \
        ["output=ABC", "output=XY"]
    all_lines = [line for f in glob.glob(os.path.join(out, "all", "part-*")) for line in open(f)]
    assert len(all_lines) == 2


def test_population_report_from_files_equals_tables(spark):
    import glob

    from sparkfold.plans.census import write_population_report_files, write_reports
    from sparkfold.sources.lookup import county_lookup

    # Made-up census lines for two counties over three years, and their lookup.
    census_lines = [record(y, "AL", f, race, 0, sex, age, pop)
                    for y, base in ((1969, 100), (2001, 120), (2011, 150))
                    for f, scale in (("01001", 1), ("01003", 2))
                    for race, sex, age, pop in ((1, 1, 5, base * scale), (2, 2, 6, base + 7), (3, 1, 9, 11))]
    lookup_lines = ["Alabama,Autauga County,01,001", "Alabama,Baldwin County,01,003"]
    folder = write_files({"pop.al.txt": census_lines})
    lfolder = write_files({"codes.csv": lookup_lines})
    base = tempfile.mkdtemp(prefix="report-")
    write_population_report_files(spark, folder, lfolder, f"{base}/files")
    lines = spark.createDataFrame([("pop.al.txt", line) for line in census_lines], "file string, line string")
    codes = spark.createDataFrame([tuple(x.split(",")) for x in lookup_lines],
                                  "state string, county string, state_code string, county_code string")
    listing = write_reports(spark, lines, county_lookup(codes), f"{base}/tables").collect()
    assert len(listing) == 9
    for r in listing:
        def text(root):
            return "".join(open(p).read() for p in sorted(glob.glob(f"{root}/{r['output']}/part-*")))
        assert text(f"{base}/files") == text(f"{base}/tables")
        assert text(f"{base}/files") != ""


def test_fixed_width_with_another_layout(spark):
    from sparkfold.sources.census import Field

    # Made-up records: 3-digit code, 2-letter tag, 4-digit amount; one has a letter in the amount.
    layout = (Field("code", 1, 3, "int"), Field("tag", 4, 2, "string"), Field("amount", 6, 4, "int"))
    folder = write_files({"r.txt": ["007ab0123", "120zz9999 extra", "001cd12x4", "9"]})
    got = sorted(tuple(r)[1:] for r in read_fixed_width(spark, folder, layout, length=9).collect())
    assert got == [(7, "ab", 123), (120, "zz", 9999)]
