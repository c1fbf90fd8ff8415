"""Population jobs over fixed-width census lines and the county lookup.

Each query takes a Spark session and the folder holding the
``census_lines`` and ``county_codes`` tables, and returns a DataFrame.
Queries whose result is a report also accept an output folder and write it
as headerless tab-separated text.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold import tables
from sparkfold.functions.numbers import safe_ratio
from sparkfold.functions.text import is_ascii_digits, left_pad, strip_chars
from sparkfold.operators import panel
from sparkfold.operators.ordering import global_position
from sparkfold.session import kept, run_dir
from sparkfold.sources import census as census_src
from sparkfold.sources.files import read_lookup
from sparkfold.sources.lookup import county_lookup
from sparkfold.sources.text import read_lines, select_files, write_tsv

COHORT_YEAR = 2011
COHORT_AGES = (20, 40)
GROWTH_START, GROWTH_END = 1969, 2011


def census_lines(spark: SparkSession, root: str) -> DataFrame:
    """The ``census_lines`` table of (file, line) rows."""
    return tables.load(spark, root, "census_lines")


def records(spark: SparkSession, root: str) -> DataFrame:
    """Decoded population records of the census lines; malformed lines are dropped."""
    return census_src.read_population(census_lines(spark, root))


def lookup(spark: SparkSession, root: str) -> DataFrame:
    """The county lookup as (state, county, fips)."""
    return county_lookup(tables.load(spark, root, "county_codes"))


def _sex_label(df: DataFrame) -> Column:
    return F.when(F.col("is_male"), F.lit("Male")).otherwise(F.lit("Female"))


def _cohort(recs: DataFrame, year: int = COHORT_YEAR, ages=COHORT_AGES) -> DataFrame:
    return recs.where((F.col("year") == year) & F.col("age").between(*ages))


def _named(df: DataFrame, names: DataFrame) -> DataFrame:
    """Inner join to the lookup on the exact key; AQE broadcasts the lookup
    when its measured size allows and shuffles otherwise."""
    return df.join(names, "fips", "inner")


# ---------------------------------------------------------------- ingest

def census_ingest(spark: SparkSession, root: str, out: str | None = None,
                  quarantine: str | None = None) -> DataFrame:
    """Decoded population records; with ``out`` and ``quarantine`` the
    records are written as parquet and rejected lines with their reason."""
    classified = census_src.classify_lines(census_lines(spark, root))
    with kept(classified, bool(out and quarantine)) as rows:
        if out:
            census_src.decode_records(rows).write.mode("overwrite").parquet(out)
        if quarantine:
            census_src.rejected_lines(rows).write.mode("overwrite").parquet(quarantine)
    return census_src.decode_records(classified)


def census_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected census lines counted per file and reason."""
    classified = census_src.classify_lines(census_lines(spark, root))
    return (census_src.rejected_lines(classified)
            .groupBy("file", "reason").agg(F.count(F.lit(1)).alias("lines")))


def read_census_files(spark: SparkSession, root: str, files: list[str] | None = None) -> DataFrame:
    """Every line of the chosen census files (all files by default)."""
    return select_files(census_lines(spark, root), files=files).select("file", "line")


def county_lookup_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The county lookup with each county's key made of its state and county codes."""
    return lookup(spark, root)


# ---------------------------------------------------------------- totals

def county_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total population and record count per county and year."""
    return panel.totals(records(spark, root), ["fips", "year"])


def state_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """State totals rolled up from (state, fips, year) partial totals, so the
    distinct-county count needs no separate distinct aggregate."""
    per_county = panel.totals(records(spark, root), ["state", "fips", "year"], count=None)
    return per_county.groupBy("state", "year").agg(
        F.sum("population").alias("population"), F.count(F.lit(1)).alias("counties"))


def census_global_totals(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table population, male and female totals and the record count, in one row."""
    recs = records(spark, root)
    pop = F.col("population").cast("long")
    return recs.agg(
        F.sum(pop).alias("population"),
        F.sum(F.when(F.col("is_male"), pop)).alias("male"),
        F.sum(F.when(~F.col("is_male"), pop)).alias("female"),
        F.count(F.lit(1)).alias("records"))


def sorted_county_totals(spark: SparkSession, root: str) -> DataFrame:
    """County-year totals in ascending (population, fips, year) order, numbered without gaps."""
    tot = panel.totals(records(spark, root), ["fips", "year"])
    return global_position(tot, [F.col("population"), F.col("fips"), F.col("year")])


def county_yearly_series(spark: SparkSession, root: str) -> DataFrame:
    """Per county its yearly totals as aligned, ascending series and its peak.

    The list per county holds one entry per year, so it stays small."""
    tot = panel.totals(records(spark, root), ["fips", "year"], count=None)
    per = tot.groupBy("fips").agg(F.array_sort(F.collect_list(F.struct("year", "population"))).alias("_s"))
    # Walking the years in order and replacing only on a strictly larger
    # total keeps the earliest year of a tie.
    peak = F.aggregate(F.slice("_s", 2, F.size("_s")), F.get("_s", 0),
                       lambda acc, e: F.when(e["population"] > acc["population"], e).otherwise(acc))
    return per.select(
        "fips",
        F.transform("_s", lambda e: e["year"]).alias("years"),
        F.transform("_s", lambda e: e["population"]).alias("totals"),
        peak["year"].alias("peak_year"),
        peak["population"].alias("peak"))


# ---------------------------------------------------------------- reports

def population_subtotals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Population per year and sex plus an ALL row per year, sorted."""
    recs = records(spark, root)
    result = panel.subtotals(recs, ["year"], _sex_label(recs), "population")
    if out:
        write_tsv(result, out, order_by=["year", "sex"])
    return result


def _growth(recs: DataFrame, names: DataFrame, start: int = GROWTH_START,
            end: int = GROWTH_END) -> DataFrame:
    tot = panel.totals(recs, ["fips", "year"], count=None)
    g = panel.endpoint_growth(tot, "fips", "year", "population", start, end)
    return _named(g, names).select("state", "county", "fips", "growth")


def county_growth(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Growth from each county's base total to its 2011 total, slowest first."""
    result = _growth(records(spark, root), lookup(spark, root)).orderBy("growth", "state", "county", "fips")
    if out:
        write_tsv(result.select("state", "county", "growth"), out)
    return result


def county_growth_by_state(spark: SparkSession, root: str, start: int = GROWTH_START,
                           end: int = GROWTH_END) -> DataFrame:
    """Endpoint growth of each county rolled up to its state.

    Counties are keyed by the state code and county code of their lines, so
    the rollup needs no lookup join. Per state: the counties with both a
    base and an end total, how many shrank and grew, the spread and plain
    mean of their growth, the summed base and end totals and the
    base-weighted growth (summed end - summed base) / summed base. Totals
    are aggregated per (state, fips, year) first, so each later step sees
    one row per county-year and then one per county.
    """
    tot = panel.totals(records(spark, root), ["state", "fips", "year"], count=None)
    ends = panel.endpoint_values(tot, ["state", "fips"], "year", "population", start, end)
    rolled = panel.rollup_growth(ends, "state").withColumnRenamed("members", "counties")
    return rolled.select("state", "counties", "shrinking", "growing", "min_growth", "max_growth",
                         "mean_growth", "base", "final", "weighted_growth")


def _period_rates(recs: DataFrame, base: int) -> DataFrame:
    tot = panel.totals(recs, ["fips", "year"], count=None)
    return panel.period_growth(tot, "fips", "year", "population", base)


def county_period_growth(spark: SparkSession, root: str, base: int = GROWTH_START) -> DataFrame:
    """Per county, the year-over-year growth rates after its last restart at ``base`` or after a zero total."""
    return _period_rates(records(spark, root), base)


def _summary(recs: DataFrame, names: DataFrame, base: int) -> DataFrame:
    tot = panel.totals(recs, ["fips", "year"], count=None)
    s = panel.growth_summary(tot, "fips", "year", "population", base)
    return _named(s, names).select("state", "county", "fips", "upyears", "avg")


def growth_summary(spark: SparkSession, root: str, base: int, out: str | None = None,
                   out_by_avg: str | None = None) -> DataFrame:
    """Per county, years of positive growth and the mean non-zero rate since ``base``, named and ordered by
    those two; optionally written in that order and again ordered by the mean."""
    result = _summary(records(spark, root), lookup(spark, root), base)
    with kept(result, bool(out and out_by_avg)) as rows:
        if out:
            write_tsv(rows.orderBy("upyears", "avg", "state", "county", "fips"), out)
        if out_by_avg:
            write_tsv(rows.orderBy("avg", "state", "county", "fips"), out_by_avg)
    return result.orderBy("upyears", "avg", "state", "county", "fips")


def growth_summary_1969(spark: SparkSession, root: str, out: str | None = None, out_by_avg: str | None = None) -> DataFrame:
    """The growth summary since 1969, optionally written in both orders."""
    return growth_summary(spark, root, 1969, out, out_by_avg)


def growth_summary_2001(spark: SparkSession, root: str, out: str | None = None, out_by_avg: str | None = None) -> DataFrame:
    """The growth summary since 2001, optionally written in both orders."""
    return growth_summary(spark, root, 2001, out, out_by_avg)


def _sex_ratio(recs: DataFrame, names: DataFrame) -> DataFrame:
    r = panel.cohort_ratio(_cohort(recs), "fips", "population", F.col("is_male"), out="sexratio")
    return (_named(r, names).select("sexratio", "state", "county", "fips")
            .orderBy("sexratio", "state", "county", "fips"))


def county_sex_ratio(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Males per female aged 20 to 40 in 2011 per county, named and ordered by the ratio; optionally written."""
    result = _sex_ratio(records(spark, root), lookup(spark, root))
    if out:
        write_tsv(result, out)
    return result


def state_growth_summary(spark: SparkSession, root: str, base: int = GROWTH_START) -> DataFrame:
    """Per state code, the growth summary of its yearly totals: ``upyears``
    rates above 0 and ``avg`` of the non-zero rates after the last restart
    at ``base`` or after a zero total, as for counties. One aggregate to
    (state, year) totals, then the window and summary per state."""
    tot = panel.totals(records(spark, root), ["state", "year"], count=None)
    return panel.growth_summary(tot, "state", "year", "population", base)


def population_age_profile(spark: SparkSession, root: str) -> DataFrame:
    """Population per year, five-year age group and sex, with each cell's
    share of that year's total (NULL when the year's total is 0).

    The records are aggregated to (year, age, sex) cells first; the year
    total is a window over those cells, at most two per age group."""
    recs = records(spark, root)
    cells = panel.totals(recs.withColumn("sex", _sex_label(recs)), ["year", "age", "sex"], count=None)
    year_total = F.sum("population").over(Window.partitionBy("year"))
    return cells.select("year", "age", "sex", "population",
                        safe_ratio(F.col("population"), year_total).alias("share"))


def state_sex_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Males per female aged 20 to 40 in 2011 per state code, with the two
    cohort sizes and the number of counties contributing.

    Sums are taken per (state, fips) first and then rolled up, so the county
    count needs no distinct aggregate and no lookup is joined."""
    cohort = _cohort(records(spark, root))
    m = F.col("population").cast("long")
    per_county = cohort.groupBy("state", "fips").agg(
        F.sum(F.when(F.col("is_male"), m)).alias("males"),
        F.sum(F.when(~F.col("is_male"), m)).alias("females"))
    agg = per_county.groupBy("state").agg(
        F.sum("males").alias("males"), F.sum("females").alias("females"),
        F.count(F.lit(1)).alias("counties"))
    return agg.select("state", "males", "females", "counties",
                      safe_ratio(F.col("males"), F.col("females")).alias("sexratio"))


def _race_share(recs: DataFrame, names: DataFrame, member: str) -> DataFrame:
    s = panel.cohort_share(_cohort(recs), "fips", "population", F.col(member), out="raceratio")
    return (_named(s, names).select("raceratio", "population", "state", "county", "fips")
            .orderBy("raceratio", "population", "state", "county", "fips"))


def county_white_share(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Share of white people aged 20 to 40 in 2011 per county, with the cohort size; optionally written."""
    result = _race_share(records(spark, root), lookup(spark, root), "is_white")
    if out:
        write_tsv(result, out)
    return result


def county_black_share(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Share of black people aged 20 to 40 in 2011 per county, with the cohort size; optionally written."""
    result = _race_share(records(spark, root), lookup(spark, root), "is_black")
    if out:
        write_tsv(result, out)
    return result


def lookup_join(spark: SparkSession, root: str, year: int = COHORT_YEAR) -> DataFrame:
    """Each county's total for ``year`` with its lookup names."""
    tot = panel.totals(records(spark, root).where(F.col("year") == year), ["fips"], count=None)
    return _named(tot, lookup(spark, root)).select("fips", "state", "county", "population")


# ---------------------------------------------------------------- row-level

def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """Decoded records without the race and origin flags."""
    return records(spark, root).drop("is_white", "is_black", "is_hispanic")


def filter_rows(spark: SparkSession, root: str) -> DataFrame:
    """Male records of 2001 to 2011 with people, for county codes ending in 001."""
    return (records(spark, root)
            .where(F.col("year").between(2001, 2011))
            .where(F.col("is_male"))
            .where(F.col("population") > 0)
            .where(F.col("fips").endswith("001")))


def line_text_functions(spark: SparkSession, root: str) -> DataFrame:
    """String functions over raw lines: lengths, slices, digit test, padding."""
    line = F.col("line")
    trimmed = strip_chars(line, " \t\r\n")
    year_text = F.substring(line, 1, 4)
    return census_lines(spark, root).select(
        "file", "line",
        F.char_length(line).alias("length"),
        F.char_length(trimmed).alias("trimmed_length"),
        year_text.alias("year_text"),
        F.substring(line, 7, 5).alias("fips_text"),
        is_ascii_digits(trimmed).alias("all_digits"),
        left_pad(line, 30).alias("padded"),
        F.concat(F.col("file"), F.lit(":"), year_text).alias("tag"))


# ---------------------------------------------------------------- the report

def population_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The nine population reports from the tables in ``root``, written to
    ``out`` (a fresh folder under the shared folder by default)."""
    return write_population_report(spark, tables.table_path(root, "census_lines"),
                                   tables.table_path(root, "county_codes"),
                                   out or run_dir(spark, "population-report"))


def write_population_report(spark: SparkSession, census_path: str, lookup_path: str,
                            out: str) -> DataFrame:
    """The nine outputs from a table of census lines and a lookup table, as
    in :func:`write_reports`."""
    return write_reports(spark, spark.read.parquet(census_path), county_lookup(spark.read.parquet(lookup_path)),
                         out)


def write_population_report_files(spark: SparkSession, census_paths: str | list[str],
                                  lookup_paths: str | list[str], out: str) -> DataFrame:
    """The nine outputs from fixed-width census files and a comma-separated
    lookup file, as in :func:`write_reports`."""
    return write_reports(spark, read_lines(spark, census_paths), read_lookup(spark, lookup_paths), out)


def report_aggregate(lines: DataFrame) -> DataFrame:
    """Decoded records of (file, line) census rows summed by (fips, year,
    sex, race, age): the one aggregate all nine reports start from."""
    recs = census_src.read_population(lines)
    return (recs.groupBy("fips", "year", "is_male", "is_white", "is_black", "age")
                .agg(F.sum(F.col("population").cast("long")).alias("population")))


def report_frames(shared: DataFrame, names: DataFrame) -> dict[str, DataFrame]:
    """The nine reports, each ordered as written, from the shared aggregate
    of :func:`report_aggregate` and a (state, county, fips) lookup."""
    frames = {
        "subtotals": panel.subtotals(shared, ["year"], _sex_label(shared), "population"),
        "growth": (_growth(shared, names).orderBy("growth", "state", "county", "fips")
                   .select("state", "county", "growth")),
    }
    for base in (1969, 2001):
        summary = _summary(shared, names, base)
        frames[f"steady_{base}"] = summary.orderBy("upyears", "avg", "state", "county", "fips")
        frames[f"average_{base}"] = summary.orderBy("avg", "state", "county", "fips")
    frames["sexratio"] = _sex_ratio(shared, names)
    frames["white"] = _race_share(shared, names, "is_white")
    frames["black"] = _race_share(shared, names, "is_black")
    return frames


def population_report_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine reports as lazily evaluated DataFrames, without writing."""
    return report_frames(report_aggregate(census_lines(spark, root)), lookup(spark, root))


def write_reports(spark: SparkSession, lines: DataFrame, names: DataFrame, out: str) -> DataFrame:
    """Write the nine outputs from (file, line) census rows and a
    (state, county, fips) lookup, each read once.

    All nine reports start from one shared aggregate of the decoded records
    by (fips, year, sex, race, age), persisted and materialised first so the
    raw lines are decoded once. The nine writes are independent jobs over
    that aggregate and are submitted together from a small thread pool, so
    their small sort and write stages share the cluster instead of running
    one after another. Returns (output, folder) for each written report.
    """
    shared = report_aggregate(lines).persist(StorageLevel.MEMORY_AND_DISK)
    names = names.persist(StorageLevel.MEMORY_AND_DISK)
    frames = report_frames(shared, names)
    try:
        shared.count()
        names.count()
        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            for done in [pool.submit(write_tsv, df, f"{out}/{name}") for name, df in frames.items()]:
                done.result()
    finally:
        shared.unpersist()
        names.unpersist()
    return spark.createDataFrame([(k, f"{out}/{k}") for k in frames], "output string, folder string")
