"""Jobs that look ahead from the census counts, or check them against the
county lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold import tables
from sparkfold.functions.text import left_pad
from sparkfold.plans.census import lookup, records

#: Five-year age groups 0, 5, ..., 85, and those of child-bearing age.
GROUPS = 18
MOTHERS = (3, 8)


def population_projection(spark: SparkSession, root: str, year: int = 2011) -> DataFrame:
    """Each county's people by sex and age group five years after ``year``.

    A group ages by the ratio at which it replaced the group below it over the
    last five years; the two oldest groups age together. New children keep their
    ratio to the women aged 15 to 40. Where a ratio's divisor is 0, a group ages
    unchanged. A county's 36 groups are one row of sums until the end."""
    group = F.greatest(F.col("age"), F.lit(0)) / 5
    kept = records(spark, root).where(F.col("year").isin(year - 5, year) & (F.col("age") <= 85))
    cells = kept.groupBy("fips", (F.when(F.col("is_male"), GROUPS).otherwise(0) + group).cast("int").alias("cell")).agg(
        F.sum(F.when(F.col("year") == year - 5, F.col("population"))).alias("before"), F.sum(F.when(F.col("year") == year, F.col("population"))).alias("now"),
        F.count_if(F.col("year") == year).alias("_records"))
    # A county counts by any record of the year, also one of an unknown age.
    present = records(spark, root).where(F.col("year") == year).select("fips").distinct()
    listed = cells.groupBy("fips").agg(F.map_from_entries(F.collect_list(F.struct("cell", F.struct("before", "now")))).alias("cells"))
    counties = present.join(listed, "fips", "left")
    each = F.sequence(F.lit(0), F.lit(2 * GROUPS - 1))

    def sums(field: str) -> Column:
        return F.transform(each, lambda i: F.coalesce(F.try_element_at("cells", i)[field], F.lit(0)).cast("double"))

    def at(name: str, i: Column) -> Column:
        return F.get(F.col(name), i)

    def aged(i: Column) -> Column:
        below, oldest = i - 1, F.pmod(i, F.lit(GROUPS)) == GROUPS - 1
        source = at("now", below) + F.when(oldest, at("now", i)).otherwise(0.0)
        divisor = at("before", below) + F.when(oldest, at("before", i)).otherwise(0.0)
        return F.when(divisor == 0, source).otherwise(F.try_divide(source * at("now", i), divisor))

    def women(name: str) -> Column:
        return F.aggregate(F.slice(name, MOTHERS[0] + 1, MOTHERS[1] - MOTHERS[0] + 1), F.lit(0.0), lambda a, b: a + b)

    grown = (counties.select("fips", sums("before").alias("before"), sums("now").alias("now"))
             .withColumn("later", F.transform(each, lambda i: F.when(F.pmod(i, F.lit(GROUPS)) > 0, aged(i)))))
    births = F.coalesce(F.try_divide(women("later"), women("now")), F.lit(0.0))
    rows = grown.withColumn("births", births).select("fips", "births", F.posexplode(F.arrays_zip("now", "later")).alias("cell", "group"))
    return rows.select("fips", F.when(F.col("cell") < GROUPS, "Female").otherwise("Male").alias("sex"), (F.col("cell") % GROUPS * 5).alias("age_group"),
                       F.col("group.now").cast("bigint").alias("population_2011"),
                       F.coalesce("group.later", F.col("group.now") * F.col("births")).alias("population_2016"))


def county_match_audit(spark: SparkSession, root: str, year: int = 2011) -> DataFrame:
    """Every county key of the census or the lookup, whether the two match, and
    for unused lookup rows the unnamed census key that their codes give once
    filled up with zeros."""
    counted = records(spark, root).groupBy("fips").agg(F.count("*").alias("census_records"), F.sum(F.when(F.col("year") == year, F.col("population")).otherwise(0)).alias("population_2011"))
    named = lookup(spark, root).where("fips is not null").groupBy("fips").agg(F.count("*").alias("lookup_rows"))
    status = (F.when(F.col("lookup_rows").isNull(), "unnamed").when(F.col("census_records").isNull(), "unused").when(F.col("lookup_rows") > 1, "repeated").otherwise("matched"))
    audit = counted.join(named, "fips", "full_outer").select(
        "fips", status.alias("status"), *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("census_records", "population_2011", "lookup_rows")))
    padded = F.concat(left_pad(F.col("state_code"), 2, "0"), left_pad(F.col("county_code"), 3, "0"))
    codes = tables.load(spark, root, "county_codes").select(F.concat("state_code", "county_code").alias("unused_fips"), padded.alias("repaired")).distinct()
    unnamed = counted.select(F.col("fips").alias("repaired")).join(named.select(F.col("fips").alias("repaired")), "repaired", "left_anti")
    repairs = codes.join(unnamed, "repaired").groupBy("unused_fips").agg(F.array_min(F.collect_set("repaired")).alias("repaired"))
    return audit.join(repairs, F.col("fips") == F.col("unused_fips"), "left").select(
        "fips", "status", "census_records", "population_2011", "lookup_rows", F.when(F.col("status") == "unused", F.col("repaired")).alias("repaired_fips"))
