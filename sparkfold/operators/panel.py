"""Panel statistics over (entity, period, measure) tables.

All operators aggregate before they join or order, so per-entity work is
bounded by the number of periods, whatever the raw row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.functions.numbers import safe_ratio


def subtotals(df: DataFrame, keys: list[str], dimension: Column, measure: str,
              label: str = "ALL", name: str = "sex", out: str = "population") -> DataFrame:
    """Sum of ``measure`` per (keys, dimension) plus one ``label`` row per
    ``keys`` value (no grand total), sorted by keys then dimension.

    One grouping-sets aggregate: partial sums happen before the shuffle.
    """
    base = df.select(*keys, dimension.alias(name), F.col(measure).cast("long").alias("_m"))
    agg = (base.groupingSets([[*keys, name], keys], *keys, name)
               .agg(F.sum("_m").alias(out), F.grouping(name).alias("_g")))
    labelled = agg.select(*keys, F.when(F.col("_g") == 1, F.lit(label)).otherwise(F.col(name)).alias(name), out)
    return labelled.orderBy(*keys, name)


def totals(df: DataFrame, keys: list[str], measure: str = "population",
           out: str = "population", count: str | None = "records") -> DataFrame:
    """64-bit sum of ``measure`` (and optionally the row count) per key."""
    aggs = [F.sum(F.col(measure).cast("long")).alias(out)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(*keys).agg(*aggs)


def endpoint_values(tot: DataFrame, key: str | list[str], period: str, measure: str,
                    start: int, end: int) -> DataFrame:
    """Per entity: ``base`` = the value of the earliest period in [start, end)
    whose value is non-zero, and ``final`` = the value at ``end``; either is
    NULL when the entity has no such row. One aggregate, no window."""
    keys = [key] if isinstance(key, str) else list(key)
    in_base = (F.col(period) >= start) & (F.col(period) < end) & (F.col(measure) != 0)
    # min_by skips rows whose ordering is NULL, so only base candidates count;
    # its buffer is fixed-width, which keeps the aggregate hash-based.
    first_base = F.min_by(F.col(measure), F.when(in_base, F.col(period)))
    end_value = F.max(F.when(F.col(period) == end, F.col(measure)))
    return tot.groupBy(*keys).agg(first_base.alias("base"), end_value.alias("final"))


def endpoint_growth(tot: DataFrame, key: str, period: str, measure: str,
                    start: int, end: int, out: str = "growth") -> DataFrame:
    """Per entity: (final - base) / base as in :func:`endpoint_values`; NULL
    growth when there is no base or no ``end`` row."""
    per = endpoint_values(tot, key, period, measure, start, end)
    return per.select(key, safe_ratio(F.col("final") - F.col("base"), F.col("base")).alias(out))


def rollup_growth(values: DataFrame, group: str, growth: str = "growth") -> DataFrame:
    """Per group, a summary of its members' endpoint values.

    ``members`` counts members with both endpoints, ``shrinking`` and
    ``growing`` count negative and positive member growth, ``min_growth``,
    ``max_growth`` and ``mean_growth`` describe member growth unweighted,
    and ``weighted_growth`` = (sum of finals - sum of bases) / sum of bases
    over those members, which is the base-weighted mean of member growth.
    Members without both endpoints are left out; one partial aggregate.
    """
    ok = values.where(F.col("base").isNotNull() & F.col("final").isNotNull())
    g = safe_ratio(F.col("final") - F.col("base"), F.col("base"))
    per = ok.select(group, "base", "final", g.alias(growth))
    agg = per.groupBy(group).agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col(growth) < 0).alias("shrinking"),
        F.count_if(F.col(growth) > 0).alias("growing"),
        F.min(growth).alias("min_growth"),
        F.max(growth).alias("max_growth"),
        F.avg(growth).alias("mean_growth"),
        F.sum("base").alias("base"),
        F.sum("final").alias("final"))
    return agg.withColumn("weighted_growth",
                          safe_ratio(F.col("final") - F.col("base"), F.col("base")))


def _marked_rates(tot: DataFrame, key: str, period: str, measure: str, base: int,
                  out: str) -> DataFrame:
    """Every (entity, period) row with ``out`` = its rate over the previous
    period and ``_after`` = whether it follows the entity's last restart.

    Walking an entity's periods in order, the first period, the ``base``
    period and any period whose predecessor is 0 restart the history. The
    window is partitioned by entity over pre-aggregated rows, so it holds
    one row per period."""
    w = Window.partitionBy(key).orderBy(period)
    prev = F.lag(measure).over(w)
    marked = tot.select(key, period, measure, prev.alias("_prev"))
    restart = F.col("_prev").isNull() | (F.col(period) == base) | (F.col("_prev") == 0)
    last = F.max(F.when(restart, F.col(period))).over(Window.partitionBy(key))
    return marked.select(
        key, period,
        # Restart rows may follow a 0 and are never counted; try_divide
        # leaves them NULL instead of failing.
        F.try_divide((F.col(measure) - F.col("_prev")).cast("double"), F.col("_prev").cast("double")).alias(out),
        (F.col(period) > last).alias("_after"))


def period_growth(tot: DataFrame, key: str, period: str, measure: str, base: int,
                  out: str = "rate") -> DataFrame:
    """Period-over-period rates after each entity's last restart (see
    :func:`_marked_rates`); the other periods get no row."""
    return (_marked_rates(tot, key, period, measure, base, out)
            .where(F.col("_after")).select(key, period, out))


def growth_summary(tot: DataFrame, key: str, period: str, measure: str, base: int) -> DataFrame:
    """Per entity of ``tot``: ``upyears`` = rates after its last restart that
    are above 0 and ``avg`` = mean of those rates that are non-zero (NULL
    when none); an entity without such rates gets 0 and NULL.

    One aggregate over the window's rows, keyed like the window, so every
    entity is present without a separate entity list or join and no further
    shuffle is needed."""
    m = _marked_rates(tot, key, period, measure, base, "_rate")
    counted = F.col("_after") & (F.col("_rate") > 0)
    return m.groupBy(key).agg(
        F.count_if(counted).cast("long").alias("upyears"),
        F.avg(F.when(F.col("_after") & (F.col("_rate") != 0), F.col("_rate"))).alias("avg"))


def _key_list(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def cohort_ratio(df: DataFrame, key: str | list[str], measure: str, numerator: Column,
                 out: str = "ratio") -> DataFrame:
    """Per entity (one or more key columns): sum of ``measure`` where
    ``numerator`` ÷ sum where not.

    NULL when either side has no rows or the denominator sums to 0.
    """
    m = F.col(measure).cast("long")
    return df.groupBy(*_key_list(key)).agg(
        safe_ratio(F.sum(F.when(numerator, m)), F.sum(F.when(~numerator, m))).alias(out))


def cohort_share(df: DataFrame, key: str | list[str], measure: str, member: Column,
                 out: str = "share", total: str = "population") -> DataFrame:
    """Per entity (one or more key columns) with at least one member row:
    member sum ÷ total sum.

    Entities without member rows are omitted; NULL share when the total is 0.
    """
    keys = _key_list(key)
    m = F.col(measure).cast("long")
    agg = df.groupBy(*keys).agg(F.sum(F.when(member, m)).alias("_member"),
                                F.count_if(member).alias("_rows"), F.sum(m).alias(total))
    return (agg.where(F.col("_rows") > 0)
               .select(*keys, safe_ratio(F.col("_member"), F.col(total)).alias(out), total))
