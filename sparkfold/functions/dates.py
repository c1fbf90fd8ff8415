"""Day-month-year date text such as '3-Jan-13'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day of 1 or 2 digits, a three-letter month abbreviation, a two-digit year.
DAY_MONTH_YEAR_SHAPE = "^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}\\z"


def parse_day_month_year(text: Column, last_year: int = 2099) -> Column:
    """Calendar date of 'd-MMM-yy' text, month in any case. The two-digit year
    lies in the hundred years that end with ``last_year``.

    Text of any other shape, or a day that does not exist, gives NULL.
    """
    year = F.lit(last_year) - F.pmod(F.lit(last_year) - F.right(text, F.lit(2)).try_cast("int"), F.lit(100))
    full = F.concat(F.substring_index(text, "-", 2), F.lit("-"), year.cast("string"))
    return F.when(text.rlike(DAY_MONTH_YEAR_SHAPE), F.try_to_date(full, "d-MMM-yyyy"))


# Message time text: weekday, month, day, time, a UTC offset of +0000, year.
MESSAGE_TIME_SHAPE = "^[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \\+0000 [0-9]{4}\\z"


def message_day(text: Column) -> Column:
    """UTC calendar date of text like 'Mon Jan 06 09:05:52 +0000 2014'
    (surrounding whitespace ignored); NULL when it does not parse.

    Spark does not parse weekday names, so the rest is parsed and must fall on
    the weekday written; with the fixed +0000 offset the written day is the
    UTC day."""
    trimmed = F.btrim(text, F.lit(" \t\r\n\f\x0b"))
    day = F.to_date(F.try_to_timestamp(F.substring(trimmed, 5, 26), F.lit("MMM dd HH:mm:ss '+0000' yyyy")))
    return F.when(trimmed.rlike(MESSAGE_TIME_SHAPE) & (F.dayname(day) == F.initcap(F.left(trimmed, F.lit(3)))), day)


def message_time(text: Column) -> Column:
    """The instant of text that :func:`message_day` reads, else NULL."""
    trimmed = F.btrim(text, F.lit(" \t\r\n\f\x0b"))
    stamp = F.try_to_timestamp(F.substring(trimmed, 5, 26), F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(message_day(text).isNotNull(), stamp)


def hour_of(time: Column) -> Column:
    """A timestamp cut to its full hour in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_timestamp(time) / 3600) * 3600)
