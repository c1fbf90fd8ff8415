"""County lookup: names plus a key made of the state and county codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def county_lookup(codes: DataFrame, key_parts=("state_code", "county_code"),
                  key: str = "fips") -> DataFrame:
    """(state, county, fips) with fips = the code columns concatenated as
    written: no trimming or padding, NULL when any part is NULL."""
    return codes.select("state", "county", F.concat(*[F.col(c) for c in key_parts]).alias(key))
