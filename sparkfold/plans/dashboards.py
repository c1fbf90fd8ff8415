"""Dashboard inventory jobs over ``dashboards`` (name, team)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold import tables
from sparkfold.session import run_dir
from sparkfold.sources.text import read_tsv, write_tsv


def team_dashboard_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Dashboards per team as written (NULL teams form one group)."""
    result = tables.load(spark, root, "dashboards").groupBy("team").agg(F.count(F.lit(1)).alias("size"))
    if out:
        write_tsv(result, out)
    return result


def tsv_round_trip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the dashboards as headerless tab-separated text into a fresh
    folder (under the shared folder unless given) and read them back."""
    path = folder or run_dir(spark, "dashboards-tsv")
    write_tsv(tables.load(spark, root, "dashboards").select("name", "team"), path)
    return read_tsv(spark, path, "name string, team string")
