"""Joinability survey over all raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citymesh.functions.numeric import parse_iso_day
from citymesh.operators.joinability import joinable_pairs
from citymesh.sources.tables import TRIP_TABLES, read_table


def joinable_column_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of different raw tables share values, and how far one contains the other."""
    tables = {t: read_table(spark, data_dir, t) for t in (*TRIP_TABLES.values(), "poi_places", "taxi_zones", "weather_records")}
    # The feed's days are text; those that name a real day count as dates.
    tables["weather_records"] = tables["weather_records"].withColumn("DATE", parse_iso_day(F.col("DATE")))
    return joinable_pairs(tables)
