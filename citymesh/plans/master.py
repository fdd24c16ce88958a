"""The integrated zone-by-date master table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from citymesh.constants import MAIN_STATION, TARGET_YEAR
from citymesh.operators import master as M
from citymesh.operators import weather as W
from citymesh.operators.features import FEATURE_COLUMNS
from citymesh.plans.poi import poi_zone_features
from citymesh.plans.trips import clean_trip_rows
from citymesh.plans.weather import weather_feed
from citymesh.session import checkpoint, fresh_dir
from citymesh.sources import files
from citymesh.sources.tables import read_table

START = dt.date(TARGET_YEAR, 1, 1)
END = dt.date(TARGET_YEAR, 12, 31)
DAYS = (END - START).days + 1


def zone_row_bound(spark: SparkSession, data_dir: str) -> int:
    """Zone features have at most one row per zone feature (a metadata count)."""
    return read_table(spark, data_dir, "taxi_zones").count()


def daily_weather_unsorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.daily_weather(weather_feed(spark, data_dir), MAIN_STATION, START, END)


def zone_date_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean facts of all modes side by side per (date, zone), with POI features and weather."""
    wide = M.wide_facts_from_trips(clean_trip_rows(spark, data_dir))
    return M.join_dimensions(
        wide,
        poi_zone_features(spark, data_dir),
        daily_weather_unsorted(spark, data_dir),
        zone_row_bound(spark, data_dir),
        DAYS,
    )


def master_schema() -> str:
    """The master table's column types as a DDL string."""
    types = {"date": "date", "taxi_zone_id": "bigint", "poi_name_examples": "string"}
    for c in M.WIDE_FACT_COLUMNS:
        types[c] = "bigint" if c.startswith("trips_pickup") else "double"
    for c in FEATURE_COLUMNS:
        types.setdefault(c, "bigint")
    for c in W.DAILY_COLUMNS:
        types[c] = "int" if c.endswith("_day") else "double"
    return ", ".join(f"`{c}` {types[c]}" for c in M.MASTER_COLUMNS)


def round_trip(spark: SparkSession, df: DataFrame, folder: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` as CSV and as Parquet below ``folder`` and read both back with ``schema``.

    ``df`` is computed once, into a checkpoint that both copies are written
    from and compared with.  Raises when a copy differs in any row (compared
    as multisets, distributed).
    """
    df = checkpoint(df)
    n_rows = df.count()
    copies = []
    for name in ("master.csv", "master.parquet"):
        files.write_by_suffix(df, f"{folder}/{name}")
        copy = files.read_by_suffix(spark, f"{folder}/{name}", schema)
        # With as many rows on both sides, one direction shows every difference.
        if copy.count() != n_rows or not df.exceptAll(copy).isEmpty():
            raise ValueError(f"{name} read back differs from the table written")
        copies.append(copy)
    return copies[0], copies[1]


def master_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master written as CSV and Parquet and read back from the CSV, checked lossless."""
    m = zone_date_master(spark, data_dir)
    from_csv, _ = round_trip(spark, m, fresh_dir(spark, "master-round-trip"), master_schema())
    return from_csv


def master_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master written without measures and categories that hold no data, and a profile of each column left."""
    features = checkpoint(poi_zone_features(spark, data_dir))
    m = M.join_dimensions(
        M.wide_facts_from_trips(clean_trip_rows(spark, data_dir)), features, daily_weather_unsorted(spark, data_dir), zone_row_bound(spark, data_dir), DAYS
    )
    m = checkpoint(m)
    path = f"{fresh_dir(spark, 'master')}/zone_date_master.parquet"
    m.select(*M.columns_with_data(m, features)).write.parquet(path)
    return M.column_profile(spark.read.parquet(path))
