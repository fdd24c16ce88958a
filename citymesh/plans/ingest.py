"""File-to-table jobs: landed trip months, POI CSV, zone GeoJSON, weather JSON, facts files.

Each takes the paths of landed files and returns the table they hold,
processed as the corresponding table-based query would.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citymesh.constants import MAIN_STATION, MODES, TARGET_YEAR
from citymesh.functions.numeric import strict_date, to_whole_number
from citymesh.operators import master as M
from citymesh.operators import weather as W
from citymesh.operators import zones as Z
from citymesh.operators.features import FEATURE_COLUMNS
from citymesh.sources import files
from citymesh.sources.geojson import zone_layer_from_geojson
from citymesh.sources.poi_csv import read_poi_csv
from citymesh.sources.trip_files import scan_monthly_files
from citymesh.sources.weather_json import read_weather_responses

START = dt.date(TARGET_YEAR, 1, 1)
END = dt.date(TARGET_YEAR, 12, 31)


def monthly_trip_file_scan(spark: SparkSession, raw_dir: str, year: int = TARGET_YEAR, modes=MODES) -> DataFrame:
    """One row per expected (mode, month) file: present or not, and rows read."""
    return scan_monthly_files(spark, raw_dir, modes, year).report


def poi_csv_ingest(spark: SparkSession, csv_path: str) -> DataFrame:
    """Places read from a CSV export: id, name, WKT point and facility domain."""
    return read_poi_csv(spark, csv_path).select("place_id", "feature_name", "the_geom", "FACI_DOM")


def zone_geojson_ingest(spark: SparkSession, geojson_path: str) -> DataFrame:
    """Zone features from a GeoJSON FeatureCollection, summarised per feature."""
    return Z.shape_summary(Z.load_zones(zone_layer_from_geojson(spark, geojson_path)))


def weather_json_ingest(spark: SparkSession, responses_path: str) -> DataFrame:
    """The main station's daily weather of 2025 from landed JSON responses, ordered by date."""
    return W.daily_weather(read_weather_responses(spark, responses_path), MAIN_STATION, START, END).orderBy("date")


def read_facts_files(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Facts files read by suffix and conformed, each with its row position."""
    out = []
    for p in paths:
        df = files.with_file_position(files.read_by_suffix(spark, p), p)
        out.append(M.conform_facts(df))
    return out


def master_from_files(
    spark: SparkSession,
    fact_paths: Sequence[str],
    feature_path: str,
    weather_path: str,
    max_zone_rows: int | None = None,
    max_weather_rows: int | None = None,
) -> DataFrame:
    """The master table from per-mode facts files, a zone feature file and a weather file.

    Facts are stacked in list order and pivoted (first non-null value per
    mode and metric); an unparseable date or a fractional zone id fails
    the job.  Without explicit row bounds, the dimension files are counted
    to decide whether they may be broadcast.
    """
    wide = M.pivot_modes(M.stack_facts(read_facts_files(spark, fact_paths)))
    feats = conform_features(files.read_by_suffix(spark, feature_path))
    wx = conform_weather(files.read_by_suffix(spark, weather_path))
    zb = max_zone_rows if max_zone_rows is not None else feats.count()
    wb = max_weather_rows if max_weather_rows is not None else wx.count()
    return M.join_dimensions(wide, feats, wx, zb, wb)


def conform_features(df: DataFrame) -> DataFrame:
    """Zone features read from a file, typed as the feature table."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [to_whole_number(F.col("taxi_zone_id"), types["taxi_zone_id"], "taxi_zone_id").alias("taxi_zone_id")]
    for c in FEATURE_COLUMNS:
        cols.append(F.col(c).cast("string" if c == "poi_name_examples" else "bigint").alias(c))
    return df.select(*cols)


def conform_weather(df: DataFrame) -> DataFrame:
    """Daily weather read from a file, typed as the weather table."""
    cols = [strict_date(F.col("date")).alias("date")]
    for c in W.DAILY_COLUMNS:
        cols.append(F.col(c).cast("int" if c.endswith("_day") else "double").alias(c))
    return df.select(*cols)
