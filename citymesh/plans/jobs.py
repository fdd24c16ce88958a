"""File-to-file pipelines: the five jobs a data team runs, in order.

1. ``trip_facts_job``: monthly trip files of each mode -> one facts table per mode
   (``clean=False`` keeps every dated, zoned trip; ``clean=True`` applies the cleaning rules
   and returns the cleaning audit).
2. ``poi_features_job``: a POI export and the zone layer -> one feature row per zone.
3. ``weather_job``: landed weather records -> one row per date, sorted by date.
4. ``master_job``: facts files, the feature file and the weather file -> the master table.

Each job reads its inputs, runs the library operators and writes its output
with the suffix rule (``.csv`` -> CSV, otherwise Parquet).
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citymesh.constants import CATEGORY_COLUMNS, FACT_METRICS, MAIN_STATION, MODES, TARGET_YEAR
from citymesh.operators import features as FT
from citymesh.operators import poi as P
from citymesh.operators import spatial as S
from citymesh.operators import trips as T
from citymesh.operators import weather as W
from citymesh.operators import zones as Z
from citymesh.operators.master import columns_with_data
from citymesh.plans.ingest import master_from_files
from citymesh.session import checkpoint
from citymesh.sources import files
from citymesh.sources.geojson import zone_layer_from_geojson
from citymesh.sources.poi_csv import read_poi_csv
from citymesh.sources.tables import read_in_row_order, with_global_position
from citymesh.sources.trip_files import scan_monthly_files
from citymesh.sources.weather_json import read_weather_responses

log = logging.getLogger(__name__)


def write_facts_per_mode(facts: DataFrame, out_dir: str, year: int, modes: Sequence[str] = MODES) -> list[str]:
    """One facts table per mode, ``{mode}_zone_date_{year}.parquet``, sorted by date and zone.

    Each replaces the mode's earlier table, also when no facts are left.  The
    paths are returned in the order of ``modes``, as the master job takes them.
    """
    paths = []
    for mode in modes:
        paths.append(f"{out_dir.rstrip('/')}/{mode}_zone_date_{year}.parquet")
        own = facts.where(F.col("trip_mode") == mode).orderBy("date", "taxi_zone_id")
        own.write.mode("overwrite").parquet(paths[-1])
    return paths


def trip_facts_job(
    spark: SparkSession, raw_dir: str, out_dir: str, modes: Sequence[str] = MODES, year: int = TARGET_YEAR, clean: bool = True
) -> DataFrame | None:
    """Monthly trip files -> per-mode zone-date facts; returns the cleaning audit when cleaning."""
    scan = scan_monthly_files(spark, raw_dir, modes, year)
    for r in scan.report.where(~F.col("file_present")).collect():
        log.warning("skipped missing %s file for %s", r.trip_mode, r.file_month)
    if scan.trips is None:
        log.warning("no trip files found for %s in %s", list(modes), raw_dir)
        return None
    trips = T.clean_trips(scan.trips, year) if clean else scan.trips
    delivered = {r.trip_mode for r in scan.report.where("file_present").select("trip_mode").distinct().collect()}
    # A mode without any file keeps its earlier facts.
    write_facts_per_mode(T.zone_date_facts(trips), out_dir, year, [m for m in modes if m in delivered])
    if clean:
        audit = T.cleaning_audit(scan.trips, year)
        for r in audit.collect():
            log.info("%s: %d rows before cleaning, %d after, dates %s to %s", r.trip_mode, r.rows_before, r.rows_after, r.min_date, r.max_date)
        return audit
    return None


def poi_features_job(
    spark: SparkSession,
    poi_csv: str,
    zones_file: str,
    output_file: str,
    poi_name_col: str = "FEATURE NAME",
    point_col: str | None = None,
    lat_col: str | None = None,
    lon_col: str | None = None,
    category_cols: Sequence[str] = CATEGORY_COLUMNS,
    projected: bool = True,
) -> DataFrame:
    """POI export (CSV) + zone layer (GeoJSON FeatureCollection or a Parquet table with a
    ``geometry`` column) -> zone features file; returns the spatial-join audit row.

    ``projected=False`` means the zone layer is in longitude/latitude, so
    points are not reprojected.
    """
    raw = read_poi_csv(spark, poi_csv, name_col=poi_name_col)
    pois = P.prepared_pois(
        raw, name_col="feature_name", category_cols=category_cols, point_col=point_col, lat_col=lat_col, lon_col=lon_col
    )
    pts = P.reproject(pois) if projected else pois.withColumns({"x_ft": F.col("longitude"), "y_ft": F.col("latitude")})
    layer = spark.read.parquet(zones_file) if files.is_parquet(zones_file) else zone_layer_from_geojson(spark, zones_file)
    assigned = S.points_in_polygons(pts, Z.load_zones(layer), payload=("feature_name", "poi_category"))
    files.write_by_suffix(FT.zone_features(assigned).orderBy("taxi_zone_id"), output_file)
    audit = FT.join_audit(pois, assigned)
    r = audit.first()
    log.info("spatial join: %d points, %d pairs, %d points matched, %d zones", *r)
    return audit


def weather_job(
    spark: SparkSession,
    records_path: str,
    output_file: str,
    station: str = MAIN_STATION,
    start: dt.date = dt.date(TARGET_YEAR, 1, 1),
    end: dt.date = dt.date(TARGET_YEAR, 12, 31),
    **thresholds: float,
) -> None:
    """Landed weather records -> one cleaned row per date, sorted by date.

    Records are a Parquet table (``.parquet``) or JSON responses of the feed
    (any other name, wildcards allowed).  ``thresholds`` are those of the
    weather flags: ``heavy_rain``, ``pleasant_min`` and ``pleasant_max``, in
    the records' units.  ``.parquet`` output is Parquet; any other name is
    written as CSV.
    """
    if files.is_parquet(records_path):
        feed = with_global_position(read_in_row_order(spark, records_path)).drop("_file", "_row")
    else:
        feed = read_weather_responses(spark, records_path)
    daily = W.daily_weather(feed, station, start, end, **thresholds).orderBy(F.asc_nulls_last("date"))
    files.write_by_suffix(daily, output_file, default_format="csv")


def master_job(
    spark: SparkSession,
    tlc_files: Sequence[str],
    poi_file: str,
    weather_file: str,
    output_file: str,
    drop_empty: bool = False,
    modes: Sequence[str] = MODES,
) -> None:
    """Facts files (any number, stacked in order) + features + weather -> the master table.

    The table has the columns of ``modes``, those of the facts files.

    ``drop_empty`` leaves out the measures that a mode never has and the
    categories without any POI.
    """
    m = master_from_files(spark, tlc_files, poi_file, weather_file)
    m = m.drop(*[f"{metric}_{mode}" for metric in FACT_METRICS for mode in MODES if mode not in modes])
    if drop_empty:
        m = checkpoint(m)
        m = m.select(*columns_with_data(m, files.read_by_suffix(spark, poi_file)))
    files.write_by_suffix(m.orderBy("date", "taxi_zone_id"), output_file)
