"""Command line for the file-to-file jobs: ``python -m citymesh <job> [options]``.

Jobs, in the order they are usually run:

* ``trip-facts``: monthly trip files -> one zone-date facts table per mode
* ``poi-features``: POI CSV export + zone layer -> zone feature file
* ``weather``: landed weather records -> daily weather file
* ``master``: facts files + feature file + weather file -> master table
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from pyspark.sql import SparkSession

from citymesh.constants import (
    CATEGORY_COLUMNS,
    HEAVY_RAIN_MM,
    MAIN_STATION,
    MODES,
    PLEASANT_MAX_C,
    PLEASANT_MIN_C,
    TARGET_YEAR,
)
from citymesh.plans import jobs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m citymesh", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    t = sub.add_parser("trip-facts", help="monthly trip files -> per-mode facts")
    t.add_argument("--raw-dir", required=True)
    t.add_argument("--out-dir", required=True)
    t.add_argument("--year", type=int, default=TARGET_YEAR)
    t.add_argument("--modes", nargs="+", default=list(MODES), choices=list(MODES))
    t.add_argument("--no-clean", action="store_true", help="aggregate without the cleaning rules")

    f = sub.add_parser("poi-features", help="POI CSV + zone layer -> zone features")
    f.add_argument("--poi-csv", required=True)
    f.add_argument("--zones-file", required=True, help="GeoJSON FeatureCollection or Parquet with a geometry column")
    f.add_argument("--output-file", required=True)
    f.add_argument("--poi-name-col", default="FEATURE NAME")
    f.add_argument("--point-col")
    f.add_argument("--lat-col")
    f.add_argument("--lon-col")
    f.add_argument("--category-cols", nargs="+", default=list(CATEGORY_COLUMNS))
    f.add_argument("--zones-in-degrees", action="store_true", help="zone layer is longitude/latitude")

    w = sub.add_parser("weather", help="weather records -> daily weather")
    w.add_argument("--records", required=True)
    w.add_argument("--output-file", required=True)
    w.add_argument("--station", default=MAIN_STATION)
    w.add_argument("--start-date", type=dt.date.fromisoformat, default=dt.date(TARGET_YEAR, 1, 1))
    w.add_argument("--end-date", type=dt.date.fromisoformat, default=dt.date(TARGET_YEAR, 12, 31))
    w.add_argument("--heavy-rain", type=float, default=HEAVY_RAIN_MM)
    w.add_argument("--pleasant-min", type=float, default=PLEASANT_MIN_C)
    w.add_argument("--pleasant-max", type=float, default=PLEASANT_MAX_C)

    m = sub.add_parser("master", help="facts + features + weather -> master table")
    m.add_argument("--tlc-files", nargs="+", required=True)
    m.add_argument("--poi-file", required=True)
    m.add_argument("--weather-file", required=True)
    m.add_argument("--output-file", required=True)
    m.add_argument("--drop-empty", action="store_true", help="leave out measures and categories without data")
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    # Batch jobs are monitored through event logs, so the web UI stays off.
    spark = SparkSession.builder.appName(f"citymesh-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    if args.job == "trip-facts":
        jobs.trip_facts_job(spark, args.raw_dir, args.out_dir, args.modes, args.year, clean=not args.no_clean)
    elif args.job == "poi-features":
        jobs.poi_features_job(
            spark, args.poi_csv, args.zones_file, args.output_file, args.poi_name_col,
            args.point_col, args.lat_col, args.lon_col, args.category_cols, projected=not args.zones_in_degrees,
        )
    elif args.job == "weather":
        jobs.weather_job(
            spark, args.records, args.output_file, args.station, args.start_date, args.end_date,
            heavy_rain=args.heavy_rain, pleasant_min=args.pleasant_min, pleasant_max=args.pleasant_max,
        )
    else:
        jobs.master_job(spark, args.tlc_files, args.poi_file, args.weather_file, args.output_file, args.drop_empty)


if __name__ == "__main__":
    main()
