"""Monthly trip files: ``{mode}_tripdata_{year}-{MM}.parquet`` per mode and month.

The expected names are listed first and each is checked for existence, so
a missing month is reported instead of failing the scan.  Each present
file is read on its own and harmonised before the files are stacked,
which tolerates column types that drift between months.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citymesh.operators.trips import harmonize
from citymesh.sources.hadoop import path_exists

log = logging.getLogger(__name__)

SCAN_SCHEMA = T.StructType(
    [
        T.StructField("trip_mode", T.StringType()),
        T.StructField("file_month", T.StringType()),
        T.StructField("file_present", T.BooleanType()),
    ]
)


def trip_file_name(mode: str, year: int, month: int) -> str:
    return f"{mode}_tripdata_{year}-{month:02d}.parquet"


@dataclass
class MonthlyScan:
    """Harmonised trips of the present files and the per-file report."""

    trips: DataFrame | None
    report: DataFrame


def scan_monthly_files(spark: SparkSession, raw_dir: str, modes, year: int) -> MonthlyScan:
    """Read every present monthly file of the modes for ``year``.

    ``report`` has one row per expected (mode, month): ``file_present`` and
    ``rows_read`` (0 when absent).  Missing files are logged.
    """
    expected, frames = [], []
    for mode in modes:
        for month in range(1, 13):
            fm = f"{year}-{month:02d}"
            path = f"{raw_dir.rstrip('/')}/{trip_file_name(mode, year, month)}"
            present = path_exists(spark, path)
            expected.append((mode, fm, present))
            if not present:
                log.warning("missing trip file %s", path)
                continue
            raw = spark.read.parquet(path)
            frames.append(harmonize(raw, mode).withColumn("_file_month", F.lit(fm)))
    report = spark.createDataFrame(expected, SCAN_SCHEMA)
    trips = None
    for f in frames:
        trips = f if trips is None else trips.unionByName(f)
    if trips is None:
        counted = report.withColumn("rows_read", F.lit(0).cast("bigint"))
        return MonthlyScan(None, counted)
    counts = trips.groupBy("trip_mode", F.col("_file_month").alias("file_month")).agg(
        F.count(F.lit(1)).alias("rows_read")
    )
    counted = report.join(F.broadcast(counts), ["trip_mode", "file_month"], "left").select(
        "trip_mode", "file_month", "file_present", F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read")
    )
    return MonthlyScan(trips.drop("_file_month"), counted)
