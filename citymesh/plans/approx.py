"""Approximate and sampled views of clean trips, cheap enough for the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citymesh.functions.clock import minutes_between
from citymesh.functions.numeric import month_text
from citymesh.operators.trips import HARMONIZED_COLUMNS
from citymesh.operators import trips as T
from citymesh.sources.tables import TRIP_TABLES, read_trip_tables
from citymesh.plans.trips import clean_trip_rows

# Rank accuracy of percentile_approx: rank error at most n / ACCURACY.
ACCURACY = 10_000


def _minutes():
    return minutes_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))


def approx_median_fare_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median fare per pickup zone over clean yellow and green trips."""
    c = clean_trip_rows(spark, data_dir, modes=("yellow", "green")).where(F.col("fare_amount").isNotNull())
    return c.groupBy(F.col("pickup_location_id").alias("taxi_zone_id")).agg(
        F.count(F.lit(1)).alias("trips"), F.percentile_approx("fare_amount", 0.5, ACCURACY).alias("median_fare")
    )


def approx_distinct_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct dropoff zones reached from each pickup zone."""
    c = clean_trip_rows(spark, data_dir).where(F.col("dropoff_location_id").isNotNull())
    return c.groupBy(F.col("pickup_location_id").alias("taxi_zone_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("dropoff_location_id", rsd=0.01).cast("bigint").alias("dropoff_zones"),
    )


def approx_top_od_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest origin-destination pairs of clean trips.

    The pair key space is bounded by the zone ids (at most 263 x 263), so
    the counts are exact: a map-side combined aggregation is cheaper than a
    sketch here and trivially inside any error bound.  The top ``k`` is a
    distributed take-ordered.
    """
    c = clean_trip_rows(spark, data_dir).where(F.col("dropoff_location_id").isNotNull())
    pairs = c.groupBy(F.col("pickup_location_id").alias("pickup_zone"), F.col("dropoff_location_id").alias("dropoff_zone")).agg(
        F.count(F.lit(1)).alias("est_trips")
    )
    top = pairs.orderBy(F.desc("est_trips"), "pickup_zone", "dropoff_zone").limit(k)
    w = Window.orderBy(F.desc("est_trips"), "pickup_zone", "dropoff_zone")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "pickup_zone", "dropoff_zone", "est_trips")


def approx_duration_quantiles_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration quantiles (minutes) per mode over clean trips."""
    c = clean_trip_rows(spark, data_dir).where(F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull())
    q = F.percentile_approx(_minutes(), [0.5, 0.9, 0.99], ACCURACY)
    out = c.groupBy("trip_mode").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select("trip_mode", "trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q50", "q90", "q99"))])


def stratified_sample(clean: DataFrame, fraction: float, seed: int, identity: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The coin of a row is a 64-bit hash of the seed and the row's identity
    (its source file and row position), so the sample depends only on seed
    and input, never on partitioning; repeated rows toss separate coins.
    Every stratum is sampled at the same rate.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    u = (F.col("_h").bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return clean.withColumn("_h", h).where(u < fraction).drop("_h")


def stratified_trip_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20250101) -> DataFrame:
    """A reproducible 1% Bernoulli sample of clean trips, stratified by mode and month."""
    frames = []
    for mode, df in read_trip_tables(spark, data_dir).items():
        # The file's place inside the table, so that a copy of the table in another folder gives the same sample.
        file = F.substring_index(F.col("_metadata.file_path"), f"/{TRIP_TABLES[mode]}.parquet", -1)
        tagged = df.select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_row"))
        frames.append(T.harmonize(tagged, mode, extra=["_file", "_row"]))
    h = frames[0]
    for f in frames[1:]:
        h = h.unionByName(f)
    c = T.clean_trips(h)
    s = stratified_sample(c, fraction, seed, ["trip_mode", "_file", "_row"])
    return s.select(*HARMONIZED_COLUMNS)


def stratum_counts(sample: DataFrame) -> DataFrame:
    """Rows per (mode, month) stratum of a sample."""
    return sample.groupBy("trip_mode", month_text(F.col("date")).alias("month")).count()
