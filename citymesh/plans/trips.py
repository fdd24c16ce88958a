"""Trip queries: harmonised rows, cleaning, facts and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citymesh.constants import MEASURES, MODES, TARGET_YEAR, ZONE_MAX, ZONE_MIN
from citymesh.functions.numeric import month_text, null_nan, strip_ws
from citymesh.operators import trips as T
from citymesh.session import fresh_dir
from citymesh.sources.tables import read_trip_tables


def harmonized_trips(spark: SparkSession, data_dir: str, modes=MODES) -> DataFrame:
    """All trip rows of the given modes on the harmonised schema."""
    return T.harmonize_all(read_trip_tables(spark, data_dir, modes))


def clean_trip_rows(spark: SparkSession, data_dir: str, year: int = TARGET_YEAR, modes=MODES) -> DataFrame:
    """Clean trips of the target year (dropoff zones outside 1..263 nulled)."""
    return T.clean_trips(harmonized_trips(spark, data_dir, modes), year)


def trip_schema_harmonize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip row of the four feeds on one schema, with mode tag and service date."""
    return harmonized_trips(spark, data_dir).select(*T.HARMONIZED_COLUMNS)


def trip_clean_rows(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The clean trips of 2025, written to ``table`` (by default a new one in the work folder) for reuse."""
    table = table or f"{fresh_dir(spark, 'clean-trips')}/clean"
    clean_trip_rows(spark, data_dir).select(*T.HARMONIZED_COLUMNS).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def trip_facts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-date facts per mode from uncleaned trips (only null date or zone dropped)."""
    return T.zone_date_facts(harmonized_trips(spark, data_dir))


def trip_facts_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-date facts per mode from the clean trips of 2025."""
    return T.zone_date_facts(clean_trip_rows(spark, data_dir))


def trip_clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mode: rows before and after cleaning and the clean date range."""
    return T.cleaning_audit(harmonized_trips(spark, data_dir))


def trip_reject_quarantine(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every trip the cleaning drops, with the first rule it broke.

    Writes the tables ``clean`` and ``quarantine`` side by side below
    ``folder`` (by default a new one in the work folder).
    """
    folder = folder or fresh_dir(spark, "sorted-trips")
    trip_clean_rows(spark, data_dir, f"{folder}/clean")
    T.quarantine_trips(harmonized_trips(spark, data_dir)).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine").select(
        "trip_mode",
        "file_month",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "reject_reason",
    )


def trip_column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source column (and type) of each feed fills each harmonised column.

    Derived from the feeds' schemas (Parquet footers), not their rows.
    """
    rows = T.source_column_inventory(read_trip_tables(spark, data_dir))
    return spark.createDataFrame(rows, T.INVENTORY_SCHEMA)


def _negative_money() -> F.Column:
    out = F.lit(False)
    for m in MEASURES:
        out = out | F.coalesce(F.col(m) < 0, F.lit(False))
    return out


def trip_defects_by_file_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality profile of each monthly delivery of each feed.

    Exact repeats are counted on the feed's own columns (one aggregation
    over all columns, combined map-side); the other defects on the
    harmonised rows.  Both sides are small per-(mode, month) tables.
    """
    tables = read_trip_tables(spark, data_dir)
    repeats = None
    for mode, df in tables.items():
        r = (
            df.groupBy(*[F.col(f"`{c}`") for c in df.columns])
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(F.col("file_month").cast("string").alias("file_month"))
            .agg(F.sum(F.col("_n") - 1).alias("repeated_rows"))
            .withColumn("trip_mode", F.lit(mode))
        )
        repeats = r if repeats is None else repeats.unionByName(r)
    h = T.harmonize_all(tables)
    first_day = F.to_date(F.concat(F.col("file_month"), F.lit("-01")))
    pu = F.col("pickup_location_id")
    defects = h.groupBy("trip_mode", "file_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date") < first_day).alias("late_rows"),
        F.count_if(F.col("date") > F.last_day(first_day)).alias("early_rows"),
        F.count_if(pu.isNull()).alias("null_pickup_zone"),
        F.count_if(pu.isNotNull() & ~pu.between(ZONE_MIN, ZONE_MAX)).alias("unknown_pickup_zone"),
        F.count_if(_negative_money()).alias("negative_money"),
        F.count_if(F.coalesce(F.col("dropoff_datetime") < F.col("pickup_datetime"), F.lit(False))).alias(
            "reversed_times"
        ),
    )
    return defects.join(repeats, ["trip_mode", "file_month"], "left").select(
        "trip_mode",
        "file_month",
        "rows",
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
        "late_rows",
        "early_rows",
        "null_pickup_zone",
        "unknown_pickup_zone",
        "negative_money",
        "reversed_times",
    )


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and monthly file, rows whose pickup falls in another month, by that month."""
    h = harmonized_trips(spark, data_dir)
    pm = month_text(F.col("pickup_datetime"))
    return (
        h.where(F.col("pickup_datetime").isNotNull() & (pm != F.col("file_month")))
        .groupBy("trip_mode", "file_month", pm.alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def exact_copy_counts(df: DataFrame) -> DataFrame:
    """One row per distinct record of ``df`` with ``_copies``, the rows equal to it.

    Nulls equal nulls and NaN equals NaN, as in Spark's grouping.
    """
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))


def trip_exact_dedup(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per feed: rows, distinct rows and removed exact copies.

    Writes each feed's distinct trips, with the copies each had in
    ``_copies``, as a table named for the mode below ``folder`` (by default
    a new one in the work folder).
    """
    folder = folder or fresh_dir(spark, "distinct-trips")
    out = None
    for mode, df in read_trip_tables(spark, data_dir).items():
        exact_copy_counts(df).write.mode("overwrite").parquet(f"{folder}/{mode}")
        r = spark.read.parquet(f"{folder}/{mode}").agg(
            F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        r = r.select(
            F.lit(mode).alias("trip_mode"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            "distinct_rows",
            (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("removed"),
        )
        out = r if out is None else out.unionByName(r)
    return out


def fhv_base_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean for-hire trips per normalised dispatching base and service month."""
    fhv = read_trip_tables(spark, data_dir, ("fhv",))["fhv"]
    h = T.harmonize(fhv, "fhv", extra=["dispatching_base_num"])
    h = h.withColumn("base", F.upper(strip_ws(F.col("dispatching_base_num"))))
    c = T.clean_trips(h)
    return c.groupBy("base", month_text(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("pickup_location_id").alias("pickup_zones")
    )


def hvfhv_driver_pay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per high-volume operator and month: trips, fare and pay totals and the drivers' share."""
    hv = read_trip_tables(spark, data_dir, ("hvfhv",))["hvfhv"]
    h = T.harmonize(hv, "hvfhv", extra=["hvfhs_license_num"])
    c = T.clean_trips(h)
    agg = c.groupBy("hvfhs_license_num", month_text(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("base_passenger_fare").alias("fare_sum"),
        F.sum("driver_pay").alias("pay_sum"),
    )
    return agg.withColumn(
        "pay_share", F.when(F.col("fare_sum") != 0, F.col("pay_sum") / F.col("fare_sum"))
    )


def fare_per_mile_by_mode_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average fare per mile per mode and month over clean trips that moved and carry a fare."""
    c = clean_trip_rows(spark, data_dir, modes=("yellow", "green", "hvfhv"))
    fare = F.when(F.col("trip_mode") == "hvfhv", F.col("base_passenger_fare")).otherwise(F.col("fare_amount"))
    c = c.where((F.col("trip_distance") > 0) & fare.isNotNull()).withColumn("_fare", fare)
    return c.groupBy("trip_mode", month_text(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), (F.sum("_fare") / F.sum("trip_distance")).alias("fare_per_mile")
    )


def zone_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares, tips and totals of clean yellow and green trips per pickup zone and month.

    A missing value is skipped in its own sum only; a tip is summed as it is, even when negative.
    """
    tables = read_trip_tables(spark, data_dir, ("yellow", "green"))
    yellow, green = (T.harmonize(df, mode, extra=["tip_amount"]) for mode, df in tables.items())
    c = T.clean_trips(yellow.unionByName(green))
    return c.groupBy(F.col("pickup_location_id").alias("taxi_zone_id"), month_text(F.col("date")).alias("month")).agg(
        F.sum("fare_amount").alias("fare_sum"),
        F.sum(null_nan(F.col("tip_amount").cast("double"))).alias("tip_sum"),
        F.sum("total_amount").alias("total_sum"),
    )
