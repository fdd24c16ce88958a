"""Demand analytics over clean trips, zone features and daily weather."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citymesh.constants import CATEGORIES, MEASURES, MODES, TARGET_YEAR, ZONE_MAX, ZONE_MIN
from citymesh.functions.clock import minutes_between
from citymesh.functions.numeric import month_text
from citymesh.operators import stats as ST
from citymesh.operators.trips import resolve_sources
from citymesh.operators.weather import SANITIZED
from citymesh.operators.zones import zone_boroughs
from citymesh.plans.master import daily_weather_unsorted, zone_row_bound
from citymesh.plans.poi import poi_zone_features
from citymesh.plans.trips import clean_trip_rows
from citymesh.session import broadcast_if_bounded
from citymesh.sources.tables import read_table, read_trip_tables

START = dt.date(TARGET_YEAR, 1, 1)
END = dt.date(TARGET_YEAR, 12, 31)
DAYS = (END - START).days + 1
N_ZONES = ZONE_MAX - ZONE_MIN + 1


def calendar(spark: SparkSession, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """One row per date of the range."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))


def zone_day_grid(spark: SparkSession) -> DataFrame:
    """Every (date, zone) of the year for zones 1..263, generated per zone (no join)."""
    zones = spark.range(ZONE_MIN, ZONE_MAX + 1).select(F.col("id").alias("taxi_zone_id"))
    return zones.select(F.explode(F.sequence(F.lit(START), F.lit(END))).alias("date"), "taxi_zone_id")


def _pickups(spark, data_dir) -> DataFrame:
    return clean_trip_rows(spark, data_dir)


def zone_daily_total_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pickups per zone and day, all modes, and how many modes served it."""
    modes = sum((F.max(F.when(F.col("trip_mode") == m, 1).otherwise(0)) for m in MODES), F.lit(0))
    return _pickups(spark, data_dir).groupBy("date", F.col("pickup_location_id").alias("taxi_zone_id")).agg(
        F.count(F.lit(1)).alias("trips"), modes.cast("int").alias("modes")
    )


def mode_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mode's share of a zone's clean pickups over the year."""
    per = _pickups(spark, data_dir).groupBy(F.col("pickup_location_id").alias("taxi_zone_id"), "trip_mode").agg(
        F.count(F.lit(1)).alias("trips")
    )
    w = Window.partitionBy("taxi_zone_id")
    return per.withColumn("share", F.col("trips") / F.sum("trips").over(w))


def borough_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pickups per borough, day and mode (borough null for zones without a feature)."""
    boroughs = broadcast_if_bounded(zone_boroughs(read_table(spark, data_dir, "taxi_zones")), zone_row_bound(spark, data_dir))
    per = _pickups(spark, data_dir).groupBy(F.col("pickup_location_id").alias("taxi_zone_id"), "date", "trip_mode").agg(
        F.count(F.lit(1)).alias("trips")
    )
    j = per.join(boroughs, "taxi_zone_id", "left")
    return j.groupBy("borough", "date", "trip_mode").agg(F.sum("trips").cast("bigint").alias("trips"))


def zone_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly clean pickups per zone and mode with the previous calendar month's count."""
    per = _pickups(spark, data_dir).groupBy(
        F.col("pickup_location_id").alias("taxi_zone_id"), "trip_mode", F.trunc("date", "month").alias("_m")
    ).agg(F.count(F.lit(1)).alias("trips"))
    prev = per.select(
        "taxi_zone_id", "trip_mode", F.add_months("_m", 1).alias("_m"), F.col("trips").alias("_prev")
    )
    j = per.join(prev, ["taxi_zone_id", "trip_mode", "_m"], "left")
    first = F.lit(START)
    return j.select(
        "taxi_zone_id",
        "trip_mode",
        month_text(F.col("_m")).alias("month"),
        "trips",
        F.when(F.col("_m") == first, F.lit(None).cast("bigint")).otherwise(F.coalesce("_prev", F.lit(0))).alias(
            "prev_month_trips"
        ),
    )


def hourly_pickup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pickups by hour of day per zone and mode."""
    return _pickups(spark, data_dir).groupBy(
        F.col("pickup_location_id").alias("taxi_zone_id"), "trip_mode", F.hour("pickup_datetime").alias("hour")
    ).agg(F.count(F.lit(1)).alias("trips"))


def weekday_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clean pickups per weekday (1 = Monday) for each zone, all modes together."""
    weekday = ((F.dayofweek("date") + 5) % 7 + 1).cast("int")
    per = _pickups(spark, data_dir).groupBy(F.col("pickup_location_id").alias("taxi_zone_id"), weekday.alias("weekday")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    days = calendar(spark).groupBy(weekday.alias("weekday")).agg(F.count(F.lit(1)).cast("int").alias("days"))
    # Every weekday of every zone with a trip: generated per zone, seven rows each.
    zones = per.select("taxi_zone_id").distinct()
    grid = zones.select("taxi_zone_id", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"))
    out = grid.join(per, ["taxi_zone_id", "weekday"], "left").join(F.broadcast(days), "weekday")
    return out.select(
        "taxi_zone_id",
        "weekday",
        F.coalesce("trips", F.lit(0)).alias("trips"),
        "days",
        (F.coalesce("trips", F.lit(0)) / F.col("days")).alias("mean_daily_trips"),
    )


def _minutes() -> F.Column:
    """Wall-clock minutes from pickup to dropoff, independent of the session time zone."""
    return minutes_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))


def od_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per pickup zone, dropoff zone and mode with mean minutes and distance."""
    c = _pickups(spark, data_dir).where(F.col("dropoff_location_id").isNotNull())
    return c.groupBy(
        F.col("pickup_location_id").alias("pickup_zone"), F.col("dropoff_location_id").alias("dropoff_zone"), "trip_mode"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(_minutes()).alias("mean_minutes"),
        F.avg("trip_distance").alias("mean_distance"),
    )


def od_borough_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips between boroughs per mode and month (borough null for zones without a feature).

    Trips are counted per zone pair first, so only the counts meet the zone layer.
    """
    boroughs = zone_boroughs(read_table(spark, data_dir, "taxi_zones"))
    bound = zone_row_bound(spark, data_dir)
    flows = (
        _pickups(spark, data_dir)
        .where(F.col("dropoff_location_id").isNotNull())
        .groupBy("pickup_location_id", "dropoff_location_id", "trip_mode", month_text(F.col("date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    for end in ("pickup", "dropoff"):
        named = boroughs.select(F.col("taxi_zone_id").alias(f"{end}_location_id"), F.col("borough").alias(f"{end}_borough"))
        flows = flows.join(broadcast_if_bounded(named, bound), f"{end}_location_id", "left")
    return flows.groupBy("pickup_borough", "dropoff_borough", "trip_mode", "month").agg(F.sum("trips").alias("trips"))


def top_zones_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones of each day (ties to the smaller zone id)."""
    per = _pickups(spark, data_dir).groupBy("date", F.col("pickup_location_id").alias("taxi_zone_id")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    w = Window.partitionBy("date").orderBy(F.desc("trips"), F.asc("taxi_zone_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("date", F.col("rank").cast("int"), "taxi_zone_id", "trips")


def _zone_day_trips(spark, data_dir) -> DataFrame:
    return _pickups(spark, data_dir).groupBy("date", F.col("pickup_location_id").alias("taxi_zone_id")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def _flag_effect(per_key_day: DataFrame, key: str, weather: DataFrame, flag: str) -> DataFrame:
    """Mean daily trips per key over dates with ``flag`` 1 and 0 (zero-filled days included).

    The mean over all flagged dates equals the flagged-date trip total
    divided by the number of flagged dates, so no key-by-date grid is built.
    """
    w = broadcast_if_bounded(weather.select("date", flag), DAYS)
    sums = per_key_day.join(w, "date", "left").groupBy(key).agg(
        F.sum(F.when(F.col(flag) == 1, F.col("trips")).otherwise(0)).alias("_on"),
        F.sum(F.when(F.col(flag) == 0, F.col("trips")).otherwise(0)).alias("_off"),
    )
    days = weather.agg(
        F.count_if(F.col(flag) == 1).cast("int").alias("_on_days"),
        F.count_if(F.col(flag) == 0).cast("int").alias("_off_days"),
    ).withColumn("_one", F.lit(1))
    # ``days`` is a single row; it is attached to every key by a broadcast on a constant.
    out = sums.withColumn("_one", F.lit(1)).join(F.broadcast(days), "_one")
    on_mean = F.when(F.col("_on_days") > 0, F.col("_on") / F.col("_on_days"))
    off_mean = F.when(F.col("_off_days") > 0, F.col("_off") / F.col("_off_days"))
    return out.select(key, "_on_days", "_off_days", on_mean.alias("_on_mean"), off_mean.alias("_off_mean"))


def rainy_day_demand_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, mean daily clean pickups on rainy versus dry days of 2025."""
    e = _flag_effect(_zone_day_trips(spark, data_dir), "taxi_zone_id", daily_weather_unsorted(spark, data_dir), "rainy_day")
    return e.select(
        "taxi_zone_id",
        F.col("_on_days").alias("rainy_days"),
        F.col("_off_days").alias("dry_days"),
        F.col("_on_mean").alias("mean_rainy"),
        F.col("_off_mean").alias("mean_dry"),
        F.when(F.col("_off_mean") != 0, F.col("_on_mean") / F.col("_off_mean")).alias("ratio"),
    )


def _borough_day_trips(spark, data_dir) -> DataFrame:
    boroughs = broadcast_if_bounded(zone_boroughs(read_table(spark, data_dir, "taxi_zones")), zone_row_bound(spark, data_dir))
    return (
        _zone_day_trips(spark, data_dir)
        .join(boroughs, "taxi_zone_id", "left")
        .groupBy("borough", "date")
        .agg(F.sum("trips").alias("trips"))
    )


def pleasant_day_demand_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough, mean daily clean pickups on pleasant versus other days, and the uplift."""
    e = _flag_effect(_borough_day_trips(spark, data_dir), "borough", daily_weather_unsorted(spark, data_dir), "pleasant_temp_day")
    return e.select(
        "borough",
        F.col("_on_days").alias("pleasant_days"),
        F.col("_off_days").alias("other_days"),
        F.col("_on_mean").alias("mean_pleasant"),
        F.col("_off_mean").alias("mean_other"),
        F.when(F.col("_off_mean") != 0, F.col("_on_mean") / F.col("_off_mean") - 1).alias("uplift"),
    )


def _zone_year_trips(spark, data_dir) -> DataFrame:
    return _pickups(spark, data_dir).groupBy(F.col("pickup_location_id").alias("taxi_zone_id")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def tourism_zone_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones with cultural or park attractions ranked by clean pickups per attraction."""
    f = poi_zone_features(spark, data_dir).select(
        "taxi_zone_id", (F.col("poi_count_culture_attraction") + F.col("poi_count_park_recreation")).alias("attractions")
    ).where(F.col("attractions") > 0)
    j = f.join(_zone_year_trips(spark, data_dir), "taxi_zone_id", "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    j = j.withColumn("trips_per_attraction", F.col("trips") / F.col("attractions"))
    # At most one row per zone of the layer, so a single ordered window is bounded.
    w = Window.orderBy(F.desc("trips_per_attraction"), F.asc("taxi_zone_id"))
    return j.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "taxi_zone_id", "attractions", "trips", "trips_per_attraction", "rank"
    )


def poi_trip_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation over zones 1..263 of each POI count with yearly clean pickups."""
    zones = spark.range(ZONE_MIN, ZONE_MAX + 1).select(F.col("id").alias("taxi_zone_id"))
    names = ["poi_count_total"] + [f"poi_count_{c}" for c in CATEGORIES]
    f = poi_zone_features(spark, data_dir).select("taxi_zone_id", *names)
    j = zones.join(f, "taxi_zone_id", "left").join(_zone_year_trips(spark, data_dir), "taxi_zone_id", "left")
    j = j.select(F.coalesce("trips", F.lit(0)).cast("double").alias("y"), *[F.coalesce(n, F.lit(0)).cast("double").alias(n) for n in names])
    return ST.correlations(j, names, "y")


def zone_date_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (date, zone) of 2025 with clean pickups per mode, zero-filled."""
    per = _pickups(spark, data_dir).groupBy("date", F.col("pickup_location_id").alias("taxi_zone_id")).agg(
        *[F.count_if(F.col("trip_mode") == m).alias(f"trips_{m}") for m in MODES]
    )
    j = zone_day_grid(spark).join(per, ["date", "taxi_zone_id"], "left")
    counts = [F.coalesce(f"trips_{m}", F.lit(0)).alias(f"trips_{m}") for m in MODES]
    total = sum((F.coalesce(f"trips_{m}", F.lit(0)) for m in MODES), F.lit(0))
    return j.select("date", "taxi_zone_id", *counts, total.cast("bigint").alias("trips_total"))


def rolling_7day_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling sum and mean of clean pickups for every zone and day of 2025."""
    g = zone_date_calendar_fill(spark, data_dir).select("date", "taxi_zone_id", "trips_total")
    w = Window.partitionBy("taxi_zone_id").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    days = (F.datediff("date", F.greatest(F.date_sub("date", 6), F.lit(START))) + 1).cast("int")
    return g.select(
        "date",
        "taxi_zone_id",
        "trips_total",
        F.sum("trips_total").over(w).cast("bigint").alias("rolling_7d"),
        days.alias("window_days"),
        (F.sum("trips_total").over(w) / days).alias("rolling_mean"),
    )


def zone_day_demand_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Zone-days whose clean pickups exceed the zone's mean by more than three standard deviations."""
    g = zone_date_calendar_fill(spark, data_dir).select("date", "taxi_zone_id", "trips_total")
    w = Window.partitionBy("taxi_zone_id")
    s = g.select("*", F.avg("trips_total").over(w).alias("mean"), F.stddev_pop("trips_total").over(w).alias("std"))
    s = s.where((F.col("std") > 0) & (F.col("trips_total") > F.col("mean") + threshold * F.col("std")))
    return s.select("date", "taxi_zone_id", "trips_total", "mean", "std", ((F.col("trips_total") - F.col("mean")) / F.col("std")).alias("z"))


def od_travel_time_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower median trip minutes between each pair of zones over clean trips of all modes."""
    c = _pickups(spark, data_dir).where(
        F.col("dropoff_location_id").isNotNull() & F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
    )
    c = c.select(F.col("pickup_location_id").alias("pickup_zone"), F.col("dropoff_location_id").alias("dropoff_zone"), _minutes().alias("m"))
    return ST.nearest_rank_quantiles(c, ["pickup_zone", "dropoff_zone"], "m", {"median_minutes": 0.5})


def trip_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank duration percentiles (minutes) per mode over clean trips."""
    c = _pickups(spark, data_dir).where(F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull())
    c = c.select("trip_mode", _minutes().alias("m"))
    return ST.selected_quantiles(c, ["trip_mode"], "m", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def congestion_fee_by_zone_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion-zone fees per pickup zone and month, and how many clean trips paid one."""
    c = clean_trip_rows(spark, data_dir, modes=("yellow", "green", "hvfhv"))
    return c.groupBy(F.col("pickup_location_id").alias("taxi_zone_id"), month_text(F.col("date")).alias("month")).agg(
        F.sum("cbd_congestion_fee").alias("fee_sum"), F.count_if(F.col("cbd_congestion_fee") > 0).alias("fee_trips")
    )


def daily_citywide_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day of 2025: clean pickups per mode and the day's weather flags."""
    per = _pickups(spark, data_dir).groupBy("date").agg(*[F.count_if(F.col("trip_mode") == m).alias(f"trips_{m}") for m in MODES])
    wx = broadcast_if_bounded(daily_weather_unsorted(spark, data_dir).select("date", "tmax", "prcp", "rainy_day", "pleasant_temp_day"), DAYS)
    j = calendar(spark).join(per, "date", "left").join(wx, "date", "left")
    counts = [F.coalesce(f"trips_{m}", F.lit(0)).alias(f"trips_{m}") for m in MODES]
    total = sum((F.coalesce(f"trips_{m}", F.lit(0)) for m in MODES), F.lit(0))
    return j.select("date", *counts, total.cast("bigint").alias("trips_total"), "tmax", "prcp", "rainy_day", "pleasant_temp_day")


def demand_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of citywide daily clean pickups on weather flags and weekends."""
    s = daily_citywide_summary(spark, data_dir).where(F.col("rainy_day").isNotNull())
    wx = daily_weather_unsorted(spark, data_dir).select("date", "heavy_rain_day")
    s = s.join(F.broadcast(wx), "date", "left")
    x = s.select(
        F.col("trips_total").cast("double").alias("y"),
        F.col("rainy_day").cast("double").alias("rainy_day"),
        F.col("heavy_rain_day").cast("double").alias("heavy_rain_day"),
        F.col("pleasant_temp_day").cast("double").alias("pleasant_temp_day"),
        F.when(F.dayofweek("date").isin(1, 7), 1.0).otherwise(0.0).alias("weekend"),
    )
    return ST.least_squares(spark, x, "y", ["rainy_day", "heavy_rain_day", "pleasant_temp_day", "weekend"])


def cross_table_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each trip measure goes with each weather reading by date and with each place count by zone.

    Every combination of a mode's measures with a reading or count has a row, even if nothing matches.
    """
    tables = read_trip_tables(spark, data_dir)
    has = {mode: ["trips"] + [m for m in MEASURES if resolve_sources(df.columns)[m]] for mode, df in tables.items()}
    partners = {"date": list(SANITIZED), "zone": ["poi_count_total"] + [f"poi_count_{c}" for c in CATEGORIES]}
    wanted = [(grain, mode, column, p) for grain, names in partners.items() for mode, columns in has.items() for column in columns for p in names]
    keys = ["grain", "trip_mode", "trip_column", "partner_column"]
    wanted = spark.createDataFrame(wanted, ", ".join(f"{k} string" for k in keys))

    by_key = _pickups(spark, data_dir).select(
        "trip_mode", *MEASURES, F.expr("stack(2, 'date', string(date), 'zone', string(pickup_location_id)) as (grain, key)")
    ).groupBy("grain", "key", "trip_mode").agg(
        F.count(F.lit(1)).cast("double").alias("trips"), *[F.round(F.avg(m), 8).alias(m) for m in MEASURES]
    )
    measured = by_key.unpivot(["grain", "key", "trip_mode"], ["trips", *MEASURES], "trip_column", "measured").where("measured is not null")

    def partner_values(df: DataFrame, grain: str, key: str) -> DataFrame:
        values = df.select(F.lit(grain).alias("grain"), F.col(key).cast("string").alias("key"), *[F.col(c).cast("double") for c in partners[grain]])
        return values.unpivot(["grain", "key"], partners[grain], "partner_column", "value").where("value is not null")

    values = partner_values(daily_weather_unsorted(spark, data_dir), "date", "date").union(
        partner_values(poi_zone_features(spark, data_dir), "zone", "taxi_zone_id")
    )
    found = ST.rank_correlations(measured.join(values, ["grain", "key"]), keys, "measured", "value")
    return wanted.join(found, keys, "left").fillna({"matched_keys": 0})
