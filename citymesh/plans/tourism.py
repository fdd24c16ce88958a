"""Where visitors arrive, when, in what weather and how near public transport is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citymesh.operators import poi as P
from citymesh.operators import spatial as S
from citymesh.operators.occupancy import open_by_day
from citymesh.operators.stats import nearest_rank_quantiles
from citymesh.operators.zones import centroids
from citymesh.plans.analytics import DAYS, calendar
from citymesh.plans.master import daily_weather_unsorted, zone_row_bound
from citymesh.plans.poi import attraction_nearest_transport_hub, deduplicated_pois, poi_zone_assignment, poi_zone_features, zones
from citymesh.plans.trips import clean_trip_rows
from citymesh.session import broadcast_if_bounded, checkpoint

MILE_FEET = 5280.0


def zone_attractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cultural and park attractions per zone with places of interest."""
    return poi_zone_features(spark, data_dir).selectExpr(
        "taxi_zone_id", "poi_count_culture_attraction + poi_count_park_recreation as attractions"
    )


def arrivals_and_departures(trips: DataFrame) -> DataFrame:
    """(date, taxi_zone_id, arrivals, departures); a trip counts once where it starts and once where it ends."""
    ends = trips.selectExpr(
        "stack(2, date, pickup_location_id, 0, 1, to_date(dropoff_datetime), dropoff_location_id, 1, 0) as (date, taxi_zone_id, arrived, departed)"
    )
    return ends.where("date is not null and taxi_zone_id is not null").groupBy("date", "taxi_zone_id").agg(
        F.sum("arrived").alias("arrivals"), F.sum("departed").alias("departures")
    )


def zone_day_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips that arrive in and leave each zone per day, with the zone's attractions and the weather."""
    weather = broadcast_if_bounded(daily_weather_unsorted(spark, data_dir).select("date", "rainy_day", "pleasant_temp_day"), DAYS)
    attractions = broadcast_if_bounded(zone_attractions(spark, data_dir), zone_row_bound(spark, data_dir))
    j = arrivals_and_departures(clean_trip_rows(spark, data_dir)).join(attractions, "taxi_zone_id", "left").join(weather, "date", "left")
    return j.select(
        "date", "taxi_zone_id", "arrivals", "departures", (F.col("arrivals") - F.col("departures")).alias("net_arrivals"),
        F.coalesce("attractions", F.lit(0)).alias("attractions"), "rainy_day", "pleasant_temp_day",
    )


def trips_under_way_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mode and day, the most clean trips under way at once, when that was, and the hours driven."""
    return open_by_day(clean_trip_rows(spark, data_dir), "trip_mode", "pickup_datetime", "dropoff_datetime").withColumnsRenamed(
        {"peak": "peak_trips", "hours": "trip_hours"}
    )


def arrival_profile(arrivals: DataFrame, days: DataFrame) -> DataFrame:
    """Per zone: all arrivals, the busiest date and how weekends, pleasant and rainy days compare.

    ``days`` lists every date of the period with its weather flags, null if
    unknown.  A ratio compares mean daily arrivals, dates without any counting as 0;
    it is null if either kind of day is missing or the second had no arrivals.
    """
    days = days.withColumn("weekend", (F.weekday("date") >= 5).cast("int"))
    flags = {"weekend_ratio": "weekend", "pleasant_ratio": "pleasant_temp_day", "rainy_ratio": "rainy_day"}
    counts = days.agg(*[F.count_if(F.col(f) == v).alias(f"{f}_{v}") for f in flags.values() for v in (0, 1)]).first()

    def ratio(flag: str) -> Column:
        on, off = (F.try_divide(F.sum(F.when(F.col(flag) == v, F.col("arrivals")).otherwise(0)), F.lit(counts[f"{flag}_{v}"])) for v in (1, 0))
        return F.try_divide(on, off)

    j = arrivals.where("arrivals > 0").join(broadcast_if_bounded(days, DAYS), "date")
    return j.groupBy("taxi_zone_id").agg(
        F.sum("arrivals").alias("arrivals"), F.min_by("date", F.struct(-F.col("arrivals"), F.col("date"))).alias("busiest_date"),
        *[ratio(flag).alias(name) for name, flag in flags.items()],
    )


def tourism_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone with attractions: arrivals, when and in what weather they come, and the median way to a transport hub."""
    days = calendar(spark).join(daily_weather_unsorted(spark, data_dir).select("date", "rainy_day", "pleasant_temp_day"), "date", "left")
    profile = arrival_profile(arrivals_and_departures(clean_trip_rows(spark, data_dir)), checkpoint(days))
    hubs = attraction_nearest_transport_hub(spark, data_dir).select("place_id", "distance_feet")
    ways = hubs.join(poi_zone_assignment(spark, data_dir).select("place_id", "taxi_zone_id").distinct(), "place_id")
    ways = nearest_rank_quantiles(ways, ["taxi_zone_id"], "distance_feet", {"hub_feet": 0.5}).drop("trips")
    out = zone_attractions(spark, data_dir).where("attractions > 0").join(profile, "taxi_zone_id", "left").join(ways, "taxi_zone_id", "left")
    return out.fillna({"arrivals": 0}).select(
        "taxi_zone_id", "attractions", "arrivals", "busiest_date", "weekend_ratio", "pleasant_ratio", "rainy_ratio",
        F.col("hub_feet").cast("bigint").alias("hub_feet"),
    )


def trip_density_grid(spark: SparkSession, data_dir: str, cell_feet: float = MILE_FEET) -> DataFrame:
    """Clean pickups, spread evenly over their zone's area, and attractions per square cell of the city."""
    layer = zones(spark, data_dir)
    trips = clean_trip_rows(spark, data_dir).groupBy(F.col("pickup_location_id").alias("taxi_zone_id")).agg(F.count(F.lit(1)).alias("trips"))
    density = centroids(layer).join(trips, "taxi_zone_id").select("taxi_zone_id", (F.col("trips") / F.col("area")).alias("density"))
    cells = S.cell_areas(layer, cell_feet).join(density, "taxi_zone_id", "left").groupBy("cell_x", "cell_y").agg(
        F.sum("area").alias("covered_area"), F.coalesce(F.sum(F.col("area") * F.col("density")), F.lit(0.0)).alias("trips")
    ).where("covered_area >= 1")
    places = P.reproject(deduplicated_pois(spark, data_dir)).where(F.col("poi_category").isin("culture_attraction", "park_recreation"))
    places = places.groupBy(F.floor(F.col("x_ft") / cell_feet).alias("cell_x"), F.floor(F.col("y_ft") / cell_feet).alias("cell_y"))
    out = cells.join(places.agg(F.count(F.lit(1)).alias("attractions")), ["cell_x", "cell_y"], "left").fillna({"attractions": 0})
    return out.withColumns({c: F.col(c).cast("int") for c in ("cell_x", "cell_y")})
