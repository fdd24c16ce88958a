"""Weather queries over the landed feed records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citymesh.constants import MAIN_STATION, TARGET_YEAR
from citymesh.operators import weather as W
from citymesh.sources.tables import read_in_row_order, table_path, with_global_position

START = dt.date(TARGET_YEAR, 1, 1)
END = dt.date(TARGET_YEAR, 12, 31)


def weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records with ``seq``, their 0-based position in delivery order."""
    raw = read_in_row_order(spark, table_path(data_dir, "weather_records"))
    return with_global_position(raw).drop("_file", "_row")


def weather_station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main station's records of 2025 with the date parsed, readings as text."""
    return W.station_records(weather_feed(spark, data_dir), MAIN_STATION, START, END)


def weather_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main station's 2025 readings as numbers, impossible values nulled."""
    s = W.sanitize(weather_station_records(spark, data_dir))
    return s.select("seq", "date", *W.SANITIZED)


def weather_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average temperature and weather flags per sanitised record."""
    f = W.with_flags(W.sanitize(weather_station_records(spark, data_dir)))
    return f.select("seq", "date", "temp_avg", "rainy_day", "heavy_rain_day", "pleasant_temp_day")


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per 2025 date of the main station, ordered by date."""
    return W.daily_weather(weather_feed(spark, data_dir), MAIN_STATION, START, END).orderBy("date")


def weather_all_stations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per station and 2025 date."""
    return W.daily_weather(weather_feed(spark, data_dir), None, START, END, per_station=True)


def weather_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of 2025 for which the main station delivered no usable record."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(START), F.lit(END))).alias("date"))
    have = weather_station_records(spark, data_dir).select("date").distinct()
    return days.join(F.broadcast(have), "date", "left_anti")


def weather_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days delivered more than once: copies, exactness and first/last precipitation."""
    feed = weather_feed(spark, data_dir)
    row_text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in feed.columns if c != "seq"]))
    feed = feed.withColumn("_row_text", row_text)
    s = W.sanitize(W.station_records(feed, None, None, None, keep=("_row_text",)))
    out = s.groupBy("station", "date").agg(
        F.count(F.lit(1)).alias("records"),
        (F.min("_row_text") == F.max("_row_text")).alias("exact_repeats"),
        F.min_by("prcp", "seq").alias("prcp_first"),
        F.max_by("prcp", "seq").alias("prcp_last"),
    )
    return out.where(F.col("records") >= 2)


def weather_station_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 2025 date and reading, how far the stations' values lie apart, the main
    station's value and the median of the others'."""
    daily = weather_all_stations_daily(spark, data_dir)
    values = daily.unpivot(["station", "date"], list(W.SANITIZED), "reading", "value").where(F.col("value").isNotNull())
    main = F.col("station").eqNullSafe(F.lit(MAIN_STATION))
    return values.groupBy("date", "reading").agg(
        F.count(F.lit(1)).cast("int").alias("stations"),
        (F.max("value") - F.min("value")).alias("spread"),
        F.max(F.when(main, F.col("value"))).alias("main_value"),
        F.median(F.when(~main, F.col("value"))).alias("others_median"),
    )


def weather_filled_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather of every date of 2025, what the main station lacks filled from the other stations."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(START), F.lit(END))).alias("date"))
    return W.fill_from_stations(weather_all_stations_daily(spark, data_dir), MAIN_STATION, days).orderBy("date")
