"""Weather feed records: station selection, sanitising, flags and daily rows.

Feed records are strings.  Records are ordered by an explicit ``seq``
column (delivery order), which decides which revision of a day is kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citymesh.constants import HEAVY_RAIN_MM, PLEASANT_MAX_C, PLEASANT_MIN_C, WEATHER_READINGS
from citymesh.functions.numeric import parse_iso_day, text_to_double

SANITIZED = ("tmax", "tmin", "prcp", "awnd", "snow")
DAILY_COLUMNS = SANITIZED + ("temp_avg", "rainy_day", "heavy_rain_day", "pleasant_temp_day")


def _reading(df: DataFrame, name: str) -> Column:
    """A reading column as text, matched case-insensitively; null when absent."""
    for c in df.columns:
        if c.lower() == name.lower():
            return F.col(f"`{c}`").cast("string")
    return F.lit(None).cast("string")


def station_records(
    raw: DataFrame,
    station: str | None,
    start: dt.date | None,
    end: dt.date | None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Records with a parseable DATE, optionally of one station and a date range (inclusive).

    Needs ``STATION``, ``DATE`` and ``seq``; readings stay text.  Columns
    named in ``keep`` are carried along unchanged.
    """
    date = parse_iso_day(_reading(raw, "DATE"))
    df = raw.select(
        F.col("seq"),
        *[F.col(c) for c in keep],
        _reading(raw, "STATION").alias("station"),
        date.alias("date"),
        *[_reading(raw, r).alias(r) for r in WEATHER_READINGS],
    )
    cond = F.col("date").isNotNull()
    if station is not None:
        cond = cond & (F.col("station") == F.lit(station))
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end))
    return df.where(cond)


def sanitize(records: DataFrame) -> DataFrame:
    """Readings as doubles: junk becomes null, negative precipitation, wind and
    snow become null, and an inverted temperature pair nulls both values."""
    v = {r.lower(): text_to_double(F.col(r)) for r in WEATHER_READINGS}
    inverted = F.coalesce(v["tmax"] < v["tmin"], F.lit(False))
    keep = [c for c in records.columns if c not in WEATHER_READINGS]
    return records.select(
        *keep,
        F.when(~inverted, v["tmax"]).alias("tmax"),
        F.when(~inverted, v["tmin"]).alias("tmin"),
        *[F.when(v[c] >= 0, v[c]).alias(c) for c in ("prcp", "awnd", "snow")],
    )


def with_flags(
    df: DataFrame,
    heavy_rain: float = HEAVY_RAIN_MM,
    pleasant_min: float = PLEASANT_MIN_C,
    pleasant_max: float = PLEASANT_MAX_C,
) -> DataFrame:
    """Average temperature and rainy, heavy-rain and pleasant-day 0/1 flags.

    Thresholds are metric; a null input gives flag 0.
    """
    t = (F.col("tmax") + F.col("tmin")) / 2
    return df.select(
        "*",
        t.alias("temp_avg"),
        F.when(F.col("prcp") > 0, 1).otherwise(0).cast("int").alias("rainy_day"),
        F.when(F.col("prcp") >= heavy_rain, 1).otherwise(0).cast("int").alias("heavy_rain_day"),
        F.when(t.between(pleasant_min, pleasant_max), 1).otherwise(0).cast("int").alias("pleasant_temp_day"),
    )


def keep_last(df: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """Per key, the whole row that comes last by ``order`` (even with null readings).

    A ``max_by`` aggregation: combined map-side, so a key with many
    revisions never gathers in one place.
    """
    value_cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in value_cols])
    out = df.groupBy(*keys).agg(F.max_by(packed, F.col(order)).alias("_last"))
    return out.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in value_cols])


def daily_weather(
    raw: DataFrame, station: str | None, start: dt.date, end: dt.date, per_station: bool = False, **thresholds: float
) -> DataFrame:
    """One cleaned weather row per date (and station) in the range, the last revision kept.

    ``thresholds`` go to ``with_flags``.
    """
    recs = with_flags(sanitize(station_records(raw, station, start, end)), **thresholds)
    keys = ["station", "date"] if per_station else ["date"]
    cols = keys + list(DAILY_COLUMNS) + ["seq"]
    return keep_last(recs.select(*cols), keys).select(*keys, *DAILY_COLUMNS)


def fill_from_stations(stations: DataFrame, main: str, days: DataFrame) -> DataFrame:
    """One row for each date of ``days``: the main station's readings, gaps filled by the median of the others.

    ``stations`` has one row per station and date.  Both temperatures are
    taken from the same stations, so if the main one lacks either, both
    are medians over the others that have both.  ``filled_readings`` counts the readings
    that come from other stations; what no station has stays null.
    """
    own = F.col("station").eqNullSafe(F.lit(main))
    both = F.col("tmax").isNotNull() & F.col("tmin").isNotNull()
    sums = []
    for c in SANITIZED:
        others = ~own & both if c in ("tmax", "tmin") else ~own
        sums += [F.max(F.when(own, F.col(c))).alias(f"own_{c}"), F.median(F.when(others, F.col(c))).alias(f"others_{c}")]
    j = days.join(stations.groupBy("date").agg(*sums), "date", "left")
    swap = {c: f"own_{c} is null and others_{c} is not null" for c in ("prcp", "awnd", "snow")}
    swap["tmax"] = swap["tmin"] = "(own_tmax is null or own_tmin is null) and others_tmax is not null"
    filled = j.select(
        "date",
        *[F.expr(f"if({swap[c]}, others_{c}, own_{c})").alias(c) for c in SANITIZED],
        F.expr(" + ".join(f"int({swap[c]})" for c in SANITIZED)).alias("filled_readings"),
    )
    return with_flags(filled).select("date", *DAILY_COLUMNS, "filled_readings")
