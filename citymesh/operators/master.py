"""The zone-by-date master table: modes side by side, zone features and weather.

Facts are pivoted with conditional aggregates (one shuffle on date and
zone) instead of ``pivot``, which would plan two and fill gaps with null
names.  The two dimensions (one row per zone, one row per day) are joined
by broadcast when their row bound is known to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citymesh.constants import CATEGORIES, FACT_METRICS, MODES_SORTED
from citymesh.functions.numeric import strict_date, to_whole_number
from citymesh.operators.features import FEATURE_COLUMNS
from citymesh.operators.weather import DAILY_COLUMNS
from citymesh.session import broadcast_if_bounded

# Ten example names of up to 250 characters, and the counts.
FEATURE_ROW_BYTES = 10_000

WIDE_FACT_COLUMNS = tuple(f"{m}_{mode}" for m in FACT_METRICS for mode in MODES_SORTED)
MASTER_COLUMNS = ("date", "taxi_zone_id") + WIDE_FACT_COLUMNS + FEATURE_COLUMNS + DAILY_COLUMNS


def _metric_type(metric: str) -> str:
    return "bigint" if metric == "trips_pickup" else "double"


def stack_facts(facts: Sequence[DataFrame]) -> DataFrame:
    """Stack facts tables in list order with an ``_order`` column: position in the list, file, row.

    A table may bring its own ``_file`` and ``_row``, where its rows stood;
    otherwise rows of one table share their table's position.
    """
    out = None
    for i, f in enumerate(facts):
        file = F.col("_file") if "_file" in f.columns else F.lit("")
        row = F.col("_row") if "_row" in f.columns else F.lit(0)
        cols = [F.col("date"), F.col("taxi_zone_id"), F.col("trip_mode")]
        cols += [
            (F.col(m).cast(_metric_type(m)) if m in f.columns else F.lit(None).cast(_metric_type(m))).alias(m)
            for m in FACT_METRICS
        ]
        cols.append(F.struct(F.lit(i).alias("table"), file.alias("file"), row.cast("bigint").alias("row")).alias("_order"))
        s = f.select(*cols)
        out = s if out is None else out.unionByName(s)
    return out


def pivot_modes(stacked: DataFrame) -> DataFrame:
    """One row per (date, zone): each metric of each mode is its first non-null value by ``_order``.

    Rows with a null date or zone are dropped; a mode without a value gives null.
    """
    keyed = stacked.where(F.col("date").isNotNull() & F.col("taxi_zone_id").isNotNull())
    aggs = []
    for m in FACT_METRICS:
        for mode in MODES_SORTED:
            order = F.when((F.col("trip_mode") == mode) & F.col(m).isNotNull(), F.col("_order"))
            aggs.append(F.min_by(F.col(m), order).alias(f"{m}_{mode}"))
    return keyed.groupBy("date", "taxi_zone_id").agg(*aggs)


def wide_facts_from_trips(clean: DataFrame) -> DataFrame:
    """The pivoted facts straight from clean trips, in one aggregation.

    Equal to aggregating per mode and pivoting: a mode's count is null (not
    0) where it has no trips, and its means skip nulls.
    """
    aggs: list[Column] = []
    for m in FACT_METRICS:
        for mode in MODES_SORTED:
            is_mode = F.col("trip_mode") == mode
            if m == "trips_pickup":
                n = F.count_if(is_mode)
                aggs.append(F.when(n > 0, n).alias(f"{m}_{mode}"))
            else:
                aggs.append(F.avg(F.when(is_mode, F.col(m))).alias(f"{m}_{mode}"))
    keyed = clean.where(F.col("date").isNotNull() & F.col("pickup_location_id").isNotNull())
    return keyed.groupBy("date", F.col("pickup_location_id").alias("taxi_zone_id")).agg(*aggs)


def join_dimensions(
    wide: DataFrame,
    features: DataFrame,
    weather: DataFrame,
    max_zone_rows: int | None,
    max_weather_rows: int | None,
) -> DataFrame:
    """Left-join zone features by zone and weather by date; rows are never added or removed.

    ``features`` must have one row per zone and ``weather`` one per date.
    """
    feats = broadcast_if_bounded(features.select("taxi_zone_id", *FEATURE_COLUMNS), max_zone_rows, FEATURE_ROW_BYTES)
    days = broadcast_if_bounded(weather.select("date", *DAILY_COLUMNS), max_weather_rows)
    out = wide.join(feats, "taxi_zone_id", "left").join(days, "date", "left")
    return out.select(*MASTER_COLUMNS)


def conform_facts(df: DataFrame) -> DataFrame:
    """Facts read from a file: ``date`` parsed strictly, ``taxi_zone_id`` a whole number.

    An unparseable date or a fractional zone id fails the job.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = {
        "date": strict_date(F.col("date")),
        "taxi_zone_id": to_whole_number(F.col("taxi_zone_id"), types["taxi_zone_id"], "taxi_zone_id"),
    }
    for m in FACT_METRICS:
        if m in types:
            cols[m] = F.col(m).cast(_metric_type(m)) if m == "trips_pickup" else F.col(m).cast("double")
    return df.withColumns(cols)


def columns_with_data(master: DataFrame, features: DataFrame) -> list[str]:
    """The master's columns without the measures that a mode never has and the categories without any POI.

    Categories are judged by the zone features, so zones without trips count too.
    """
    measures = [c for c in WIDE_FACT_COLUMNS if c in master.columns]
    counts = [f"poi_count_{c}" for c in CATEGORIES if f"poi_count_{c}" in features.columns]
    known = master.agg(*[F.count(c).alias(c) for c in measures]).first().asDict()
    known |= features.agg(*[F.sum(F.col(c).cast("bigint")).alias(c) for c in counts]).first().asDict()
    return [c for c in master.columns if known.get(c, 1)]


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, rows, nulls and, for numbers, the smallest and largest value; in one pass."""
    parts, rows = [F.count(F.lit(1)).alias("rows")], []
    for i, f in enumerate(df.schema.fields):
        value = F.col(f"`{f.name}`")
        number = value.cast("double") if isinstance(f.dataType, T.NumericType) else F.lit(None).cast("double")
        parts.append(F.struct(F.count(value).alias("n"), F.min(number).alias("low"), F.max(number).alias("high")).alias(f"c{i}"))
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"), F.col("rows").alias("row_count"),
                (F.col("rows") - F.col(f"c{i}.n")).alias("null_rows"), F.col(f"c{i}.low").alias("min_value"), F.col(f"c{i}.high").alias("max_value"),
            )
        )
    return df.agg(*parts).select(F.inline(F.array(*rows)))
