"""Trip records: schema harmonisation, cleaning rules and zone-date facts.

The four feeds name the same things differently (``tpep_pickup_datetime``,
``lpep_pickup_datetime``, ``PULocationID``, ``trip_miles`` ...) and carry
different measures.  ``harmonize`` maps any of them onto one schema; the
cleaning rules and aggregations then work on that schema alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citymesh.constants import MEAN_MEASURES, MEASURES, TARGET_YEAR, ZONE_MAX, ZONE_MIN
from citymesh.functions.numeric import PADDED_DECIMAL

# Source names accepted for each harmonised column, matched case-insensitively.
CASE_INSENSITIVE_ALIASES = {
    "pickup_datetime": ("pickup_datetime", "tpep_pickup_datetime", "lpep_pickup_datetime"),
    "dropoff_datetime": ("dropoff_datetime", "tpep_dropoff_datetime", "lpep_dropoff_datetime"),
    "pickup_location_id": ("pickup_location_id", "pulocationid"),
    "dropoff_location_id": ("dropoff_location_id", "dolocationid"),
}
# trip_distance comes from itself (exact name) or trip_miles (any case);
# every other measure only from a column of exactly its own name.
DISTANCE_ALIAS = "trip_miles"

HARMONIZED_COLUMNS = (
    "trip_mode",
    "file_month",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "date",
) + MEASURES

TARGET_COLUMNS = tuple(CASE_INSENSITIVE_ALIASES) + MEASURES

REJECT_REASONS = ("null_date", "wrong_year", "bad_pickup_zone", "negative_measure", "dropoff_before_pickup")


def resolve_sources(columns: Iterable[str]) -> dict[str, str | None]:
    """For each harmonised target column, the source column that feeds it, or None.

    Raises when two source columns map to the same target.
    """
    columns = list(columns)
    out: dict[str, str | None] = {}
    for target, aliases in CASE_INSENSITIVE_ALIASES.items():
        hits = [c for c in columns if c.lower() in aliases]
        if len(hits) > 1:
            raise ValueError(f"columns {hits} all map to {target}")
        out[target] = hits[0] if hits else None
    for m in MEASURES:
        hits = [c for c in columns if c == m]
        if m == "trip_distance":
            hits += [c for c in columns if c.lower() == DISTANCE_ALIAS]
        if len(hits) > 1:
            raise ValueError(f"columns {hits} all map to {m}")
        out[m] = hits[0] if hits else None
    return out


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _double_sql(name: str, dtype: T.DataType) -> str:
    """Lenient double of a source column as SQL: junk and NaN become null."""
    c = _q(name)
    if isinstance(dtype, T.StringType):
        v = f"try_cast(regexp_extract({c}, {_lit(PADDED_DECIMAL)}, 1) AS DOUBLE)"
        return f"CASE WHEN abs({v}) < double('inf') THEN {v} END"
    if isinstance(dtype, (T.NumericType, T.BooleanType)):
        return f"nanvl(CAST({c} AS DOUBLE), NULL)"
    return f"nanvl(try_cast({c} AS DOUBLE), NULL)"


def _zone_sql(name: str, dtype: T.DataType) -> str:
    """A whole-number zone id as SQL; a fractional value fails the job."""
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return f"CAST({_q(name)} AS BIGINT)"
    d = _double_sql(name, dtype)
    message = _lit(f"fractional id in column {name}: ")
    return (
        f"CASE WHEN {d} IS NULL THEN CAST(NULL AS BIGINT) "
        f"WHEN {d} != floor({d}) THEN CAST(raise_error(concat({message}, CAST({d} AS STRING))) AS BIGINT) "
        f"ELSE CAST({d} AS BIGINT) END"
    )


def _ts_sql(name: str, dtype: T.DataType) -> str:
    c = _q(name)
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, T.StringType):
        return f"try_cast({c} AS TIMESTAMP_NTZ)"
    return f"CAST({c} AS TIMESTAMP_NTZ)"


def harmonize(df: DataFrame, mode: str, extra: Iterable[str] = ()) -> DataFrame:
    """Map one feed's trips onto the harmonised schema; no row is filtered.

    The service ``date`` is the calendar date of the pickup time as
    written (no time-zone shift); only a feed without a pickup column is
    dated by its dropoff.  Location ids become whole numbers and measures
    doubles, with junk and NaN as null.  Source columns named in ``extra``
    are carried along unchanged.  The projection is one ``selectExpr``, so
    building it costs one call into the JVM however wide the feed is.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    src = resolve_sources(df.columns)

    def ts(target):
        s = src[target]
        return _ts_sql(s, types[s]) if s else "CAST(NULL AS TIMESTAMP_NTZ)"

    def zone(target):
        s = src[target]
        return _zone_sql(s, types[s]) if s else "CAST(NULL AS BIGINT)"

    pickup, dropoff = ts("pickup_datetime"), ts("dropoff_datetime")
    date_source = pickup if src["pickup_datetime"] else dropoff
    file_month = f"CAST({_q('file_month')} AS STRING)" if "file_month" in types else "CAST(NULL AS STRING)"
    exprs = [
        f"{_lit(mode)} AS trip_mode",
        f"{file_month} AS file_month",
        f"{pickup} AS pickup_datetime",
        f"{dropoff} AS dropoff_datetime",
        f"{zone('pickup_location_id')} AS pickup_location_id",
        f"{zone('dropoff_location_id')} AS dropoff_location_id",
        f"to_date({date_source}) AS date",
    ]
    for m in MEASURES:
        s = src[m]
        exprs.append(f"{_double_sql(s, types[s]) if s else 'CAST(NULL AS DOUBLE)'} AS {m}")
    exprs += [_q(c) for c in extra]
    return df.selectExpr(*exprs)


def harmonize_all(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Harmonise each mode's table and stack them (UNION ALL by name)."""
    frames = [harmonize(df, mode) for mode, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def _rules_sql(year: int) -> list[tuple[str, str]]:
    """The cleaning rules in order, each as (reason, SQL true when broken, never null)."""
    start, end = year_bounds(year)
    negative = " OR ".join(f"coalesce({m} < 0, false)" for m in MEASURES)
    return [
        ("null_date", "date IS NULL"),
        ("wrong_year", f"date IS NOT NULL AND (date < DATE'{start}' OR date >= DATE'{end}')"),
        ("bad_pickup_zone", f"pickup_location_id IS NULL OR pickup_location_id < {ZONE_MIN} OR pickup_location_id > {ZONE_MAX}"),
        ("negative_measure", negative),
        ("dropoff_before_pickup", "coalesce(dropoff_datetime < pickup_datetime, false)"),
    ]


def rule_violations(year: int = TARGET_YEAR) -> list[tuple[str, Column]]:
    """The cleaning rules in order, each as (reason, column true when broken)."""
    return [(name, F.expr(sql)) for name, sql in _rules_sql(year)]


def clean_condition(year: int = TARGET_YEAR) -> Column:
    """True for a clean trip: no cleaning rule is broken.

    Stated as plain comparisons on the harmonised columns, which Catalyst
    pushes through the projection into the Parquet scan (the pickup time
    range and the zone range become pushed filters).
    """
    start, end = year_bounds(year)
    parts = [
        f"date >= DATE'{start}' AND date < DATE'{end}'",
        f"(pickup_datetime IS NULL OR (pickup_datetime >= TIMESTAMP_NTZ'{start} 00:00:00' AND pickup_datetime < TIMESTAMP_NTZ'{end} 00:00:00'))",
        f"pickup_location_id BETWEEN {ZONE_MIN} AND {ZONE_MAX}",
    ]
    parts += [f"({m} IS NULL OR {m} >= 0)" for m in MEASURES]
    parts.append("NOT coalesce(dropoff_datetime < pickup_datetime, false)")
    return F.expr(" AND ".join(parts))


def reject_reason(year: int = TARGET_YEAR) -> Column:
    """The first cleaning rule a trip breaks, or null for a clean trip."""
    cases = " ".join(f"WHEN {sql} THEN '{name}'" for name, sql in _rules_sql(year))
    return F.expr(f"CASE {cases} END")


def clean_trips(trips: DataFrame, year: int = TARGET_YEAR) -> DataFrame:
    """Clean trips of the target year, dropoff zones outside the valid range nulled."""
    do = F.col("dropoff_location_id")
    return trips.where(clean_condition(year)).withColumn(
        "dropoff_location_id", F.when(do.between(ZONE_MIN, ZONE_MAX), do)
    )


def quarantine_trips(trips: DataFrame, year: int = TARGET_YEAR) -> DataFrame:
    """Every unclean trip with the first rule it broke; the row is otherwise unchanged."""
    return trips.withColumn("reject_reason", reject_reason(year)).where(F.col("reject_reason").isNotNull())


def zone_date_facts(trips: DataFrame) -> DataFrame:
    """Pickup count and mean distance, fare and total per date, pickup zone and mode.

    Rows with a null date or pickup zone are left out; means skip nulls.
    One aggregation: Spark combines map-side first, so a busy zone is
    reduced inside each task before the shuffle.
    """
    return (
        trips.where(F.col("date").isNotNull() & F.col("pickup_location_id").isNotNull())
        .groupBy(F.col("date"), F.col("pickup_location_id").alias("taxi_zone_id"), F.col("trip_mode"))
        .agg(
            F.count(F.lit(1)).alias("trips_pickup"),
            *[F.avg(m).alias(m) for m in MEAN_MEASURES],
        )
    )


def cleaning_audit(tables_harmonized: DataFrame, year: int = TARGET_YEAR) -> DataFrame:
    """Per mode: rows before and after cleaning and the first and last clean date."""
    clean = clean_condition(year)
    return tables_harmonized.groupBy("trip_mode").agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(clean).alias("rows_after"),
        F.min(F.when(clean, F.col("date"))).alias("min_date"),
        F.max(F.when(clean, F.col("date"))).alias("max_date"),
    )


def source_column_inventory(tables: Mapping[str, DataFrame]) -> list[tuple[str, str, str | None, str | None]]:
    """(mode, target, source column, source type) for every harmonised target column."""
    rows = []
    for mode, df in tables.items():
        types = {f.name: f.dataType for f in df.schema.fields}
        src = resolve_sources(df.columns)
        for target in TARGET_COLUMNS:
            s = src[target]
            rows.append((mode, target, s, types[s].simpleString() if s else None))
    return rows


INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("trip_mode", T.StringType()),
        T.StructField("target_column", T.StringType()),
        T.StructField("source_column", T.StringType()),
        T.StructField("source_type", T.StringType()),
    ]
)
