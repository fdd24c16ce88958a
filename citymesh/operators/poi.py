"""Points of interest: coordinates, names, categories and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citymesh.constants import CATEGORY_COLUMNS, LAT_MAX, LAT_MIN, LON_MAX, LON_MIN
from citymesh.functions.category import category_text, classify
from citymesh.functions.geo import point_lon_lat, zone_layer_projection
from citymesh.functions.numeric import to_double
from citymesh.functions.text import display_name, normalize_name


def _find(columns: Sequence[str], *names: str) -> str | None:
    """The first column with one of the names, in any case."""
    return next((c for c in columns if c.lower() in names), None)


def resolve_coordinates(
    df: DataFrame, lat_col: str | None = None, lon_col: str | None = None, point_col: str | None = None
) -> DataFrame:
    """Add ``latitude`` and ``longitude`` doubles from the first source that applies.

    In order: the named latitude and longitude columns; the named point
    column (WKT); ``latitude``/``lat`` with ``longitude``/``lon``/``lng`` in
    any case; the first column whose name contains "point" or equals
    "location".  Raises when none applies.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = df.columns
    if lat_col in types and lon_col in types:
        lat = to_double(F.col(f"`{lat_col}`"), types[lat_col])
        lon = to_double(F.col(f"`{lon_col}`"), types[lon_col])
    elif point_col in types:
        lon, lat = point_lon_lat(F.col(f"`{point_col}`").cast("string"))
    elif _find(cols, "latitude", "lat") and _find(cols, "longitude", "lon", "lng"):
        la, lo = _find(cols, "latitude", "lat"), _find(cols, "longitude", "lon", "lng")
        lat, lon = to_double(F.col(f"`{la}`"), types[la]), to_double(F.col(f"`{lo}`"), types[lo])
    else:
        found = [c for c in cols if "point" in c.lower() or c.lower() == "location"]
        if not found:
            raise ValueError(f"no coordinate columns among {cols}")
        lon, lat = point_lon_lat(F.col(f"`{found[0]}`").cast("string"))
    return df.withColumns({"latitude": lat, "longitude": lon})


def in_city_box(lat="latitude", lon="longitude"):
    """Located and inside the city bounding box, bounds included."""
    return F.col(lat).between(LAT_MIN, LAT_MAX) & F.col(lon).between(LON_MIN, LON_MAX)


def locate(df: DataFrame, **coordinate_options) -> DataFrame:
    """Rows with both coordinates inside the city box."""
    return resolve_coordinates(df, **coordinate_options).where(in_city_box())


def with_names(df: DataFrame, name_col: str | None = "feature_name") -> DataFrame:
    """``feature_name`` (stripped display name) and ``feature_name_norm``."""
    name = F.col(f"`{name_col}`") if name_col in df.columns else F.lit(None).cast("string")
    return df.withColumns({"feature_name": display_name(name), "feature_name_norm": normalize_name(name)})


def with_category(df: DataFrame, category_cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``poi_category`` by keyword rules over the present category columns."""
    present = [F.col(f"`{c}`") for c in category_cols if c in df.columns]
    return df.withColumn("poi_category", classify(category_text(present)))


# Entries with the same normalised name and position, rounded to 6 decimals (ties to even), are repeats.
def _repeat_keys() -> list[Column]:
    return [F.col("feature_name_norm"), F.bround("longitude", 6).alias("_lon6"), F.bround("latitude", 6).alias("_lat6")]


def dedup(df: DataFrame, id_col: str = "place_id") -> DataFrame:
    """One row per (normalised name, position rounded to 6 decimals, ties to even).

    The row with the smallest id is kept whole, with its own unrounded
    position, name and category.  A ``min`` over a struct led by the id is
    combined map-side, so a heavily repeated place never gathers in one task.
    """
    rest = [c for c in df.columns if c != id_col]
    packed = F.struct(F.col(id_col), *[F.col(f"`{c}`") for c in rest])
    out = df.groupBy(*_repeat_keys()).agg(F.min(packed).alias("_first"))
    return out.select(F.col(f"_first.{id_col}").alias(id_col), *[F.col(f"_first.`{c}`").alias(c) for c in rest])


def changed_entries(earlier: DataFrame, later: DataFrame, id_col: str = "place_id") -> DataFrame:
    """The deduplicated entries that only one of two catalogue exports has, or has in this form.

    Both exports are deduplicated in one aggregation, so an entry that comes
    back because the repeat kept before it has gone counts as changed too.
    """
    packed = F.struct(F.col(id_col), *[F.col(c) for c in earlier.columns if c != id_col])
    both = earlier.withColumn("_later", F.lit(False)).unionByName(later.withColumn("_later", F.lit(True)))
    kept = both.groupBy(*_repeat_keys()).agg(F.min(F.when(~F.col("_later"), packed)).alias("_a"), F.min(F.when(F.col("_later"), packed)).alias("_b"))
    kept = kept.where(~F.col("_a").eqNullSafe(F.col("_b"))).select(F.explode(F.array("_a", "_b")).alias("_entry"))
    return kept.where("_entry is not null").select("_entry.*")


def reproject(df: DataFrame, projection=None) -> DataFrame:
    """Add ``x_ft`` and ``y_ft``: the position in the zone layer's planar coordinates."""
    p = projection or zone_layer_projection()
    x, y = p.project(F.col("latitude"), F.col("longitude"))
    return df.withColumns({"x_ft": x, "y_ft": y})


def entries(
    df: DataFrame,
    name_col: str | None = "feature_name",
    category_cols: Sequence[str] = CATEGORY_COLUMNS,
    id_col: str = "place_id",
    keep: Sequence[str] = (),
    **coordinate_options,
) -> DataFrame:
    """Located, named and classified POIs, repeats included."""
    located = locate(df, **coordinate_options)
    named = with_category(with_names(located, name_col), category_cols)
    return named.select(
        id_col, "feature_name", "feature_name_norm", "latitude", "longitude", "poi_category", *[F.col(f"`{c}`") for c in keep]
    )


def prepared_pois(df: DataFrame, id_col: str = "place_id", **options) -> DataFrame:
    """The deduplicated ``entries`` (with the ``keep`` columns of the kept row)."""
    return dedup(entries(df, id_col=id_col, **options), id_col)
