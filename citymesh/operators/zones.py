"""Zone polygons: GeoJSON geometry parsing, shape summaries, edges and adjacency.

A geometry is held as ``polygons``: array of polygons, each an array of
rings (the first the exterior, the others holes), each an array of [x, y]
positions.  Polygon and MultiPolygon share this one type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RING = "array<array<double>>"
POLYGON = f"array<{RING}>"
MULTIPOLYGON = f"array<{POLYGON}>"


def zone_id_column(df: DataFrame, name: str = "LocationID") -> str:
    """The zone id column: exact name first, else a case-insensitive match; raises when absent."""
    if name in df.columns:
        return name
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"zone layer has no {name} column (in any case); columns are {df.columns}")


def parse_geometry(geojson: Column) -> tuple[Column, Column]:
    """(geometry type, polygons) of GeoJSON geometry text."""
    g = F.from_json(geojson, "type string, coordinates string")
    polys = (
        F.when(g["type"] == "Polygon", F.array(F.from_json(g["coordinates"], POLYGON)))
        .when(g["type"] == "MultiPolygon", F.from_json(g["coordinates"], MULTIPOLYGON))
    )
    return g["type"], polys


def load_zones(df: DataFrame, geometry_col: str = "geometry", id_col: str = "LocationID") -> DataFrame:
    """Zone features with ``taxi_zone_id``, ``geometry_type`` and ``polygons``."""
    zid = zone_id_column(df, id_col)
    gtype, polys = parse_geometry(F.col(f"`{geometry_col}`"))
    keep = [c for c in df.columns if c not in (zid, geometry_col)]
    return df.select(
        *[F.col(f"`{c}`") for c in keep],
        F.col(f"`{zid}`").cast("bigint").alias("taxi_zone_id"),
        gtype.alias("geometry_type"),
        polys.alias("polygons"),
    )


def shape_summary(zones: DataFrame) -> DataFrame:
    """Per feature: polygon, ring and position counts and the bounding box."""
    rings = F.flatten(F.col("polygons"))
    points = F.flatten(rings)
    xs = F.transform(points, lambda p: p[0])
    ys = F.transform(points, lambda p: p[1])
    return zones.select(
        "object_id",
        "taxi_zone_id",
        "geometry_type",
        F.size("polygons").cast("int").alias("polygon_count"),
        F.size(rings).cast("int").alias("ring_count"),
        F.size(points).cast("int").alias("vertex_count"),
        F.array_min(xs).alias("xmin"),
        F.array_max(xs).alias("xmax"),
        F.array_min(ys).alias("ymin"),
        F.array_max(ys).alias("ymax"),
    )


def edges(zones: DataFrame, feature_cols=("object_id", "taxi_zone_id")) -> DataFrame:
    """One row per ring edge: feature columns, ``poly``, ``ring``, ``x1, y1, x2, y2``.

    Rings are closed first when their last position differs from the first.
    """
    p = zones.select(*feature_cols, F.posexplode("polygons").alias("poly", "rings"))
    r = p.select(*feature_cols, "poly", F.posexplode("rings").alias("ring", "pts"))
    closed = F.when(
        F.size("pts") > 0,
        F.when(F.col("pts")[0] == F.element_at("pts", -1), F.col("pts")).otherwise(
            F.concat(F.col("pts"), F.array(F.col("pts")[0]))
        ),
    )
    r = r.withColumn("pts", closed)
    seg = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("pts") - 2, F.lit(0))),
        lambda i: F.struct(
            F.col("pts")[i][0].alias("x1"),
            F.col("pts")[i][1].alias("y1"),
            F.col("pts")[i + 1][0].alias("x2"),
            F.col("pts")[i + 1][1].alias("y2"),
        ),
    )
    e = r.where(F.size("pts") >= 2).select(*feature_cols, "poly", "ring", F.explode(seg).alias("e"))
    return e.select(*feature_cols, "poly", "ring", "e.x1", "e.y1", "e.x2", "e.y2")


def sided_edges(zones: DataFrame) -> DataFrame:
    """Ring edges with ``turn``, twice the signed area seen from the origin, and ``side``.

    ``side * turn`` adds up to twice the area without holes, whichever way round a ring runs.
    """
    e = edges(zones).withColumn("turn", F.expr("x1 * y2 - x2 * y1"))
    ring = Window.partitionBy("object_id", "taxi_zone_id", "poly", "ring")
    return e.withColumn("side", F.signum(F.sum("turn").over(ring)) * F.when(F.col("ring") == 0, 1).otherwise(-1))


def centroids(zones: DataFrame) -> DataFrame:
    """(taxi_zone_id, area, x, y): area and centre of each zone over all its features, without holes.

    Zones without any area are left out.
    """
    whole = sided_edges(zones).groupBy("taxi_zone_id").agg(
        F.expr("sum(side * turn) / 2").alias("area"), F.expr("sum(side * turn * (x1 + x2)) / 6").alias("mx"),
        F.expr("sum(side * turn * (y1 + y2)) / 6").alias("my"),
    ).where("area > 0")
    return whole.selectExpr("taxi_zone_id", "area", "mx / area as x", "my / area as y")


def adjacency(zones: DataFrame) -> DataFrame:
    """Pairs of distinct zone ids sharing at least one identical edge, with the count.

    Edges are unordered: each is keyed by its lesser endpoint first.
    Zero-length edges are ignored, so touching at a vertex does not count.
    """
    e = edges(zones).where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))
    first = (F.col("x1") < F.col("x2")) | ((F.col("x1") == F.col("x2")) & (F.col("y1") < F.col("y2")))
    a = F.struct(F.col("x1").alias("x"), F.col("y1").alias("y"))
    b = F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"))
    seg = e.select(
        "taxi_zone_id", F.when(first, F.struct(a.alias("p"), b.alias("q"))).otherwise(F.struct(b.alias("p"), a.alias("q"))).alias("seg")
    ).distinct()
    left = seg.select(F.col("seg"), F.col("taxi_zone_id").alias("zone_a"))
    right = seg.select(F.col("seg"), F.col("taxi_zone_id").alias("zone_b"))
    pairs = left.join(right, "seg").where(F.col("zone_a") < F.col("zone_b"))
    return pairs.groupBy("zone_a", "zone_b").agg(F.count_distinct("seg").alias("shared_segments"))


def zone_boroughs(zones_raw: DataFrame, id_col: str = "LocationID") -> DataFrame:
    """One borough per zone id: the smallest in code-point order over its features."""
    zid = zone_id_column(zones_raw, id_col)
    return zones_raw.groupBy(F.col(f"`{zid}`").cast("bigint").alias("taxi_zone_id")).agg(
        F.min("borough").alias("borough")
    )
