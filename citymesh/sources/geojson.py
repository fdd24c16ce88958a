"""GeoJSON FeatureCollection files of zone polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Geometry is kept as raw JSON text so Polygon and MultiPolygon share a type.
FEATURE_COLLECTION = "type string, features array<struct<type string, properties map<string,string>, geometry string>>"


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature: its properties as columns (text) and ``geometry`` (GeoJSON text).

    ``properties`` names become columns; values stay text so the zone id
    can be matched and cast like any other layer.
    """
    fc = spark.read.schema(FEATURE_COLLECTION).option("multiLine", True).json(path)
    feats = fc.select(F.explode("features").alias("f")).select("f.properties", "f.geometry")
    return feats


def zone_layer_from_geojson(spark: SparkSession, path: str, props=("object_id", "LocationID", "zone", "borough")) -> DataFrame:
    """Zone features from a FeatureCollection, with the given properties as columns.

    Property names are matched case-insensitively; ``object_id`` and
    ``LocationID`` become bigint.
    """
    feats = read_feature_collection(spark, path)

    def prop(name):
        hit = F.map_filter("properties", lambda k, v: F.lower(k) == name.lower())
        return F.element_at(F.map_values(hit), 1)

    cols = []
    for p in props:
        c = prop(p)
        if p in ("object_id", "LocationID"):
            c = c.cast("double").cast("bigint")
        cols.append(c.alias(p))
    return feats.select(*cols, "geometry")
