"""Point-of-interest and zone-layer queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citymesh.functions.numeric import strip_ws
from citymesh.operators import features as FT
from citymesh.operators import nearest as N
from citymesh.operators import poi as P
from citymesh.operators import spatial as S
from citymesh.operators import zones as Z

from citymesh.session import broadcast_if_bounded, checkpoint
from citymesh.sources.tables import read_table

POI_OPTIONS = dict(point_col="the_geom")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone layer with parsed polygons."""
    return Z.load_zones(read_table(spark, data_dir, "taxi_zones"))


def deduplicated_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.prepared_pois(read_table(spark, data_dir, "poi_places"), **POI_OPTIONS)


def assigned_pois(spark: SparkSession, data_dir: str, payload=("feature_name", "poi_category")) -> DataFrame:
    """(place_id, payload, object_id, taxi_zone_id) for every POI inside a zone feature."""
    pts = P.reproject(deduplicated_pois(spark, data_dir))
    return S.points_in_polygons(pts, zones(spark, data_dir), payload=payload)


def poi_coordinate_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places located from their WKT point and inside the city box."""
    return P.locate(read_table(spark, data_dir, "poi_places"), **POI_OPTIONS).select(
        "place_id", "latitude", "longitude"
    )


def poi_name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped display name and normalised name per place."""
    return P.with_names(read_table(spark, data_dir, "poi_places")).select(
        "place_id", "feature_name", "feature_name_norm"
    )


def poi_category_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword category per place."""
    return P.with_category(read_table(spark, data_dir, "poi_places")).select("place_id", "poi_category")


def poi_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located places with repeated catalogue entries removed."""
    return deduplicated_pois(spark, data_dir).select(
        "place_id", "feature_name", "feature_name_norm", "latitude", "longitude", "poi_category"
    )


def poi_reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated places in the zone layer's planar feet."""
    return P.reproject(deduplicated_pois(spark, data_dir)).select("place_id", "x_ft", "y_ft")


def poi_zone_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which zone feature contains each deduplicated place."""
    return assigned_pois(spark, data_dir, payload=()).select("place_id", "object_id", "taxi_zone_id")


def spatial_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points offered to the spatial join, pairs found, points matched and zones reached."""
    return FT.join_audit(deduplicated_pois(spark, data_dir), poi_zone_assignment(spark, data_dir))


def poi_name_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten example names per zone and the number of distinct names."""
    return FT.name_examples(assigned_pois(spark, data_dir)).select(
        "taxi_zone_id", "distinct_names", "poi_name_examples"
    )


def poi_unmatched_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated places inside the city box that fall in no zone feature."""
    pts = P.reproject(deduplicated_pois(spark, data_dir))
    matched = poi_zone_assignment(spark, data_dir).select("place_id")
    return pts.join(matched, "place_id", "left_anti").select("place_id", "latitude", "longitude", "x_ft", "y_ft")


def poi_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per zone: POI total, example names and category counts."""
    return FT.zone_features(assigned_pois(spark, data_dir))


def zone_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, the dominant POI category and its share."""
    return FT.dominant_category(poi_zone_features(spark, data_dir))


def zone_polygon_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per zone feature: id, shape counts and bounding box in feet."""
    return Z.shape_summary(zones(spark, data_dir))


def zone_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone pairs sharing polygon edges."""
    return Z.adjacency(zones(spark, data_dir))


def poi_borough_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: assigned POIs, how many carry the zone layer's borough as their catalogue
    borough (trimmed, case-insensitive), and that share."""

    pts = P.reproject(P.prepared_pois(read_table(spark, data_dir, "poi_places"), keep=("borough",), **POI_OPTIONS))
    assigned = S.points_in_polygons(pts, zones(spark, data_dir), payload=("borough",))
    layer = read_table(spark, data_dir, "taxi_zones")
    zb = Z.zone_boroughs(layer).withColumnRenamed("borough", "zone_borough")
    j = assigned.join(broadcast_if_bounded(zb, layer.count()), "taxi_zone_id")
    same = F.lower(strip_ws(F.col("borough"))) == F.lower(strip_ws(F.col("zone_borough")))
    out = j.groupBy("taxi_zone_id", "zone_borough").agg(
        F.count(F.lit(1)).alias("pois"), F.count_if(F.coalesce(same, F.lit(False))).alias("same_borough")
    )
    return out.withColumn("share", F.col("same_borough") / F.col("pois"))


def attraction_nearest_transport_hub(spark: SparkSession, data_dir: str, cell: float | None = None) -> DataFrame:
    """For every cultural or park attraction, the nearest transport hub and its distance in whole feet."""
    places = P.reproject(deduplicated_pois(spark, data_dir)).select(
        F.col("place_id").alias("id"), F.col("x_ft").alias("x"), F.col("y_ft").alias("y"), "poi_category"
    )
    places = checkpoint(places.where(F.col("poi_category").isin("culture_attraction", "park_recreation", "transport_hub")))
    attractions = places.where("poi_category <> 'transport_hub'")
    found = N.nearest(attractions, places.where("poi_category = 'transport_hub'"), cell)
    return attractions.join(found, "id").select(
        F.col("id").alias("place_id"), "poi_category", F.col("target_id").alias("hub_place_id"),
        F.round("distance").cast("bigint").alias("distance_feet"),
    )


def poi_entity_resolution(spark: SparkSession, data_dir: str, feet: float = 50.0) -> DataFrame:
    """Catalogue entries of one name within 50 feet of each other, or of a chain of such entries, as one entity."""
    places = P.reproject(deduplicated_pois(spark, data_dir)).select(
        F.col("place_id").alias("id"), strip_ws(F.col("feature_name_norm")).alias("name"), F.col("x_ft").alias("x"), F.col("y_ft").alias("y")
    )
    found = checkpoint(N.together(checkpoint(places), feet))
    sizes = found.groupBy("entity_id").agg(F.count(F.lit(1)).alias("entity_size"))
    return found.join(sizes, "entity_id").select(F.col("id").alias("place_id"), "entity_id", "entity_size")
