"""Zone features from points of interest assigned to zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citymesh.constants import CATEGORIES

FEATURE_COLUMNS = ("poi_count_total", "poi_name_examples") + tuple(f"poi_count_{c}" for c in CATEGORIES)


def name_examples(assigned: DataFrame, k: int = 10, zone: str = "taxi_zone_id") -> DataFrame:
    """Per zone: distinct non-null names and the first ``k`` in code-point order joined by "; ".

    Names are made distinct per (zone, name) first, which spreads a busy
    zone over many tasks; the per-zone top-k is a window with a row-number
    limit, which Spark also applies before the shuffle.
    """
    names = assigned.where(F.col("feature_name").isNotNull()).select(zone, "feature_name").distinct()
    return _examples(names, k, zone)


def _examples(names: DataFrame, k: int, zone: str) -> DataFrame:
    """Count and top-``k`` of distinct (zone, name) rows; both reduce map-side."""
    counts = names.groupBy(zone).agg(F.count(F.lit(1)).alias("distinct_names"))
    w = Window.partitionBy(zone).orderBy("feature_name")
    ranked = names.withColumn("_rn", F.row_number().over(w))
    top = ranked.where(F.col("_rn") <= k).groupBy(zone).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_rn", "feature_name"))), lambda s: s["feature_name"]),
            "; ",
        ).alias("poi_name_examples")
    )
    return counts.join(top, zone)


def zone_features(assigned: DataFrame, zone: str = "taxi_zone_id", k: int = 10) -> DataFrame:
    """One row per zone with an assigned POI: total, example names and per-category counts.

    ``assigned`` has one row per (POI, feature) with ``feature_name`` and
    ``poi_category``; all seven category columns are always present.
    Counts are one aggregation combined map-side; names go through
    ``name_examples``.
    """
    counts = assigned.groupBy(zone).agg(
        F.count(F.lit(1)).alias("poi_count_total"),
        *[F.count_if(F.col("poi_category") == c).alias(f"poi_count_{c}") for c in CATEGORIES],
    )
    names = assigned.where(F.col("feature_name").isNotNull()).select(zone, "feature_name").distinct()
    ex = _examples(names, k, zone).select(zone, "poi_name_examples")
    out = counts.join(ex, zone, "left")
    return out.select(
        zone,
        "poi_count_total",
        F.coalesce("poi_name_examples", F.lit("")).alias("poi_name_examples"),
        *[f"poi_count_{c}" for c in CATEGORIES],
    )


def dominant_category(features: DataFrame) -> DataFrame:
    """Per zone, the category with the most POIs (ties to the alphabetically first) and its share."""
    counts = [F.col(f"poi_count_{c}") for c in CATEGORIES]
    top = F.greatest(*counts)
    pick = F.coalesce(*[F.when(F.col(f"poi_count_{c}") == top, F.lit(c)) for c in CATEGORIES])
    return features.select(
        "taxi_zone_id", pick.alias("top_category"), (top / F.col("poi_count_total")).alias("top_share")
    )


def join_audit(offered: DataFrame, assigned: DataFrame) -> DataFrame:
    """One row: points offered to the spatial join, pairs found, points matched and zones reached.

    Both inputs are stacked and counted in one aggregation.
    """
    a = offered.select(
        F.lit(True).alias("_offered"), F.lit(None).cast("bigint").alias("place_id"), F.lit(None).cast("bigint").alias("taxi_zone_id")
    )
    b = assigned.select(F.lit(False).alias("_offered"), "place_id", "taxi_zone_id")
    return a.unionByName(b).agg(
        F.count_if("_offered").alias("pois_before"),
        F.count_if(~F.col("_offered")).alias("pairs_after"),
        F.count_distinct("place_id").alias("matched_pois"),
        F.count_distinct("taxi_zone_id").alias("matched_zones"),
    )
