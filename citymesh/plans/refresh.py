"""Brings the zone feature table up to date with a newer catalogue export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citymesh.operators import features as FT
from citymesh.operators import poi as P
from citymesh.operators import spatial as S
from citymesh.session import checkpoint


def refresh_zone_features(stored: DataFrame, earlier: DataFrame, later: DataFrame, zones: DataFrame, **poi_options) -> DataFrame:
    """The feature table for ``later``, made from ``stored``, the one for ``earlier``.

    Only zones that hold an entry which differs between the exports are
    worked out anew; all other rows of ``stored`` stay as they are.
    ``poi_options`` say how to read the exports, as for ``prepared_pois``.
    """
    changed = P.changed_entries(P.entries(earlier, **poi_options), P.entries(later, **poi_options))
    # At most one row per zone.
    touched = checkpoint(S.points_in_polygons(P.reproject(changed), zones).select("taxi_zone_id").distinct())
    layer = checkpoint(zones.join(touched, "taxi_zone_id", "left_semi"))
    places = P.reproject(P.prepared_pois(later, **poi_options))
    anew = FT.zone_features(S.points_in_polygons(places, layer, payload=("feature_name", "poi_category")))
    return stored.join(touched, "taxi_zone_id", "left_anti").unionByName(anew)


def feature_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per zone of either feature table: added, removed, changed or same, the earlier total and the features of ``after``."""
    a = before.select("taxi_zone_id", F.struct(*FT.FEATURE_COLUMNS).alias("a"))
    b = after.select("taxi_zone_id", F.struct(*FT.FEATURE_COLUMNS).alias("b"))
    return a.join(b, "taxi_zone_id", "full").select(
        "taxi_zone_id",
        F.expr("case when a is null then 'added' when b is null then 'removed' when a <=> b then 'same' else 'changed' end").alias("change"),
        F.col("a.poi_count_total").alias("poi_count_before"),
        "b.*",
    )
