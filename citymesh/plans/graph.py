"""Graph queries: zone PageRank over trip flows and borough regions of adjacent zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citymesh.operators import graph as G
from citymesh.operators import zones as Z
from citymesh.plans.trips import clean_trip_rows
from citymesh.sources.tables import read_table


def od_flow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of zones over the clean-trip origin-destination graph, weighted by trips."""
    c = clean_trip_rows(spark, data_dir).where(F.col("dropoff_location_id").isNotNull())
    edges = c.groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )
    ranks = G.pagerank(edges)
    # One row per zone id seen in trips (at most the zone id range), so one ordered window is bounded.
    w = Window.orderBy(F.desc("rank"), F.asc("node"))
    return ranks.select(
        F.col("node").alias("taxi_zone_id"), "rank", F.row_number().over(w).cast("int").alias("rank_position")
    )


def zone_borough_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected regions of zones within a borough through shared borders."""
    raw = read_table(spark, data_dir, "taxi_zones")
    boroughs = Z.zone_boroughs(raw)
    adj = Z.adjacency(Z.load_zones(raw))
    same = (
        adj.join(boroughs.select(F.col("taxi_zone_id").alias("zone_a"), F.col("borough").alias("ba")), "zone_a")
        .join(boroughs.select(F.col("taxi_zone_id").alias("zone_b"), F.col("borough").alias("bb")), "zone_b")
        .where(F.col("ba") == F.col("bb"))
        .select(F.col("zone_a").alias("a"), F.col("zone_b").alias("b"))
    )
    labels = G.connected_components(boroughs.select(F.col("taxi_zone_id").alias("node")), same)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("component_size"))
    out = labels.join(sizes, "label").join(boroughs.withColumnRenamed("taxi_zone_id", "node"), "node")
    return out.select(
        F.col("node").alias("taxi_zone_id"), "borough", F.col("label").alias("component"), "component_size"
    )
