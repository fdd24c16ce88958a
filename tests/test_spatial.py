import json
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from citymesh.operators import spatial as S
from citymesh.operators import zones as Z
from citymesh.plans import poi as P


def _zones(spark, features):
    rows = [(i, zid, json.dumps(geom)) for i, (zid, geom) in enumerate(features, start=1)]
    return Z.load_zones(spark.createDataFrame(rows, "object_id long, LocationID long, geometry string"))


def _points(spark, pts):
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "place_id long, x_ft double, y_ft double")


SQUARE_WITH_HOLE = {
    "type": "Polygon",
    "coordinates": [[[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]], [[4, 4], [6, 4], [6, 6], [4, 6], [4, 4]]],
}


def _hits(spark, zones, pts, cell=None):
    out = S.points_in_polygons(_points(spark, pts), zones, cell_size=cell)
    return sorted((r.place_id, r.object_id) for r in out.collect())


def test_square_with_hole_edges_and_vertices(spark):
    zones = _zones(spark, [(1, SQUARE_WITH_HOLE)])
    pts = [(2, 2), (2, 4), (5, 5), (4, 5), (0, 5), (5, 0), (10, 10), (11, 5), (6, 6), (9.999, 9.999)]
    for cell in (None, 0.7, 3.0, 50.0):
        assert _hits(spark, zones, pts, cell) == [(0, 1), (1, 1), (9, 1)]


def test_concave_multipolygon_overlap_and_shared_id(spark):
    concave = {"type": "Polygon", "coordinates": [[[0, 0], [10, 0], [10, 10], [5, 3], [0, 10], [0, 0]]]}
    multi = {"type": "MultiPolygon", "coordinates": [[[[20, 0], [22, 0], [22, 2], [20, 2], [20, 0]]], [[[30, 0], [32, 0], [32, 2], [30, 2], [30, 0]]]]}
    overlap = {"type": "Polygon", "coordinates": [[[1, 1], [4, 1], [4, 4], [1, 4], [1, 1]]]}
    again = {"type": "Polygon", "coordinates": [[[40, 0], [42, 0], [42, 2], [40, 2], [40, 0]]]}
    zones = _zones(spark, [(1, concave), (2, multi), (3, overlap), (2, again)])
    pts = [(5, 8), (2, 2), (21, 1), (31, 1), (25, 1), (41, 1), (8, 2)]
    # (5, 8) is in the notch of the concave ring; (2, 2) is in zones 1 and 3.
    got = _hits(spark, zones, pts)
    assert got == [(1, 1), (1, 3), (2, 2), (3, 2), (5, 4), (6, 1)]
    out = S.points_in_polygons(_points(spark, pts), zones).where(F.col("place_id") == 5).first()
    assert out.taxi_zone_id == 2


def _inside_ring(x, y, ring):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if c == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return None
        if (y1 > y) != (y2 > y) and (c > 0) == (y2 > y1):
            inside = not inside
    return inside


def test_matches_brute_force_on_zone_layer(spark, data_root):
    d = f"{data_root}/sf0.001"
    zones = P.zones(spark, d)
    pts = P.poi_reproject(spark, d)
    got = sorted((r.place_id, r.object_id) for r in S.points_in_polygons(pts, zones).collect())
    polys = [(r.object_id, r.polygons) for r in zones.select("object_id", "polygons").collect()]
    want = []
    for p in pts.collect():
        for oid, polygons in polys:
            for rings in polygons:
                if _inside_ring(p.x_ft, p.y_ft, rings[0]) and not any(_inside_ring(p.x_ft, p.y_ft, h) is not False for h in rings[1:]):
                    want.append((p.place_id, oid))
                    break
    assert got == sorted(set(want))
    coarse = sorted((r.place_id, r.object_id) for r in S.points_in_polygons(pts, zones, cell_size=40000.0).collect())
    assert coarse == got


def test_spatial_plan_has_no_nested_loop(spark, data_root):
    d = f"{data_root}/sf0.001"
    plan = P.poi_zone_assignment(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_zone_polygon_load_requires_location_id(spark):
    df = spark.createDataFrame([(1, json.dumps(SQUARE_WITH_HOLE))], "object_id long, geometry string")
    try:
        Z.load_zones(df)
        raise AssertionError("expected an error")
    except ValueError as e:
        assert "LocationID" in str(e)
    lower = spark.createDataFrame([(1, 7, json.dumps(SQUARE_WITH_HOLE))], "object_id long, locationid long, geometry string")
    s = Z.shape_summary(Z.load_zones(lower)).first()
    assert (s.taxi_zone_id, s.polygon_count, s.ring_count, s.vertex_count, s.xmin, s.ymax) == (7, 1, 2, 10, 0.0, 10.0)


def test_adjacency_counts_shared_edges_only(spark):
    a = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]}
    b = {"type": "Polygon", "coordinates": [[[1, 0], [2, 0], [2, 1], [1, 1], [1, 0]]]}
    c = {"type": "Polygon", "coordinates": [[[2, 1], [3, 1], [3, 2], [2, 2], [2, 1]]]}
    rows = Z.adjacency(_zones(spark, [(1, a), (2, b), (3, c)])).collect()
    assert [(r.zone_a, r.zone_b, r.shared_segments) for r in rows] == [(1, 2, 1)]


def test_crowded_cell_is_spread_without_a_broadcast(spark):
    rng = np.random.default_rng(6)
    left = {"type": "Polygon", "coordinates": [[[0, 0], [50, 0], [50, 100], [0, 100], [0, 0]]]}
    right = {"type": "Polygon", "coordinates": [[[50, 0], [100, 0], [100, 100], [50, 100], [50, 0]]]}
    zones = _zones(spark, [(1, SQUARE_WITH_HOLE), (2, left), (3, right)])
    # Nine tenths of the points lie in one cell.
    pts = np.vstack([rng.uniform(0, 10, (1800, 2)), rng.uniform(-5, 105, (200, 2))]).tolist()
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        out = S.points_in_polygons(_points(spark, pts), zones, cell_size=25.0, max_broadcast=0, part_points=100)
        rows = out.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.place_id, r.object_id) for r in rows) == _hits(spark, zones, pts, 25.0)
    sizes = Counter(r.task for r in rows)
    assert len(sizes) >= 6 and max(sizes.values()) < len(rows) / 2
