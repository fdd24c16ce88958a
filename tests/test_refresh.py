import json

from citymesh.operators import poi as P
from citymesh.operators import features as FT
from citymesh.operators import spatial as S
from citymesh.operators import zones as Z
from citymesh.plans.refresh import feature_changes, refresh_zone_features

COLUMNS = "place_id long, feature_name string, the_geom string, FACILITY_T string"


def test_refresh_equals_building_the_features_anew(spark):
    # Four zones in a row, each about 8,000 feet wide, with made-up places.
    def place(i, name, zone, kind="Museum", shift=0.0):
        return i, name, f"POINT ({-74.0 + 0.03 * zone + shift} 40.7)", kind

    kept = [place(10, "Same", 0), place(11, None, 0)]
    earlier = kept + [
        place(1, "Twice", 1), place(2, "Twice", 1, "School"),  # The second comes back when the first goes.
        place(3, "Gone", 2), place(5, "Moves", 1), place(6, "Moves", 1, shift=1e-3),
    ]
    later = kept + [place(2, "Twice", 1, "School"), place(4, "New", 3), place(5, "Moves", 3), place(6, "Moves", 1, shift=1e-3)]
    a, b = (spark.createDataFrame(rows, COLUMNS) for rows in (earlier, later))
    x = [r.x_ft for r in P.reproject(P.prepared_pois(spark.createDataFrame([place(i, str(i), i) for i in range(4)], COLUMNS), point_col="the_geom")).orderBy("place_id").collect()]
    boxes = [[[v - 3000, 0], [v + 3000, 0], [v + 3000, 1e6], [v - 3000, 1e6], [v - 3000, 0]] for v in x]
    zones = Z.load_zones(spark.createDataFrame(
        [(i, i, json.dumps({"type": "Polygon", "coordinates": [box]})) for i, box in enumerate(boxes)], "object_id long, LocationID long, geometry string"
    ))

    def features(export):
        places = P.reproject(P.prepared_pois(export, point_col="the_geom"))
        return FT.zone_features(S.points_in_polygons(places, zones, payload=("feature_name", "poi_category")))

    stored, want = features(a), features(b)
    got = refresh_zone_features(stored, a, b, zones, point_col="the_geom")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    changes = {r.taxi_zone_id: (r.change, r.poi_count_before, r.poi_count_total) for r in feature_changes(stored, got).collect()}
    assert changes == {0: ("same", 2, 2), 1: ("changed", 3, 2), 2: ("removed", 1, None), 3: ("added", None, 2)}
    unchanged = refresh_zone_features(stored, a, a, zones, point_col="the_geom")
    assert {r.change for r in feature_changes(stored, unchanged).collect()} == {"same"}
