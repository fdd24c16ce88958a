import math
import random

from citymesh.operators.nearest import nearest, together
from citymesh.plans import poi as P

PLACE = "id long, x double, y double"


def _nearest(a, targets):
    """The nearest target by comparing all of them."""
    return min(((math.sqrt((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2), b[0]) for b in targets), default=(None, None))


def test_nearest_equals_comparing_all_for_any_cell(spark):
    rng = random.Random(2)
    points = [(i, rng.uniform(0, 1000), rng.uniform(0, 1000)) for i in range(300)] + [(900, 1e6, -1e6), (901, 5.0, 5.0)]
    crowd = [(1000 + i, rng.gauss(500, 20), rng.gauss(500, 20)) for i in range(80)]
    for targets in (crowd, [(2001, 4.0, 5.0), (2000, 6.0, 5.0), (2002, 4.0, 5.0)], [(7, -9e5, 3.0)], []):
        want = {a[0]: _nearest(a, targets) for a in points}
        for cell in (None, 3.0, 250.0, 1e7):
            got = nearest(spark.createDataFrame(points, PLACE), spark.createDataFrame(targets, PLACE), cell).collect()
            assert {r.id: (r.distance, r.target_id) for r in got} == want
            assert len(got) == len(points)


def _together(places, feet):
    """Chains of close places of one name, by comparing all pairs."""
    label = {p[0]: p[0] for p in places}
    changed = True
    while changed:
        changed = False
        for a in places:
            for b in places:
                if a[1] and a[1] == b[1] and math.hypot(a[2] - b[2], a[3] - b[3]) <= feet and label[a[0]] > label[b[0]]:
                    label[a[0]], changed = label[b[0]], True
    return label


def test_entities_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    places = [(i, rng.choice(["park", "cafe", "", None]), rng.uniform(-300, 300), rng.uniform(-300, 300)) for i in range(250)]
    # A long chain of steps of exactly 50 feet, and one step too long.
    places += [(1000 - i, "line", 50.0 * i, 0.0) for i in range(40)] + [(2000, "line", 50.0 * 40 + 0.01, 0.0)]
    df = spark.createDataFrame(places, "id long, name string, x double, y double")
    got = {r.id: r.entity_id for r in together(df, 50.0).collect()}
    assert got == _together(places, 50.0)
    assert together(df.limit(0), 50.0).count() == 0


def test_a_crowded_name_is_not_compared_pair_by_pair(spark):
    # 100,000 entries of one name, on a strip of 400,000 feet.
    crowd = spark.range(100000).selectExpr("id", "'kiosk' name", "id * 4.0D x", "cast(id % 7 as double) y")
    assert together(crowd, 50.0).select("entity_id").distinct().collect() == [(0,)]


def test_queries_on_the_catalogue(spark, data_root):
    d = f"{data_root}/sf0.001"
    places = {r.place_id: r for r in P.poi_dedup(spark, d).join(P.poi_reproject(spark, d), "place_id").collect()}
    hubs = [(i, r.x_ft, r.y_ft) for i, r in places.items() if r.poi_category == "transport_hub"]
    got = P.attraction_nearest_transport_hub(spark, d).collect()
    assert {r.place_id for r in got} == {i for i, r in places.items() if r.poi_category in ("culture_attraction", "park_recreation")}
    for r in got:
        distance, hub = _nearest((0, places[r.place_id].x_ft, places[r.place_id].y_ft), hubs)
        assert (r.hub_place_id, r.distance_feet) == (hub, math.floor(distance + 0.5))
    want = _together([(i, (r.feature_name_norm or "").strip(), r.x_ft, r.y_ft) for i, r in places.items()], 50.0)
    found = P.poi_entity_resolution(spark, d).collect()
    assert {r.place_id: r.entity_id for r in found} == want
    sizes = list(want.values())
    assert all(r.entity_size == sizes.count(r.entity_id) for r in found)
