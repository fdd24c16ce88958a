import datetime as dt
import json
from collections import Counter, defaultdict

import numpy as np

from citymesh.operators import spatial as S
from citymesh.operators import weather as W
from citymesh.operators import zones as Z
from citymesh.operators.occupancy import open_by_day
from citymesh.plans import tourism as TO


def test_open_spans_against_counting_every_minute(spark):
    rng = np.random.default_rng(4)
    first = dt.datetime(2025, 12, 30)
    rows = []
    for i in range(60):
        a = first + dt.timedelta(minutes=int(rng.integers(0, 1440)) // 30 * 30)
        rows.append(("ab"[i % 2], a, a + dt.timedelta(minutes=30 * int(rng.integers(0, 40)))))
    # A span over several days without any other start or end, one up to midnight, reversed and unknown times.
    rows += [("c", first, first + dt.timedelta(days=4, minutes=30)), ("d", first, first + dt.timedelta(days=1)),
             ("a", first, first - dt.timedelta(days=1)), ("a", first, None), ("e", first, first)]
    got = {(r.g, r.date): (r.peak, r.peak_at, round(r.hours, 6))
           for r in open_by_day(spark.createDataFrame(rows, "g string, s timestamp_ntz, e timestamp_ntz"), "g", "s", "e").collect()}
    open_at = Counter()
    for g, a, b in rows:
        while b and a < b:
            open_at[g, a] += 1
            a += dt.timedelta(minutes=30)
    days = defaultdict(dict)
    for (g, t), n in open_at.items():
        days[g, t.date()][t] = n
    assert got == {k: (max(v.values()), min(t for t in v if v[t] == max(v.values())), sum(v.values()) / 2) for k, v in days.items()}


def test_cell_areas_and_centres(spark):
    def ring(*points):
        return [list(p) for p in (*points, points[0])]

    # A square with a hole over cells of 10, a triangle that runs the other way round, and two features of one zone.
    shapes = [
        (1, [ring((5, 5), (45, 5), (45, 45), (5, 45)), ring((12, 12), (12, 18), (18, 18), (18, 12))]),
        (2, [ring((0, 0), (0, 20), (20, 0))]),
        (3, [ring((-10, -10), (0, -10), (0, 0), (-10, 0))]),
        (3, [ring((10, -10), (20, -10), (20, 0), (10, 0))]),
    ]
    rows = [(i, z, json.dumps({"type": "Polygon", "coordinates": rings})) for i, (z, rings) in enumerate(shapes)]
    zones = Z.load_zones(spark.createDataFrame(rows, "object_id long, LocationID long, geometry string"))
    got = {(r.taxi_zone_id, r.cell_x, r.cell_y): r.area for r in S.cell_areas(zones, 10.0).collect() if abs(r.area) > 1e-9}
    side = {0: 5, 1: 10, 2: 10, 3: 10, 4: 5}
    want = {(1, x, y): side[x] * side[y] - (36 if x == y == 1 else 0) for x in side for y in side}
    want |= {(2, 0, 0): 100, (2, 1, 0): 50, (2, 0, 1): 50, (3, -1, -1): 100, (3, 1, -1): 100}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)
    centres = {r.taxi_zone_id: (r.area, r.x, r.y) for r in Z.centroids(zones).collect()}
    assert np.allclose(centres[2], (200, 20 / 3, 20 / 3)) and np.allclose(centres[3], (200, 5, -5))
    assert np.allclose(centres[1], (1564, (1600 * 25 - 36 * 15) / 1564, (1600 * 25 - 36 * 15) / 1564))


def test_weather_gaps_are_filled_from_the_other_stations(spark):
    day = [dt.date(2025, 1, d) for d in range(1, 5)]
    rows = [
        ("M", day[0], 10.0, 2.0, 0.0, 1.0, 0.0), ("A", day[0], 50.0, 40.0, 9.0, 9.0, 9.0),
        ("M", day[1], 10.0, None, None, 1.0, None), ("A", day[1], 20.0, 10.0, 4.0, 9.0, None),
        ("B", day[1], 99.0, None, 6.0, 9.0, None), ("C", day[1], 30.0, 16.0, None, 9.0, None),
        ("M", day[2], 10.0, None, 1.0, 1.0, 1.0), ("B", day[2], None, 3.0, 6.0, 9.0, 1.0),
    ]
    stations = spark.createDataFrame(rows, "station string, date date, tmax double, tmin double, prcp double, awnd double, snow double")
    days = spark.createDataFrame([(d,) for d in day], "date date")
    got = {r.date: tuple(r)[1:6] + (r.temp_avg, r.rainy_day, r.filled_readings)
           for r in W.fill_from_stations(stations, "M", days).select("date", "tmax", "tmin", "prcp", "awnd", "snow", "temp_avg", "rainy_day", "filled_readings").collect()}
    assert got == {
        day[0]: (10.0, 2.0, 0.0, 1.0, 0.0, 6.0, 0, 0),
        day[1]: (25.0, 13.0, 5.0, 1.0, None, 19.0, 1, 3),
        day[2]: (10.0, None, 1.0, 1.0, 1.0, None, 1, 0),
        day[3]: (None, None, None, None, None, None, 0, 0),
    }


def test_arrival_profile_against_plain_means(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(14)]
    flags = {d: (i % 3 == 0, i % 5 == 0) if i != 6 else (None, None) for i, d in enumerate(days)}
    counts = {(d, z): (i * z) % 7 for i, d in enumerate(days) for z in (1, 2)} | {(days[0], 3): 0, (dt.date(2026, 1, 1), 2): 50}
    arrivals = spark.createDataFrame([(d, z, n) for (d, z), n in counts.items()], "date date, taxi_zone_id long, arrivals long")
    table = spark.createDataFrame([(d, *(None if f is None else int(f) for f in flags[d])) for d in days], "date date, rainy_day int, pleasant_temp_day int")
    got = {r.taxi_zone_id: r for r in TO.arrival_profile(arrivals, table).collect()}
    assert got.keys() == {1, 2}
    for z, r in got.items():
        def mean(keep):
            return np.mean([counts[d, z] for d in days if keep(d)])

        assert r.arrivals == sum(counts[d, z] for d in days)
        assert r.busiest_date == min(days, key=lambda d: (-counts[d, z], d))
        assert np.isclose(r.weekend_ratio, mean(lambda d: d.weekday() >= 5) / mean(lambda d: d.weekday() < 5))
        assert np.isclose(r.rainy_ratio, mean(lambda d: flags[d][0]) / mean(lambda d: flags[d][0] is False))
        assert np.isclose(r.pleasant_ratio, mean(lambda d: flags[d][1]) / mean(lambda d: flags[d][1] is False))
