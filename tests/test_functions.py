import math

import pytest
from pyspark.sql import functions as F

from citymesh.constants import CATEGORIES
from citymesh.functions.category import category_text, classify
from citymesh.functions.geo import point_lon_lat, zone_layer_projection
from citymesh.functions.numeric import parse_iso_day, strict_date, text_to_double, to_whole_number
from citymesh.functions.text import display_name, normalize_name


def _one(spark, col, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(col(F.col("v"))).collect()]


def test_normalize_name_examples(spark):
    got = _one(spark, normalize_name, ["  St. Mary's  Park ", "A-B", "A & B", "a_b", "Park !", "CAFÉ", None, "\tTab Name\t"])
    assert got == ["st marys park", "ab", "a b", "a_b", "park ", "café", "", "tab name"]


def test_normalize_ignores_case_and_padding(spark):
    a, b = _one(spark, normalize_name, ["  Brøndby Park ", "BRØNDBY PARK"])
    assert a == b


def test_display_name_strips_unicode_space(spark):
    assert _one(spark, display_name, ["  a b\t", " x ", None]) == ["a b", "x", None]


def test_point_parsing(spark):
    texts = [
        "POINT (-73.98 40.75)", "POINT(-73.98 40.75)", "MULTIPOINT (-73.98 40.75)",
        "point (1 2)", "POINT ( 1 2)", "POINT (1e1 2)", "POINT EMPTY", None, "POINT (1-2 3)",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    lon, lat = point_lon_lat(F.col("t"))
    rows = df.orderBy("i").select(lon.alias("lon"), lat.alias("lat")).collect()
    assert [(r.lon, r.lat) for r in rows[:3]] == [(-73.98, 40.75)] * 3
    assert all(r.lon is None or r.lat is None for r in rows[3:])


def test_categories_by_substring(spark):
    rows = [("Fire Station", None, None), ("Parking", None, None), ("Agriculture", None, None),
            ("School", None, "Historic"), ("Theatre", None, None), (None, None, None), (None, "Clinic", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r[0] for r in df.select(classify(category_text([F.col("a"), F.col("b"), F.col("c")]))).collect()]
    assert got == ["transport_hub", "park_recreation", "culture_attraction", "culture_attraction", "other", "other", "health"]
    assert list(CATEGORIES) == sorted(CATEGORIES) and len(CATEGORIES) == 7


def test_text_to_double(spark):
    got = _one(spark, text_to_double, [" 1.5 ", "T", "M", "NaN", "n/a", "", "-9999", "1d", "1e1", ".5", "Infinity", "1e999", None])
    assert got == [1.5, None, None, None, None, None, -9999.0, None, 10.0, 0.5, None, None, None]


def test_iso_day(spark):
    got = _one(spark, parse_iso_day, ["2025-01-05", "2025-01-05T00:00:00", "2025-02-30", "05/01/2025", "", None, "2025-1-5"])
    assert [str(g) if g else None for g in got] == ["2025-01-05", "2025-01-05", None, None, None, None, None]


def test_strict_date_and_whole_numbers_fail_on_junk(spark):
    df = spark.createDataFrame([("2025-01-05", 7.0)], "d string, z double")
    assert df.select(strict_date(F.col("d"))).first()[0].isoformat() == "2025-01-05"
    with pytest.raises(Exception):
        spark.createDataFrame([("junk",)], "d string").select(strict_date(F.col("d"))).collect()
    with pytest.raises(Exception):
        spark.createDataFrame([(7.5,)], "z double").select(to_whole_number(F.col("z"), df.schema["z"].dataType, "z")).collect()


def test_projection_points(spark):
    p = zone_layer_projection()
    df = spark.createDataFrame([(40.1666666666667, -74.0), (40.75, -73.98), (40.4, -74.3), (41.0, -73.6)], "lat double, lon double")
    x, y = p.project(F.col("lat"), F.col("lon"))
    got = df.select(x, y).collect()
    want = [(984250.000, 0.000), (989791.457, 212522.519), (900691.597, 85151.107), (1094662.838, 303858.955)]
    for (gx, gy), (wx, wy) in zip(got, want):
        assert math.isclose(gx, wx, abs_tol=1e-3) and math.isclose(gy, wy, abs_tol=1e-3)


def test_coordinate_sources_in_order(spark):
    import pytest

    from citymesh.operators.poi import resolve_coordinates

    named = spark.createDataFrame([(1, "40.7", "-73.9", "POINT (-74.0 40.5)")], "id long, my_lat string, my_lon string, the_geom string")
    r = resolve_coordinates(named, lat_col="my_lat", lon_col="my_lon", point_col="the_geom").first()
    assert (r.latitude, r.longitude) == (40.7, -73.9)
    r = resolve_coordinates(named, lat_col="nope", lon_col="my_lon", point_col="the_geom").first()
    assert (r.latitude, r.longitude) == (40.5, -74.0)
    plain = spark.createDataFrame([(1, 40.6, -73.8)], "id long, Lat double, LNG double")
    r = resolve_coordinates(plain).first()
    assert (r.latitude, r.longitude) == (40.6, -73.8)
    loc = spark.createDataFrame([(1, "POINT (-73.7 40.9)")], "id long, Location string")
    r = resolve_coordinates(loc).first()
    assert (r.latitude, r.longitude) == (40.9, -73.7)
    with pytest.raises(ValueError):
        resolve_coordinates(spark.createDataFrame([(1, "x")], "id long, name string"))


def test_two_columns_for_one_target_fail():
    import pytest

    from citymesh.operators.trips import resolve_sources

    with pytest.raises(ValueError):
        resolve_sources(["tpep_pickup_datetime", "pickup_datetime", "PULocationID"])
    src = resolve_sources(["lpep_pickup_datetime", "dropOff_datetime", "PUlocationID", "Trip_Miles", "Fare_Amount"])
    assert src["pickup_datetime"] == "lpep_pickup_datetime" and src["dropoff_datetime"] == "dropOff_datetime"
    assert src["pickup_location_id"] == "PUlocationID" and src["trip_distance"] == "Trip_Miles"
    assert src["fare_amount"] is None
