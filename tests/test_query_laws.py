"""Queries without reference SQL, against small tables or a plain computation of their result."""

import datetime as dt

import numpy as np
import pytest

from citymesh.constants import CATEGORIES
from citymesh.operators.features import dominant_category
from citymesh.plans import analytics as A
from citymesh.plans import poi as P
from citymesh.plans import trips as T
from citymesh.plans import weather as W
from citymesh.session import fresh_dir


@pytest.fixture(scope="module")
def features(spark, sf_dir):
    return {r.taxi_zone_id: r for r in P.poi_zone_features(spark, sf_dir).collect()}


@pytest.fixture(scope="module")
def zone_trips(spark, sf_dir):
    return {r.pickup_location_id: r["count"] for r in T.clean_trip_rows(spark, sf_dir).groupBy("pickup_location_id").count().collect()}


def test_column_inventory_names_each_feeds_own_columns(spark, sf_dir):
    got = {(r.trip_mode, r.target_column): (r.source_column, r.source_type) for r in T.trip_column_inventory(spark, sf_dir).collect()}
    assert len(got) == 60
    assert got["hvfhv", "trip_distance"] == ("trip_miles", "double")
    assert got["yellow", "pickup_datetime"] == ("tpep_pickup_datetime", "timestamp_ntz")
    assert got["fhv", "fare_amount"] == (None, None)


def test_weather_revisions(spark):
    # Made-up feed: an exact repeat, a revised day, a day delivered once and one without a date.
    rows = [("S", "2025-01-01", "1"), ("S", "2025-01-01", "1"), ("S", "2024-05-05", "-1"), ("S", "2024-05-05", "3"),
            ("S", "2025-01-02", "1"), ("T", "2025-01-01", "2"), ("S", None, "1"), ("S", None, "1")]
    folder = fresh_dir(spark, "test-revisions")
    spark.createDataFrame(rows, "STATION string, DATE string, PRCP string").coalesce(1).write.parquet(f"{folder}/weather_records.parquet")
    got = {tuple(r) for r in W.weather_revision_report(spark, folder).collect()}
    assert got == {("S", dt.date(2025, 1, 1), 2, True, 1.0, 1.0), ("S", dt.date(2024, 5, 5), 2, False, None, 3.0)}


def test_dominant_category_breaks_ties_by_name(spark):
    counts = [dict.fromkeys(CATEGORIES, 0) | {"park_recreation": 2, "education": 2}, dict.fromkeys(CATEGORIES, 0) | {"other": 3, "health": 1}]
    rows = [(i, sum(c.values()), *[c[n] for n in CATEGORIES]) for i, c in enumerate(counts)]
    schema = "taxi_zone_id int, poi_count_total int, " + ", ".join(f"poi_count_{n} int" for n in CATEGORIES)
    got = [tuple(r) for r in dominant_category(spark.createDataFrame(rows, schema)).orderBy("taxi_zone_id").collect()]
    assert got == [(0, "education", 0.5), (1, "other", 0.75)]


def test_tourism_ranking(spark, sf_dir, features, zone_trips):
    want = []
    for z, f in features.items():
        n = f.poi_count_culture_attraction + f.poi_count_park_recreation
        if n:
            want.append((-zone_trips.get(z, 0) / n, z, n))
    got = sorted(A.tourism_zone_ranking(spark, sf_dir).collect(), key=lambda r: r.rank)
    assert [(-r.trips_per_attraction, r.taxi_zone_id, r.attractions) for r in got] == sorted(want)
    assert [r.rank for r in got] == list(range(1, len(want) + 1))


def test_poi_trip_correlation(spark, sf_dir, features, zone_trips):
    zones = range(1, 264)
    y = [zone_trips.get(z, 0) for z in zones]
    got = {r.feature: r.pearson_r for r in A.poi_trip_correlation(spark, sf_dir).collect()}
    assert len(got) == 1 + len(CATEGORIES)
    for name in ("poi_count_total", "poi_count_education"):
        x = [features[z][name] if z in features else 0 for z in zones]
        assert got[name] == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)


def test_pleasant_day_effect(spark, sf_dir):
    flags = {r.date: r.pleasant_temp_day for r in W.daily_weather(spark, sf_dir).collect()}
    trips = {}
    for r in A.borough_daily_trips(spark, sf_dir).collect():
        key = r.borough, flags.get(r.date)
        trips[key] = trips.get(key, 0) + r.trips
    on, off = (sum(f == v for f in flags.values()) for v in (1, 0))
    for r in A.pleasant_day_demand_effect(spark, sf_dir).collect():
        assert (r.pleasant_days, r.other_days) == (on, off)
        assert r.mean_pleasant == pytest.approx(trips.get((r.borough, 1), 0) / on)
        assert r.mean_other == pytest.approx(trips.get((r.borough, 0), 0) / off)


def test_borough_agreement_counts_every_assigned_poi(spark, sf_dir, features):
    rows = P.poi_borough_agreement(spark, sf_dir).collect()
    assert {r.taxi_zone_id: r.pois for r in rows} == {z: f.poi_count_total for z, f in features.items()}
    assert all(0 <= r.same_borough <= r.pois and r.share == r.same_borough / r.pois for r in rows)


def test_trips_are_written_as_tables(spark, sf_dir):
    folder = fresh_dir(spark, "test-trip-tables")
    n_rejected = T.trip_reject_quarantine(spark, sf_dir, f"{folder}/sorted").count()
    report = {r.trip_mode: r for r in T.trip_exact_dedup(spark, sf_dir, f"{folder}/distinct").collect()}
    clean, rejected = (spark.read.parquet(f"{folder}/sorted/{t}") for t in ("clean", "quarantine"))
    assert rejected.count() == n_rejected
    assert clean.count() + n_rejected == sum(r.rows for r in report.values())
    for mode, r in report.items():
        distinct = spark.read.parquet(f"{folder}/distinct/{mode}").drop("_copies")
        assert distinct.count() == distinct.distinct().count() == r.distinct_rows
