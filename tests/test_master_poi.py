import datetime as dt

from pyspark.sql import functions as F

from citymesh.constants import CATEGORIES
from citymesh.operators import master as M
from citymesh.operators import poi as PO
from citymesh.plans import master as MP
from citymesh.plans import poi as P
from citymesh.plans import trips as T
from citymesh.plans.weather import daily_weather


def test_pivot_takes_first_non_null_in_list_order(spark):
    d = dt.date(2025, 1, 1)
    a = spark.createDataFrame([(d, 1, "yellow", 3, None)], "date date, taxi_zone_id long, trip_mode string, trips_pickup long, fare_amount double")
    b = spark.createDataFrame([(d, 1, "yellow", 5, 9.0), (None, 1, "yellow", 1, 1.0)], "date date, taxi_zone_id long, trip_mode string, trips_pickup long, fare_amount double")
    rows = M.pivot_modes(M.stack_facts([a, b])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.trips_pickup_yellow == 3 and r.fare_amount_yellow == 9.0 and r.trips_pickup_green is None


def test_master_laws(spark, sf_dir):
    m = MP.zone_date_master(spark, sf_dir)
    assert tuple(m.columns) == M.MASTER_COLUMNS
    facts = T.trip_facts_clean(spark, sf_dir)
    n_pairs = facts.select("date", "taxi_zone_id").distinct().count()
    assert m.count() == n_pairs
    total = sum(F.coalesce(F.col(f"trips_pickup_{x}"), F.lit(0)) for x in ("fhv", "green", "hvfhv", "yellow"))
    assert m.agg(F.sum(total)).first()[0] == facts.agg(F.sum("trips_pickup")).first()[0]
    assert m.where(F.col("trips_pickup_yellow") == 0).count() == 0


def _close(a, b):
    ra = sorted(a.collect(), key=lambda r: (r.date, r.taxi_zone_id))
    rb = sorted(b.collect(), key=lambda r: (r.date, r.taxi_zone_id))
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(u))
            else:
                assert u == v
    return True


def test_fractional_zone_id_fails(spark):
    import pytest

    df = spark.createDataFrame([("2025-01-01", 7.5, "yellow", 1)], "date string, taxi_zone_id double, trip_mode string, trips_pickup long")
    with pytest.raises(Exception):
        M.conform_facts(df).collect()


def test_poi_feature_laws(spark, sf_dir):
    f = P.poi_zone_features(spark, sf_dir)
    audit = P.spatial_join_audit(spark, sf_dir).first()
    cats = sum(F.col(f"poi_count_{c}") for c in CATEGORIES)
    assert f.where(cats != F.col("poi_count_total")).count() == 0
    assert f.agg(F.sum("poi_count_total")).first()[0] == audit.pairs_after
    assert P.poi_unmatched_report(spark, sf_dir).count() + audit.matched_pois == audit.pois_before
    ex = f.where(F.col("poi_name_examples") != "").select("poi_name_examples").collect()
    for r in ex:
        names = r.poi_name_examples.split("; ")
        assert len(names) <= 10 and names == sorted(names, key=lambda s: s.encode("utf-8"))


def test_dedup_keeps_smallest_id_with_its_own_values(spark):
    # Made-up catalogue entries: one place written three ways, unnamed twins and unlocatable rows.
    rows = [
        (5, " Café X ", "POINT (-73.9 40.7)", "Museum"),
        (3, "café x", "POINT (-73.90000001 40.7)", "Park"),
        (4, "CAFÉ X!", "POINT (-73.9 40.7)", None),
        (9, None, "POINT (-73.9 40.7)", None),
        (8, "", "POINT (-73.9 40.7)", None),
        (7, "Other", "POINT EMPTY", None),
        (6, "Far", "POINT (-75 40.7)", None),
    ]
    df = spark.createDataFrame(rows, "place_id long, feature_name string, the_geom string, FACI_DOM string")
    out = {r.place_id: r for r in PO.prepared_pois(df, point_col="the_geom").collect()}
    assert set(out) == {3, 8}
    assert out[3].poi_category == "park_recreation" and out[3].longitude == -73.90000001


def test_the_first_coordinate_column_counts(spark):
    from citymesh.operators.poi import resolve_coordinates

    row = spark.sql("select 40.7D lat, 1D latitude, -74.0D lng, 2D lon").transform(resolve_coordinates)
    # The result's own names replace columns of the same name.
    assert tuple(row.select("latitude", "longitude").first()) == (40.7, -74.0)
