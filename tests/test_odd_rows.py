"""Laws that must hold on the small copy of the tables with nulls, repeats and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from citymesh.plans import analytics, master, poi, trips, weather


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_cleaning_laws(spark, odd):
    audit = {r.trip_mode: r for r in trips.trip_clean_audit(spark, odd).collect()}
    q = {r[0]: r[1] for r in trips.trip_reject_quarantine(spark, odd).groupBy("trip_mode").count().collect()}
    f = {r[0]: r[1] for r in trips.trip_facts_clean(spark, odd).groupBy("trip_mode").agg(F.sum("trips_pickup")).collect()}
    for mode, a in audit.items():
        assert a.rows_after == f.get(mode, 0)
        assert a.rows_after + q.get(mode, 0) == a.rows_before
    d = {r.trip_mode: r for r in trips.trip_exact_dedup(spark, odd).collect()}
    assert all(r.rows - r.distinct_rows == r.removed for r in d.values())


def test_master_and_features_laws(spark, odd):
    m = master.zone_date_master(spark, odd)
    facts = trips.trip_facts_clean(spark, odd)
    assert m.count() == facts.select("date", "taxi_zone_id").distinct().count()
    assert m.select("date", "taxi_zone_id").distinct().count() == m.count()
    f = poi.poi_zone_features(spark, odd)
    audit = poi.spatial_join_audit(spark, odd).first()
    assert f.agg(F.sum("poi_count_total")).first()[0] == audit.pairs_after


def test_weather_one_row_per_date(spark, odd):
    w = weather.daily_weather(spark, odd)
    assert w.count() == w.select("date").distinct().count()
    assert w.where(F.col("rainy_day").isNull() | F.col("pleasant_temp_day").isNull()).count() == 0
    gaps = weather.weather_gap_report(spark, odd).count()
    assert gaps + w.count() == 365


def test_calendar_and_shares(spark, odd):
    assert analytics.zone_date_calendar_fill(spark, odd).count() == 365 * 263
    shares = analytics.mode_share_by_zone(spark, odd).groupBy("taxi_zone_id").agg(F.sum("share").alias("s"))
    assert shares.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
