import datetime as dt

import pytest

from citymesh.plans import analytics as A
from citymesh.plans import poi as P
from citymesh.plans import reference_sql as R
from citymesh.plans import trips as T
from citymesh.plans import weather as W
from compare import assert_same

CASES = [
    (A.zone_daily_total_trips, R.ZONE_DAILY_TOTALS_SQL),
    (A.mode_share_by_zone, R.MODE_SHARE_SQL),
    (A.od_flow_matrix, R.OD_FLOWS_SQL),
    (A.trip_duration_percentiles, R.DURATION_PERCENTILES_SQL),
    (A.hourly_pickup_profile, R.HOURLY_PROFILE_SQL),
    (A.zone_month_trend, R.ZONE_MONTH_TREND_SQL),
    (A.daily_citywide_summary, R.DAILY_CITYWIDE_SQL),
    (A.top_zones_per_day, R.TOP_ZONES_SQL),
    (A.od_travel_time_median, R.OD_MEDIAN_SQL),
    (A.zone_date_calendar_fill, R.CALENDAR_FILL_SQL),
    (A.congestion_fee_by_zone_month, R.CONGESTION_FEES_SQL),
    (W.weather_gap_report, R.WEATHER_GAPS_SQL),
    (P.poi_category_classify, R.POI_CATEGORIES_SQL),
    (T.late_trip_report, R.LATE_TRIPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sf_dir, sql)


def test_rolling_window_against_brute_force(spark, sf_dir):
    grid = {(r.date, r.taxi_zone_id): r.trips_total for r in A.zone_date_calendar_fill(spark, sf_dir).collect()}
    import datetime as dt

    rows = A.rolling_7day_zone_trips(spark, sf_dir).collect()
    assert len(rows) == 365 * 263
    for r in rows[:: 997]:
        days = [r.date - dt.timedelta(days=i) for i in range(7) if (r.date - dt.timedelta(days=i)).year == 2025]
        assert r.window_days == len(days)
        assert r.rolling_7d == sum(grid[(d, r.taxi_zone_id)] for d in days)


def test_regression_against_numpy(spark, sf_dir):
    import numpy as np

    rows = A.daily_citywide_summary(spark, sf_dir).where("rainy_day IS NOT NULL").collect()
    wx = {r.date: r.heavy_rain_day for r in W.daily_weather(spark, sf_dir).collect()}
    X = np.array([[1.0, r.rainy_day, wx[r.date], r.pleasant_temp_day, 1.0 if r.date.weekday() >= 5 else 0.0] for r in rows])
    y = np.array([float(r.trips_total) for r in rows])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    got = {r.term: r.coefficient for r in A.demand_weather_regression(spark, sf_dir).collect()}
    for t, b in zip(["intercept", "rainy_day", "heavy_rain_day", "pleasant_temp_day", "weekend"], beta):
        assert abs(got[t] - b) <= 1e-6 * max(1.0, abs(b))
    r2 = 1 - ((y - X @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert abs(got["r_squared"] - r2) < 1e-9


def test_rain_effect_matches_zero_filled_means(spark, sf_dir):
    per = {(r.date, r.taxi_zone_id): r.trips for r in A.zone_daily_total_trips(spark, sf_dir).collect()}
    wx = {r.date: r.rainy_day for r in W.daily_weather(spark, sf_dir).collect()}
    out = {r.taxi_zone_id: r for r in A.rainy_day_demand_effect(spark, sf_dir).collect()}
    zones = {z for _, z in per}
    assert set(out) == zones
    z = sorted(zones)[0]
    rainy = [per.get((d, z), 0) for d, f in wx.items() if f == 1]
    dry = [per.get((d, z), 0) for d, f in wx.items() if f == 0]
    assert out[z].rainy_days == len(rainy) and out[z].dry_days == len(dry)
    assert abs(out[z].mean_rainy - sum(rainy) / len(rainy)) < 1e-9
    assert abs(out[z].mean_dry - sum(dry) / len(dry)) < 1e-9


MORE = [
    (T.trip_defects_by_file_month, R.DEFECTS_BY_FILE_MONTH_SQL),
    (T.fhv_base_monthly_volume, R.FHV_BASE_VOLUME_SQL),
    (T.hvfhv_driver_pay_share, R.HVFHV_PAY_SHARE_SQL),
    (T.fare_per_mile_by_mode_month, R.FARE_PER_MILE_SQL),
    (W.weather_station_records, R.STATION_RECORDS_SQL),
    (W.weather_sanitize, R.WEATHER_SANITIZED_SQL),
    (W.weather_flags, R.WEATHER_FLAGS_SQL),
    (W.weather_all_stations_daily, R.ALL_STATIONS_DAILY_SQL),
    (T.trip_reject_quarantine, R.REJECTED_TRIPS_SQL),
    (T.trip_exact_dedup, R.EXACT_COPIES_SQL),
    (T.trip_schema_harmonize, R.HARMONIZED_ROWS_SQL),
    (T.trip_clean_rows, R.CLEAN_ROWS_SQL),
    (P.zone_polygon_load, R.ZONE_SHAPES_SQL),
    (A.borough_daily_trips, R.BOROUGH_DAILY_SQL),
    (A.weekday_zone_profile, R.WEEKDAY_PROFILE_SQL),
    (A.zone_day_demand_anomalies, R.DEMAND_ANOMALIES_SQL),
    (P.poi_coordinate_resolve, R.POI_COORDINATES_SQL),
    (T.zone_month_revenue, R.ZONE_MONTH_REVENUE_SQL),
    (A.od_borough_matrix, R.BOROUGH_FLOWS_SQL),
    (W.weather_station_agreement, R.STATION_AGREEMENT_SQL),
]


@pytest.mark.parametrize("query,sql", MORE, ids=[q.__name__ for q, _ in MORE])
def test_more_queries_match_reference_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sf_dir, sql)


def test_trips_of_zones_without_a_borough_keep_their_means(spark):
    days = [dt.date(2025, 1, d) for d in (1, 2, 3)]
    weather = spark.createDataFrame(list(zip(days, (1, 0, 0))), "date date, flag int")
    trips = spark.createDataFrame([(None, days[0], 6), (None, days[1], 4), ("A", days[2], 2)], "borough string, date date, trips long")
    got = {r.borough: (r._on_mean, r._off_mean) for r in A._flag_effect(trips, "borough", weather, "flag").collect()}
    assert got == {None: (6.0, 2.0), "A": (0.0, 1.0)}
