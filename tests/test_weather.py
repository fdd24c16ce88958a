import datetime as dt

from pyspark.sql import Row

from citymesh.operators import weather as W
from citymesh.plans import reference_sql as R
from citymesh.plans import weather as P
from compare import assert_same


def test_daily_weather_matches_sql(spark, sf_dir):
    assert_same(P.daily_weather(spark, sf_dir), sf_dir, R.DAILY_WEATHER_SQL)


def test_sanitize_and_flags_edge_cases(spark):
    # Made-up readings covering the sanitising and flag boundaries.
    rows = [
        (0, "S", "2025-03-01", "6.1", "0.6", "0.0", "1", "0"),
        (1, "S", "2025-03-02", "22.8", "7.2", "31.5", "1", "0"),
        (2, "S", "2025-03-03", "32.8", "21.7", "0.0", "1", "0"),
        (3, "S", "2025-03-04", "30", "24", "10", "1", "0"),
        (4, "S", "2025-03-05", "5", "9", "-1", "1", "0"),
        (5, "S", "2025-03-06", "n/a", "9", None, "1", "0"),
        (6, "S", "2025-03-07T00:00:00", " 1.5 ", "T", "M", "NaN", "-9999"),
        (7, "S", "2025-02-30", "1", "1", "1", "1", "1"),
        (8, "S", "07/03/2025", "1", "1", "1", "1", "1"),
        (9, "S", "2025-03-07", "1d", "0", "0", "", "1e1"),
    ]
    raw = spark.createDataFrame(rows, "seq long, STATION string, DATE string, TMAX string, TMIN string, PRCP string, AWND string, SNOW string")
    out = {r.seq: r for r in W.with_flags(W.sanitize(W.station_records(raw, "S", None, None))).collect()}
    assert set(out) == {0, 1, 2, 3, 4, 5, 6, 9}
    assert out[0].temp_avg == 3.3499999999999996 and (out[0].rainy_day, out[0].heavy_rain_day, out[0].pleasant_temp_day) == (0, 0, 0)
    assert out[1].temp_avg == 15.0 and (out[1].rainy_day, out[1].heavy_rain_day, out[1].pleasant_temp_day) == (1, 1, 1)
    assert out[2].temp_avg == 27.25 and out[2].pleasant_temp_day == 0
    assert out[3].temp_avg == 27.0 and (out[3].rainy_day, out[3].heavy_rain_day, out[3].pleasant_temp_day) == (1, 1, 1)
    assert out[4].tmax is None and out[4].tmin is None and out[4].prcp is None and out[4].rainy_day == 0
    assert out[5].tmax is None and out[5].tmin == 9.0 and out[5].temp_avg is None
    assert out[6].date == dt.date(2025, 3, 7) and out[6].tmax == 1.5 and out[6].tmin is None
    assert out[6].awnd is None and out[6].snow is None
    assert out[9].tmax is None and out[9].snow == 10.0 and out[9].awnd is None


def test_keep_last_takes_last_revision(spark):
    rows = [Row(seq=0, date=dt.date(2025, 1, 1), v=1.0), Row(seq=5, date=dt.date(2025, 1, 1), v=None), Row(seq=3, date=dt.date(2025, 1, 1), v=2.0)]
    out = W.keep_last(spark.createDataFrame(rows), ["date"]).collect()
    assert len(out) == 1 and out[0].v is None
