import datetime as dt
import json

from citymesh.plans import ingest
from citymesh.plans import master as MP
from citymesh.session import fresh_dir
from citymesh.sources.geojson import zone_layer_from_geojson
from citymesh.sources.weather_json import read_weather_responses


def test_csv_round_trip_keeps_nulls_empty_and_awkward_text(spark):
    # Made-up text with nulls, empty strings, quotes, line breaks, tabs and accents.
    rows = [(1, None, "plain"), (2, "", " padded "), (3, 'comma, "quote"\nnewline', "\ttab"), (4, "Café Olé", None)]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    back, pq = MP.round_trip(spark, df, fresh_dir(spark, "test-round-trip"), "id long, a string, b string")
    assert sorted(back.collect()) == sorted(df.collect())
    assert sorted(pq.collect()) == sorted(df.collect())


def test_geojson_feature_collection(spark):
    out = fresh_dir(spark, "test-geojson")
    fc = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"object_id": 1, "locationid": 5, "zone": "A", "borough": "B"},
             "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
            {"type": "Feature", "properties": {"object_id": 2, "locationid": 6, "zone": "C", "borough": "B"},
             "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}},
        ],
    }
    spark.createDataFrame([(json.dumps(fc),)], "value string").coalesce(1).write.text(out)
    z = zone_layer_from_geojson(spark, out)
    s = {r.object_id: r for r in ingest.Z.shape_summary(ingest.Z.load_zones(z)).collect()}
    assert s[1].taxi_zone_id == 5 and s[1].geometry_type == "Polygon" and s[1].vertex_count == 4
    assert s[2].polygon_count == 2 and s[2].ring_count == 2 and s[2].xmax == 6.0


def test_weather_responses_keep_file_order(spark):
    out = fresh_dir(spark, "test-weather-json")
    # Made-up feed records: a day delivered twice, then another day.
    recs = [
        {"STATION": "S", "DATE": "2025-01-02", "PRCP": "1"},
        {"STATION": "S", "DATE": "2025-01-02", "PRCP": "2", "TMAX": "5"},
        {"STATION": "S", "DATE": "2025-01-01"},
    ]
    spark.createDataFrame([(json.dumps(recs),)], "value string").coalesce(1).write.text(out)
    feed = read_weather_responses(spark, out)
    rows = sorted(feed.collect(), key=lambda r: r.seq)
    assert [r.PRCP for r in rows] == ["1", "2", None]
    daily = {r.date: r for r in ingest.W.daily_weather(feed, "S", dt.date(2025, 1, 1), dt.date(2025, 12, 31)).collect()}
    assert daily[dt.date(2025, 1, 2)].prcp == 2.0 and daily[dt.date(2025, 1, 1)].rainy_day == 0
