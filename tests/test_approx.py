import math
import shutil

from pyspark.sql import functions as F

from citymesh.functions.numeric import month_text
from citymesh.plans import analytics as A
from citymesh.plans import approx as X
from citymesh.plans import trips as T
from citymesh.sources.tables import TRIP_TABLES
from compare import rows_of_spark


def test_sample_is_reproducible_and_within_bounds(spark, sf_dir):
    a = X.stratified_trip_sample(spark, sf_dir)
    b = X.stratified_trip_sample(spark, sf_dir)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n = {(r.trip_mode, r.month): r["count"] for r in T.trip_clean_rows(spark, sf_dir).groupBy("trip_mode", month_text(F.col("date")).alias("month")).count().collect()}
    k = {(r.trip_mode, r.month): r["count"] for r in X.stratum_counts(a).collect()}
    for s, rows in n.items():
        assert abs(k.get(s, 0) - 0.01 * rows) <= 4 * math.sqrt(0.0099 * rows) + 1
    assert a.exceptAll(T.trip_clean_rows(spark, sf_dir).select(*a.columns)).count() == 0


def test_top_pairs_are_the_busiest(spark, sf_dir):
    od = A.od_flow_matrix(spark, sf_dir).groupBy("pickup_zone", "dropoff_zone").agg(F.sum("trips").alias("n"))
    want = od.orderBy(F.desc("n"), "pickup_zone", "dropoff_zone").limit(20).collect()
    got = X.approx_top_od_pairs(spark, sf_dir).orderBy("rank").collect()
    assert [(r.pickup_zone, r.dropoff_zone, r.est_trips) for r in got] == [(r.pickup_zone, r.dropoff_zone, r.n) for r in want]
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


def test_sample_of_a_copied_folder_is_the_same(spark, data_root, tmp_path):
    source, copy = f"{data_root}/sf0.001", str(tmp_path)
    for name in TRIP_TABLES.values():
        shutil.copyfile(f"{source}/{name}.parquet", f"{copy}/{name}.parquet")
    assert rows_of_spark(X.stratified_trip_sample(spark, source)) == rows_of_spark(X.stratified_trip_sample(spark, copy))


def test_sample_has_all_columns_of_the_clean_trips(spark, data_root):
    sample = X.stratified_trip_sample(spark, f"{data_root}/sf0.001")
    assert sample.columns == [
        "trip_mode", "file_month", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "date",
        "trip_distance", "fare_amount", "total_amount", "passenger_count", "trip_time", "base_passenger_fare", "tolls", "tips",
        "driver_pay", "congestion_surcharge", "cbd_congestion_fee",
    ]
