import datetime as dt

from pyspark.sql import functions as F

from citymesh.operators.master import pivot_modes, stack_facts
from citymesh.plans import jobs
from citymesh.plans import poi as P
from citymesh.plans import trips as T
from citymesh.plans.master import zone_date_master
from citymesh.plans.weather import daily_weather
from citymesh.session import fresh_dir
from citymesh.sources.hadoop import list_names, rename
from citymesh.sources.tables import read_trip_tables
from compare import rows_of_spark


def _land_months(spark, d, out):
    for mode, df in read_trip_tables(spark, d).items():
        stage = f"{out}/_stage_{mode}"
        df.withColumn("_fm", F.col("file_month")).write.partitionBy("_fm").parquet(stage)
        for name in list_names(spark, stage):
            if name.startswith("_fm=") and name != "_fm=2025-06":
                rename(spark, f"{stage}/{name}", f"{out}/{mode}_tripdata_{name[4:]}.parquet")


def test_trip_facts_job_reads_months_and_skips_missing(spark, data_root):
    d = f"{data_root}/sf0.001"
    raw, out = fresh_dir(spark, "test-raw"), fresh_dir(spark, "test-facts")
    _land_months(spark, d, raw)
    audit = jobs.trip_facts_job(spark, raw, out)
    facts = spark.read.parquet(*[f"{out}/{m}_zone_date_2025.parquet" for m in ("yellow", "green", "fhv", "hvfhv")])
    # June files are withheld; the rest must equal the table-based facts without them.
    h = T.harmonized_trips(spark, d).where(F.col("file_month").between("2025-01", "2025-12") & (F.col("file_month") != "2025-06"))
    from citymesh.operators import trips as TR

    want = TR.zone_date_facts(TR.clean_trips(h))
    cols = ["date", "taxi_zone_id", "trip_mode", "trips_pickup", "trip_distance", "fare_amount", "total_amount"]
    assert rows_of_spark(facts.select(*cols)) == rows_of_spark(want.select(*cols))
    assert {r.trip_mode for r in audit.collect()} == {"yellow", "green", "fhv", "hvfhv"}


def _facts(spark, rows):
    return spark.createDataFrame(
        [(dt.date(2025, 1, d), zone, mode, n, 1.0, 2.0, 3.0) for d, zone, mode, n in rows],
        "date date, taxi_zone_id long, trip_mode string, trips_pickup long, trip_distance double, "
        "fare_amount double, total_amount double",
    )


def test_rerun_replaces_a_mode_that_has_no_facts_left(spark):
    out = fresh_dir(spark, "test-facts")
    modes = ("yellow", "green")
    jobs.write_facts_per_mode(_facts(spark, [(1, 5, "yellow", 2), (1, 5, "green", 3)]), out, 2025, modes)
    paths = jobs.write_facts_per_mode(_facts(spark, [(1, 5, "yellow", 4)]), out, 2025, modes)
    assert [spark.read.parquet(p).count() for p in paths] == [1, 0]


def test_master_takes_the_facts_of_single_modes(spark, data_root):
    d = f"{data_root}/sf0.001"
    out = fresh_dir(spark, "test-master")
    paths = jobs.write_facts_per_mode(T.trip_facts_clean(spark, d), out, 2025)
    P.poi_zone_features(spark, d).write.parquet(f"{out}/f.parquet")
    daily_weather(spark, d).write.parquet(f"{out}/w.parquet")
    jobs.master_job(spark, paths, f"{out}/f.parquet", f"{out}/w.parquet", f"{out}/m.parquet")
    assert rows_of_spark(spark.read.parquet(f"{out}/m.parquet")) == rows_of_spark(zone_date_master(spark, d))


def test_weather_job_reads_feed_responses(spark):
    out = fresh_dir(spark, "test-feed")
    # Made-up readings in degrees Fahrenheit.
    record = '[{"STATION": "S1", "DATE": "2025-03-01", "TMAX": "70", "TMIN": "60", "PRCP": "0.5"}]'
    spark.createDataFrame([(record,)], "value string").coalesce(1).write.text(f"{out}/responses")
    jobs.weather_job(spark, f"{out}/responses", f"{out}/w.parquet", "S1", heavy_rain=0.4, pleasant_min=59, pleasant_max=77)
    (day,) = spark.read.parquet(f"{out}/w.parquet").collect()
    assert (day.temp_avg, day.heavy_rain_day, day.pleasant_temp_day) == (65.0, 1, 1)


def test_a_mode_without_files_keeps_its_facts(spark, tmp_path):
    raw, out = f"{tmp_path}/raw", f"{tmp_path}/facts"
    # Made-up trips of one mode each; the second delivery has no green file and only junk in the yellow one.
    day = "timestamp_ntz'2025-03-01 10:00:00'"
    yellow = spark.sql(f"select {day} tpep_pickup_datetime, {day} + interval 5 minutes tpep_dropoff_datetime, 5 PULocationID, 6 DOLocationID, 1D trip_distance, 9D fare_amount, 9D total_amount")
    green = yellow.withColumnsRenamed({"tpep_pickup_datetime": "lpep_pickup_datetime", "tpep_dropoff_datetime": "lpep_dropoff_datetime"})
    yellow.write.parquet(f"{raw}/1/yellow_tripdata_2025-03.parquet")
    green.write.parquet(f"{raw}/1/green_tripdata_2025-03.parquet")
    yellow.withColumn("PULocationID", F.lit(999)).write.parquet(f"{raw}/2/yellow_tripdata_2025-03.parquet")
    tables = [f"{out}/{m}_zone_date_2025.parquet" for m in ("yellow", "green")]
    counts = []
    for delivery in (1, 2):
        jobs.trip_facts_job(spark, f"{raw}/{delivery}", out, ["yellow", "green"])
        counts.append([spark.read.parquet(t).count() for t in tables])
    assert counts == [[1, 1], [0, 1]]
