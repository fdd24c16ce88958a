import datetime as dt
import shutil
import time

from citymesh.operators import trips as TR
from citymesh.operators.features import FEATURE_COLUMNS
from citymesh.operators.weather import DAILY_COLUMNS
from citymesh.plans.incremental import Delivery, MasterStore, MonthlyFactsStore
from citymesh.session import fresh_dir
from citymesh.streaming import trips as ST

SCHEMA = "PULocationID int, DOLocationID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, fare_amount double, total_amount double, file_month string"


def _ts(d, h=8):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=d, hours=h)


def _rows():
    # Made-up yellow trips over three monthly files, with a late row, a repeat,
    # a NaN fare, an unknown zone and a reversed trip.
    return {
        "2025-01": [(1, 2, _ts(0), _ts(0, 9), 10.0, 12.0, "2025-01"), (1, 2, _ts(0), _ts(0, 9), 10.0, 12.0, "2025-01"),
                    (264, 2, _ts(1), _ts(1, 9), 5.0, 6.0, "2025-01"), (7, 300, _ts(2), _ts(2, 9), float("nan"), 4.0, "2025-01")],
        "2025-02": [(1, 3, _ts(40), _ts(40, 9), 8.0, 9.0, "2025-02"), (1, 2, _ts(0), _ts(0, 10), 6.0, 7.0, "2025-02"),
                    (9, 9, _ts(41, 10), _ts(41, 9), 1.0, 1.0, "2025-02")],
        "2025-03": [(5, 5, _ts(70), _ts(70, 9), 2.5, 3.0, "2025-03")],
    }


def _one_pass(spark, rows):
    df = spark.createDataFrame([r for rs in rows.values() for r in rs], SCHEMA)
    return TR.zone_date_facts(TR.clean_trips(TR.harmonize(df, "yellow")))


def _sorted(df):
    return sorted(tuple(r) for r in df.select("date", "taxi_zone_id", "trip_mode", "trips_pickup", "trip_distance", "fare_amount", "total_amount").collect())


def _delivery(spark, name, fm, rows):
    return Delivery(name, "yellow", fm, spark.createDataFrame(rows, SCHEMA))


def test_month_merge_with_redelivery_and_restart(spark):
    rows = _rows()
    root = fresh_dir(spark, "test-store")
    order = [("2025-02", "a1"), ("2025-01", "a2"), ("2025-02", "a3"), ("2025-03", "a4")]
    deliveries = [_delivery(spark, name, fm, rows[fm]) for fm, name in order]
    assert MonthlyFactsStore(spark, root).merge(deliveries[:2]) == {"2025-01", "2025-02"}
    # A new store object on the same folder resumes: finished deliveries are skipped.
    store = MonthlyFactsStore(spark, root)
    assert store.merge(deliveries[:2]) == set()
    for d in deliveries:
        store.merge([d])
    assert sorted(store.ledger.entries()) == ["a1", "a2", "a3", "a4"]
    assert _sorted(store.facts()) == _sorted(_one_pass(spark, rows))


def test_redelivery_reaching_fewer_months_replaces_old_contribution(spark):
    rows = _rows()
    store = MonthlyFactsStore(spark, fresh_dir(spark, "test-store-shrink"))
    store.merge([_delivery(spark, "b1", "2025-02", rows["2025-02"])])
    # The corrected delivery drops the late January row of the February file.
    corrected = [r for r in rows["2025-02"] if r[2].month == 2]
    store.merge([_delivery(spark, "b2", "2025-02", corrected)])
    want = _one_pass(spark, {"2025-02": corrected})
    assert _sorted(store.facts()) == _sorted(want)
    assert all(r.date.month == 2 for r in store.facts().collect())


def test_master_catches_up_after_a_stop_between_merge_and_refresh(spark):
    rows = _rows()
    root = fresh_dir(spark, "test-master-store")
    features = spark.createDataFrame([(1, 4, "Made-up Park", *[0] * 7)], ", ".join(
        f"{c} {'string' if c == 'poi_name_examples' else 'bigint'}" for c in ("taxi_zone_id", *FEATURE_COLUMNS)))
    weather = spark.createDataFrame([], ", ".join(["date date", *[f"{c} {'int' if c.endswith('_day') else 'double'}" for c in DAILY_COLUMNS]]))

    def stores():
        return MonthlyFactsStore(spark, root), MasterStore(spark, root, features, weather, None, None)

    facts, master = stores()
    facts.merge([_delivery(spark, "c1", "2025-01", rows["2025-01"])])
    assert master.refresh(facts) == {"2025-01"}
    facts.merge([_delivery(spark, "c2", "2025-02", rows["2025-02"])])
    # Stopped here: the facts hold the delivery and the master doesn't.
    facts, master = stores()
    assert facts.merge([_delivery(spark, "c2", "2025-02", rows["2025-02"]), _delivery(spark, "c3", "2025-03", rows["2025-03"])]) == {"2025-03"}
    assert master.refresh(facts) == {"2025-01", "2025-02", "2025-03"}
    assert master.refresh(facts) == set()
    want = {(r.date, r.taxi_zone_id): (r.trips_pickup, r.fare_amount) for r in _one_pass(spark, rows).collect()}
    got = {(r.date, r.taxi_zone_id): (r.trips_pickup_yellow, r.fare_amount_yellow) for r in master.table().collect()}
    assert got == want
    assert {r.poi_count_total for r in master.table().where("taxi_zone_id = 1").collect()} == {4}


def test_facts_stream_equals_batch_after_restart(spark):
    rows = _rows()
    root = fresh_dir(spark, "test-stream")
    landing = f"{root}/landing"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = int(time.time() * 1000) - 1_000_000

    def land(i, fm):
        p = f"{landing}/chunk-{i}"
        spark.createDataFrame(rows[fm], SCHEMA).coalesce(1).write.parquet(p)
        for st in jvm.org.apache.hadoop.fs.FileSystem.get(jvm.java.net.URI(p), conf).listStatus(jvm.org.apache.hadoop.fs.Path(p)):
            st.getPath().getFileSystem(conf).setTimes(st.getPath(), base + i * 1000, -1)

    schema = spark.createDataFrame([], SCHEMA).schema
    table, ck = f"{root}/facts", f"{root}/ck"

    def run():
        streams = {"yellow": spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(landing)}
        ST.publish_facts(ST.harmonized_stream(streams), table, ck)

    land(0, "2025-02")
    run()
    land(1, "2025-01")
    land(2, "2025-03")
    run()
    assert _sorted(ST.read_facts(spark, table)) == _sorted(_one_pass(spark, rows))


def test_dedup_keeps_its_growing_state_on_disk(spark, tmp_path):
    rows = _rows()
    landing, table, progress = f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/progress"
    before = {key: spark.conf.get(key, None) for key in ST.STATE_ON_DISK}
    for month in ("2025-01", "2025-02", "2025-01"):  # the last delivery repeats the first one
        df = spark.createDataFrame(rows[month], SCHEMA)
        df.coalesce(1).write.mode("append").parquet(landing)
        ST.publish_deduplicated(ST.raw_streams(spark, {"yellow": landing}, {"yellow": df.schema}), table, progress)
    assert spark.read.parquet(table).count() == 6
    assert "RocksDBStateStoreProvider" in (tmp_path / "progress/yellow/offsets/0").read_text()
    assert {key: spark.conf.get(key, None) for key in ST.STATE_ON_DISK} == before
