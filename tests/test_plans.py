from citymesh.plans import master, poi, trips


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_facts_plan_one_exchange_and_pushed_filters(spark, sf_dir):
    df = trips.trip_facts_clean(spark, sf_dir)
    p = _plan(df)
    assert p.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    text = df._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in text or "GreaterThanOrEqual(tpep_pickup_datetime" in p


def test_master_has_no_python_and_broadcasts_dimensions(spark, sf_dir):
    p = _plan(master.zone_date_master(spark, sf_dir))
    assert "PythonUDF" not in p and "BatchEvalPython" not in p
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_scans_prune_columns(spark, sf_dir):
    p = _plan(poi.poi_zone_features(spark, sf_dir))
    scans = [line for line in p.splitlines() if "poi_places.parquet" in line]
    assert scans and all("created_at" not in line and "FACILITY_T" in line for line in scans)
    t = _plan(trips.trip_facts_clean(spark, sf_dir))
    yellow = [line for line in t.splitlines() if "yellow_trips.parquet" in line]
    assert yellow and all("VendorID" not in line and "tip_amount" not in line for line in yellow)
