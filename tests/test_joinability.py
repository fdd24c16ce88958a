import datetime as dt

from citymesh.operators.joinability import joinable_pairs
from citymesh.operators.master import column_profile, columns_with_data
from citymesh.plans.joinability import joinable_column_pairs
from citymesh.plans.master import master_column_profile, zone_date_master
from citymesh.sources.tables import TRIP_TABLES, read_table


def test_values_match_by_kind_and_value(spark):
    nan = float("nan")
    day = dt.datetime(2025, 3, 1, 13, 5)
    a = spark.createDataFrame([(161, "x", day, "161"), (2**60 + 1, "X", day, None), (0, " x", None, "2025-03-01")], "i long, s string, t timestamp_ntz, u string")
    b = spark.createDataFrame([(161.0, dt.date(2025, 3, 1), "x"), (-0.0, None, "x"), (nan, None, None), (float(2**60), None, "y")], "d double, day date, s string")
    got = {(r.table_a, r.column_a, r.table_b, r.column_b): (r.distinct_a, r.distinct_b, r.common_values, r.containment) for r in joinable_pairs({"b": b, "a": a}).collect()}
    assert got == {("a", "i", "b", "d"): (3, 3, 2, 2 / 3), ("a", "t", "b", "day"): (1, 1, 1, 1.0), ("a", "s", "b", "s"): (3, 2, 1, 0.5)}
    assert joinable_pairs({"a": a, "b": b.limit(0)}).count() == 0


def _value(v, dates):
    if v is None or v != v:
        return None
    if dates:
        text = v[:10]
        if v not in (text, f"{text}T00:00:00"):
            return None
        try:
            return dt.date.fromisoformat(text) if len(text) == 10 else None
        except ValueError:
            return None
    return v.date() if isinstance(v, dt.datetime) else v


def test_survey_equals_sets_of_values(spark, data_root):
    d = f"{data_root}/sf0.001"
    columns = {}
    for t in (*TRIP_TABLES.values(), "poi_places", "taxi_zones", "weather_records"):
        df = read_table(spark, d, t)
        rows = df.collect()
        for i, c in enumerate(df.columns):
            columns[t, c] = {_value(r[i], c == "DATE") for r in rows} - {None}
    want = {}
    for (t, c), one in columns.items():
        for (u, e), other in columns.items():
            if t < u and one & other:
                common = len(one & other)
                want[t, c, u, e] = (len(one), len(other), common, common / min(len(one), len(other)))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in joinable_column_pairs(spark, d).collect()}
    assert got == want


def test_profile_of_the_master_leaves_out_columns_without_data(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows = {r.column_name: r for r in master_column_profile(spark, d).collect()}
    assert "fare_amount_fhv" not in rows and "trips_pickup_fhv" in rows and "poi_name_examples" in rows
    assert [r.position for r in rows.values()] == list(range(1, len(rows) + 1))
    master = zone_date_master(spark, d).collect()
    for name, r in rows.items():
        values = [m[name] for m in master if m[name] is not None]
        assert (r.row_count, r.null_rows) == (len(master), len(master) - len(values))
        if values and name not in ("date", "poi_name_examples"):
            assert abs(r.min_value - min(values)) < 1e-9 and abs(r.max_value - max(values)) < 1e-9
        else:
            assert r.min_value is None and r.max_value is None


def test_empty_columns_of_an_empty_master(spark):
    master = spark.createDataFrame([], "date date, trips_pickup_fhv long, poi_count_other long, tmax double")
    assert columns_with_data(master, master) == ["date", "tmax"]
    assert [tuple(r) for r in column_profile(master.select("tmax")).collect()] == [("tmax", 1, 0, 0, None, None)]
