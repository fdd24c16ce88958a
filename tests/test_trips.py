from pyspark.sql import functions as F

from citymesh.plans import reference_sql as R
from citymesh.plans import trips as P
from compare import assert_same


def test_trip_facts_clean_matches_sql(spark, sf_dir):
    assert_same(P.trip_facts_clean(spark, sf_dir), sf_dir, R.CLEAN_ZONE_DATE_FACTS_SQL)


def test_trip_facts_raw_matches_sql(spark, sf_dir):
    assert_same(P.trip_facts_raw(spark, sf_dir), sf_dir, R.RAW_ZONE_DATE_FACTS_SQL)


def test_cleaning_audit_matches_sql(spark, sf_dir):
    assert_same(P.trip_clean_audit(spark, sf_dir), sf_dir, R.CLEANING_AUDIT_SQL)


def test_late_trips_match_sql(spark, sf_dir):
    assert_same(P.late_trip_report(spark, sf_dir), sf_dir, R.LATE_TRIPS_SQL)


def test_audit_and_quarantine_laws(spark, sf_dir):
    h = P.harmonized_trips(spark, sf_dir)
    audit = {r.trip_mode: r for r in P.trip_clean_audit(spark, sf_dir).collect()}
    q = {r.trip_mode: r[1] for r in P.trip_reject_quarantine(spark, sf_dir).groupBy("trip_mode").count().collect()}
    facts = {r.trip_mode: r[1] for r in P.trip_facts_clean(spark, sf_dir).groupBy("trip_mode").agg(F.sum("trips_pickup")).collect()}
    total = {r.trip_mode: r[1] for r in h.groupBy("trip_mode").count().collect()}
    for mode, a in audit.items():
        assert a.rows_before == total[mode]
        assert a.rows_after == facts.get(mode, 0)
        assert a.rows_after + q.get(mode, 0) == a.rows_before
