"""Keeping the facts and the master current as monthly trip files arrive.

A (mode, file_month) batch is turned into *partial* facts (counts, sums
and non-null counts per date, zone and mode), stored in partitions of its
own.  A re-delivered batch overwrites them, so it replaces rather than
adds to its earlier contribution.  The facts of every month that a batch
touches are then rebuilt from the stored partials of all batches (never
from trip rows), and the master from the facts, month by month.

All waiting deliveries are merged together: one job for their partials and
one for the touched months.  Each store keeps a ledger of the deliveries
it holds, written last.  Every step before it can be repeated, so a run
stopped anywhere continues on restart, and a master that missed a merge
catches up with its next refresh.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citymesh.constants import MEAN_MEASURES, TARGET_YEAR
from citymesh.functions.numeric import month_text
from citymesh.operators import master as M
from citymesh.operators.trips import clean_trips, harmonize
from citymesh.sources.hadoop import list_names, path_exists

FACT_KEYS = ["date", "taxi_zone_id", "trip_mode"]
BATCH_PARTITIONS = ["trip_mode", "file_month", "month"]


class Delivery(NamedTuple):
    """One arrival of a monthly trip file; ``name`` is unique to the arrival."""

    name: str
    mode: str
    file_month: str
    trips: DataFrame


def partial_facts(clean: DataFrame) -> DataFrame:
    """Additive per-(date, zone, mode, file_month) aggregates from which facts are exact to rebuild."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in MEAN_MEASURES:
        aggs += [F.sum(m).alias(f"s_{m}"), F.count(m).alias(f"c_{m}")]
    return clean.groupBy("date", F.col("pickup_location_id").alias("taxi_zone_id"), "trip_mode", "file_month").agg(*aggs)


def facts_from_partials(partials: DataFrame) -> DataFrame:
    """Zone-date facts from partial aggregates of any number of batches."""
    aggs = [F.sum("n").cast("bigint").alias("trips_pickup")]
    for m in MEAN_MEASURES:
        c = F.sum(f"c_{m}")
        aggs.append(F.when(c > 0, F.sum(f"s_{m}") / c).alias(m))
    return partials.groupBy(*FACT_KEYS).agg(*aggs)


def _replace_partitions(df: DataFrame, path: str, cols: list[str], partitions: Iterable[tuple[str, ...]]) -> None:
    """Write ``df`` over its partitions and over ``partitions``, even those it has no rows for.

    A dynamic overwrite leaves partitions alone that get no row, so each of
    ``partitions`` gets a marker row without a date, which readers skip.
    """
    partitions = sorted(partitions)
    if partitions:
        markers = df.sparkSession.createDataFrame(partitions, ", ".join(f"{c} string" for c in cols))
        df = df.unionByName(markers, allowMissingColumns=True)
    df.repartition(*cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def _read_rows(spark: SparkSession, path: str, months: set[str] | None) -> DataFrame:
    """The table's rows of the given months (all when None), without marker rows."""
    df = spark.read.parquet(path).where(F.col("date").isNotNull())
    return df if months is None else df.where(F.col("month").isin(sorted(months)))


class Ledger:
    """The names of finished deliveries with the months each touched, one row per pair."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def entries(self) -> dict[str, set[str]]:
        """Months by delivery; as many rows as files have been delivered, a few months each."""
        out: dict[str, set[str]] = {}
        if path_exists(self.spark, self.path):
            for r in self.spark.read.schema("delivery string, month string").parquet(self.path).collect():
                out.setdefault(r.delivery, set()).update([r.month] if r.month else [])
        return out

    def add(self, entries: dict[str, set[str]]) -> None:
        rows = [(name, month) for name, months in entries.items() for month in (sorted(months) or [None])]
        if rows:
            self.spark.createDataFrame(rows, "delivery string, month string").coalesce(1).write.mode("append").parquet(self.path)


class MonthlyFactsStore:
    """Clean zone-date facts maintained by merging (mode, file_month) trip batches.

    Partials are partitioned by (mode, file_month, service month), so the
    months a batch touches are read from folder names, and the facts of a
    month are rebuilt from the partitions of that month alone.
    """

    def __init__(self, spark: SparkSession, root: str, year: int = TARGET_YEAR):
        self.spark = spark
        self.year = year
        self.contributions = f"{root.rstrip('/')}/contributions"
        self.facts_path = f"{root.rstrip('/')}/facts"
        self.ledger = Ledger(spark, f"{root.rstrip('/')}/merged")

    def _months_of(self, mode: str, file_month: str) -> set[str]:
        """Service months a stored batch reaches or once reached, from its partition folders (no job)."""
        folder = f"{self.contributions}/trip_mode={mode}/file_month={file_month}"
        return {n.split("=", 1)[1] for n in list_names(self.spark, folder) if n.startswith("month=")}

    def merge(self, deliveries: Sequence[Delivery]) -> set[str]:
        """Merge the deliveries not merged yet, in one pass; returns the months whose facts changed.

        Of several deliveries of one batch the last in order counts.
        """
        finished = self.ledger.entries()
        waiting = [d for d in deliveries if d.name not in finished]
        if not waiting:
            return set()
        batches = {(d.mode, d.file_month): d.trips for d in waiting}
        trips = [harmonize(df, mode).withColumn("file_month", F.lit(fm)) for (mode, fm), df in batches.items()]
        partials = partial_facts(clean_trips(reduce(DataFrame.unionByName, trips), self.year))
        earlier = [(*b, month) for b in batches for month in self._months_of(*b)]
        _replace_partitions(partials.withColumn("month", month_text(F.col("date"))), self.contributions, BATCH_PARTITIONS, earlier)

        touched = {b: self._months_of(*b) for b in batches}
        months = set().union(*touched.values())
        if months:
            facts = facts_from_partials(_read_rows(self.spark, self.contributions, months))
            _replace_partitions(facts.withColumn("month", month_text(F.col("date"))), self.facts_path, ["month"], [(m,) for m in months])
        self.ledger.add({d.name: touched[d.mode, d.file_month] for d in waiting})
        return months

    def facts(self, months: set[str] | None = None) -> DataFrame:
        """The current facts table, or its rows of the given service months (partition-pruned)."""
        return _read_rows(self.spark, self.facts_path, months).select(*FACT_KEYS, "trips_pickup", *MEAN_MEASURES)


class MasterStore:
    """The master table kept as month partitions, refreshed from a facts store."""

    def __init__(self, spark: SparkSession, root: str, features: DataFrame, weather: DataFrame,
                 max_zone_rows: int | None, max_weather_rows: int | None):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/master"
        self.ledger = Ledger(spark, f"{root.rstrip('/')}/refreshed")
        self.features = features
        self.weather = weather
        self.zb, self.wb = max_zone_rows, max_weather_rows

    def refresh(self, store: MonthlyFactsStore) -> set[str]:
        """Rewrite the months touched by deliveries that the master doesn't hold yet; returns them."""
        held = self.ledger.entries()
        missed = {name: months for name, months in store.ledger.entries().items() if name not in held}
        months = set().union(*missed.values())
        if months:
            wide = M.pivot_modes(M.stack_facts([store.facts(months)]))
            rows = M.join_dimensions(wide, self.features, self.weather, self.zb, self.wb)
            _replace_partitions(rows.withColumn("month", month_text(F.col("date"))), self.path, ["month"], [(m,) for m in months])
        self.ledger.add(missed)
        return months

    def table(self) -> DataFrame:
        return _read_rows(self.spark, self.path, None).select(*M.MASTER_COLUMNS)
