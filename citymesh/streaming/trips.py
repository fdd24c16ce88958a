"""Streaming trip jobs: clean facts, hourly pickups, dedup, alerts, split and master.

Trips of the four feeds arrive as Parquet files in one landing folder per
mode.  Each mode is read as its own file stream with the feed's schema,
harmonised, and the four streams are unioned into one.  Every job keeps
its progress in a checkpoint folder, so a restart resumes without losing
or repeating rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citymesh.constants import MEAN_MEASURES, TARGET_YEAR
from citymesh.functions.clock import as_event_time, as_wall_clock
from citymesh.functions.numeric import month_text
from citymesh.operators import master as M
from citymesh.operators import trips as TR
from citymesh.streaming.sinks import append_batch, read_newest

FACT_KEYS = ["date", "taxi_zone_id", "trip_mode"]

# State on the executors' disks; a batch adds its changes to the checkpoint instead of a copy of all.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def raw_streams(spark: SparkSession, landing: Mapping[str, str], schemas: Mapping[str, T.StructType], files_per_trigger: int = 1) -> dict[str, DataFrame]:
    """One file stream per mode over its landing folder."""
    return {
        mode: spark.readStream.schema(schemas[mode]).option("maxFilesPerTrigger", files_per_trigger).parquet(path)
        for mode, path in landing.items()
    }


def harmonized_stream(streams: Mapping[str, DataFrame]) -> DataFrame:
    """The harmonised union of the mode streams."""
    return TR.harmonize_all(dict(streams))


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


@contextmanager
def _settings(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Set session options for the queries started inside, then put the former values back."""
    before = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def facts_stream(harmonized: DataFrame, year: int = TARGET_YEAR) -> DataFrame:
    """Running clean facts; Spark's state store keeps count, sums and counts per key."""
    return TR.zone_date_facts(TR.clean_trips(harmonized, year))


def publish_facts(harmonized: DataFrame, table: str, checkpoint: str, year: int = TARGET_YEAR) -> None:
    """Run the clean facts stream to the end of the available input, adding the changed rows of each batch."""
    agg = facts_stream(harmonized, year)

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.withColumn("month", month_text(F.col("date"))), table, batch_id, ["month"])

    _run(agg.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def read_facts(spark: SparkSession, table: str) -> DataFrame:
    """The current facts of a table that ``publish_facts`` or ``publish_master`` keeps."""
    return read_newest(spark, table, FACT_KEYS).select("date", "taxi_zone_id", "trip_mode", "trips_pickup", *MEAN_MEASURES)


def publish_hourly_pickups(harmonized: DataFrame, table: str, checkpoint: str, year: int = TARGET_YEAR) -> None:
    """Clean pickups per zone and clock hour; late rows update their hour whenever they arrive."""
    c = TR.clean_trips(harmonized, year)
    agg = c.groupBy(F.col("pickup_location_id").alias("taxi_zone_id"), F.window("pickup_datetime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    out = agg.select("taxi_zone_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips")

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.withColumn("month", month_text(F.col("window_start"))), table, batch_id, ["month"])

    _run(out.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def read_hourly_pickups(spark: SparkSession, table: str) -> DataFrame:
    """The current counts of a table that ``publish_hourly_pickups`` keeps."""
    return read_newest(spark, table, ["taxi_zone_id", "window_start"]).select("taxi_zone_id", "window_start", "window_end", "trips")


def publish_hourly_pickups_watermarked(
    harmonized: DataFrame, table: str, checkpoint: str, delay: str = "2 hours", year: int = TARGET_YEAR
) -> None:
    """Hourly pickups per zone emitted once per window after a ``delay`` event-time watermark.

    Trips arriving after the watermark passed their window are discarded;
    state of closed windows is dropped, so state stays bounded.
    """
    c = TR.clean_trips(harmonized, year).withColumn("_event", as_event_time(F.col("pickup_datetime")))
    agg = (
        c.withWatermark("_event", delay)
        .groupBy(F.col("pickup_location_id").alias("taxi_zone_id"), F.window("_event", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    out = agg.select(
        "taxi_zone_id",
        as_wall_clock(F.col("w.start")).alias("window_start"),
        as_wall_clock(F.col("w.end")).alias("window_end"),
        "trips",
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table, batch_id)

    _run(out.writeStream.outputMode("append").foreachBatch(sink), checkpoint)


def publish_deduplicated(streams: Mapping[str, DataFrame], table: str, checkpoint_root: str) -> None:
    """Let through the first of each set of exact copies per mode, into ``table`` by mode.

    Each mode's stream is deduplicated on all of its own columns; the
    state store remembers every distinct record seen (spread over the
    state partitions by key), which is what exact deduplication over an
    unbounded stream requires.  That state grows with the input, so new
    checkpoints keep it in RocksDB, on disk instead of the executors' heap.
    """
    for mode, s in streams.items():
        first = s.dropDuplicates()

        def sink(batch: DataFrame, batch_id: int, mode=mode) -> None:
            append_batch(batch, f"{table}/trip_mode={mode}", batch_id)

        with _settings(s.sparkSession, STATE_ON_DISK):
            _run(first.writeStream.outputMode("append").foreachBatch(sink), f"{checkpoint_root}/{mode}")


def publish_late_alerts(harmonized: DataFrame, table: str, checkpoint: str) -> None:
    """An alert row for every trip whose pickup month differs from its file's month."""
    late = harmonized.where(
        F.col("pickup_datetime").isNotNull() & (month_text(F.col("pickup_datetime")) != F.col("file_month"))
    ).select("trip_mode", "file_month", "pickup_datetime", "pickup_location_id")
    _run(late.writeStream.outputMode("append").format("parquet").option("path", table), checkpoint)


def publish_clean_and_quarantine(harmonized: DataFrame, clean_table: str, quarantine_table: str, checkpoint: str, year: int = TARGET_YEAR) -> None:
    """Route every arriving trip to the clean table or, with its reason, to the quarantine table."""
    tagged = harmonized.withColumn("reject_reason", TR.reject_reason(year))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Two writes from one micro-batch: keep it in memory for the second.
        b = batch.persist()
        do = F.col("dropoff_location_id")
        clean = b.where(F.col("reject_reason").isNull()).drop("reject_reason").withColumn(
            "dropoff_location_id", F.when(do.between(1, 263), do)
        )
        append_batch(clean.select(*TR.HARMONIZED_COLUMNS), clean_table, batch_id)
        append_batch(b.where(F.col("reject_reason").isNotNull()), quarantine_table, batch_id)
        b.unpersist()

    _run(tagged.writeStream.outputMode("append").foreachBatch(sink), checkpoint)


def publish_master(harmonized: DataFrame, facts_table: str, master_table: str, checkpoint: str,
                   features: DataFrame, weather: DataFrame, max_zone_rows: int | None, max_weather_rows: int | None,
                   year: int = TARGET_YEAR) -> None:
    """Keep the master current: add the changed facts, then rebuild and add the touched (date, zone) rows."""
    agg = facts_stream(harmonized, year)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The facts and the touched keys both come from the batch: compute it once.
        spark, batch = batch.sparkSession, batch.persist()
        append_batch(batch.withColumn("month", month_text(F.col("date"))), facts_table, batch_id, ["month"])
        touched = batch.select("date", "taxi_zone_id").distinct()
        facts = read_facts(spark, facts_table).join(touched, ["date", "taxi_zone_id"], "left_semi")
        wide = M.pivot_modes(M.stack_facts([facts]))
        rows = M.join_dimensions(wide, features, weather, max_zone_rows, max_weather_rows)
        append_batch(rows.withColumn("month", month_text(F.col("date"))), master_table, batch_id, ["month"])
        batch.unpersist()

    _run(agg.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def read_master(spark: SparkSession, table: str) -> DataFrame:
    """The current master of a table that ``publish_master`` keeps."""
    return read_newest(spark, table, ["date", "taxi_zone_id"]).select(*M.MASTER_COLUMNS)
