"""Streaming weather: the latest cleaned record per station and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citymesh.constants import TARGET_YEAR
from citymesh.functions.numeric import month_text
from citymesh.operators import weather as W
from citymesh.streaming.sinks import append_batch, read_newest

DAILY_KEYS = ["station", "date"]


def weather_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """Feed records as they land, with ``seq``: arrival order (file time, file, row)."""
    s = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    arrival = F.struct(
        F.col("_metadata.file_modification_time").alias("t"),
        F.col("_metadata.file_path").alias("f"),
        F.col("_metadata.row_index").alias("r"),
    )
    return s.select("*", arrival.alias("seq"))


def publish_latest_daily(records: DataFrame, table: str, checkpoint: str, year: int = TARGET_YEAR) -> None:
    """Keep, per station and day of the year, the cleaned record that arrived last."""
    start, end = dt.date(year, 1, 1), dt.date(year, 12, 31)
    flagged = W.with_flags(W.sanitize(W.station_records(records, None, start, end)))
    cols = list(W.DAILY_COLUMNS)
    latest = flagged.groupBy(*DAILY_KEYS).agg(F.max_by(F.struct(*cols), "seq").alias("_last"))
    out = latest.select(*DAILY_KEYS, *[F.col(f"_last.{c}").alias(c) for c in cols])

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.withColumn("month", month_text(F.col("date"))), table, batch_id, ["month"])

    q = out.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    q.trigger(availableNow=True).start().awaitTermination()


def read_latest_daily(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of a table that ``publish_latest_daily`` keeps."""
    return read_newest(spark, table, DAILY_KEYS).select(*DAILY_KEYS, *W.DAILY_COLUMNS)
