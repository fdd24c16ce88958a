"""Reading the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from citymesh.constants import MODES

TRIP_TABLES = {mode: f"{mode}_trips" for mode in MODES}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``{name}.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trip_tables(spark: SparkSession, data_dir: str, modes=MODES) -> dict[str, DataFrame]:
    """The trip table of each mode, keyed by mode."""
    return {m: read_table(spark, data_dir, TRIP_TABLES[m]) for m in modes}


def read_in_row_order(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a Parquet table with ``_file`` and ``_row``, their delivery position.

    Delivery order is file path order, then row order inside the file.
    """
    df = spark.read.parquet(path)
    return df.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def with_global_position(df: DataFrame, name: str = "seq") -> DataFrame:
    """Add the 0-based position of each row in delivery order across files.

    Per-file row counts (one row per file) get running offsets; the small
    offsets table is broadcast back, so no task ever holds more than its
    own split.
    """
    counts = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return df.join(F.broadcast(offsets), "_file").withColumn(name, F.col("_offset") + F.col("_row")).drop("_offset")
