"""Landed weather feed responses: files each holding one JSON array of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citymesh.sources.tables import with_global_position

RECORD_KEYS = ("STATION", "DATE", "TMAX", "TMIN", "PRCP", "AWND", "SNOW")


def read_weather_responses(spark: SparkSession, path: str) -> DataFrame:
    """Every record of every response file with ``seq``, its delivery position.

    Each file is parsed whole (a response is one JSON array) and exploded
    with its array position, which is the record order within the file;
    values are kept as text and omitted keys read as null.
    """
    files = spark.read.option("wholetext", True).text(path).select(
        "value", F.col("_metadata.file_path").alias("_file")
    )
    recs = files.select("_file", F.posexplode(F.from_json("value", "array<map<string,string>>")).alias("_row", "r"))
    out = recs.select("_file", F.col("_row").cast("bigint"), *[F.col("r")[k].alias(k) for k in RECORD_KEYS])
    return with_global_position(out).drop("_file", "_row")
