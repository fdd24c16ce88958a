"""Points-of-interest exports delivered as CSV with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citymesh.functions.numeric import to_timestamp_ntz
from citymesh.sources.files import read_csv


def read_poi_csv(spark: SparkSession, path: str, name_col: str = "FEATURE NAME") -> DataFrame:
    """A POI export: text columns kept as written, ``place_id`` bigint, ``created_at`` timestamp.

    The name column (``FEATURE NAME`` by default, spaces allowed) becomes
    ``feature_name``; empty unquoted fields are null.
    """
    raw = read_csv(spark, path)
    cols = []
    for c in raw.columns:
        col = F.col(f"`{c}`")
        if c == "place_id":
            col = col.try_cast("bigint")
        elif c == "created_at":
            col = to_timestamp_ntz(col, raw.schema[c].dataType)
        cols.append(col.alias("feature_name" if c == name_col else c))
    return raw.select(*cols)
