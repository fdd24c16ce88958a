"""Contiguous shards of nearly equal size, cut from global prefix sums.

Documents are put in the order of their ids.  Every range of this order sums
up its sizes, the running totals of these few sums give each range its place
in the whole, and a document's shard follows from the bytes before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citymesh.session import checkpoint
from citymesh.sources.tables import read_table


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) per row: the shard and the place in it.

    A row's size is its text's UTF-8 bytes plus 1, a null text has none.  The
    row goes to the shard in which its middle byte falls, so a shard differs
    from an equal share by no more than one text.  Rows are ordered by id,
    then by the text's checksum; a null id comes first.  Other columns are
    ignored; an empty table gives no rows.  A text larger than a share may
    leave shards empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    # The ranges must stay the same in every later step, so they are stored.
    ranges = checkpoint(rows.repartitionByRange("id", "text_crc32").withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    totals = ranges.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    bases = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("first_byte"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_row"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy("id", "text_crc32", "size")
    placed = ranges.withColumns(
        {
            "end": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)),
            "row": F.row_number().over(inside),
        }
    ).join(F.broadcast(bases), "part")
    middle = F.expr(f"(2 * (first_byte + end) - size) * cast({shards} as decimal(20)) / (2 * all_bytes)")
    placed = placed.select(
        "id", "size", "text_crc32",
        F.least(F.floor(middle).cast("int"), F.lit(shards - 1)).alias("shard"),
        (F.col("first_row") + F.col("row") - 1).alias("row"),
    )
    placed = checkpoint(placed)
    starts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(starts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write all columns as Parquet, one folder ``shard=N`` per shard; ids must be unique."""
    places = assign_shards(docs, shards, id_col, text_col).select(F.col(id_col).alias("_id"), "shard")
    docs.join(places, F.col(id_col).eqNullSafe(F.col("_id"))).drop("_id").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
