"""Preparation of a document corpus: filter, clean, deduplicate, decontaminate and tokenise.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  All but the
last return the columns of the documents; each stage's result is stored, and
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citymesh.llm.byte_bpe import decode_ids, encode_texts
from citymesh.llm.decontamination import drop_contaminated
from citymesh.llm.near_duplicates import keep_one_per_group
from citymesh.llm.quality import keep_good_texts
from citymesh.llm.site_lines import drop_boilerplate_lines
from citymesh.session import fresh_dir
from citymesh.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return keep_good_texts(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out of the texts that recur all over their source."""
    return drop_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are benchmark text for a twentieth or more."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with a checksum of the bytes they decode to."""
    return decode_ids(encode_texts(docs)).selectExpr("doc_id", "n_tokens", "ids", "sha2(decoded, 256) as decoded_sha256")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the last one's stored result."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
