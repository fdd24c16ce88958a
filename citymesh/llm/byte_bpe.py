"""Byte-level BPE encoding and decoding of whole texts, long ones spread over the cluster.

A long text is cut into overlapping chunks, and each chunk is split into
pre-tokens on its own.  A chunk may start inside a pre-token, but soon its
boundaries agree with those of the chunk before it, and from a common boundary
on they stay the same.  The text is stitched there, and the pieces between the
stitches are encoded independently: their ids together are those of the text.

Whole texts and their ids are large, so they reach Python a few rows at a time
and not in Arrow batches, which hold thousands of rows on both sides.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citymesh.session import checkpoint
from citymesh.sources.tables import read_table

# The pattern that splits a text into pre-tokens for the public rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of a chunk, and of its overlap with the next one.
CHUNK = 1 << 15
OVERLAP = 1 << 10
# A boundary this close to a chunk's end may change with the text behind it.
UNSURE = 3


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@cache
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content, without special tokens."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


@cache
def token_bytes(ranks: bytes) -> np.ndarray:
    """The bytes of every token of a rank file's content, by id."""
    coder = encoding(ranks)
    return np.array([coder.decode_single_token_bytes(i) for i in range(coder.n_vocab)], object)


def encode_texts(
    docs: DataFrame,
    ranks_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = CHUNK,
    overlap: int = OVERLAP,
) -> DataFrame:
    """(id, n_tokens, ids) per row; ``ids`` holds little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids.  Repeated rows each get a row,
    null ids included; other columns are ignored.  The rank file is read where
    this function is called and sent to the tasks.
    """
    ranks = _share_ranks(docs.sparkSession, ranks_file)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    short = _encoded(texts.where(F.length("text") <= chunk), ranks)
    long = texts.where(F.length("text") > chunk).withColumn("key", F.sha2("text", 256))
    distinct = checkpoint(long.groupBy("key").agg(F.first("text").alias("text")))
    pieces = _encoded(_pieces(distinct, _stitches(distinct, chunk, overlap)), ranks)
    # The ids of one text come together, as the text itself did.
    whole = pieces.groupBy("id.key").agg(F.array_sort(F.collect_list(F.struct("id.start", F.hex("ids").alias("ids")))).alias("all"))
    whole = whole.select("key", F.unhex(F.array_join("all.ids", "")).alias("ids"))
    out = short.union(long.join(whole, "key").select("id", "ids"))
    return out.select(F.col("id").alias(id_col), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode_ids(encoded: DataFrame, ranks_file: str | None = None, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``: the raw bytes of each row's ids, one after another; null ids give null."""
    ranks = _share_ranks(encoded.sparkSession, ranks_file)

    def decode(ids: bytes | None) -> bytes | None:
        return None if ids is None else b"".join(token_bytes(ranks.value)[np.frombuffer(ids, "<u4")].tolist())

    return encoded.withColumn("decoded", F.udf(decode, T.BinaryType(), useArrow=False)(ids_col))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids and the bytes they decode to, as counts and checksums."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"))
    return decode_ids(encoded).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def _share_ranks(spark: SparkSession, path: str | None) -> Broadcast:
    with open(path or default_ranks(), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _encoded(texts: DataFrame, ranks: Broadcast) -> DataFrame:
    """(id, ids) of each text, encoded by itself."""

    def encode(text: str) -> bytes:
        return encoding(ranks.value).encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()

    # Spark repeats a deterministic function where its result is used again, as in decoding.
    once = F.udf(encode, T.BinaryType(), useArrow=False).asNondeterministic()
    return texts.select("id", once("text").alias("ids"))


def _stitches(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(key, stitches): per text, the first common boundary of each two neighbouring chunks, or null."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                text = text.as_py()
                for k, at in enumerate(range(0, len(text), chunk)):
                    yield pa.RecordBatch.from_pydict({"key": [key], "k": [k], "text": [text[at : at + chunk + overlap]]})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(SPLIT_PATTERN)
        for batch in batches:
            heads, tails = [], []
            for k, text in zip(batch["k"].to_pylist(), batch["text"].to_pylist()):
                ends = [m.end() for m in pattern.finditer(text)]
                # What follows can't change a pre-token that doesn't end in white space.
                sure = [e for e in ends if e <= len(text) - UNSURE and not text[e - 1].isspace()]
                heads.append([k * chunk + e for e in sure if e < overlap])
                tails.append([k * chunk + e for e in sure if e >= chunk])
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (heads, tails)]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["k"], *lists], ["key", "k", "head", "tail"])

    chunks = texts.mapInArrow(cut, "key string, k long, text string").repartition("key", "k")
    split_chunks = chunks.mapInArrow(split, "key string, k long, head array<long>, tail array<long>")
    before = F.lag("tail").over(Window.partitionBy("key").orderBy("k"))
    met = split_chunks.select("key", "k", F.array_min(F.array_intersect("head", before)).alias("at"))
    return met.where("k > 0").groupBy("key").agg(F.array_sort(F.collect_list(F.struct("k", "at"))).alias("stitches"))


def _pieces(texts: DataFrame, stitches: DataFrame) -> DataFrame:
    """(id, text): the pieces between the stitches, spread over the cluster; ``id`` is (key, start).

    Two chunks without a common boundary, as inside one endless word, may stay
    out of step; so the text from there on is one piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, found in zip(batch["key"].to_pylist(), batch["text"], batch["at"].to_pylist()):
                text = text.as_py()
                sure = found[: found.index(None)] if None in found else found
                for start, end in zip([0, *sure], [*sure, len(text)]):
                    yield pa.RecordBatch.from_pydict({"key": [key], "start": [start], "text": [text[start:end]]})

    rows = texts.join(stitches, "key").select("key", "text", F.col("stitches.at").alias("at"))
    pieces = rows.mapInArrow(cut, "key string, start long, text string").repartition("key", "start")
    return pieces.select(F.struct("key", "start").alias("id"), "text")
