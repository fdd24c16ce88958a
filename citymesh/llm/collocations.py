"""Collocations: word sequences that occur far more often than their parts suggest, mined set by set.

The occurrences are kept as a stored relation: texts cut into lines (pieces)
of words in order, so neighbours in a line are adjacent positions of a piece.
For each length, merging every position with the next ones gives the phrases,
which Spark groups and counts.  The next relation keeps only the stretches in
which every phrase of this length is frequent; nothing else can be part of a
longer frequent phrase.

Most phrases are rare, so they are first counted by a short hash.  Texts of
phrases are grouped only where the count of their hash is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citymesh.llm.words import STEP, mix, slices
from citymesh.session import checkpoint, fresh_dir
from citymesh.sources.tables import read_table

# Bytes that end a piece become line breaks.  This byte occurs in no UTF-8 text and marks them among the words.
PIECES = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
BREAK = b"\xff"
SLICE_BYTES = 2 << 20
# Hashes of 40 bits stay apart well enough for the phrases of 100 TB.
HASH_SHIFT = 24
# Frequent hashes are looked up in a bitmap of this many bits (16 MB), however many there are.
# A phrase kept by a false match does no harm, as its own count is exact.
BITS = 1 << 27
PARTS = 32


def _words(texts: list[str | None]) -> tuple[list[bytes], np.ndarray, pa.Array]:
    """All words of the texts in order, each piece behind a BREAK, as numbers of a list of distinct words; BREAK is 0."""
    lines = "\n".join(t or "" for t in texts).encode().lower().translate(PIECES)
    words = [BREAK, *lines.replace(b"\n", b" " + BREAK + b" ").split(), BREAK]
    codes = pa.array(words, pa.large_binary()).dictionary_encode()
    return words, codes.indices.to_numpy().astype(np.int64), codes.dictionary


def _starts(codes: np.ndarray, width: int) -> np.ndarray:
    """Positions from which ``width`` words lie in one piece."""
    whole = codes[: max(len(codes) - width + 1, 0)] != 0
    for k in range(1, width):
        whole &= codes[k : k + len(whole)] != 0
    return np.flatnonzero(whole)


def _hashes(lang: str, codes: np.ndarray, distinct: pa.Array, at: np.ndarray, width: int) -> np.ndarray:
    """The hash of the phrase at each position."""
    start = lang.encode() + b"\n"
    each = np.array([xxhash.xxh64_intdigest(start + w, 42) for w in distinct.to_pylist()], np.uint64)
    out = each[codes[at]]
    for k in range(1, width):
        out = mix(out * STEP + each[codes[at + k]])
    return (out >> np.uint64(HASH_SHIFT)).astype(np.int64)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str | None]]]:
    for part in slices(batches, "text", SLICE_BYTES):
        texts: dict[str, list[str | None]] = {}
        for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
            texts.setdefault(lang, []).append(text)
        yield from texts.items()


def _counts(pieces: DataFrame, width: int, least: int) -> DataFrame:
    """(lang, phrase, n) of the phrases of ``width`` words that occur ``least`` times; "" counts all positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            words, codes, distinct = _words(texts)
            at = _starts(codes, width)
            phrase, first = codes[at], at
            for k in range(width):
                both = phrase * len(distinct) + codes[at + k] if k else phrase
                _, first, phrase = np.unique(both, return_index=True, return_inverse=True)
            names = [b"", *(b" ".join(words[i : i + width]) for i in at[first].tolist())]
            n = np.append(len(at), np.bincount(phrase, minlength=len(first)))
            columns = [pa.array([lang] * len(n), pa.string()), pa.array(names, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    found = pieces.mapInArrow(run, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def _frequent_hashes(pieces: DataFrame, width: int, least: int) -> DataFrame:
    """The hashes under which phrases of ``width`` words occur ``least`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            _, codes, distinct = _words(texts)
            hashes, n = np.unique(_hashes(lang, codes, distinct, _starts(codes, width), width), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(n)], ["hash", "n"])

    return pieces.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bit for every hash; the result has the same size for any number of them."""
    bit = F.col("hash") % BITS + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(BITS // 8, np.uint8)
    for row in parts.collect():
        size = len(row["bits"])
        out[(row["part"] - 1) * size : row["part"] * size] = np.frombuffer(row["bits"], np.uint8)
    return out


def _frequent_stretches(pieces: DataFrame, width: int, hashes: DataFrame) -> DataFrame:
    """The stretches in which every phrase of ``width`` words is frequent, as pieces; each such phrase is in one."""
    shared = pieces.sparkSession.sparkContext.broadcast(_bitmap(hashes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for lang, texts in _by_language(batches):
            words, codes, distinct = _words(texts)
            at = _starts(codes, width)
            bit = _hashes(lang, codes, distinct, at, width) % BITS
            good = np.zeros(len(codes) + 1, bool)
            good[at] = (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
            edges = np.flatnonzero(np.diff(good, prepend=False)).reshape(-1, 2)
            lines = b"\n".join([b" ".join(words[a : b + width - 1]) for a, b in edges.tolist()])
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([lines.decode()])], ["lang", "text"])

    return pieces.mapInArrow(run, "lang string, text string")


def frequent_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, longest: int = 5
) -> DataFrame:
    """(lang, phrase, words, n): how often each phrase of 1 to ``longest`` words occurs, if at least ``least`` times.

    The row with the empty phrase and 0 words has the number of all words of
    the language.  Each length's relation is stored in the shared work folder.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "phrases")
    pieces = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit("und")).alias("lang"), docs[text_col].alias("text"))
    counts = checkpoint(_counts(pieces, 1, least))
    out = counts.select("lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(1).alias("words"), "n")
    hashes = counts.where("phrase <> ''").select(
        F.shiftrightunsigned(F.xxhash64(F.concat_ws("\n", "lang", "phrase")), HASH_SHIFT).alias("hash")
    )
    for width in range(1, longest + 1):
        if width > 1:
            hashes = checkpoint(_frequent_hashes(pieces, width, least))
        _frequent_stretches(pieces, width, hashes).write.parquet(f"{folder}/{width}")
        pieces = spark.read.parquet(f"{folder}/{width}")
        if width > 1:
            counts = checkpoint(_counts(pieces, width, least).where("phrase <> ''"))
            out = out.union(counts.select("lang", "phrase", F.lit(width).alias("words"), "n"))
    return out


def _first_words(phrase: str, n: str) -> Column:
    return F.expr(f"substring_index({phrase}, ' ', {n})")


def score_collocations(phrases: DataFrame, top: int = 2000, absorbed_percent: int = 100) -> DataFrame:
    """The ``top`` collocations of each language: (lang, rank, phrase, a, l, r, n, score).

    Cutting a phrase that occurs ``a`` times into two parts that occur ``l``
    and ``r`` times among ``n`` words scores ``floor(1000 * a * n / (l * r))``; the cut with
    the lowest score counts, the first of equal ones.  A phrase is left out if
    a longer one around it occurs at least ``absorbed_percent`` as often.
    """
    totals = phrases.where("words = 0").select("lang", F.col("n").alias("total"))
    known = phrases.where("words > 0")
    candidates = known.where("words > 1").withColumnRenamed("n", "a")
    # A longer phrase holds one with a single word more, which is at least as frequent.
    longer = candidates.where("words > 2").select(
        "lang", "a", F.explode(F.array(_first_words("phrase", "words - 1"), F.expr("substring(phrase, instr(phrase, ' ') + 1)"))).alias("phrase")
    ).groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    candidates = candidates.join(longer, ["lang", "phrase"], "left").where(
        f"around is null or 100 * around < {absorbed_percent} * a"
    )
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.withColumn("left", _first_words("phrase", "cut")).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.join(totals, "lang")
    wide = {c: f"cast({c} as decimal(18, 0))" for c in ("a", "l", "r", "total")}
    score = F.expr(f"({wide['a']} * {wide['total']} * 1000) div ({wide['l']} * {wide['r']})")
    best = cuts.groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.first("total").alias("n"), F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")
    )
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # A language's phrases are first cut down in parts, so the last task ranks no more than PARTS * top of them.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    rows = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    rows = rows.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, longest: int = 5, top: int = 2000
) -> DataFrame:
    """The strongest collocations of each language, see ``score_collocations``.

    A-Z are lower-cased.  Pieces end at ``.,;:!?`` and line breaks, words at
    spaces and tabs; a phrase lies within one piece and overlapping occurrences
    all count.  Rows without a language form the language "und"; a null or empty
    text has no words, repeated rows count each, an empty table gives no rows,
    other columns are ignored.
    """
    return score_collocations(frequent_phrases(docs, text_col, lang_col, least, longest), top)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of 2 to 5 words in each language of the documents."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
