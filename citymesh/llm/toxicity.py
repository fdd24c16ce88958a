"""Toxicity scores learned from document labels alone, by multiple-instance learning.

Labels say whether a document is toxic, not which sentence makes it so.  Each
sentence gets a probability from its words, and a document is toxic unless all
of its sentences are harmless: 1 - prod(1 - p), the noisy-or.  Fitting this to
the document labels also teaches which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citymesh.llm.decontamination import GAPS
from citymesh.llm.words import find_words, hash_words, mix, text_bytes
from citymesh.sources.tables import read_table

FEATURE_BITS = 18
STEM_BYTES = (4, 5)
# A feature is used if it occurs in more toxic texts than expected by this many standard deviations.
SIGNIFICANT = 3.5
ROWS_AT_ONCE = 500
STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


@dataclass(frozen=True)
class SentenceModel:
    """A weight per hashed word and the log-odds of a sentence without known words."""

    weights: np.ndarray
    bias: float


def _sentences(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Features with the sentence of each, and the row, start and end of each sentence.

    The features are the words and their first few bytes, which inflected and
    compound forms have in common.  A sentence ends at a full stop, exclamation or question mark or line
    break; only those with a word count.  Offsets are bytes within the row.
    """
    data, rows = text_bytes(texts)
    starts, ends = find_words(data, rows, GAPS)
    forms = [ends, *(np.minimum(ends, starts + n) for n in STEM_BYTES)]
    hashes = np.concatenate([mix(hash_words(data, starts, e) + np.uint64(k)) for k, e in enumerate(forms)])
    feature = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    row = np.searchsorted(rows, starts, side="right") - 1
    stops = np.concatenate(([0], np.cumsum(STOPS[data])))[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (row[1:] != row[:-1]) | (stops[1:] != stops[:-1])
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:], [len(starts)]))[: len(first)] - 1
    own = row[first]
    return feature, np.tile(np.cumsum(new) - 1, len(forms)), own, starts[first] - rows[own], ends[last] - rows[own]


def _log_harmless(model_sum: np.ndarray) -> np.ndarray:
    """log(1 - p) of sentences with these log-odds."""
    return -np.logaddexp(0, model_sum)


def _telling(feature: np.ndarray, label: np.ndarray, share: float) -> np.ndarray:
    """Which features are significantly frequent in toxic texts; given once per text that has them."""
    texts = np.bincount(feature, minlength=1 << FEATURE_BITS)
    toxic = np.bincount(feature, label, minlength=1 << FEATURE_BITS)
    return toxic - share * texts > SIGNIFICANT * np.sqrt(share * (1 - share) * texts)


def fit(texts: list[str], toxic: list[int], rounds: int = 200, rate: float = 0.1, decay: float = 1e-5) -> SentenceModel:
    """Maximum likelihood of the noisy-or by gradient steps (Adam) over all given texts."""
    label = np.array(toxic, float)
    rows, cells, pairs, sentences = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    for at in range(0, len(texts), ROWS_AT_ONCE):
        feature, sentence, row, *_ = _sentences(pa.array(texts[at : at + ROWS_AT_ONCE], pa.string()))
        # A feature counts once in a sentence and once in a text.
        cells.append(np.unique(((sentence + sentences) << FEATURE_BITS) + feature))
        pairs.append(np.unique(((row[sentence] + at) << FEATURE_BITS) + feature))
        rows.append(row + at)
        sentences += len(row)
    row, cell, pair = np.concatenate(rows), np.concatenate(cells), np.concatenate(pairs)
    known = (1 << FEATURE_BITS) - 1
    telling = _telling(pair & known, label[pair >> FEATURE_BITS], label.mean() if len(label) else 0.0)
    cell = cell[telling[cell & known]]
    sentence, feature = cell >> FEATURE_BITS, cell & known
    names, feature = np.unique(feature, return_inverse=True)
    w = np.zeros(len(names) + 1)
    w[-1] = -5.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, rounds + 1):
        z = w[-1] + np.bincount(sentence, w[feature], minlength=len(row))
        p = 1 / (1 + np.exp(-z))
        harmless = np.bincount(row, _log_harmless(z), minlength=len(label))
        # Slopes of -log(1 - h) for toxic and -log(h) for other texts, h = prod(1 - p).
        pull = np.where(label == 1, -1 / np.clip(np.expm1(np.minimum(-harmless, 700)), 1e-9, None), 1.0)
        slope = pull[row] * p
        g = np.append(np.bincount(feature, slope[sentence], minlength=len(names)), slope.sum()) / max(len(label), 1)
        g[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        w -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[names] = w[:-1]
    return SentenceModel(weights, float(w[-1]))


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", per_class: int = 2000, seed: int = 7
) -> SentenceModel:
    """Fit a model on about ``per_class`` texts of each label, or all if there are fewer.

    They are chosen by a hash of the ids in ``labels``; only their texts are
    read from ``docs``.  Rows without a label or text are left out.  Without
    any row the model knows no words and finds every text harmless.
    """
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).where("id is not null and label in (0, 1)")
    counts = dict(known.groupBy("label").count().collect())
    share = F.when(F.col("label") == 1, per_class / max(counts.get(1, 0), 1)).otherwise(per_class / max(counts.get(0, 0), 1))
    chosen = known.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < share * (1 << 30))
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where("text is not null")
    sample = sorted(texts.join(F.broadcast(chosen), "id").select("id", "text", "label").collect())
    return fit([r["text"] for r in sample], [r["label"] for r in sample])


def score(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, sentences) per row: the text's probability to be toxic and its offending sentences.

    ``sentences`` lists those with a probability of at least a half, with their
    character offsets.  A null or empty text scores 0.  Repeated rows each get
    a row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                n = part.num_rows
                feature, sentence, row, start, end = _sentences(part["text"])
                cells = np.unique(sentence * (1 << FEATURE_BITS) + feature)
                each = known.weights[cells & ((1 << FEATURE_BITS) - 1)]
                z = known.bias + np.bincount(cells >> FEATURE_BITS, each, minlength=len(row))
                total = -np.expm1(np.bincount(row, _log_harmless(z), minlength=n))
                found: list[list[dict]] = [[] for _ in range(n)]
                for i in np.flatnonzero(z >= 0):
                    raw = part["text"][int(row[i])].as_py().encode()
                    a = len(raw[: start[i]].decode())
                    b = a + len(raw[start[i] : end[i]].decode())
                    found[row[i]].append({"start": a, "end": b, "score": float(1 / (1 + np.exp(-z[i])))})
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(total), pa.array(found, spans)], ["id", "score", "sentences"])

    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    more = T.StructType.fromDDL("score double, sentences array<struct<start: int, end: int, score: double>>")
    return texts.mapInArrow(run, T.StructType([texts.schema["id"], *more])).withColumnRenamed("id", id_col)


def held_out() -> Column:
    """Whether a document is kept from training, so that its score can be judged."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document by a model trained on the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = train(docs, labels.where(~held_out()))
    return score(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences",
    )
