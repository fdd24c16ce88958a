"""Token ids of a corpus as flat binary files for memory-mapped training input.

A folder holds, for each part of the corpus in the order of document ids:

* ``N.ids``: the token ids, unsigned 16- or 32-bit little-endian integers;
* ``N.offsets``: the place of each document's first id in ``N.ids`` and at last
  the number of ids, unsigned 64-bit integers;
* ``N.docs``: the document ids, signed 64-bit integers, the lowest one for null.

``index.json`` names the integer type and lists the parts with their documents,
their ids and their bases: the number of ids in all parts before.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citymesh.llm.words import find_words, hash_words, text_bytes
from citymesh.session import fresh_dir
from citymesh.sources.tables import read_table

END_ID = 1
NULL_ID = -(1 << 63)
ROWS_AT_ONCE = 2000
# Words whose ids a worker remembers before it starts anew.
KNOWN_WORDS = 2_000_000
READ_IDS = 1 << 22


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mounted(path: str) -> str:
    """The local path of a folder that the driver and all executors have mounted."""
    parts = urlparse(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"token files are memory-mapped and need a mounted folder, not {path}")
    return unquote(parts.path) if parts.scheme else path


class WordEncoder:
    """Encodes texts for a tokenizer that lower-cases and never joins what white space separates.

    Then a text's ids are those of its words in turn, so each distinct word is
    encoded once and remembered by its hash.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.first = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.array([len(f) for f in found], np.int64)
        first = len(self.ids) + np.cumsum(count) - count
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first = np.insert(self.first, at, first)
        self.count = np.insert(self.count, at, count)
        self.ids = np.concatenate([self.ids, *(np.array(f, np.uint32) for f in found)])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and the number of each text's ids."""
        data, rows = text_bytes(texts)
        starts, ends = find_words(data, rows)
        distinct, one, word = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[one[new]], ends[one[new]])])
        at = np.searchsorted(self.hashes, distinct)[word]
        count = self.count[at]
        ends_at = np.cumsum(count)
        place = np.arange(ends_at[-1] if len(count) else 0) + np.repeat(self.first[at] - ends_at + count, count)
        totals = np.concatenate(([0], ends_at))[np.searchsorted(starts, rows)]
        return self.ids[place], np.diff(totals)


class TextEncoder:
    """Encodes whole texts, for any tokenizer."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts.fill_null("").to_pylist(), add_special_tokens=False)
        ids = [np.array(e.ids, np.uint32) for e in found]
        return np.concatenate([np.empty(0, np.uint32), *ids]), np.array([len(i) for i in ids], np.int64)


@cache
def _encoder(tokenizer: str, by_word: bool) -> WordEncoder | TextEncoder:
    """One encoder per worker process, kept for its later tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer) if by_word else TextEncoder(tokenizer)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text, append ``end_id`` and write all ids in ascending order of document ids.

    ``folder`` must be new and mounted on the driver and all executors.
    ``by_word`` is for tokenizers that lower-case texts and drop white space,
    and much faster.  A null text has the end id only.  Rows with the same id
    are ordered by their texts; null ids come first.  An empty table makes an
    index without documents.  Each file appears whole under its final name, so
    repeated tasks replace it by the same content.
    """
    path = mounted(folder)
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        tokenizer = file.read()
    largest = max(Tokenizer.from_str(tokenizer).get_vocab_size() - 1, end_id)
    kind = "<u2" if largest < 1 << 16 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    os.makedirs(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value, by_word)
        task = TaskContext.get()
        part, names = task.partitionId(), ("ids", "offsets", "docs")
        own = {n: os.path.join(path, f".{part}.{task.taskAttemptId()}.{n}") for n in names}
        documents = total = 0
        with open(own["ids"], "wb") as ids, open(own["offsets"], "wb") as offsets, open(own["docs"], "wb") as keys:
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                    rows = batch.slice(at, ROWS_AT_ONCE)
                    found, counts = encode(rows["text"])
                    ids.write(np.insert(found, np.cumsum(counts), end_id).astype(kind).tobytes())
                    ends = total + np.cumsum(counts + 1)
                    offsets.write((ends - counts - 1).astype("<u8").tobytes())
                    keys.write(rows["id"].fill_null(NULL_ID).to_numpy().astype("<i8").tobytes())
                    documents, total = documents + len(counts), int(ends[-1])
            offsets.write(np.array([total], "<u8").tobytes())
        for name in names:
            os.replace(own[name], os.path.join(path, f"{part}.{name}"))
        yield pa.RecordBatch.from_pydict({"part": [part], "documents": [documents], "ids": [total]})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    # One row per part.
    parts = sorted(map(tuple, ordered.mapInArrow(write, "part long, documents long, ids long").collect()))
    bases = accumulate((ids for _, _, ids in parts), initial=0)
    index = [{"part": p, "documents": d, "ids": n, "base": b} for (p, d, n), b in zip(parts, bases)]
    with open(os.path.join(path, "index.json"), "w", encoding="utf-8") as file:
        json.dump({"type": kind, "parts": index}, file)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document of a folder of token files.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers, whatever the files hold.
    """
    path = mounted(folder)
    with open(os.path.join(path, "index.json"), encoding="utf-8") as file:
        index = json.load(file)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, base in zip(batch["part"].to_pylist(), batch["base"].to_pylist()):
                ids = np.memmap(os.path.join(path, f"{part}.ids"), index["type"], "r")
                offsets = np.memmap(os.path.join(path, f"{part}.offsets"), "<u8", "r").astype(np.int64)
                keys = np.memmap(os.path.join(path, f"{part}.docs"), "<i8", "r")
                a = 0
                while a < len(keys):
                    b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + READ_IDS, side="right")) - 1)
                    own = offsets[a : b + 1]
                    data = pa.py_buffer(ids[own[0] : own[-1]].astype("<u4").tobytes())
                    places = pa.py_buffer(((own - own[0]) * 4).astype(np.int32).tobytes())
                    found = keys[a:b].astype(np.int64)
                    columns = [
                        pa.array(found, mask=found == NULL_ID),
                        pa.array(base + own[:-1]),
                        pa.array(np.diff(own)),
                        pa.Array.from_buffers(pa.binary(), b - a, [None, places, data]),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
                    a = b

    parts = [(p["part"], p["base"]) for p in index["parts"] if p["documents"]]
    rows = spark.createDataFrame(parts, "part long, base long").repartition(max(1, len(parts)))
    return rows.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back: place, number and checksum of their ids."""
    folder = fresh_dir(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), folder, by_word=True)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
