"""Detection of benchmark questions and answers in training text.

One Aho-Corasick automaton holds every window of the benchmark's normalised
words.  A text is normalised to its words joined by single spaces and scanned
once; hits are mapped back to words and to offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from citymesh.llm.words import find_words, text_bytes
from citymesh.session import checkpoint
from citymesh.sources.tables import read_table

# Benchmark text that one automaton may hold; a larger benchmark is scanned for part by part.
AUTOMATON_BYTES = 16 << 20
ROWS_AT_ONCE = 500
WIDTH = 13

# Bytes that are no part of a word: ASCII other than digits and letters.
GAPS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
NORMAL = bytes(0x20 if GAPS[b] else b for b in range(256)).lower()

# The occurrences of earlier parts of a benchmark: ranges of word numbers and item ids.
EARLIER = "ranges array<struct<first: int, last: int>>, items array<string>"


def _windows(text: str, width: int) -> list[str]:
    """Every run of ``width`` words, or all words if there are fewer, with a space on both sides."""
    words = text.encode().translate(NORMAL).decode("latin-1").split(" ")
    words = [w for w in words if w]
    return [f" {' '.join(words[i : i + width])} " for i in range(max(1, len(words) - width + 1))] if words else []


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str | None, str], ...], width: int) -> ahocorasick.Automaton | None:
    """Maps each window to its number of words and the ids of the items that have it; kept for a worker's later tasks."""
    windows: dict[str, set[str | None]] = {}
    for item, text in items:
        for window in _windows(text, width):
            windows.setdefault(window, set()).add(item)
    if not windows:
        return None
    automaton = ahocorasick.Automaton()
    for window, ids in windows.items():
        automaton.add_word(window, (window.count(" ") - 1, frozenset(ids) - {None}))
    automaton.make_automaton()
    return automaton


def _occurrences(text: str, automaton: ahocorasick.Automaton | None) -> tuple[np.ndarray, set[str]]:
    """Which words of the text lie in occurrences, and the ids of the items that occur."""
    words = text.encode().translate(NORMAL).split()
    hit, items = np.zeros(len(words), bool), set()
    line = f" {b' '.join(words).decode('latin-1')} "
    found = list(automaton.iter(line)) if words and automaton else []
    if found:
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        for end, (_, (n, ids)) in zip(np.searchsorted(spaces, [end for end, _ in found]), found):
            hit[end - n : end] = True
            items |= ids
    return hit, items


def _ranges(hit: np.ndarray) -> np.ndarray:
    """(first, end) of each run of hit words."""
    return np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)


def _scan(docs: DataFrame, items: list[tuple[str | None, str]], width: int, text_of: Callable[[pa.RecordBatch], pa.Array], last: bool) -> DataFrame:
    """Search one part of the benchmark; the last part's scan also sums up what all parts found."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(items))
    earlier = "ranges" in docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value, width)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = text_of(part)
                results = []
                for i, text in enumerate(texts):
                    text = text.as_py() or ""
                    hit, ids = _occurrences(text, automaton)
                    if earlier:
                        for r in part["ranges"][i].as_py():
                            hit[r["first"] : r["last"]] = True
                        ids = ids.union(part["items"][i].as_py())
                    ranges = _ranges(hit)
                    if last:
                        results.append((len(hit), int(hit.sum()), sorted(ids), _spans(text, ranges) if len(ranges) else []))
                    else:
                        results.append(([{"first": a, "last": b} for a, b in ranges.tolist()], sorted(ids)))
                kept = [part[name] for name in passed]
                columns = [pa.array(c, t) for c, t in zip(zip(*results), types)]
                yield pa.RecordBatch.from_arrays([*kept, *columns], schema.names)

    passed = ["id"] if last else [c for c in docs.columns if c not in ("ranges", "items")]
    added = T.StructType.fromDDL("n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>" if last else EARLIER)
    types = [f.type for f in to_arrow_schema(added)]
    schema = T.StructType([*docs.select(*passed).schema, *added])
    return docs.mapInArrow(run, schema)


def _spans(text: str, ranges: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of the original text covered by ranges of words."""
    data, rows = text_bytes(pa.array([text]))
    starts, ends = find_words(data, rows, GAPS)
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return [{"start": int(characters[starts[a]]), "end": int(characters[ends[b - 1]])} for a, b in ranges]


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = WIDTH,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Where benchmark items occur in each text: (id, n_words, n_hit, items, spans).

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased.  An item occurs where ``width`` consecutive words of it do; an
    item of fewer words must occur whole, one without words never does.
    ``n_hit`` counts the words inside occurrences, ``items`` are the ids of the
    occurring items as sorted strings, ``spans`` the merged occurrences as
    character offsets.  Repeated items count once; an item with a null id makes
    hits but isn't listed.  A null or empty text has no words.  Repeated rows
    each get a row; other columns are ignored.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    items = benchmark.select(benchmark[item_col].cast("string").alias("item"), benchmark[item_text_col].alias("text"))
    return _find(rows, items, lambda part: part["text"], width, automaton_bytes).withColumnRenamed("id", id_col)


def _find(rows: DataFrame, items: DataFrame, text_of: Callable[[pa.RecordBatch], pa.Array], width: int, automaton_bytes: int) -> DataFrame:
    """Scan the rows for one part of the benchmark after the other; only one automaton is in a task's memory at a time."""
    items = items.where("text is not null")
    parts = max(1, ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / automaton_bytes))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).distinct().collect()
        rows = _scan(rows, [(r["item"], r["text"]) for r in own], width, text_of, last=part == parts - 1)
        rows = rows if part == parts - 1 else checkpoint(rows)
    return rows


def is_contaminated() -> Column:
    """Whether hit words are at least a twentieth of a text."""
    return F.expr("n_hit > 0 and 20 * n_hit >= n_words")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows whose text isn't contaminated, with all their columns.

    The row itself travels as the id of the scan, which reads the text from it.
    So repeated and null ids do no harm, and each text goes to Python once.
    """
    place = docs.columns.index(text_col)
    items = benchmark.select(benchmark["item_id"].cast("string").alias("item"), benchmark["text"].alias("text"))
    found = _find(docs.select(F.struct("*").alias("id")), items, lambda part: part["id"].field(place), WIDTH, AUTOMATON_BYTES)
    return found.where(~is_contaminated()).select("id.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it is benchmark text and which items it holds."""
    found = find_benchmark_text(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"), "spans",
    )
