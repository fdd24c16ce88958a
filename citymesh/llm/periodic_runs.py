"""Periodic runs of words in texts, found on a grammar of the repeated phrases.

A run is a stretch that repeats its first ``period`` words at least once more
and that no neighbouring word continues.  Loops of generated text, lists
printed twice and pasted passages show up as runs.

1. Re-Pair: adjacent symbols are replaced by a new symbol again and again,
   the most frequent pairs first, until each text is one symbol.  A phrase that
   recurs is derived from the same symbol.
2. A run that isn't inside one half of a symbol crosses the boundary of its two
   halves.  These runs are searched for once a symbol, however often it occurs.
3. They are carried over to every place that the symbol derives.  A piece cut
   off at the edge of a symbol lies in the whole run, which a larger symbol
   has found, and is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citymesh.llm.words import slices

# In a run of this many words at least six consecutive words recur, whatever its period.
LEAST_WORDS = 12
GRAM = 6
SLICE_BYTES = 4 << 20
# Pairs of equal words examined together.
PAIRS_AT_ONCE = 1 << 21

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _names(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """Level k names every stretch of 2**k words; equal stretches and no others share a name."""
    n, names = len(codes), [codes]
    while 2 << (len(names) - 1) <= longest:
        half, last = 1 << (len(names) - 1), names[-1].astype(np.int64)
        pairs = last[: n - 2 * half + 1] * (last.max() + 1) + last[half : n - half + 1]
        # Stretches beyond the end have names of their own, below 0.
        level = -1 - np.arange(n, dtype=np.int32)
        level[: len(pairs)] = np.unique(pairs, return_inverse=True)[1]
        names.append(level)
    return names


def _common(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are equal, forwards (1) or backwards (-1, both excluded)."""
    n, total = len(names[0]), np.zeros(len(a), np.int64)
    for k in range(len(names) - 1, -1, -1):
        size = 1 << k
        i, j = (a + total, b + total) if step > 0 else (a - total - size, b - total - size)
        inside = (i >= 0) & (j < n)
        total += size * (inside & (names[k][np.where(inside, i, 0)] == names[k][np.where(inside, j, 1)]))
    return total


def _crossing(names: list[np.ndarray], order: np.ndarray, keys: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """(node, start, end, period) of the runs across the boundary of each symbol, which is (low, boundary, high).

    A run with this boundary inside holds the word at the boundary once more, a period before or after it.
    """
    low, middle, high = nodes.T
    n, word = len(order), names[0][middle].astype(np.int64)
    first, last = np.searchsorted(keys, word * n + low), np.searchsorted(keys, word * n + high)
    ends = np.cumsum(last - first)
    found = [np.empty((0, 4), np.int64)]
    for at in range(0, int(ends[-1]) if len(ends) else 0, PAIRS_AT_ONCE):
        place = np.arange(at, min(at + PAIRS_AT_ONCE, int(ends[-1])))
        node = np.searchsorted(ends, place, side="right")
        other = order[last[node] - (ends[node] - place)]
        a, b = np.minimum(other, middle[node]), np.maximum(other, middle[node])
        # Of the words around the boundary at least one more recurs at the same distance.
        near = (a != b) & ((names[0][a - 1] == names[0][b - 1]) | (names[0][a + 1] == names[0][b + 1]))
        node, a, b = node[near], a[near], b[near]
        period = b - a
        start = np.maximum(a - _common(names, a, b, -1), low[node])
        end = np.minimum(b + _common(names, a, b, 1), high[node])
        good = end - start >= np.maximum(LEAST_WORDS, 2 * period)
        found.append(_least_period(np.stack([node, start, end, period], 1)[good]))
    return _least_period(np.concatenate(found))


def _least_period(runs: np.ndarray) -> np.ndarray:
    """One row per (group, start, end), the one with the smallest period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    return runs[new]


def _chosen(pairs: np.ndarray, follows: np.ndarray, seed: int) -> np.ndarray:
    """Places of the pairs to replace: those more frequent than the pairs they overlap, none overlapping another.

    ``follows`` tells whether a pair overlaps the one before it.  In a row of equal pairs every other one is taken.
    """
    _, kind, count = np.unique(pairs, return_inverse=True, return_counts=True)
    tie = np.random.default_rng(seed).permutation(len(count))
    rank = (count * len(count) + tie)[kind]
    new = np.ones(len(pairs), bool)
    new[1:] = ~follows[1:] | (rank[1:] != rank[:-1])
    block = np.flatnonzero(new)
    last = np.append(block[1:], len(pairs)) - 1
    before = np.where(follows[block], rank[block - 1], -1)
    after = np.where(np.append(follows[1:], False)[last], rank[np.minimum(last + 1, len(pairs) - 1)], -1)
    best = (rank[block] > before) & (rank[block] > after)
    number = np.cumsum(new) - 1
    return np.flatnonzero(best[number] & ((np.arange(len(pairs)) - block[number]) % 2 == 0))


def find_runs(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """(start, end, period) of all runs, by start and period.

    ``codes`` holds the words of all texts as numbers from 0, each text followed
    by a number of its own; ``rows`` are the offsets of the texts, the end included.
    """
    n = len(codes)
    if n < LEAST_WORDS:
        return np.empty((0, 3), np.int64)
    names = _names(codes, int(np.diff(rows).max()))
    order = np.argsort(codes, kind="stable")
    keys = codes[order].astype(np.int64) * n + order
    recurs = np.maximum.accumulate(_before(codes))
    text_end = np.zeros(n, bool)
    text_end[rows[1:] - 1] = True

    symbol, at = codes.astype(np.int64), np.append(np.arange(n), n)
    known, known_symbol, symbols = np.empty(0, np.int64), np.empty(0, np.int64), int(codes.max()) + 1
    found, limit, turn = [np.empty((0, 3), np.int64)], np.int64(codes.max() + 2 * n), 0
    while True:
        stop = text_end[at[:-1]]
        left = np.flatnonzero(~stop[:-1] & ~stop[1:])
        if not len(left):
            break
        pairs = symbol[left] * limit + symbol[left + 1]
        picked = _chosen(pairs, np.diff(left, prepend=-2) == 1, turn)
        turn += 1
        left, pairs = left[picked], pairs[picked]
        rules, example, rule = np.unique(pairs, return_index=True, return_inverse=True)
        place = np.searchsorted(known, rules)
        old = np.zeros(len(rules), bool)
        old[place < len(known)] = known[place[place < len(known)]] == rules[place < len(known)]
        name = np.empty(len(rules), np.int64)
        name[old] = known_symbol[place[old]]
        name[~old] = symbols + np.arange((~old).sum())
        symbols += int((~old).sum())
        known, known_symbol = np.insert(known, place[~old], rules[~old]), np.insert(known_symbol, place[~old], name[~old])

        nodes = np.stack([at[left[example]], at[left[example] + 1], at[left[example] + 2]], 1)
        # Only a stretch in which six words recur can hold a run.
        open_ = np.flatnonzero((nodes[:, 2] - nodes[:, 0] >= LEAST_WORDS) & (recurs[nodes[:, 2] - GRAM] >= nodes[:, 0]))
        runs = _crossing(names, order, keys, nodes[open_])
        if len(runs):
            found.append(_everywhere(runs, open_, nodes, rule, at[left]))
        symbol[left] = name[rule]
        keep = np.ones(len(symbol), bool)
        keep[left + 1] = False
        symbol, at = symbol[keep], np.append(at[:-1][keep], n)
    return _maximal(np.concatenate(found))


def _before(codes: np.ndarray) -> np.ndarray:
    """Where the six words from each place on occurred last, or -1; never earlier than they did."""
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    grams = np.zeros(max(len(codes) - GRAM + 1, 0), np.uint64)
    for k in range(GRAM):
        grams = grams * np.uint64(0xD6E8FEB86659FD93) + mixed[k : k + len(grams)]
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    before = np.full(len(grams), -1)
    before[order[1:][same]] = order[:-1][same]
    return before


def _everywhere(runs, open_, nodes, rule, at) -> np.ndarray:
    """The runs of each symbol at every place where it was put."""
    node = open_[runs[:, 0]]
    order = np.argsort(rule, kind="stable")
    first = np.searchsorted(rule[order], np.arange(len(nodes) + 1))
    times = first[node + 1] - first[node]
    which = np.repeat(np.arange(len(runs)), times)
    place = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + first[node[which]]
    shift = at[order[place]] - nodes[node[which], 0]
    return np.stack([runs[which, 1] + shift, runs[which, 2] + shift, runs[which, 3]], 1)


def _maximal(runs: np.ndarray) -> np.ndarray:
    """Without the runs inside another of the same period."""
    start, end, period = runs.T
    runs = runs[np.lexsort((-end, start, period))]
    start, end, period = runs.T
    reach = np.maximum.accumulate(period * (1 << 40) + end)
    keep = np.ones(len(runs), bool)
    keep[1:] = (period[1:] != period[:-1]) | (end[1:] > reach[:-1] - period[1:] * (1 << 40))
    runs = runs[keep]
    runs = _least_period(np.column_stack([np.zeros(len(runs), np.int64), runs]))[:, 1:]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The text and the (start, end, period) of every run, as word numbers within the text."""
    sizes = np.array([len(w) for w in words])
    codes = pa.array([w for text in words for w in text], pa.large_binary()).dictionary_encode().indices.to_numpy()
    # A number of its own behind each text keeps texts apart.
    rows = np.concatenate(([0], np.cumsum(sizes + 1)))
    apart = np.full(rows[-1], -1, np.int32)
    inside = np.ones(rows[-1], bool)
    inside[rows[1:] - 1] = False
    apart[inside] = codes
    apart[~inside] = len(codes) + np.arange(len(words))
    # Texts in which no six words recur have no run.
    before = _before(apart)
    text = np.searchsorted(rows, np.arange(len(before)), side="right") - 1
    some = np.unique(text[before >= rows[text]])
    if not len(some):
        return np.empty(0, np.int64), np.empty((0, 3), np.int64)
    chosen = np.zeros(len(words), bool)
    chosen[some] = True
    _, part = np.unique(apart[np.repeat(chosen, sizes + 1)], return_inverse=True)
    part_rows = np.concatenate(([0], np.cumsum(sizes[some] + 1)))
    runs = find_runs(part.astype(np.int32), part_rows)
    which = np.searchsorted(part_rows, runs[:, 0], side="right") - 1
    runs[:, :2] -= part_rows[which][:, None]
    return some[which], runs


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, of each run only the first period."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its periodic runs and its text without the repeats: (id, runs, collapsed).

    Words are runs of characters other than ASCII white space and are compared
    exactly.  A run is a stretch of at least 12 words and two periods that
    can't be extended; ``runs`` gives its first word's number from 0, its
    length and its smallest period, by start and period.  ``collapsed`` keeps
    of each run the first period; its words are joined by single spaces.  A
    null, empty or blank text has no runs and collapses to an empty text.
    Repeated rows each get a row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            words = [(t or "").encode().split() for t in part["text"].to_pylist()]
            text, runs = _runs_of_texts(words)
            first = np.searchsorted(text, np.arange(len(words) + 1))
            collapsed = [_without_repeats(w, runs[a:b]) for w, a, b in zip(words, first[:-1], first[1:])]
            start, end, period = runs.T
            fields = pa.StructArray.from_arrays([pa.array(start), pa.array(end - start), pa.array(period)], fields=list(RUN))
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), fields)
            yield pa.RecordBatch.from_arrays([part["id"], lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    more = T.StructType.fromDDL("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return texts.mapInArrow(run, T.StructType([texts.schema["id"], *more])).withColumnRenamed("id", id_col)


def summarize_runs(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document the number of runs, its longest run and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period.  Without a run its four columns are null.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("longest", longest).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
