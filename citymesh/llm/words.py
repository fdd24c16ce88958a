"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

Every byte gets a random 64-bit value, and a word's hash is the sum of its
bytes' values times the powers of an odd number, so all words of a batch are
hashed with a few array operations.  Such sums are weak for long words of a
certain pattern, so long words are hashed one by one.  Letters A-Z count as
a-z.  Two different words or shingles share a hash with a probability of about
2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ROOT = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)
SLICE_BYTES = 1 << 20
LONG_WORD = 128


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20250101).integers(0, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


BYTE_VALUES = _byte_values()
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS = _powers(int(ROOT), SLICE_BYTES)
INVERSES = _powers(pow(int(ROOT), -1, 1 << 64), SLICE_BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value evenly over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets in them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in parts of about ``size`` bytes in a text column; a longer text is a part of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def find_words(data: np.ndarray, rows: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offset of every word: a run of bytes outside ``gaps`` within one row."""
    inside = np.concatenate(([False], ~gaps[data], [False]))
    first = np.zeros(len(data) + 1, bool)
    first[rows] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return starts, ends


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each word, given by its offsets in ascending order."""
    out = np.empty(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        at = starts[k]
        to = max(k + 1, int(np.searchsorted(ends, at + SLICE_BYTES, side="right")))
        size = int(ends[to - 1] - at)
        powers, inverses = (POWERS, INVERSES) if size <= SLICE_BYTES else (
            _powers(int(ROOT), size), _powers(pow(int(ROOT), -1, 1 << 64), size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data[at : at + size]] * powers[:size], out=sums[1:])
        b, e = starts[k:to] - at, ends[k:to] - at
        out[k:to] = (sums[e] - sums[b]) * inverses[b]
        k = to
    for k in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        out[k] = xxhash.xxh3_64_intdigest(data[starts[k] : ends[k]].tobytes().lower())
    return mix(out)


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``width``-word shingles.

    A row with fewer words has one shingle of all its words, a row without
    words has none.
    """
    data, rows = text_bytes(column)
    starts, ends = find_words(data, rows)
    words = hash_words(data, starts, ends)
    first = np.searchsorted(starts, rows)
    runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for j in range(width if len(runs) else 0):
        runs = runs * STEP + words[j : j + len(runs)]
    runs = mix(runs)
    short = _powers(int(STEP), width + 1)[1:]
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(runs[a : b - width + 1]))
        elif b > a:
            sets.append(mix(np.sum(words[a:b] * short[: b - a], keepdims=True)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
