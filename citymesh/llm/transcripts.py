"""Speaker roles of plain transcripts, recovered by a hidden Markov model.

A transcript is text with one turn after another, most of them introduced by a
marker such as ``User:`` or ``[AI]``.  Markers vary, are missing at times, and
look-alikes occur inside turns.  Each line is therefore an observation (its
marker, length and ending), the hidden state is the speaker's role and whether
the line begins a turn, and the most likely path decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = re.compile(r"\s*(?:[#*>\[<|]+\s*)?([A-Za-z][A-Za-z0-9_ ]{0,19}?)\s*(?:[\]>|*]+\s*:?|:\s*\**)(?:\s+|$)")
TURNS = "array<struct<role: string, text: string>>"
SMOOTHING = 0.5


def _observe(line: str) -> tuple[str, str, str]:
    """The line's marker, length class and ending."""
    found = MARKER.match(line)
    words = line.count(" ") + 1 if line.strip() else 0
    ending = line.rstrip()[-1:]
    return (
        found[1].lower() if found else "",
        str(words.bit_length()),
        ending if ending in ("?", ".", "!", ":", "") else "other",
    )


@dataclass(frozen=True)
class SpeakerModel:
    """States are (role, begins a turn); all tables hold log probabilities."""

    states: list[tuple[str, bool]]
    start: np.ndarray
    steps: np.ndarray
    emissions: list[dict[str, np.ndarray]]
    unseen: list[np.ndarray]
    markers: frozenset[str]

    def roles(self, lines: list[str]) -> list[tuple[str, bool]]:
        """The most likely state of each line (Viterbi)."""
        seen = [_observe(line) for line in lines]
        odds = [sum(e.get(o, u) for e, o, u in zip(self.emissions, line, self.unseen)) for line in seen]
        best, back = self.start + odds[0], []
        for line in odds[1:]:
            paths = best[:, None] + self.steps
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + line
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return [self.states[i] for i in reversed(path)]

    def turns(self, transcript: str) -> list[dict[str, str]]:
        """Role and text of each turn, known markers removed."""
        lines = transcript.split("\n")
        turns: list[tuple[str, list[str]]] = []
        for line, (role, begins) in zip(lines, self.roles(lines)):
            if begins or not turns:
                found = MARKER.match(line)
                turns.append((role, [line[found.end() :] if found and found[1].lower() in self.markers else line]))
            else:
                turns[-1][1].append(line)
        return [{"role": role, "text": "\n".join(text).strip()} for role, text in turns]


def train(labelled: DataFrame, markers_col: str = "markers", turns_col: str = "turns") -> SpeakerModel:
    """Count states, steps and observations over all labelled transcripts.

    ``turns`` is an array of (role, text) and ``markers`` the text put before
    each of them.  Counting is distributed; only one sum per pair of states or
    state and observation comes back.  Markers seen once are left out.  An empty
    table gives a model that knows no roles.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter[tuple[str, str, str]] = Counter()
        for batch in batches:
            for turns, markers in zip(batch["turns"].to_pylist(), batch["markers"].to_pylist()):
                before = "start"
                for turn, marker in zip(turns or [], markers or []):
                    for i, line in enumerate(f"{marker or ''}{turn['text'] or ''}".split("\n")):
                        state = f"{int(i == 0)}{turn['role'] or ''}"
                        sums["step", before, state] += 1
                        for k, seen in enumerate(_observe(line)):
                            sums[f"{k}", state, seen] += 1
                        before = state
        kind, state, seen = zip(*sums) if sums else ((), (), ())
        columns = [pa.array(x, pa.string()) for x in (kind, state, seen)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(sums.values(), pa.int64())], ["kind", "state", "seen", "n"])

    rows = labelled.select(F.col(markers_col).alias("markers"), F.col(turns_col).cast(TURNS).alias("turns"))
    sums = rows.mapInArrow(count, "kind string, state string, seen string, n long").groupBy("kind", "state", "seen")
    counts = {(r["kind"], r["state"], r["seen"]): r["n"] for r in sums.agg(F.sum("n").alias("n")).where("n > 1").collect()}
    # Without labelled turns, every transcript is one turn without a role.
    names = sorted({seen for kind, _, seen in counts if kind == "step"}) or ["0"]

    def logs(kind: str, state: str, seen: list[str]) -> np.ndarray:
        n = np.array([counts.get((kind, state, s), 0) for s in seen]) + SMOOTHING
        return np.log(n / n.sum())

    emissions, unseen = [], []
    for k in ("0", "1", "2"):
        values = sorted({seen for kind, _, seen in counts if kind == k}) + ["\0"]
        table = np.array([logs(k, s, values) for s in names])
        emissions.append(dict(zip(values[:-1], table.T)))
        unseen.append(table[:, -1])
    markers = {m for m in emissions[0] if m and sum(counts.get(("0", s, m), 0) for s in names if s[0] == "1")
               > sum(counts.get(("0", s, m), 0) for s in names if s[0] == "0")}
    return SpeakerModel(
        [(s[1:], s[0] == "1") for s in names], logs("step", "start", names),
        np.array([logs("step", s, names) for s in names]), emissions, unseen, frozenset(markers),
    )


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel, id_col: str, text_col: str = "text") -> DataFrame:
    """(id, turns, rendered) per row: role and text of each turn, and all in one canonical form.

    ``rendered`` has ``<|role|>`` on a line of its own before each turn's text.
    A null or blank transcript has no turns and renders as an empty text.
    Repeated rows each get a row; other columns are ignored.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch["text"])
            turns = [shared.value.turns(t) if t and t.strip() else [] for t in texts]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(turns, kind)], ["id", "turns"])

    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    rows = transcripts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parsed = rows.mapInArrow(run, T.StructType([rows.schema["id"], *T.StructType.fromDDL(f"turns {TURNS}")]))
    rendered = F.expr("array_join(transform(turns, t -> concat('<|', t.role, '|>\\n', t.text)), '\\n')")
    return parsed.select(F.col("id").alias(id_col), "turns", rendered.alias("rendered"))
