"""Quality rules for training text, run as a short-circuit cascade.

A text is kept if it breaks no rule.  The order of the rules does not change
this verdict but decides its cost: rules that reject much for little time go
first, so most bad texts never reach the dear ones.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citymesh.sources.tables import read_table

BLANK = "[\\\\x20\\\\x09-\\\\x0D]"
WORD_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A rule that rejects the texts for which its SQL condition on the column ``text`` holds."""

    name: str
    rejects: str


def _let(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


WORDS = f"filter(split(text, '{BLANK}+'), w -> w <> '')"
N_WORDS = f"size({WORDS})"
WORD_CHARS = f"length(regexp_replace(text, '{BLANK}+', ''))"
N_SYMBOLS = "regexp_count(text, '[#*$%&|<>]')"
LINES_WITH_WORDS = f"filter(split(text, '\\n'), x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]')"
N_LINES = f"size({LINES_WITH_WORDS})"
N_DUP_LINES = _let(LINES_WITH_WORDS, "rows", "size(rows) - size(array_distinct(rows))")


def _repeated_words(words: str, k: int = WORD_WINDOW) -> str:
    """SQL for the number of words inside ``k``-word windows that a text has twice or more.

    Windows are compared by 64-bit hashes.  Only texts with a repeated window
    sort them: equal windows are then neighbours, and each marks the words
    from its own position up to the next marked window.
    """
    window = ", ".join(f"h[i + {j}]" for j in range(k))
    hashes = f"transform(sequence(0, size(h) - {k}), i -> xxhash64({window}))"
    sorted_windows = "array_sort(transform(g, (x, i) -> struct(x as x, i as i)))"
    starts = (
        "array_sort(transform(filter(s, (e, i) -> (i > 0 and s[greatest(i, 1) - 1].x = e.x) "
        "or (i < size(s) - 1 and s[least(i + 1, size(s) - 1)].x = e.x)), e -> e.i))"
    )
    covered = f"aggregate(p, struct(0 as n, -{k} as last), (a, i) -> struct(a.n + least({k}, i - a.last) as n, i as last)).n"
    counted = _let(sorted_windows, "s", _let(starts, "p", covered))
    return (
        f"case when {N_WORDS} <= {k} then 0 else "
        + _let(f"transform({words}, w -> xxhash64(w))", "h",
               _let(hashes, "g", f"case when size(array_distinct(g)) = size(g) then 0 else {counted} end"))
        + " end"
    )


N_REPEAT_WORDS = _repeated_words(WORDS)

TOO_SHORT = Rule("too_short", f"{N_WORDS} < 10")
REPETITIVE = Rule("repetitive", f"100 * ({N_REPEAT_WORDS}) > 20 * {N_WORDS}")
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", f"5 * {N_SYMBOLS} > {N_WORDS}"),
    Rule("repeated_lines", f"2 * ({N_DUP_LINES}) > {N_LINES}"),
    Rule("shouting", f"2 * regexp_count(text, '[A-Z]') > {WORD_CHARS}"),
    Rule("long_words", f"{WORD_CHARS} > 40 * {N_WORDS}"),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], text_col: str = "text", sample_rows: int = 2000) -> list[Rule]:
    """The rules by falling number of rejected texts per second, measured on the first ``sample_rows`` rows.

    Each measurement reads only as many partitions as hold these rows, and
    only verdicts leave the tasks.  The sample sets nothing but the order.  An
    empty table leaves the order as it is.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    timed = []
    for rule in (Rule("nothing", "length(text) < 0"), *rules):
        seconds = []
        for _ in range(2):
            began = time.perf_counter()
            verdicts = texts.select(F.expr(rule.rejects).alias("rejected")).take(sample_rows)
            seconds.append(time.perf_counter() - began)
        timed.append((min(seconds), sum(v.rejected for v in verdicts)))
    idle = timed[0][0]
    gain = {rule: rejected / max(spent - idle, 1e-3) for rule, (spent, rejected) in zip(rules, timed[1:])}
    return sorted(rules, key=gain.get, reverse=True)


def cascade(rules: list[Rule]) -> Column:
    """Whether the column ``text`` passes all rules; a rule runs only on what the ones before it passed."""
    return F.expr("case " + " ".join(f"when {r.rejects} then false" for r in rules) + " else true end")


def keep_good_texts(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows whose text breaks no rule, with all their columns.

    A null, empty or blank text has no words and is rejected as too short.
    Every row is judged by itself, so repeated rows share their fate.
    """
    ordered = order_rules(docs, rules, text_col)
    judged = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return judged.where(cascade(ordered)).select("row.*")


def measure_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the measures behind the base rules and the verdict of the whole cascade.

    Returns (id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept).  A null text has no words, so all its measures are 0
    and it fails.  Other columns are ignored; an empty table gives no rows.
    """
    others = order_rules(docs, tuple(r for r in RULES if r not in (TOO_SHORT, REPETITIVE)), text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    measured = texts.select(
        "id",
        "text",
        F.expr(N_WORDS).cast("long").alias("n_words"),
        F.expr(WORD_CHARS).cast("long").alias("word_chars"),
        F.expr(N_SYMBOLS).cast("long").alias("n_symbols"),
        F.expr(N_DUP_LINES).cast("long").alias("n_dup_lines"),
        F.expr(N_REPEAT_WORDS).cast("long").alias("n_repeat_words"),
    ).withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    return measured.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", F.when(F.col("base_failed"), False).otherwise(cascade(others)).alias("kept"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return measure_quality(read_table(spark, data_dir, "documents"))
