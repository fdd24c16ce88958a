"""Text cleaning of place names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citymesh.functions.numeric import WS_CLASS, strip_ws


def display_name(c: Column) -> Column:
    """The name with white space stripped from both ends; null stays null."""
    return strip_ws(c.cast("string"))


def normalize_name(c: Column) -> Column:
    """Normalised name used to recognise one place written differently.

    Null becomes ""; the text is stripped, lower-cased, every character
    that is not a letter, digit, underscore or white space is deleted and
    each run of white space becomes one space.  There is deliberately no
    second strip, so "Park !" gives "park ".
    """
    t = F.lower(strip_ws(F.coalesce(c.cast("string"), F.lit(""))))
    t = F.regexp_replace(t, rf"[^\p{{L}}\p{{N}}_\t-\r\x1c-\x1f\x85\p{{Z}}]", "")
    return F.regexp_replace(t, rf"{WS_CLASS}+", " ")
