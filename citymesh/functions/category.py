"""Keyword classification of points of interest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from citymesh.constants import CATEGORY_RULES, OTHER_CATEGORY


def category_text(columns: Sequence[Column]) -> Column:
    """Non-null values joined with " | " and lower-cased ("" when none)."""
    if not columns:
        return F.lit("")
    return F.lower(F.concat_ws(" | ", *[c.cast("string") for c in columns]))


def classify(text: Column, rules=CATEGORY_RULES, default: str = OTHER_CATEGORY) -> Column:
    """First category whose keyword occurs as a substring of ``text``."""
    out = None
    for name, keywords in rules:
        hit = None
        for kw in keywords:
            cond = text.contains(kw)
            hit = cond if hit is None else (hit | cond)
        out = F.when(hit, F.lit(name)) if out is None else out.when(hit, F.lit(name))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))
