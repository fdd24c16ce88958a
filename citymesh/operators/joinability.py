"""Which columns of different tables share values, and how far one contains the other."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns that one 64-bit number can mark.
MARKS = 63


def typed_value(c: Column, dtype: T.DataType) -> Column:
    """A text that two values share if they are equal: numbers by value, timestamps by calendar day, text exactly.

    Null and NaN give null, and so do types that are neither number, text, truth value nor time.
    """
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        # Only whole numbers that a double can't hold keep their own digits.
        double = c.cast("double")
        return F.concat(F.lit("n"), F.when(double.cast("decimal(38, 0)") == c, double.cast("string")).otherwise(c.cast("string")))
    if isinstance(dtype, T.NumericType):
        # Adding 0 turns -0.0 into 0.0.
        value = c.cast("double") + F.lit(0.0)
        return F.when(~F.isnan(value), F.concat(F.lit("n"), value.cast("string")))
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.concat(F.lit("d"), c.cast("date").cast("string"))
    if isinstance(dtype, (T.StringType, T.BooleanType)):
        return F.concat(F.lit("s" if isinstance(dtype, T.StringType) else "b"), c.cast("string"))
    return F.lit(None).cast("string")


def joinable_pairs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per pair of columns of different tables with a common value.

    (table_a, column_a, table_b, column_b, distinct_a, distinct_b, common_values, containment),
    the table with the smaller name first.  ``containment`` is the share of the
    common values in the column with fewer values.

    Every column has a bit.  One aggregation by value collects the bits of the
    columns that hold it, also before the shuffle, so repeated values cost
    nothing there.  Values with the same bits are then counted together, and
    only these few counts are spread over pairs.
    """
    names = [(table, f.name) for table in sorted(tables) for f in tables[table].schema.fields]
    numbers = range(-(-len(names) // MARKS))
    values = None
    for table, df in tables.items():
        cells = [
            F.struct(F.lit(names.index((table, f.name))).alias("column"), typed_value(F.col(f"`{f.name}`"), f.dataType).alias("value"))
            for f in df.schema.fields
        ]
        rows = df.select(F.inline(F.array(*cells))).where("value is not null")
        values = rows if values is None else values.union(rows)
    marks = [F.bit_or(F.expr(f"if(column div {MARKS} = {k}, shiftleft(1L, column % {MARKS}), 0L)")).alias(f"m{k}") for k in numbers]
    kinds = values.groupBy("value").agg(*marks).groupBy(*[f"m{k}" for k in numbers]).agg(F.count(F.lit(1)).alias("n"))
    held = F.expr(
        f"filter(sequence(0, {len(names) - 1}), c -> (shiftright(array({', '.join(f'm{k}' for k in numbers)})[c div {MARKS}], c % {MARKS}) & 1) = 1)"
    )
    kinds = kinds.select(held.alias("held"), "n")
    # A column paired with itself counts its own values.
    pairs = kinds.select("n", "held", F.explode("held").alias("a")).select("n", "a", F.explode(F.expr("filter(held, c -> c >= a)")).alias("b"))
    pairs = pairs.groupBy("a", "b").agg(F.sum("n").alias("common_values"))
    own = pairs.where("a = b")
    out = pairs.join(own.select("a", F.col("common_values").alias("distinct_a")), "a").join(
        own.select("b", F.col("common_values").alias("distinct_b")), "b"
    )
    table, column = (F.array(*[F.lit(name[i]) for name in names]) for i in (0, 1))
    return out.select(
        F.get(table, F.col("a")).alias("table_a"), F.get(column, F.col("a")).alias("column_a"),
        F.get(table, F.col("b")).alias("table_b"), F.get(column, F.col("b")).alias("column_b"),
        "distinct_a", "distinct_b", "common_values",
        (F.col("common_values") / F.least("distinct_a", "distinct_b")).alias("containment"),
    ).where("table_a <> table_b")
