"""How many spans of time are open at once, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citymesh.functions.clock import wall_seconds
from citymesh.session import checkpoint


def open_by_day(spans: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """(group, date, peak, peak_at, hours) for every day with a span open at some moment.

    A span is open from ``start``, included, to ``end``, excluded; one without
    both times, or that doesn't end after its start, never is.  ``peak_at`` is the
    earliest moment of the day with the most open spans and ``hours``
    their summed open time within the day.

    Starts and ends are counted per moment before they are put in order.  What is open at
    midnight follows from the days' totals, so a long span isn't copied to each of its days.
    """
    ends = spans.where(F.col(start) < F.col(end)).select(group, F.expr(f"stack(2, `{start}`, 1, `{end}`, -1) as (at, step)"))
    ends = ends.select(group, F.col("at").cast("timestamp_ntz").alias("at"), "step")
    # Read twice below, and far smaller than the spans: at most one row per group and moment.
    moments = checkpoint(ends.groupBy(group, F.to_date("at").alias("date"), "at").agg(F.sum("step").alias("step")))
    by_date = Window.partitionBy(group).orderBy("date")
    days = moments.groupBy(group, "date").agg(F.sum("step").alias("change"))
    days = days.withColumns({"left_open": F.sum("change").over(by_date), "next": F.lead("date").over(by_date)})
    idle = days.where("left_open > 0 and date_add(date, 1) < next").select(
        group, F.explode(F.expr("sequence(date_add(date, 1), date_sub(next, 1))")).alias("date"), F.col("left_open").alias("step")
    )
    midnight = days.select(group, "date", (F.col("left_open") - F.col("change")).alias("step")).union(idle)
    steps = moments.unionByName(midnight.withColumn("at", F.col("date").cast("timestamp_ntz")))
    # The frame takes in all steps of one moment together.
    by_time = Window.partitionBy(group, "date").orderBy("at")
    levels = steps.withColumns({"open": F.sum("step").over(by_time), "until": F.lead("at").over(by_time)})
    until = F.coalesce("until", F.date_add("date", 1).cast("timestamp_ntz"))
    return levels.groupBy(group, "date").agg(
        F.max("open").alias("peak"),
        F.min_by("at", F.struct(-F.col("open"), F.col("at"))).alias("peak_at"),
        (F.sum(F.col("open") * (wall_seconds(until) - wall_seconds(F.col("at")))) / 3600).alias("hours"),
    ).where("peak > 0")
