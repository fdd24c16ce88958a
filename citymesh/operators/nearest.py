"""Distances between places in planar coordinates: nearest neighbours and places that lie together."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citymesh.operators.graph import connected_components
from citymesh.session import checkpoint


def _cell(value: str, size: float) -> Column:
    return F.floor(F.col(value) / size)


def _distance(a: str, b: str) -> Column:
    return F.sqrt((F.col(f"{a}.x") - F.col(f"{b}.x")) ** 2 + (F.col(f"{a}.y") - F.col(f"{b}.y")) ** 2)


def nearest(points: DataFrame, targets: DataFrame, cell: float | None = None) -> DataFrame:
    """(id, target_id, distance) for every point: its nearest target, of equally near ones the smallest id.

    Both tables have ``id``, ``x`` and ``y``.  A point is compared with the
    targets in its own and the eight cells around it.  A target found within
    one cell's width is certainly the nearest; the other points go on with
    cells twice as wide, until the cells span all targets.  The first width is
    one target a cell on average, or ``cell``; the result doesn't depend on it.
    Without any target the other two columns are null.
    """
    # Of targets at one position only the smallest id can be chosen.
    targets = checkpoint(targets.groupBy("x", "y").agg(F.min("id").alias("id")))
    everything = points.select("x", "y").union(targets.select("x", "y"))
    span = everything.agg((F.max("x") - F.min("x")).alias("x"), (F.max("y") - F.min("y")).alias("y")).first()
    n = targets.count()
    left = points.select("id", "x", "y")
    if not n:
        return left.select("id", F.lit(None).cast(targets.schema["id"].dataType).alias("target_id"), F.lit(None).cast("double").alias("distance"))
    widest = max(span["x"] or 0.0, span["y"] or 0.0, 1e-9)
    size, out = cell or widest / sqrt(n), None
    while True:
        near = targets.select(F.struct("id", "x", "y").alias("b"), _cell("x", size).alias("cx"), _cell("y", size).alias("cy"))
        around = F.expr("explode(flatten(transform(sequence(-1, 1), i -> transform(sequence(-1, 1), j -> struct(i, j)))))")
        asked = left.select(F.struct("id", "x", "y").alias("a"), around.alias("o"))
        asked = asked.select("a", (F.floor(F.col("a.x") / size) + F.col("o.i")).alias("cx"), (F.floor(F.col("a.y") / size) + F.col("o.j")).alias("cy"))
        pairs = asked.join(near, ["cx", "cy"], "left")
        best = F.min(F.when(F.col("b").isNotNull(), F.struct(_distance("a", "b").alias("distance"), F.col("b.id").alias("id"))))
        found = checkpoint(pairs.groupBy("a").agg(best.alias("best")))
        last = size >= widest
        sure = F.lit(True) if last else F.coalesce(F.col("best.distance") <= size, F.lit(False))
        done = found.where(sure).select("a.id", F.col("best.id").alias("target_id"), "best.distance")
        out = done if out is None else out.union(done)
        left = found.where(~sure).select("a.*")
        if last or left.isEmpty():
            return out
        size *= 2


def together(places: DataFrame, feet: float) -> DataFrame:
    """(id, entity_id): places of one name joined by a chain of steps of at most ``feet``.

    ``places`` has ``id``, ``name``, ``x`` and ``y``; rows without a name stay
    alone.  ``entity_id`` is the smallest id of the chain.  Cells have a
    diagonal just below ``feet``, so places of a name in one cell belong
    together without comparing them.  Only the distinct positions of neighbouring cells are
    compared, to see whether a step leads from one cell to the other.
    """
    # Rounding must not make the diagonal longer than a step.
    size = feet / sqrt(2) * (1 - 1e-9)
    named = places.where("name <> ''").select("id", "name", "x", "y", _cell("x", size).alias("cx"), _cell("y", size).alias("cy"))
    cells = checkpoint(named.groupBy("name", "cx", "cy").agg(F.min("id").alias("node")))
    spots = named.select("name", "cx", "cy", "x", "y").distinct()
    # Half of the cells in reach; the others see this one as their neighbour.
    reach = "filter(flatten(transform(sequence(0, 2), i -> transform(sequence(-2, 2), j -> struct(i, j)))), o -> o.i > 0 or o.j > 0)"
    here = spots.select("name", F.struct("x", "y").alias("a"), F.col("cx").alias("ax"), F.col("cy").alias("ay"), F.explode(F.expr(reach)).alias("o"))
    here = here.withColumns({"cx": F.col("ax") + F.col("o.i"), "cy": F.col("ay") + F.col("o.j")})
    # Most cells have no neighbour of the same name, so they leave before positions are joined.
    here = here.join(cells.select("name", "cx", "cy", F.col("node").alias("b_node")), ["name", "cx", "cy"])
    there = spots.select("name", "cx", "cy", F.struct("x", "y").alias("b"))
    steps = here.join(there, ["name", "cx", "cy"]).where(_distance("a", "b") <= feet)
    steps = steps.select("name", F.col("ax").alias("cx"), F.col("ay").alias("cy"), "b_node").distinct()
    edges = steps.join(cells, ["name", "cx", "cy"]).select(F.col("node").alias("a"), F.col("b_node").alias("b"))
    groups = cells.join(connected_components(cells.select("node"), edges), "node").select("name", "cx", "cy", "label")
    found = named.join(groups, ["name", "cx", "cy"]).select("id", F.col("label").alias("entity_id"))
    return found.union(places.where("name is null or name = ''").select("id", "id"))
