"""Distributed point-in-polygon join on a uniform grid.

Spark has no spatial index, and a bare containment predicate would plan a
nested loop.  The join is therefore expressed with equi-joins on grid keys:

1. each feature's bounding box is exploded into the grid cells it covers;
   each point has exactly one cell, so a (point, feature) candidate is
   produced once;
2. the ring edges whose y-range spans a grid row (band) are kept as one array
   per feature and band and joined to the candidates: a horizontal ray from
   the point can only cross edges of its own band;
3. even-odd ray casting counts crossings per ring inside the row, and a point
   on an edge (cross product zero within the edge's box) matches no ring it
   lies on.

The cross-product test has no division, so ANSI mode never rejects it.
Zone-side tables (cells, edges) are bounded by the zone layer, not by the
points, and are broadcast only below a checked size; then the points are
never shuffled.  For a larger layer the points are shuffled by cell, and the
points of a crowded cell are dealt out to several parts, each of which gets
its own copy of the cell's features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citymesh.operators.zones import edges, sided_edges
from citymesh.session import BROADCAST_MAX_BYTES, broadcast_if_bounded, checkpoint

# Grid cells per mean feature extent when no cell size is given.
CELLS_PER_FEATURE = 2.0
# Points that one part of a cell should hold at most when points are shuffled.
PART_POINTS = 1_000_000


def layer_summary(zone_edges: DataFrame, fkey: str = "object_id") -> list:
    """Per feature: edge count and bounding box (one small job over the zone layer)."""
    return (
        zone_edges.groupBy(fkey)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.least("x1", "x2")).alias("x0"),
            F.max(F.greatest("x1", "x2")).alias("x1"),
            F.min(F.least("y1", "y2")).alias("y0"),
            F.max(F.greatest("y1", "y2")).alias("y1"),
        )
        .collect()
    )


def grid_plan(summary: list, cell_size: float | None) -> tuple[float, int, int]:
    """(cell size, grid cells of all boxes, an upper bound on banded edge rows)."""
    import math

    if cell_size is None:
        ext = [max(r.x1 - r.x0, r.y1 - r.y0) for r in summary]
        mean = sum(ext) / len(ext) if ext else 1.0
        cell_size = mean / CELLS_PER_FEATURE if mean > 0 else 1.0
    s = float(cell_size)
    cells = banded = 0
    for r in summary:
        ny = math.floor(r.y1 / s) - math.floor(r.y0 / s) + 1
        cells += (math.floor(r.x1 / s) - math.floor(r.x0 / s) + 1) * ny
        banded += r.n * ny
    return s, cells, banded


def points_in_polygons(
    points: DataFrame,
    zones: DataFrame,
    id_col: str = "place_id",
    x: str = "x_ft",
    y: str = "y_ft",
    cell_size: float | None = None,
    feature_cols=("object_id", "taxi_zone_id"),
    payload=(),
    max_broadcast: int = BROADCAST_MAX_BYTES,
    part_points: int = PART_POINTS,
) -> DataFrame:
    """(point id, payload, feature columns) for every feature strictly containing a point.

    ``zones`` needs the feature columns and ``polygons``.  A point inside a
    polygon's exterior ring and not inside or on any of its holes is within
    the feature; a point on an edge or vertex does not match that ring.
    The result does not depend on ``cell_size``.  ``payload`` columns of the
    points (functions of the point id) are carried through.  A layer whose
    tables pass ``max_broadcast`` bytes is shuffled, with up to
    ``part_points`` points of a cell together; this doesn't change the result either.
    """
    fkey = feature_cols[0]
    e = edges(zones, feature_cols)
    size, n_cells, n_banded = grid_plan(layer_summary(e, fkey), cell_size)
    s = F.lit(size)

    def cell(v):
        return F.floor(v / s)

    boxes = e.groupBy(*feature_cols).agg(
        F.min(F.least("x1", "x2")).alias("bx0"),
        F.max(F.greatest("x1", "x2")).alias("bx1"),
        F.min(F.least("y1", "y2")).alias("by0"),
        F.max(F.greatest("y1", "y2")).alias("by1"),
    )
    cells = boxes.select(
        *feature_cols,
        "bx0",
        "bx1",
        "by0",
        "by1",
        F.explode(F.sequence(cell(F.col("bx0")), cell(F.col("bx1")))).alias("cx"),
    ).select("*", F.explode(F.sequence(cell(F.col("by0")), cell(F.col("by1")))).alias("cy"))
    banded = (
        e.select(fkey, "poly", "ring", F.struct("x1", "y1", "x2", "y2").alias("edge"),
                 F.explode(F.sequence(cell(F.least("y1", "y2")), cell(F.greatest("y1", "y2")))).alias("cy"))
        .groupBy(fkey, "cy", "poly", "ring").agg(F.collect_list("edge").alias("edges"))
        .groupBy(fkey, "cy").agg(F.collect_list(F.struct("poly", "ring", "edges")).alias("rings"))
    )
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(id_col).alias("_pid"), *payload, F.col(x).alias("_x"), F.col(y).alias("_y")
    )
    pts = pts.withColumns({"cx": cell(F.col("_x")), "cy": cell(F.col("_y"))})
    # Both tables derive from the zone layer alone; their row counts are
    # bounded from the layer summary before they are broadcast.
    part = []
    if 100 * max(n_cells, n_banded) <= max_broadcast:
        cells, banded = F.broadcast(cells), F.broadcast(banded)
    else:
        part = ["part"]
        pts, cells, banded = _in_parts(pts, cells, banded, fkey, part_points)
    cand = pts.join(cells, ["cx", "cy", *part]).where(
        F.col("_x").between(F.col("bx0"), F.col("bx1")) & F.col("_y").between(F.col("by0"), F.col("by1"))
    )
    cand = cand.select("_pid", *payload, "_x", "_y", "cy", *part, *feature_cols)
    # One row per candidate: its band's edges come as an array and are counted in place.
    return cand.join(banded, [fkey, "cy", *part]).where(F.expr(_INSIDE)).select(F.col("_pid").alias(id_col), *payload, *feature_cols)


def cell_areas(zones: DataFrame, size: float) -> DataFrame:
    """(taxi_zone_id, cell_x, cell_y, area): how much of each square cell a zone covers, without its holes.

    Edges are cut at the grid lines.  Each piece covers the part of its cell
    to its right and, like a shadow, all cells further right in the row; pieces
    of the opposite side take this back.  So one ordered sum per grid row gives all areas,
    and only cells on an outline are ever joined to an edge.
    """
    def cuts(v: str) -> str:
        lines = f"sequence(floor(least({v}1, {v}2) / {size}D), floor(greatest({v}1, {v}2) / {size}D))"
        return f"filter(transform({lines}, k -> (k * {size}D - {v}1) / nullif({v}2 - {v}1, 0)), t -> t > 0 and t < 1)"

    e = sided_edges(zones).where("y1 <> y2")
    e = e.withColumn("cut", F.expr(f"array_sort(array_distinct(concat(array(0D, 1D), {cuts('x')}, {cuts('y')})))"))
    e = e.withColumn("piece", F.explode(F.expr("transform(sequence(0, size(cut) - 2), i -> struct(cut[i] as a, cut[i + 1] as b))")))
    e = e.withColumns({"mid": F.expr("(piece.a + piece.b) / 2"), "rise": F.expr("side * (y1 - y2) * (piece.b - piece.a)")})
    e = e.withColumns({"x": F.expr("x1 + (x2 - x1) * mid"), "cell_y": F.expr(f"floor((y1 + (y2 - y1) * mid) / {size}D)")})
    outline = e.withColumn("cell_x", F.expr(f"floor(x / {size}D)")).groupBy("taxi_zone_id", "cell_y", "cell_x").agg(
        F.expr(f"sum(rise * ((cell_x + 1) * {size}D - x))").alias("part"), F.expr(f"sum(rise) * {size}D").alias("shadow")
    )
    row = Window.partitionBy("taxi_zone_id", "cell_y").orderBy("cell_x")
    outline = outline.withColumns({"onward": F.sum("shadow").over(row), "next_x": F.lead("cell_x").over(row)})
    covered = outline.withColumn("at", F.explode(F.expr("sequence(cell_x, greatest(cell_x, coalesce(next_x - 1, cell_x)))")))
    return covered.selectExpr("taxi_zone_id", "at as cell_x", "cell_y", "if(at = cell_x, onward - shadow + part, onward) as area")


def _in_parts(pts: DataFrame, cells: DataFrame, banded: DataFrame, fkey: str, part_points: int) -> tuple[DataFrame, ...]:
    """The three tables with a column ``part``, so that no part of a cell has many more than ``part_points`` points.

    Only crowded cells have more than one part.  There are at most as many of
    these as ``part_points`` goes into the number of points, so their list stays small.
    """
    parts = F.ceil(F.col("n") / part_points).cast("int")
    crowded = checkpoint(pts.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n")).select("cx", "cy", parts.alias("parts")).where("parts > 1"))
    crowded = broadcast_if_bounded(crowded, crowded.count(), 40)
    each = F.explode(F.expr("sequence(0, coalesce(parts, 1) - 1)"))
    dealt = pts.join(crowded, ["cx", "cy"], "left").withColumn("part", F.expr("int(pmod(xxhash64(_pid, _x, _y), coalesce(parts, 1)))"))
    cells = cells.join(crowded, ["cx", "cy"], "left")
    rows = cells.groupBy(fkey, "cy").agg(F.max("parts").alias("parts"))
    banded = banded.join(rows, [fkey, "cy"], "left").withColumn("part", each)
    return dealt.drop("parts"), cells.withColumn("part", each).drop("parts"), banded.drop("parts")


_CROSS = "((e.x2 - e.x1) * (_y - e.y1) - (e.y2 - e.y1) * (_x - e.x1))"
_CROSSED = f"(e.y1 > _y) <> (e.y2 > _y) and ({_CROSS} > 0) = (e.y2 > e.y1)"
_ON_EDGE = (
    f"{_CROSS} = 0 and _x between least(e.x1, e.x2) and greatest(e.x1, e.x2) "
    "and _y between least(e.y1, e.y2) and greatest(e.y1, e.y2)"
)
_HELD = (
    "transform(rings, r -> struct(r.poly as poly, r.ring as ring, "
    f"aggregate(r.edges, 0, (n, e) -> n + if({_CROSSED}, 1, 0)) % 2 = 1 as odd, exists(r.edges, e -> {_ON_EDGE}) as on_edge))"
)
# Inside an outer ring, and neither inside nor on a hole of the same polygon.
_INSIDE = (
    f"transform(array({_HELD}), held -> exists(held, o -> o.ring = 0 and o.odd and not o.on_edge and "
    "not exists(held, h -> h.poly = o.poly and h.ring > 0 and (h.odd or h.on_edge))))[0]"
)
