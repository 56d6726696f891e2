"""Weekly drought maps as polygons, one per connected area of a class.

Cells are joined to areas block by block, as drought events are, so no task
holds a whole map. Only the sides of cells that have no neighbour of their
area go on: they are the outline, and following them from corner to corner
gives the rings.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators.temporal import indexed_axis
from gridspark.plans import inputs
from gridspark.plans.events import MIDDLE, SHIFTS, cell_week_code, drought_regions, part_of
from gridspark.plans.layers import axis_bounds
from gridspark.sources.sinks import materialize

# Directions of a side, each a quarter turn to the left of the one before: east, north, west, south.
STEPS = [1, 1 << SHIFTS["row"], -1, -(1 << SHIFTS["row"])]


def rings(sides: list[int]) -> list[list[int]]:
    """The closed outlines that the directed unit ``sides`` of one area form, as the corners where they turn.

    A side is ``4 * corner + direction`` and has the area on its left. Where
    two cells of the area touch at a corner only, the outline turns right, so
    that no ring passes a corner twice. Rings start at their smallest corner.
    """
    left, found = set(sides), []
    for first in sorted(sides):
        if first not in left:
            continue
        side, ring = first, [first >> 2]
        while True:
            left.discard(side)
            way = side & 3
            corner = (side >> 2) + STEPS[way]
            turn = next(t for t in (-1, 0, 1) if 4 * corner + (way + t) % 4 in left or 4 * corner + (way + t) % 4 == first)
            side = 4 * corner + (way + turn) % 4
            if turn:
                ring.append(corner)
            if side == first:
                break
        found.append(ring)
    return found


def outlines(regions: DataFrame) -> DataFrame:
    """Per ``event`` of ``regions``, as ``drought_regions`` gives them, the list ``sides`` for :func:`rings`.

    Two cells that meet across a block border both name the side between them, which then drops out.
    """
    place = F.col("code").bitwiseAND((1 << SHIFTS["week"]) - 1)

    def side(bit: int, corner: int, way: int, cell: int):
        # A line is named by the cell above it or to its right, so both of its cells name it alike.
        line = F.struct((F.col("code") + cell).alias("cell"), F.lit(way % 2).alias("upright"))
        return F.when(F.col("open_sides").bitwiseAND(1 << bit) > 0, F.struct(line.alias("line"), (4 * (place + corner) + way).alias("side")))
    up, right = STEPS[1], STEPS[0]
    found = F.array(side(2, 0, 0, 0), side(3, up + right, 2, up), side(4, up, 3, 0), side(5, right, 1, right))
    found = regions.where(F.col("open_sides").bitwiseAND(60) > 0).select("event", F.explode(F.array_compact(found)).alias("s"))
    single = found.groupBy("s.line").agg(F.count("*").alias("n"), F.first("event").alias("event"), F.first("s.side").alias("side"))
    return single.where("n = 1").groupBy("event").agg(F.collect_list("side").alias("sides"))


def drought_area_polygons(spark: SparkSession, root: str, block: tuple[int, int, int] = (32, 64, 64)) -> DataFrame:
    """One row per connected area of cells with the same class in a week, with its outline.

    Cells are joined where they share a side. ``lat`` and ``lon`` name the
    area's southernmost cell, the westernmost if several. ``rings`` lists the
    outer boundary, anticlockwise, then that of each gap, clockwise, each as
    lon, lat, lon, lat, ... and closed.
    """
    releases, classes = inputs.releases(spark, root), inputs.labels(spark, root).where("USDM is not null")
    # Every class of a week is a layer of its own; layers lie two apart, so they never touch.
    weeks = indexed_axis(releases, "time", "week")
    top = 512  # classes lie between -99 and 155
    layer = F.col("week").cast("long") * top + 2 * (F.col("USDM") + 100)
    rows, columns = (indexed_axis(releases, a, f"{a}_at") for a in ("lat", "lon"))
    placed = classes.join(F.broadcast(weeks), "time").join(F.broadcast(rows), "lat").join(F.broadcast(columns), "lon")
    cells = placed.select(cell_week_code(layer, F.col("lat_at"), F.col("lon_at"), 1.0).alias("code"), F.col("USDM").alias("value"))
    regions = materialize(drought_regions(cells, (block[0] * top, *block[1:])), "areas")

    edges = {}  # of the two grid axes, which every task needs
    for axis in ("lat", "lon"):
        bounds = axis_bounds(releases, axis).orderBy("center").collect()
        edges[axis] = [b.lower for b in bounds] + [b.upper for b in bounds[-1:]]
    mask = (1 << SHIFTS["row"]) - 1

    @F.pandas_udf("array<array<double>>")
    def traced(areas: pd.Series) -> pd.Series:
        def place(corner: int) -> tuple[float, float]:
            return edges["lon"][(corner & mask) - MIDDLE], edges["lat"][(corner >> SHIFTS["row"] & mask) - MIDDLE]
        return areas.map(lambda sides: [[x for corner in ring for x in place(corner)] for ring in rings(sides.tolist())])

    sizes = regions.groupBy("event").agg(F.count("*").alias("n_cells"), F.first("value").alias("USDM"))
    areas = sizes.join(outlines(regions), "event").select("*", traced("sides").alias("rings"))
    for axis, at, name in ((weeks, F.floor(part_of(F.col("event"), "week") / top), "week"),
                           (rows, part_of(F.col("event"), "row") - MIDDLE, "lat_at"),
                           (columns, part_of(F.col("event"), "column") - MIDDLE, "lon_at")):
        areas = areas.join(F.broadcast(axis), at == F.col(name))
    return areas.select("time", "USDM", "lat", "lon", "n_cells", "rings")
