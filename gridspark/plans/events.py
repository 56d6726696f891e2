"""Droughts as events that spread, move and end.

A drought cell-week touches the same cell a week earlier or later and the four
neighbouring cells of its own week. Events are the connected regions of that
three-dimensional grid. Blocks of fixed extent in time, latitude and longitude
are labelled on their own, each in one task; then only the cells on block
borders are joined to merge the labels. So neither a long record nor one
drought that covers most of a continent meets in a single task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators.components import connected_components, local_components
from gridspark.operators.temporal import indexed_axis
from gridspark.plans import inputs
from gridspark.sources.sinks import materialize

# A cell-week's code orders like (week, latitude, longitude): 20, 21 and 21 bits from the top.
SHIFTS = {"week": 42, "row": 21, "column": 0}
MIDDLE = 1 << 20  # the equator and the prime meridian


def cell_week_code(week: Column, lat: Column, lon: Column, step: float) -> Column:
    """The place of a cell-week on the grid as one number; neighbours differ by one unit of an axis."""
    row, column = (F.floor(c / F.lit(step)).cast("long") + MIDDLE for c in (lat, lon))
    return F.shiftleft(week.cast("long"), SHIFTS["week"]) + F.shiftleft(row, SHIFTS["row"]) + column


def part_of(code: Column, axis: str) -> Column:
    """A code's position on one axis."""
    place = F.shiftright(code, SHIFTS[axis])
    return place if axis == "week" else place.bitwiseAND((1 << 21) - 1)


def drought_regions(cells: DataFrame, block: tuple[int, int, int] = (32, 64, 64)) -> DataFrame:
    """``cells`` (columns code and value) with ``event``, the smallest code that each is linked to.

    ``block`` is the extent of a block in weeks, rows and columns, so a task
    holds at most their product of cell-weeks at once. ``open_sides`` has two bits
    an axis, in the order of ``SHIFTS``: no neighbour before or after the cell inside its block.
    """
    extent = dict(zip(SHIFTS, block))
    keys = [F.floor(part_of(F.col("code"), a) / n).alias(a) for a, n in extent.items()]

    def label(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("code", ignore_index=True)
        codes = group["code"].to_numpy()
        a, b, sides = [], [], np.full(len(codes), 63, np.int32)
        for axis, shift in enumerate(SHIFTS.values()):
            at = np.searchsorted(codes, codes + (1 << shift))
            found = np.flatnonzero(codes[np.minimum(at, len(codes) - 1)] == codes + (1 << shift))
            a.append(found)
            b.append(at[found])
            sides[found] -= 2 << 2 * axis
            sides[at[found]] -= 1 << 2 * axis
        roots = codes[local_components(len(codes), np.concatenate(a), np.concatenate(b))]
        return pd.DataFrame({"code": codes, "value": group["value"], "root": roots, "open_sides": sides})

    labelled = materialize(cells.select("code", "value", *keys).groupBy(*extent).applyInPandas(label, "code long, value int, root long, open_sides int"), "regions")
    # Links across borders: the first layer of a block against the last layer of the block before it.
    before = [F.when(part_of(F.col("code"), a) % n == 0, F.col("code") - (1 << SHIFTS[a])) for a, n in extent.items()]
    last = [part_of(F.col("code"), a) % n == n - 1 for a, n in extent.items()]
    first = labelled.select(F.col("root").alias("a"), F.explode(F.array_compact(F.array(*before))).alias("code"))
    links = first.join(labelled.where(last[0] | last[1] | last[2]).select("code", F.col("root").alias("b")), "code").select("a", "b")
    merged = connected_components(links)
    return labelled.join(merged, labelled["root"] == merged["node"], "left") \
        .select("code", "value", F.coalesce("component", "root").alias("event"), "open_sides")


def drought_event_catalog(spark: SparkSession, root: str, min_class: int = 1, step: float = 0.0625,
                          block: tuple[int, int, int] = (32, 64, 64)) -> DataFrame:
    """One row per drought: where and when it began, how long it lasted, its extent, its peak week and highest class.

    A cell is in drought at class ``min_class`` or above; a missing class is
    none. Branches that meet later belong to one event. ``step`` is the
    distance between neighbouring cell centres in degrees.
    """
    weeks = indexed_axis(inputs.releases(spark, root), "time", "week")
    dry = inputs.labels(spark, root).where(F.col("USDM") >= min_class).join(F.broadcast(weeks), "time")
    cells = dry.select(cell_week_code(F.col("week"), F.col("lat"), F.col("lon"), step).alias("code"), F.col("USDM").alias("value"))
    regions = materialize(drought_regions(cells, block), "events")
    week = part_of(F.col("code"), "week").cast("int")
    weekly = regions.groupBy("event", week.alias("week")).agg(F.count("*").alias("n"), F.max("value").alias("top"))
    spans = weekly.groupBy("event").agg(
        F.max("week").alias("end"), F.count("*").cast("int").alias("n_weeks"), F.sum("n").alias("n_cell_weeks"),
        F.max(F.struct("n", (-F.col("week")).alias("back"))).alias("peak"), F.max("top").cast("int").alias("max_class"))
    cells = regions.select("event", F.col("code").bitwiseAND((1 << SHIFTS["week"]) - 1).alias("cell")).distinct()
    spans = spans.join(cells.groupBy("event").agg(F.count("*").alias("n_cells")), "event")

    def date(position: Column, name: str, df: DataFrame) -> DataFrame:
        axis = weeks.select(F.col("week").alias("position"), F.col("time").alias(name))
        return df.join(F.broadcast(axis), position == F.col("position")).drop("position")
    out = date(part_of(F.col("event"), "week"), "start_time", spans)
    out = date(-F.col("peak.back"), "peak_time", date(F.col("end"), "end_time", out))
    lat, lon = ((part_of(F.col("event"), a) - MIDDLE + 0.5) * step for a in ("row", "column"))
    return out.select("start_time", lat.alias("lat"), lon.alias("lon"), "end_time", "n_weeks", "n_cells", "n_cell_weeks",
                      "peak_time", F.col("peak.n").alias("peak_cells"), "max_class")
