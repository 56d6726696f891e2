"""Array tiles: chunked dense arrays of one variable at one time step.

A tile carries its latitudes, longitudes and a row-major block of values, so
element ``i * n_lons + j`` lies at latitude ``i`` and longitude ``j``.  These
functions flatten tiles into grid rows and pack grid rows back into tiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.schema import KEY, SPEI_VARS
from gridspark.sources.tables import nan_to_null


def _number_list(c: str):
    """Comma-separated decimal text to ARRAY<DOUBLE>; empty or bad elements are NULL."""
    return F.transform(F.split(F.col(c), ","), lambda x: x.try_cast("double"))


def parse_tiles(tiles: DataFrame) -> DataFrame:
    """Text tiles to typed arrays, with a flag for blocks whose size disagrees."""
    parsed = tiles.select(
        "variable", "time",
        _number_list("lats").alias("lats"),
        _number_list("lons").alias("lons"),
        _number_list("cells").alias("cells"),
    )
    return parsed.withColumn(
        "well_formed", F.size("cells") == F.size("lats") * F.size("lons"))


def flatten_tiles(parsed: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Well-formed typed tiles to long rows ``(variable, time, lat, lon, value)``.

    NaN and empty elements become NULL; tiles of other variable names are
    skipped.  Coordinates are taken exactly as parsed.
    """
    df = parsed.filter("well_formed")
    if variables is not None:
        df = df.filter(F.col("variable").isin(variables))
    exploded = df.select("variable", "time", "lats", "lons",
                         F.posexplode("cells").alias("pos", "value"))
    return exploded.select(
        "variable", "time",
        F.element_at("lats", F.expr("pos div size(lons)").cast("int") + 1).alias("lat"),
        F.element_at("lons", F.expr("pos % size(lons)").cast("int") + 1).alias("lon"),
        nan_to_null("value").alias("value"),
    )


def pivot_variables(long_rows: DataFrame, variables: list[str], key: list[str] = KEY) -> DataFrame:
    """Long rows to one row per ``key`` with a column per variable.

    Repeated identical tiles give identical rows, which the aggregate folds
    into one; it aggregates map-side before the shuffle.
    """
    aggs = [F.max(F.when(F.col("variable") == v, F.col("value"))).alias(v) for v in variables]
    return long_rows.groupBy(*key).agg(*aggs)


def spei_grid(tiles: DataFrame, variables: list[str] = SPEI_VARS) -> tuple[DataFrame, DataFrame]:
    """The wide monthly SPEI grid and the quarantined malformed tiles."""
    parsed = parse_tiles(tiles)
    quarantine = malformed_tiles(tiles)
    grid = pivot_variables(flatten_tiles(parsed, variables), variables)
    return grid, quarantine


def malformed_tiles(tiles: DataFrame) -> DataFrame:
    """Raw tiles whose cell count is not lats x lons, with the counts found."""
    n_lats = F.size(F.split("lats", ","))
    n_lons = F.size(F.split("lons", ","))
    n_cells = F.size(F.split("cells", ","))
    return (tiles.withColumn("n_lats", n_lats).withColumn("n_lons", n_lons)
            .withColumn("n_cells", n_cells)
            .filter(F.col("n_cells") != F.col("n_lats") * F.col("n_lons")))


def repeated_tiles(tiles: DataFrame) -> DataFrame:
    """Tiles delivered more than once: one row per distinct tile with its copies."""
    return (tiles.groupBy("variable", "time", "lats", "lons", "cells").count()
            .filter("count > 1").withColumnRenamed("count", "copies")
            .select("variable", "time", "lats", "lons", "copies"))


def pack_grid(grid: DataFrame, variable: str, lats: DataFrame, lons: DataFrame,
              value_col: str | None = None) -> DataFrame:
    """Dense grid rows to one tile per time step.

    ``lats`` and ``lons`` are the axis tables ``(lat, lat_pos)`` and
    ``(lon, lon_pos)`` with 0-based positions; ``grid`` must hold a row for
    every point (NULL values allowed), as a template join gives.  A tile is
    one map, so its size is fixed by the axes, not by the number of rows.
    """
    value_col = value_col or variable
    n_lons = lons.agg(F.count("*").alias("n_lons"))
    lat_axis = lats.agg(F.array_sort(F.collect_list("lat")).alias("lats"))
    lon_axis = lons.agg(F.array_sort(F.collect_list("lon")).alias("lons"))
    placed = (grid.join(F.broadcast(lats), "lat").join(F.broadcast(lons), "lon")
              .crossJoin(F.broadcast(n_lons))
              .select("time", (F.col("lat_pos") * F.col("n_lons") + F.col("lon_pos")).alias("pos"),
                      F.col(value_col).cast("double").alias("v")))
    packed = placed.groupBy("time").agg(
        F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("entries"))
    return (packed.crossJoin(F.broadcast(lat_axis)).crossJoin(F.broadcast(lon_axis))
            .select(F.lit(variable).alias("variable"), "time", "lats", "lons",
                    F.transform("entries", lambda e: e["v"]).alias("cells")))


def unpack_tiles(tiles: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed tiles back to grid rows ``(time, lat, lon, value)``; the inverse of :func:`pack_grid`."""
    exploded = tiles.select("time", "lats", "lons", F.posexplode("cells").alias("pos", "v"))
    return exploded.select(
        "time",
        F.element_at("lats", F.expr("pos div size(lons)").cast("int") + 1).alias("lat"),
        F.element_at("lons", F.expr("pos % size(lons)").cast("int") + 1).alias("lon"),
        F.col("v").alias(value_col),
    )
