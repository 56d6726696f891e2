"""Grid tables: cleaned inputs written as tables, coordinate axes, the dense
label template, and packing grids into per-week tiles.

The template is a product of three axes, each a distinct-value table of
calendar or grid size.  It is generated in parallel: the latitude axis is
spread over the shuffle partitions and the (small) longitude and time axes
are broadcast to it, so no task produces more than its share of the grid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.operators.clean import clean_ltd_grid, clean_obs_grid
from gridspark.plans import inputs
from gridspark.schema import DEFAULT_MONTH, KEY, OBS_VARS, SPEI_VARS
from gridspark.session import new_work_dir
from gridspark.sources.arrays import ingest_arrays, read_time
from gridspark.sources.sinks import write_grid, write_table
from gridspark.sources.tables import read_table
from gridspark.sources.tiles import (flatten_tiles, malformed_tiles, pack_grid, parse_tiles,
                                     pivot_variables, repeated_tiles)


def build_spei_grid(spark: SparkSession, root: str, output: str) -> dict[str, str]:
    """Flatten the SPEI tiles into the wide monthly grid and write it with its side tables.

    Writes ``grid`` (partitioned by year), ``quarantine`` (tiles whose cell
    count is not lats x lons) and ``repeated`` (tiles delivered more than
    once, with their copy counts) below ``output``.
    """
    tiles = read_table(spark, root, "spei_tiles")
    grid = pivot_variables(flatten_tiles(parse_tiles(tiles), SPEI_VARS), SPEI_VARS)
    paths = {"grid": f"{output}/grid", "quarantine": f"{output}/quarantine", "repeated": f"{output}/repeated"}
    write_table(malformed_tiles(tiles), paths["quarantine"])
    write_table(repeated_tiles(tiles), paths["repeated"])
    write_grid(grid, paths["grid"])
    return paths


def spei_grid_from_tiles(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The wide monthly SPEI grid, written as a table and read back."""
    paths = build_spei_grid(spark, root, output or new_work_dir(spark, "spei_grid"))
    return spark.read.parquet(paths["grid"]).select(*KEY, *SPEI_VARS)


def obs_grid_clean(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The validated observed grid: one row per key, NaN as NULL, ``ens`` checked and dropped.

    Conflicting keys are written to ``quarantine`` first; the grid itself
    is then written only if no key conflicts and ``ens`` has one member,
    since computing it raises otherwise.
    """
    out = output or new_work_dir(spark, "obs_grid_clean")
    clean, quarantine = clean_obs_grid(read_table(spark, root, "obs_grid"), OBS_VARS)
    write_table(quarantine, f"{out}/quarantine")
    write_grid(clean, f"{out}/grid")
    return spark.read.parquet(f"{out}/grid").select(*KEY, *OBS_VARS)


def ltd_grid_clean(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The long-term class grid with integer classes, written as a table.

    Non-whole classes and conflicting keys go to ``quarantine``; the grid
    write then fails if any exist.
    """
    out = output or new_work_dir(spark, "ltd_grid_clean")
    clean, quarantine = clean_ltd_grid(read_table(spark, root, "ltd_grid"))
    write_table(quarantine, f"{out}/quarantine")
    write_grid(clean, f"{out}/grid")
    return spark.read.parquet(f"{out}/grid").select(*KEY, "LTD")


def grid_template(times: DataFrame, lats: DataFrame, lons: DataFrame,
                  partitions: int | None = None) -> DataFrame:
    """Every combination of the three axes.

    The latitude axis is hash-spread over ``partitions`` tasks (default: the
    session's shuffle partitions); longitudes and times are broadcast.  An
    axis is at most a few thousand values, so each broadcast stays small.
    """
    spark = times.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = lats.repartition(n, "lat")
    return (spread.crossJoin(F.broadcast(lons)).crossJoin(F.broadcast(times))
            .select("time", "lat", "lon"))


def label_axes(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    rel = inputs.releases(spark, root)
    return (rel.select("time").distinct(), rel.select("lat").distinct(), rel.select("lon").distinct())


def label_grid_template(spark: SparkSession, root: str) -> DataFrame:
    """The empty weekly label grid: every label date x latitude x longitude."""
    return grid_template(*label_axes(spark, root))


def scatter_to_grid(values: DataFrame, template: DataFrame, columns: list[str]) -> DataFrame:
    """Values placed on the template; points without a value stay NULL, off-grid rows are dropped."""
    return template.join(values.select(*KEY, *columns), KEY, "left")


def usdm_dense_label_grid(spark: SparkSession, root: str) -> DataFrame:
    """The current labels on the full template, NULL where no label exists."""
    return scatter_to_grid(inputs.labels(spark, root), label_grid_template(spark, root), ["USDM"])


def positioned_axis(values: DataFrame, axis: str) -> DataFrame:
    """Distinct axis values with 0-based positions (axis-sized, so one window)."""
    return values.select(axis).distinct().withColumn(
        f"{axis}_pos", (F.row_number().over(Window.orderBy(axis)) - 1).cast("int"))


def pack_dense_grid(dense: DataFrame, variable: str, value_col: str) -> DataFrame:
    """A dense grid (a row per template point) packed into one row-major tile per time."""
    lats = positioned_axis(dense, "lat")
    lons = positioned_axis(dense, "lon")
    return pack_grid(dense, variable, lats, lons, value_col)


def usdm_label_tiles(spark: SparkSession, root: str) -> DataFrame:
    """The current label grid as one dense row-major array per week."""
    return pack_dense_grid(usdm_dense_label_grid(spark, root), "USDM", "USDM")


def _axis_rows(df: DataFrame, dataset: str) -> DataFrame:
    if dataset == "spei_tiles":
        lat = df.select(F.explode(F.split("lats", ",")).alias("value")).withColumn("axis", F.lit("lat"))
        lon = df.select(F.explode(F.split("lons", ",")).alias("value")).withColumn("axis", F.lit("lon"))
        both = lat.unionByName(lon).select("axis", F.col("value").try_cast("double").alias("value"))
        both = both.filter(F.col("value").isNotNull())
    else:
        both = (df.select(F.lit("lat").alias("axis"), F.col("lat").cast("double").alias("value"))
                .unionByName(df.select(F.lit("lon").alias("axis"), F.col("lon").cast("double").alias("value"))))
    return both.distinct().withColumn("dataset", F.lit(dataset))


def grid_coordinate_axes(spark: SparkSession, root: str) -> DataFrame:
    """Latitude and longitude axes of each dataset with positions and a shared-value flag."""
    names = ["spei_tiles", "obs_grid", "usdm_releases", "ltd_grid"]
    axes = reduce(DataFrame.unionByName, [_axis_rows(read_table(spark, root, n), n) for n in names])
    shared = (axes.groupBy("axis", "value").agg(F.count_distinct("dataset").alias("n"))
              .select("axis", "value", (F.col("n") == len(names)).alias("in_all")))
    # Axis-sized windows: one partition per (dataset, axis), a few thousand values each.
    pos = F.row_number().over(Window.partitionBy("dataset", "axis").orderBy("value")) - 1
    return (axes.join(shared, ["axis", "value"])
            .select("dataset", "axis", "value", pos.cast("int").alias("position"), "in_all"))


def array_file_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Monthly indicators in their original array files, decoded into tiles; files cut short are marked."""
    return ingest_arrays(read_table(spark, root, "array_files"))


def array_files_month(spark: SparkSession, root: str, month: str = DEFAULT_MONTH, output: str | None = None) -> DataFrame:
    """One month of the indicators straight from the original array files.

    Files that can't be read, or whose missing bytes may hold the month, are
    listed in ``problems`` below ``output``.
    """
    grid, problems = read_time(read_table(spark, root, "array_files"), month, ["SPI3", "SRI1"])
    write_table(problems, f"{output or new_work_dir(spark, 'array_files_month')}/problems")
    return grid
