"""The cleaned inputs every job starts from.

Each loader reads only the columns it needs, so Parquet scans stay pruned.
These tables compress very well, so the size of their files says little about
their rows.  The loaders therefore spread the rows by cell over a number of
partitions that follows the row count.  With ``spread`` they keep the column
that the rows are spread by, so that later steps per cell need no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators.clean import clean_ltd_grid, clean_obs_grid
from gridspark.operators.labels import current_labels
from gridspark.schema import CELL, CELL_ID, KEY, OBS_VARS, SPEI_VARS
from gridspark.sources.tables import files_version, read_table
from gridspark.sources.tiles import flatten_tiles, parse_tiles, pivot_variables


# Weekly rows that one task holds, about: with all indicators, and with a class only.
ROWS_PER_PARTITION = 100_000
CLASSES_PER_PARTITION = 500_000


def cell_partitions(spark: SparkSession, root: str, rows: int = ROWS_PER_PARTITION) -> int:
    """Partitions for the weekly rows of these tables: at least one a core, and more as the label feed grows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(releases(spark, root).count() / rows))


def by_cell(df: DataFrame, partitions: int) -> DataFrame:
    """The rows with their cell's number, spread by it."""
    return df.withColumn(CELL_ID, F.xxhash64(*[F.col(c) + F.lit(0.0) for c in CELL])).repartition(partitions, CELL_ID)


def _kept(df: DataFrame, spread: bool) -> DataFrame:
    return df if spread else df.drop(CELL_ID)


def version(spark: SparkSession, root: str) -> int:
    """Changes with the files of the grid tables, so that tables derived from old ones are not reused."""
    return files_version(spark, root, ("spei_tiles", "obs_grid", "usdm_releases", "ltd_grid"))


def releases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "usdm_releases")


def labels(spark: SparkSession, root: str, spread: bool = False, merged: bool = False) -> DataFrame:
    """The current weekly drought class of every cell-week; ``merged``: spread like the indicators, to be merged with them."""
    n = cell_partitions(spark, root, ROWS_PER_PARTITION if merged else CLASSES_PER_PARTITION)
    rows = by_cell(releases(spark, root), n)
    return _kept(current_labels(rows, key=[CELL_ID, *KEY]), spread)


def label_times(spark: SparkSession, root: str) -> DataFrame:
    """The weekly label axis: distinct times of the release feed."""
    return releases(spark, root).select("time").distinct()


def ltd_times(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ltd_grid").select("time").distinct()


def spei_points(spark: SparkSession, root: str) -> DataFrame:
    """SPEI tiles flattened to rows that each carry one variable's value, spread by cell.

    Rows stay one variable wide (the other SPEI columns NULL), which the
    interpolation accepts, so no pivot shuffle is needed before it.
    """
    long_rows = flatten_tiles(parse_tiles(read_table(spark, root, "spei_tiles")), SPEI_VARS)
    return by_cell(long_rows, cell_partitions(spark, root)).select(
        "time", CELL_ID, *CELL,
        *[F.when(F.col("variable") == v, F.col("value")).alias(v) for v in SPEI_VARS])


def spei_times(spark: SparkSession, root: str) -> DataFrame:
    """Months covered by well-formed SPEI tiles, read without exploding the arrays."""
    parsed = parse_tiles(read_table(spark, root, "spei_tiles"))
    return (parsed.filter(F.col("well_formed") & F.col("variable").isin(SPEI_VARS)
                          & (F.size("cells") > 0))
            .select("time").distinct())


def spei_grid(spark: SparkSession, root: str, spread: bool = False) -> DataFrame:
    """The wide monthly SPEI grid, one row per covered month and cell."""
    long_rows = flatten_tiles(parse_tiles(read_table(spark, root, "spei_tiles")), SPEI_VARS)
    return _kept(pivot_variables(by_cell(long_rows, cell_partitions(spark, root)), SPEI_VARS, [CELL_ID, *KEY]), spread)


def obs_grid(spark: SparkSession, root: str, spread: bool = False) -> DataFrame:
    """The observed grid: NaN as NULL, ``ens`` checked and dropped, one row per key."""
    stored = read_table(spark, root, "obs_grid")
    clean, _ = clean_obs_grid(by_cell(stored, cell_partitions(spark, root)), OBS_VARS, [CELL_ID, *KEY], stored)
    return _kept(clean, spread)


def ltd_grid(spark: SparkSession, root: str, spread: bool = False) -> DataFrame:
    """The long-term class grid with an integer class."""
    clean, _ = clean_ltd_grid(by_cell(read_table(spark, root, "ltd_grid"), cell_partitions(spark, root)), key=[CELL_ID, *KEY])
    return _kept(clean, spread)
