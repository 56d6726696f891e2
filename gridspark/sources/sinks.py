"""Writing grids and intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.session import new_work_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write a table as Parquet, replacing earlier output at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_grid(df: DataFrame, path: str, time_col: str = "time") -> str:
    """Save a grid partitioned by year, so that a date filter prunes files."""
    out = df.withColumn("year", F.year(time_col)).sortWithinPartitions("year")
    # Every task writes its own rows year by year; no shuffle is needed.
    return write_table(out, path, partition_by=["year"])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage of a stage that later steps scan several times (a
    model fit makes many passes), and a lost executor then recomputes from the
    written files instead of from the raw inputs.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def materialize_path(df: DataFrame, name: str) -> str:
    """Write ``df`` under a fresh folder of the checkpoint root; returns the folder."""
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return path
