"""Reading stored grids (Parquet) with NaN turned into NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of a folder, as is."""
    return spark.read.parquet(table_path(root, name))


def files_version(spark: SparkSession, root: str, names: tuple[str, ...]) -> int:
    """A number that changes when a file of these tables is added, removed or rewritten."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(root, n) for n in names]).select("path", "modificationTime", "length"))
    total = F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))
    return int(files.agg(total).first()[0] or 0)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; Spark would otherwise count NaN and sort it above every number."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def nans_to_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply :func:`nan_to_null` to every floating column (or to ``columns``)."""
    floating = (T.DoubleType, T.FloatType)
    cols = columns if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, floating)]
    if not cols:
        return df
    return df.withColumns({c: nan_to_null(F.col(c).cast("double")) for c in cols})


def read_grid(spark: SparkSession, path: str, variables: list[str] | None = None,
              key: list[str] | None = None) -> DataFrame:
    """Open a stored grid: the key plus the chosen variables, NaN as NULL.

    Only the selected columns reach the Parquet scan.
    """
    df = spark.read.parquet(path)
    if variables is not None:
        key = key or ["time", "lat", "lon"]
        df = df.select(*key, *variables)
    value_cols = [f.name for f in df.schema.fields
                  if isinstance(f.dataType, (T.DoubleType, T.FloatType))
                  and f.name not in ("lat", "lon")]
    return nans_to_nulls(df, value_cols)
