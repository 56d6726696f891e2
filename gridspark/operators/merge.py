"""Merging tables that share the grid's key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.schema import KEY


def merge(tables: list[DataFrame], key: list[str] = KEY, outer: bool = False, held_by: str | None = None) -> DataFrame:
    """The inner (or full ``outer``) join on ``key`` of tables that hold each key once and differ in their other columns.

    The rows are stacked and grouped instead of joined.  Tables that are spread
    alike by one column of ``key`` then merge where they are, without a shuffle,
    and none is ever sent whole to the driver, however small its files look.
    ``held_by`` names a column for the number of tables that hold the key.
    """
    columns = [(i, f.name, f.dataType) for i, t in enumerate(tables) for f in t.schema.fields if f.name not in key]
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    stacked = [t.where(known).select(*key, *[F.col(c) if i == own else F.lit(None).cast(kind).alias(c) for own, c, kind in columns])
               for i, t in enumerate(tables)]
    grouped = reduce(DataFrame.union, stacked).groupBy(*key).agg(F.count("*").alias("__tables"), *[F.max(c).alias(c) for _, c, _ in columns])
    kept = grouped if outer else grouped.where(F.col("__tables") == len(tables))
    return kept.withColumnRenamed("__tables", held_by) if held_by else kept.drop("__tables")
