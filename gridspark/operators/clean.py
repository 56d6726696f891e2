"""Validation and de-duplication of the delivered grids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.schema import KEY, OBS_VARS
from gridspark.sources.tables import nan_to_null


def complete_cases(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no NULL (or NaN) among ``columns`` (all columns by default)."""
    cols = columns if columns is not None else df.columns
    types = dict(df.dtypes)  # one analysis of the plan, not one per column
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = ok if cond is None else cond & ok
    return df if cond is None else df.filter(cond)


def single_member_check(df: DataFrame, axis: str = "ens") -> DataFrame:
    """A one-row table that fails the job when ``axis`` holds more than one value."""
    n = df.agg(F.count_distinct(axis).alias("n"))
    return n.select(F.when(F.col("n") > 1, F.raise_error(F.lit(
        f"{axis} holds more than one member; refusing to drop it"))).alias("ens_check"))


def drop_singleton_axis(df: DataFrame, axis: str = "ens", stored: DataFrame | None = None) -> DataFrame:
    """Drop an axis column that holds a single value, failing otherwise.

    The check is a tiny aggregate joined back as a broadcast constant, so it
    runs inside the same job instead of an extra pass on the driver.  ``stored``
    are the same rows before a shuffle, if any, so that the check needs none.
    """
    check = single_member_check(df if stored is None else stored, axis)
    return (df.crossJoin(F.broadcast(check))
            .filter(F.col("ens_check").isNull()).drop("ens_check", axis))


def dedupe_grid(df: DataFrame, columns: list[str], what: str, key: list[str] = KEY) -> tuple[DataFrame, DataFrame]:
    """One row per key, failing on keys whose repeated rows differ.

    Identical repeated rows collapse in the map-side partial aggregate.
    Returns ``(clean, quarantine)``: ``quarantine`` lists the conflicting keys
    with their distinct rows, and ``clean`` raises an error if it is computed
    while such keys exist.
    """
    # Plain columns, so that hash aggregates suffice: rows differ if some column has two values, or one and a NULL.
    # The smallest value bears the column's own name. If it were renamed after the check, Spark's optimizer would
    # restate the check for every mix of old and new names: thousands of copies, held in the driver's memory.
    stats = [f(F.col(c)).alias(f"{c}{end}") for c in columns for end, f in (("", F.min), ("__hi", F.max), ("__n", F.count))]
    grouped = df.groupBy(*key).agg(F.count("*").alias("rows"), *stats)
    conflict = F.lit(False)
    for c in columns:
        conflict = conflict | F.coalesce(F.col(c) != F.col(f"{c}__hi"), F.lit(False)) | ((F.col(f"{c}__n") > 0) & (F.col(f"{c}__n") < F.col("rows")))
    checked = F.when(conflict, F.raise_error(F.lit(f"{what}: a key carries two different rows")).cast("boolean")).otherwise(F.lit(True))
    clean = grouped.where(checked).select(*key, *columns)
    bad_keys = grouped.filter(conflict).select(*key)
    quarantine = df.join(bad_keys, key, "left_semi").dropDuplicates()
    return clean, quarantine


def clean_obs_grid(obs: DataFrame, columns: list[str] = OBS_VARS, key: list[str] = KEY,
                   stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The observed grid without ``ens``, NaN as NULL, one row per key.

    The sentinel -999 is kept: masking is a later, explicit step.
    """
    typed = obs.select(*key, "ens", *[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    single = drop_singleton_axis(typed, "ens", stored)
    return dedupe_grid(single, columns, "observed grid", key)


def clean_ltd_grid(ltd: DataFrame, label: str = "LTD", key: list[str] = KEY) -> tuple[DataFrame, DataFrame]:
    """The long-term class as an integer, one row per key.

    A non-whole class or two different values for one key fails the job and
    is listed in the quarantine output.
    """
    v = nan_to_null(F.col(label).cast("double"))
    typed = ltd.select(*key, v.alias(label))
    grouped = typed.groupBy(*key).agg(F.min(label).alias("lo"), F.max(label).alias("hi"),
                                      F.max(F.col(label).isNull().cast("int")).alias("has_null"),
                                      F.max(F.col(label).isNotNull().cast("int")).alias("has_value"))
    conflict = (F.col("lo") != F.col("hi")) | ((F.col("has_null") == 1) & (F.col("has_value") == 1))
    fractional = F.col("lo").isNotNull() & ((F.col("lo") != F.floor("lo")) | (F.col("hi") != F.floor("hi")))
    bad = conflict | fractional
    clean = grouped.select(
        *key,
        F.when(bad, F.raise_error(F.lit("long-term class grid: non-whole class or conflicting rows")))
        .otherwise(F.col("lo")).cast("int").alias(label))
    quarantine = (typed.join(grouped.filter(bad).select(*key), key, "left_semi")
                  .dropDuplicates())
    return clean, quarantine
