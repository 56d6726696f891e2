"""Time axes and linear interpolation of monthly grids onto weekly dates.

The interpolation is a two-sided as-of join.  Only the two time axes are
range-joined (they are calendar-sized: a few hundred months, about 1,300
weeks), never the grid itself.  The grid side runs as one window over each
cell's monthly rows, so the whole step costs a single shuffle of these by
cell, and the percentile ranks that usually follow reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.scalar import days_between
from gridspark.schema import CELL


def axis_values(df: DataFrame, axis: str) -> DataFrame:
    """Distinct values of one axis column."""
    return df.select(axis).distinct()


def indexed_axis(df: DataFrame, axis: str, position: str = "position") -> DataFrame:
    """Distinct axis values with 0-based ascending positions.

    The window runs without partitioning, which is right only because an
    axis has calendar or grid size, not data size.
    """
    return axis_values(df, axis).withColumn(
        position, (F.row_number().over(Window.orderBy(axis)) - 1).cast("int"))


def time_brackets(source_times: DataFrame, targets: DataFrame, time_col: str = "time", target_col: str | None = None) -> DataFrame:
    """For every target time ``t`` the consecutive source times ``a < t <= b``.

    The first source time brackets itself with the second.  Targets outside
    the source axis get NULL brackets.  Output: ``t, a, b``.
    """
    src = source_times.select(F.col(time_col).alias("s")).distinct()
    order = Window.orderBy("s")
    steps = (src.withColumn("next_s", F.lead("s").over(order))
             .withColumn("is_first", F.row_number().over(order) == 1))
    tgt = targets.select(F.col(target_col or time_col).alias("t")).distinct()
    # Both sides are calendar-sized axes, so this range join is cheap; the
    # first axis time also brackets a target equal to it.
    on = (((F.col("t") > F.col("s")) | ((F.col("t") == F.col("s")) & F.col("is_first")))
          & (F.col("t") <= F.col("next_s")))
    joined = tgt.join(F.broadcast(steps), on, "left")
    return joined.select("t", F.col("s").alias("a"), F.col("next_s").alias("b"))


def interpolate_time(source: DataFrame, targets: DataFrame, columns: list[str],
                     cells: DataFrame | None = None, time_col: str = "time",
                     extra_cell_cols: list[str] | None = None,
                     source_times: DataFrame | None = None,
                     keep_ends: bool = False, unique_keys: bool = False, by: list[str] = CELL) -> DataFrame:
    """Linear interpolation of ``columns`` per cell onto the target times.

    For a target ``t`` bracketed by consecutive source-axis times ``a < t <= b``
    the value is ``(vb - va) / (b - a) * (t - a) + va`` with times in whole
    days, in that order.  It is NULL outside the axis or when either end is
    NULL or the cell has no row there: nothing is extrapolated and gaps are
    not bridged.  The axis is the distinct times of the whole source.

    ``source`` may hold repeated identical rows, and rows that carry only
    some of the columns (NULL elsewhere); they are folded into one row per
    cell and time first, unless ``unique_keys`` promises there is one
    already.  Only source rows are shuffled and sorted: each of them, with
    the next one of its cell, yields the targets between the two.  Output:
    one row per cell and target (cells default to the distinct cells of
    ``source``), plus ``extra_cell_cols`` carried from ``cells``.  ``by`` names
    the columns that tell cells apart.
    """
    src = source.select(*by, F.col(time_col).alias("__at"), *[F.col(c).cast("double").alias(c) for c in columns])
    if not unique_keys:
        src = src.groupBy(*by, "__at").agg(*[F.max(c).alias(c) for c in columns])
    axis = (source_times.select(F.col(time_col).alias("__at")) if source_times is not None else src.select("__at")).distinct()
    # Everything on the two time axes alone is calendar-sized: the numbered targets with their
    # brackets, and for each source time the number of targets that earlier brackets hold.
    brackets = time_brackets(axis, targets, "__at", time_col) \
        .select((F.row_number().over(Window.orderBy("t")) - 1).alias("__k"), "t", "a", "b")
    is_first = F.row_number().over(Window.orderBy("__at")) == 1
    earlier = (F.col("t") < F.col("__at")) | ((F.col("t") == F.col("__at")) & ~F.col("is_first"))
    starts = axis.withColumn("is_first", is_first).crossJoin(F.broadcast(targets.select(F.col(time_col).alias("t")).distinct())) \
        .groupBy("__at").agg(F.count_if(earlier).cast("int").alias("__from"), F.count("*").cast("int").alias("__all"))

    line = Window.partitionBy(*by).orderBy("__at")
    point = F.struct("__at", "__from", *columns)
    steps = src.join(F.broadcast(starts), "__at").withColumn("__next", F.lead(point).over(line)) \
        .withColumn("__first", F.row_number().over(line) == 1)
    # A cell's first row also yields the targets before it, its last row those after it.
    low = F.when(F.col("__first"), F.lit(0)).otherwise(F.col("__from"))
    high = F.coalesce(F.col("__next.__from"), F.col("__all"))
    rows = steps.withColumn("__k", F.explode(F.when(high > low, F.sequence(low, high - 1)))) \
        .join(F.broadcast(brackets), "__k")
    span, offset = days_between("b", "a"), days_between("t", "a")
    at, nxt = F.col("__at"), F.col("__next")
    out, ends = [], []
    for c in columns:
        va = F.when(at == F.col("a"), F.col(c))
        vb = F.when(nxt["__at"] == F.col("b"), nxt[c]).when(at == F.col("b"), F.col(c))
        out.append(((vb - va) / span * offset + va).alias(c))
        if keep_ends:
            ends += [va.alias(f"{c}__a"), vb.alias(f"{c}__b")]
    weekly = rows.select(F.col("t").alias(time_col), *by, *out, *ends)
    if cells is None:
        return weekly
    wanted = cells.select(*by, *(extra_cell_cols or [])).crossJoin(F.broadcast(targets.select(time_col).distinct()))
    return wanted.join(weekly, [time_col, *by], "left") \
        .select(time_col, *by, *(extra_cell_cols or []), *[c for c in weekly.columns if c not in (time_col, *by)])


def expected_time_axis(times: DataFrame, step: str, time_col: str = "time") -> DataFrame:
    """The regular axis from the smallest to the greatest time: each first of a month, or every 7 days."""
    bounds = times.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi"))
    if step == "month":
        first = F.trunc(F.col("lo").cast("date"), "month").cast("timestamp_ntz")
        axis = F.sequence(first, "hi", F.expr("INTERVAL 1 MONTH"))
    else:
        axis = F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))
    return bounds.select("lo", F.explode(axis).alias(time_col)).where(F.col(time_col) >= F.col("lo")).select(time_col)
