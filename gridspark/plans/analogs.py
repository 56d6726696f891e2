"""Earlier weeks whose drought maps looked most like a week's own.

Every week is compared with every earlier one, cell by cell. Joining them would
repeat each cell's record once per week, so the comparison is a matrix product:
each task takes whole records of some cells and adds up, for all pairs of weeks,
the common cells and the differences. Only these sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions.scalar import days_between
from gridspark.operators.temporal import indexed_axis
from gridspark.plans import inputs
from gridspark.schema import CELL


def compare_weeks(records: Iterator[pd.DataFrame], n_weeks: int, cells: int = 512) -> Iterator[pd.DataFrame]:
    """Sums over all ``records`` for each pair of weeks with a common cell, ``earlier`` before ``week``.

    A record is one cell's list of ``weeks`` (positions) and ``classes``. The
    memory needed is set by the number of weeks and by ``cells``, the records taken at a time.
    """
    common, total = np.zeros((n_weeks, n_weeks), np.int64), np.zeros((n_weeks, n_weeks), np.int64)
    for batch in records:
        for start in range(0, len(batch), cells):
            part = batch.iloc[start:start + cells]
            at = np.repeat(np.arange(len(part)), part["weeks"].map(len)), np.concatenate(part["weeks"].to_list())
            classes = np.concatenate(part["classes"].to_list())
            known, above = np.zeros((2, len(part), n_weeks), np.float32)
            known[at] = 1
            common += (known.T @ known).astype(np.int64)
            # |a - b| counts the class steps that only one of the two weeks exceeds.
            for step in range(classes.min(), classes.max()):
                above[at] = classes > step
                over = (above.T @ known).astype(np.int64)
                total += over + over.T - 2 * (above.T @ above).astype(np.int64)
    for week in range(n_weeks):
        earlier = np.flatnonzero(common[week, :week])
        yield pd.DataFrame({"week": week, "earlier": earlier, "n_cells": common[week, earlier], "total": total[week, earlier]})


def usdm_analog_weeks(spark: SparkSession, root: str, n_best: int = 5, min_days: int = 364) -> DataFrame:
    """For each week the ``n_best`` weeks at least ``min_days`` before it with the most similar drought maps.

    Maps are compared over the cells with a class in both: ``mean_diff`` is
    the mean absolute difference of the classes, ``n_cells`` their number.
    Position 0 is the most similar week; ties go to the later one.
    """
    weeks = indexed_axis(inputs.releases(spark, root), "time", "week")
    classes = inputs.labels(spark, root).where("USDM is not null").join(F.broadcast(weeks), "time")
    records = classes.groupBy(*CELL).agg(F.collect_list(F.struct("week", "USDM")).alias("r")).select(F.col("r.week").alias("weeks"), F.col("r.USDM").alias("classes"))
    n_weeks = weeks.count()
    pairs = records.mapInPandas(lambda rows: compare_weeks(rows, n_weeks), "week int, earlier int, n_cells long, total long")
    pairs = pairs.groupBy("week", "earlier").agg(F.sum("n_cells").alias("n_cells"), F.sum("total").alias("total"))
    pairs = pairs.join(F.broadcast(weeks), "week") \
        .join(F.broadcast(weeks.select(F.col("week").alias("earlier"), F.col("time").alias("analog_time"))), "earlier") \
        .where(days_between("time", "analog_time") >= min_days).withColumn("mean_diff", F.col("total") / F.col("n_cells"))
    order = Window.partitionBy("time").orderBy("mean_diff", F.desc("analog_time"))
    return pairs.withColumn("position", F.row_number().over(order) - 1).where(F.col("position") < n_best) \
        .select("time", "position", "analog_time", "mean_diff", "n_cells")
