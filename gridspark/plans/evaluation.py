"""How far the drought-class forest can be trusted: scores on blocks of place
and time that it never came near, and how much it relies on each feature.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.operators.ordering import key_hash, with_row_index
from gridspark.operators.stats import grouped_scores
from gridspark.operators.temporal import axis_values
from gridspark.plans import features, models
from gridspark.schema import CELL, KEY
from gridspark.sources.sinks import materialize

FOLDS = 5


def block_fold(size: float = 2.0) -> Column:
    """The fold of a row: blocks of ``size`` degrees and one calendar year, neighbours in different folds."""
    place = F.floor(F.col("lat") / size) + F.floor(F.col("lon") / size) + F.year("time")
    return F.pmod(place, F.lit(FOLDS)).cast("int")


def with_near_folds(frame: DataFrame, degrees: float = 0.5, days: int = 182) -> DataFrame:
    """``frame`` (with ``fold``) and ``near``: the other folds that have a row within ``degrees`` and ``days``, limits included.

    Rows are never compared in pairs. Within a year a cell's rows are less than
    two reaches apart, so the time they reach is one span; these spans, a
    few per cell, spread along one axis and then the other. Needs ``days`` of
    182 or more, and times at midnight.
    """
    day = F.unix_date(F.col("time").cast("date"))
    spans = frame.groupBy(*CELL, "fold", F.year("time").alias("year")).agg((F.min(day) - days).alias("since"), (F.max(day) + days).alias("until"))
    for axis in CELL:
        values = axis_values(frame, axis)
        near = values.join(F.broadcast(values.withColumnRenamed(axis, "to")), F.abs(F.col(axis) - F.col("to")) <= degrees)
        spans = spans.join(F.broadcast(near), axis).drop(axis).withColumnRenamed("to", axis) \
            .groupBy(*CELL, "fold", "year").agg(F.min("since").alias("since"), F.max("until").alias("until"))
    reached = spans.groupBy(*CELL).agg(F.collect_list(F.struct("fold", "since", "until")).alias("spans"))
    here = F.filter("spans", lambda s: (s["fold"] != F.col("fold")) & day.between(s["since"], s["until"]))
    return frame.join(reached, CELL).withColumn("near", F.array_distinct(F.transform(here, lambda s: s["fold"]))).drop("spans")


def usdm_blocked_cross_validation(spark: SparkSession, root: str, max_rows: int = models.FIT_ROWS // FOLDS) -> DataFrame:
    """Scores of a new forest per fold, trained without the rows near the tested ones.

    Each forest is fitted on at most about ``max_rows`` of its training rows;
    every row of the fold is scored. ``n_train`` counts all rows open to training.
    """
    frame = features.usdm_training_frame(spark, root).withColumn("fold", block_fold())
    frame = materialize(with_near_folds(frame), "folds")
    counts = frame.withColumn("tested", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))).groupBy("tested").agg(
        F.count_if(F.col("fold") == F.col("tested")).alias("n_test"),
        F.count_if((F.col("fold") != F.col("tested")) & ~F.array_contains("near", F.col("tested"))).alias("n_train"),
        F.count_if(F.array_contains("near", F.col("tested"))).alias("n_buffer"))
    counts = counts.where("n_test > 0").withColumnRenamed("tested", "fold")
    scored = []
    for fold, in counts.where("n_train > 0").select("fold").orderBy("fold").collect():
        train = frame.where((F.col("fold") != fold) & ~F.array_contains("near", F.lit(fold)))
        train = materialize(models.training_sample(train, "USDM", max_rows), "fold_sample")
        model, classes = models.fit_forest(train, models.USDM_FEATURES, "USDM", weight="__w")
        scored.append(models.predict(model, classes, frame.where(F.col("fold") == fold)).select("fold", "USDM", "prediction"))
    columns = ["fold", "n_test", "n_train", "n_buffer", "accuracy", "macro_f1", "weighted_f1"]
    if not scored:
        return counts.select(*columns[:4], *[F.lit(None).cast("double").alias(c) for c in columns[4:]])
    scores = grouped_scores(reduce(DataFrame.unionByName, scored), "fold", "USDM", "prediction")
    return counts.join(F.broadcast(scores), "fold", "left").select(*columns)


def exchanged(rows: DataFrame, columns: list[str], seed: int = 42) -> DataFrame:
    """Every row once as it is (``feature`` null) and once per column with that column's values exchanged among all rows.

    Rows stand in a random order, in which each column's values move on by a
    random distance of its own. So one shuffle by position exchanges all columns, and nothing is sorted as a whole.
    """
    order = key_hash(seed)
    placed = materialize(with_row_index(rows, [order, *KEY], F.shiftright(order, 51), "place"), "exchange")
    n = F.lit(placed.count())
    moves = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"),
                      F.pmod(F.col("place") + 1 + F.pmod(F.xxhash64(F.lit(seed), F.lit(c)), F.greatest(n - 1, F.lit(1))), n).alias("place")) for c in columns]
    moved = placed.select(F.inline(F.array(*moves))).groupBy("place").agg(F.map_from_entries(F.collect_list(F.struct("feature", "value"))).alias("new"))
    both = placed.join(moved, "place").withColumn("feature", F.explode(F.array(F.lit(None), *map(F.lit, columns))))
    kept = [c for c in rows.columns if c not in columns]
    return both.select("feature", *kept, *[F.when(F.col("feature") == c, F.col("new")[c]).otherwise(F.col(c)).alias(c) for c in columns])


def feature_importance(model, classes: DataFrame, rows: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Loss of weighted F1 on ``rows`` when one column's values are exchanged, for each of ``columns``."""
    scored = models.predict(model, classes, exchanged(rows, columns))
    scores = materialize(grouped_scores(scored, "feature", label, "prediction"), "importance")
    base = scores.where("feature is null").select(F.col("weighted_f1").alias("base_f1"))
    out = scores.where("feature is not null").crossJoin(F.broadcast(base)).withColumn("importance", F.col("base_f1") - F.col("weighted_f1"))
    position = F.row_number().over(Window.orderBy(F.desc("importance"), "feature")) - 1
    return out.select(position.alias("position"), "feature", "importance", "base_f1", F.col("weighted_f1").alias("shuffled_f1"), F.col("n").alias("n_rows"))


def usdm_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much the drought-class forest relies on each of its features, measured on the holdout rows."""
    frame, model, classes = models.usdm_forest(spark, root)
    return feature_importance(model, classes, frame.where("holdout"), models.USDM_FEATURES, "USDM")
