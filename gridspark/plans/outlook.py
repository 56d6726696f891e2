"""Drought classes some weeks ahead, forecast from what was known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators.labels import first_issue_labels
from gridspark.plans import inputs, models
from gridspark.schema import CELL, INDICATORS, KEY, SENTINEL
from gridspark.sources.sinks import materialize

OUTLOOK_FEATURES = ["current", "lat", "lon", *INDICATORS]


def outlook_cases(spark: SparkSession, root: str, lead: int = 28) -> DataFrame:
    """Every class as first issued, with last month's indicators and the class ``observed`` ``lead`` days later.

    Missing indicators become -999: below all others, so that a tree can set them apart.
    """
    issued = first_issue_labels(inputs.releases(spark, root)).where("USDM is not null").select(*KEY, F.col("USDM").alias("current"))
    cases = issued.withColumn("target_time", F.col("time") + F.make_dt_interval(F.lit(lead))) \
        .withColumn("month", F.add_months(F.trunc("time", "month"), -1))
    later = inputs.labels(spark, root).select(F.col("time").alias("target_time"), *CELL, F.col("USDM").alias("observed"))
    cases = cases.join(later, ["target_time", *CELL], "left")
    for grid in (inputs.spei_grid(spark, root), inputs.obs_grid(spark, root)):
        cases = cases.join(grid.withColumn("month", F.col("time").cast("date")).drop("time"), ["month", *CELL], "left")
    known = [F.coalesce(F.nanvl(F.col(c), F.lit(None)), F.lit(SENTINEL)).alias(c) for c in INDICATORS]
    return cases.select(*KEY, "target_time", "current", "observed", *known)


def usdm_outlook(spark: SparkSession, root: str, lead: int = 28, split_date: str = "2020-01-01", max_rows: int = models.FIT_ROWS) -> DataFrame:
    """Forecast class of each cell ``lead`` days after each week from ``split_date`` on, beside the class observed then.

    The forest learns from all cases whose target lies before ``split_date``,
    on at most about ``max_rows`` of them. Nothing issued or measured later
    reaches a forecast. Without any case to learn from, there is none.
    """
    cases = materialize(outlook_cases(spark, root, lead), "outlook")
    split = F.to_timestamp_ntz(F.lit(split_date))
    known = cases.where((F.col("target_time") < split) & F.col("observed").isNotNull())
    # Bootstrap draws follow the order of rows, which must not depend on how the tables were stored.
    train = models.training_sample(known, "observed", max_rows).repartition(16, *KEY).sortWithinPartitions(*KEY)
    asked = cases.where(F.col("time") >= split)
    if known.isEmpty():
        forecast = asked.withColumn("predicted", F.lit(None).cast("int")).limit(0)
    else:
        model, classes = models.fit_forest(train, OUTLOOK_FEATURES, "observed", weight="__w")
        forecast = models.predict(model, classes, asked, "predicted")
    return forecast.select(*KEY, "target_time", "current", F.col("predicted").cast("int").alias("predicted"), "observed")
