"""Small aggregates: class shares, entropy, scaling, class weights and score reports.

Each reduces a large table to a class- or feature-sized one; the partial
aggregates combine map-side, so a dominant class never arrives at one task
as raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Rows per class and the share of all rows."""
    counts = df.groupBy(label).agg(F.count("*").alias("n_rows"))
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy()))


def label_entropy(df: DataFrame, label: str) -> DataFrame:
    """Shannon entropy in bits of the class shares: one row, with rows and classes counted."""
    dist = class_distribution(df, label)
    return dist.agg(
        F.coalesce(-F.sum(F.col("share") * F.log2("share")), F.lit(0.0)).alias("entropy_bits"),
        F.sum("n_rows").alias("n_rows"),
        F.count("*").cast("int").alias("n_classes"),
    ).select(F.when(F.col("entropy_bits") == 0, F.lit(0.0)).otherwise(F.col("entropy_bits"))
             .alias("entropy_bits"), "n_rows", "n_classes")


def minmax_scale(df: DataFrame, columns: list[str]) -> DataFrame:
    """(x - min) / (max - min) per column over all rows; a constant column becomes 0.

    One aggregate yields the bounds, joined back as a one-row broadcast.
    """
    bounds = df.agg(*[F.min(c).alias(f"__lo_{c}") for c in columns],
                    *[F.max(c).alias(f"__hi_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(bounds))
    scaled = {}
    for c in columns:
        lo, hi = F.col(f"__lo_{c}"), F.col(f"__hi_{c}")
        scaled[c] = F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))
    out = joined.withColumns(scaled)
    return out.drop(*[f"__lo_{c}" for c in columns], *[f"__hi_{c}" for c in columns])


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Weight ``n / (classes * count)`` per class, so each class weighs the same in total."""
    counts = df.groupBy(label).agg(F.count("*").alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    k = F.count("*").over(Window.partitionBy())
    return counts.withColumn("weight", total / (k * F.col("n_rows")))


def classification_report(pairs: DataFrame, truth: str, pred: str) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted means.

    Classes are the union of true and predicted values; 0 / 0 counts as 0.
    The crosstab is class-sized, so everything after the first aggregate is
    tiny.  Output: ``name, precision, recall, f1, support``.
    """
    cross = pairs.groupBy(F.col(truth).alias("t"), F.col(pred).alias("p")).agg(F.count("*").alias("n"))
    true_n = cross.groupBy(F.col("t").alias("c")).agg(F.sum("n").alias("support"))
    pred_n = cross.groupBy(F.col("p").alias("c")).agg(F.sum("n").alias("predicted"))
    hits = cross.filter(F.col("t") == F.col("p")).select(F.col("t").alias("c"), F.col("n").alias("tp"))
    per = (true_n.join(pred_n, "c", "full_outer").join(hits, "c", "left")
           .select("c", *[F.coalesce(x, F.lit(0)).cast("bigint").alias(x)
                          for x in ("support", "predicted", "tp")]))

    def safe(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(num / den)

    per = (per.withColumn("precision", safe(F.col("tp"), F.col("predicted")))
           .withColumn("recall", safe(F.col("tp"), F.col("support"))))
    per = per.withColumn("f1", safe(2 * F.col("precision") * F.col("recall"),
                                    F.col("precision") + F.col("recall")))
    total = per.agg(F.sum("support").alias("total"), F.sum("tp").alias("tp"),
                    F.count("*").alias("k"),
                    F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                    F.sum(F.col("precision") * F.col("support")).alias("wp"),
                    F.sum(F.col("recall") * F.col("support")).alias("wr"),
                    F.sum(F.col("f1") * F.col("support")).alias("wf"))
    rows = per.select(F.col("c").cast("string").alias("name"), "precision", "recall", "f1",
                      F.col("support").cast("bigint").alias("support"), F.col("c").cast("double").alias("o"))
    acc = total.select(F.lit("accuracy").alias("name"), F.lit(None).cast("double").alias("precision"),
                       F.lit(None).cast("double").alias("recall"),
                       safe(F.col("tp"), F.col("total")).alias("f1"), F.col("total").alias("support"),
                       F.lit(1e300).alias("o"))
    macro = total.select(F.lit("macro avg").alias("name"), F.col("mp").alias("precision"),
                         F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                         F.col("total").alias("support"), F.lit(2e300).alias("o"))
    weighted = total.select(F.lit("weighted avg").alias("name"), safe(F.col("wp"), F.col("total")).alias("precision"),
                            safe(F.col("wr"), F.col("total")).alias("recall"),
                            safe(F.col("wf"), F.col("total")).alias("f1"),
                            F.col("total").alias("support"), F.lit(3e300).alias("o"))
    out = reduce(DataFrame.unionByName, [rows, acc, macro, weighted])
    return out.orderBy("o").drop("o")


def grouped_scores(pairs: DataFrame, group: str, truth: str, pred: str) -> DataFrame:
    """Per ``group``: ``n`` rows, ``accuracy``, ``macro_f1`` (plain mean over true and predicted classes) and ``weighted_f1`` (by true support).

    0 / 0 counts as 0. Classes are added up in ascending order, so equal predictions give equal scores to the last bit.
    """
    cross = pairs.groupBy(group, F.col(truth).alias("t"), F.col(pred).alias("p")).agg(F.count("*").alias("n"))
    hit = F.when(F.col("t") == F.col("p"), F.col("n")).otherwise(0)
    sides = F.array(F.struct(F.col("t").alias("c"), F.col("n").alias("support"), F.lit(0).alias("predicted"), hit.alias("tp")),
                    F.struct(F.col("p").alias("c"), F.lit(0).alias("support"), F.col("n").alias("predicted"), F.lit(0).alias("tp")))
    per = cross.select(group, F.inline(sides)).groupBy(group, "c").agg(*[F.sum(x).alias(x) for x in ("support", "predicted", "tp")])
    classes = per.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("c", "support", "predicted", "tp"))).alias("classes"))

    def total(value):
        return F.aggregate("classes", F.lit(0.0), lambda sum_, c: sum_ + value(c))

    def f1(c):
        return 2 * c["tp"] / (c["support"] + c["predicted"])
    n = total(lambda c: c["support"])
    return classes.select(group, n.cast("bigint").alias("n"), (total(lambda c: c["tp"]) / n).alias("accuracy"),
                          (total(f1) / F.size("classes")).alias("macro_f1"), (total(lambda c: f1(c) * c["support"]) / n).alias("weighted_f1"))
