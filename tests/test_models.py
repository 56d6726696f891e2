"""Forest jobs: report layout, the laws each result must satisfy, and the grid."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from gridspark.plans import models


def _check_report(report, truth_counts: dict[int, int]):
    rows = {r.name: r for r in report.collect()}
    classes = [n for n in rows if n not in ("accuracy", "macro avg", "weighted avg")]
    total = sum(truth_counts.values())
    assert sum(rows[c].support for c in classes) == total
    for c in classes:
        assert rows[c].support == truth_counts.get(int(c), 0)
    acc = rows["accuracy"]
    assert acc.precision is None and acc.recall is None and acc.support == total
    return acc.f1, max(truth_counts.values()) / total


def test_sampled_rows_carry_the_weight_of_their_class(spark):
    # Keys and classes made up for the test; class 4 is rare.
    rows = spark.range(40_000).selectExpr("timestamp_ntz'2001-01-02' as time", "double(id) as lat", "0D as lon", "case when id < 30 then 4 when id % 4 = 0 then 1 else -1 end as USDM")
    total = {r.USDM: r.w for r in models.training_sample(rows, "USDM", 3000).groupBy("USDM").agg(F.sum("__w").alias("w")).collect()}
    assert set(total) == {-1, 1, 4} and all(abs(w - 40_000 / 3) < 1e-6 for w in total.values())
    sample = models.training_sample(rows, "USDM", 3000)
    assert sample.where("USDM = 4").count() == 30 and 1800 < sample.count() < 3200
    assert models.training_sample(rows, "USDM", 10**9).count() == 40_000


def test_nodes_of_a_forest_vote_like_the_forest(spark):
    # Measurements made up for the test.
    rows = spark.range(2000).selectExpr("double(id % 37) as a", "sin(id) as b", "int(id % 11) as c", "double(int(id % 37 > 20) + int(id % 11 > abs(hash(id)) % 11)) as __idx")
    idx = spark.createDataFrame([(-1, 0.0), (0, 1.0), (3, 2.0)], "__cls int, __idx double")
    features_of = VectorAssembler(inputCols=["a", "b", "c"], outputCol="x")
    forest = RandomForestClassifier(featuresCol="x", labelCol="__idx", numTrees=12, maxDepth=9, seed=1).fit(features_of.transform(rows))
    nodes = models.forest_nodes([forest], ["a", "b", "c"])
    assert nodes.count() == forest.totalNumNodes
    wanted = forest.transform(features_of.transform(rows)).join(idx.withColumnRenamed("__idx", "prediction"), "prediction")
    got = models.predict(nodes, idx, rows, "USDM")
    assert got.columns == [*rows.columns, "USDM"] and got.schema["USDM"].dataType == idx.schema["__cls"].dataType
    assert got.exceptAll(wanted.select(*rows.columns, F.col("__cls").alias("USDM"))).isEmpty() and got.count() == 2000


def test_large_forests_are_fitted_in_groups_of_trees(spark, monkeypatch):
    # Measurements made up for the test.
    rows = spark.range(600).selectExpr("double(id % 37) as a", "sin(id) as b", "int(id % 37 > 20) as c")
    sizes, fit = [], models.RandomForestClassifier.fit
    monkeypatch.setattr(models.RandomForestClassifier, "fit", lambda self, df: sizes.append(self.getNumTrees()) or fit(self, df))
    nodes, classes = models.fit_forest(rows, ["a", "b"], "c", numTrees=45, maxDepth=3)
    assert sizes == [15, 15, 15] and nodes.select("tree").distinct().count() == 45
    assert models.predict(nodes, classes, rows).where("c <> prediction").isEmpty()
