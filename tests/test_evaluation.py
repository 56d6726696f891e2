"""Blocked folds, feature importance and the outlook, on rows made up for the tests and on the smallest tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.operators.stats import grouped_scores
from gridspark.plans import evaluation, models, outlook

KEYS = "time timestamp_ntz, lat double, lon double"


def test_near_folds_equal_a_comparison_of_all_rows(spark):
    rng = np.random.default_rng(3)
    days = [dt.datetime(2003, 1, 7) + dt.timedelta(91 * i) for i in range(14)]
    places = [(33.03125 + i * 0.25, -98.03125 + j * 0.25) for i in range(8) for j in range(8)]
    rows = [(t, *p) for t in days for p in places if rng.random() < .3]
    frame = spark.createDataFrame(rows, KEYS).withColumn("fold", evaluation.block_fold())
    got = {(r.time, r.lat, r.lon): (r.fold, sorted(r.near)) for r in evaluation.with_near_folds(frame).collect()}
    fold = {r: int(r[1] // 2 + r[2] // 2 + r[0].year) % 5 for r in rows}
    near = {r: sorted({fold[q] for q in rows if abs(q[1] - r[1]) <= .5 and abs(q[2] - r[2]) <= .5 and abs((q[0] - r[0]).days) <= 182} - {fold[r]}) for r in rows}
    assert got == {r: (fold[r], near[r]) for r in rows}
    assert 0 < sum(map(bool, near.values())) < len(rows)


def test_scores_of_groups(spark):
    rows = [("a", 0, 0), ("a", 0, 1), ("a", 1, 1), ("a", 2, 1), ("b", 3, 3), ("c", 0, 1)]
    got = {r[0]: tuple(r[1:]) for r in grouped_scores(spark.createDataFrame(rows, "g string, t int, p int"), "g", "t", "p").collect()}
    # Class 0: F1 2/3 of 2 rows; class 1: 1/2 of one; class 2 is never predicted.
    assert got["a"] == pytest.approx((4, 0.5, (2 / 3 + 1 / 2) / 3, (2 * 2 / 3 + 1 / 2) / 4))
    assert got["b"] == (1, 1, 1, 1) and got["c"] == (1, 0, 0, 0)


def test_importance_of_constant_copied_and_random_columns(spark):
    rows = spark.range(3000).selectExpr(
        "timestamp_ntz'2001-01-02' as time", "double(id) as lat", "0D as lon", "int(id % 3) - 1 as USDM",
        "double(id % 3) as copied", "7D as constant", "double(xxhash64(id) % 100) as random")
    columns = ["copied", "constant", "random"]
    mixed = evaluation.exchanged(rows, columns)
    for c in columns:  # the same values, on other rows
        own = mixed.where(F.col("feature") == c)
        assert own.select(c).exceptAll(rows.select(c)).isEmpty() and own.count() == 3000
        same = own.join(rows.select("lat", F.col(c).alias("before")), "lat").where(F.col(c) == F.col("before")).count()
        assert same == 3000 if c == "constant" else same < 1500
    model, classes = models.fit_forest(rows, columns, "USDM", numTrees=8, maxDepth=5)
    got = evaluation.feature_importance(model, classes, rows, columns, "USDM").collect()
    found = {r.feature: r for r in got}
    assert [r.position for r in got] == [0, 1, 2] and got[0].feature == "copied"
    assert found["copied"].importance > 0.3 and found["constant"].importance == 0
    assert {r.n_rows for r in got} == {3000} and len({r.base_f1 for r in got}) == 1


def test_every_training_row_is_tested_once(spark, data_root):
    root = f"{data_root}/sf0.001"
    got = evaluation.usdm_blocked_cross_validation(spark, root).collect()
    frame = models.features.usdm_training_frame(spark, root).withColumn("fold", evaluation.block_fold())
    totals = {r.n_test + r.n_train + r.n_buffer for r in got}
    assert totals == {frame.count()} == {sum(r.n_test for r in got)}
    top = frame.groupBy("fold", "USDM").count().groupBy("fold").agg(F.max("count").alias("n"), F.sum("count").alias("all"), F.count("*").alias("k"))
    # Always answering a fold's most frequent class gets an F1 of 2s / (1 + s) in that class and 0 in the others.
    plain = np.mean([2 * r.n / (r.n + r["all"]) / r.k for r in top.collect()])
    assert np.mean([r.macro_f1 for r in got]) >= 2 * plain


def test_outlook_sees_only_the_past(spark, data_root):
    root = f"{data_root}/sf0.001"
    releases = spark.read.parquet(f"{root}/usdm_releases.parquet")
    got = outlook.usdm_outlook(spark, root).collect()
    first = releases.where("time >= '2020-01-01'").groupBy("time", "lat", "lon").agg(F.min_by("USDM", "release").alias("c")).where("c is not null")
    assert sorted((r.time, r.lat, r.lon, r.current) for r in got) == sorted(map(tuple, first.collect()))
    assert all(r.predicted is not None and r.target_time - r.time == dt.timedelta(28) for r in got)
    seen = [(r.observed, r.predicted) for r in got if r.observed is not None]
    truth, answers, hits = Counter(a for a, _ in seen), Counter(b for _, b in seen), Counter(a for a, b in seen if a == b)
    macro = np.mean([2 * hits[c] / (truth[c] + answers[c]) for c in truth | answers])
    top = max(truth.values())
    assert macro >= 2 * (2 * top / (top + len(seen)) / len(truth))
    # A case takes the indicators of the month before its own.
    case = outlook.outlook_cases(spark, root).where("SPI6 > -999").orderBy("time", "lat", "lon").first()
    month = (case.time.replace(day=1) - dt.timedelta(1)).replace(day=1)
    obs = spark.read.parquet(f"{root}/obs_grid.parquet").where((F.col("time") == F.lit(month).cast("timestamp_ntz")) & (F.col("lat") == case.lat) & (F.col("lon") == case.lon))
    assert obs.first().SPI6 == case.SPI6
