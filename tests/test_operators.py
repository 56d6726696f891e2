"""Small cases for the operators, with rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.functions.scalar import digamma, epoch_seconds, format_score, from_epoch_seconds, recode
from gridspark.functions.scalar import severity_category, severity_color
from gridspark.operators.ordering import holdout, with_row_index
from gridspark.operators.percentile import percentile_rank, to_percentile
from gridspark.operators.stats import (balanced_weights, class_distribution, classification_report,
                                       label_entropy, minmax_scale)
from gridspark.operators.temporal import interpolate_time
from gridspark.plans.layers import axis_bounds
from gridspark.plans.quality import lower_median


def _t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_percentile_average_rank_with_ties_and_null(spark):
    rows = [(_t("2000-01-04"), 0.0, 0.0, v) for v in (10.0, 20.0, 20.0, 30.0, None)]
    df = spark.createDataFrame(rows, "time timestamp_ntz, lat double, lon double, x double")
    got = sorted(percentile_rank(df, ["x"]).collect(), key=lambda r: (r.x is None, r.x or 0))
    assert [r.x for r in got] == [0.25, 0.625, 0.625, 1.0, None]


def test_percentile_all_null_series_stays_null_and_sentinel_is_masked(spark):
    rows = [(_t("2000-01-04"), 1.0, 1.0, None), (_t("2000-01-11"), 1.0, 1.0, None),
            (_t("2000-01-04"), 2.0, 2.0, -999.0), (_t("2000-01-11"), 2.0, 2.0, 5.0)]
    df = spark.createDataFrame(rows, "time timestamp_ntz, lat double, lon double, x double")
    got = {(r.lat, r.time): r.x for r in to_percentile(df, ["x"]).collect()}
    assert got[(1.0, _t("2000-01-04"))] is None and got[(1.0, _t("2000-01-11"))] is None
    assert got[(2.0, _t("2000-01-04"))] is None and got[(2.0, _t("2000-01-11"))] == 1.0


def test_interpolation_brackets_gaps_and_edges(spark):
    months = [("2000-01-01", 0.0), ("2000-02-01", 31.0), ("2000-03-01", None), ("2000-04-01", 100.0)]
    src = spark.createDataFrame([(_t(t), 0.0, 0.0, v) for t, v in months],
                                "time timestamp_ntz, lat double, lon double, v double")
    targets = spark.createDataFrame([(_t(t),) for t in ("1999-12-28", "2000-01-01", "2000-01-11",
                                                         "2000-02-01", "2000-02-15", "2000-03-14",
                                                         "2000-04-01", "2000-04-04")], "time timestamp_ntz")
    got = {r.time: r.v for r in interpolate_time(src, targets, ["v"]).collect()}
    assert got[_t("1999-12-28")] is None            # before the axis
    assert got[_t("2000-01-01")] == 0.0             # first axis time brackets itself
    assert got[_t("2000-01-11")] == pytest.approx(10.0)
    assert got[_t("2000-02-01")] == pytest.approx(31.0)
    assert got[_t("2000-02-15")] is None            # the next month is missing: no bridging
    assert got[_t("2000-03-14")] is None
    assert got[_t("2000-04-01")] is None            # its left end is missing
    assert got[_t("2000-04-04")] is None            # after the axis


def test_interpolation_absent_row_counts_as_missing(spark):
    src = spark.createDataFrame([(_t("2000-01-01"), 0.0, 0.0, 1.0), (_t("2000-02-01"), 0.0, 0.0, 2.0),
                                 (_t("2000-01-01"), 5.0, 5.0, 1.0)],
                                "time timestamp_ntz, lat double, lon double, v double")
    targets = spark.createDataFrame([(_t("2000-01-15"),)], "time timestamp_ntz")
    got = {r.lat: r.v for r in interpolate_time(src, targets, ["v"]).collect()}
    assert got[0.0] == pytest.approx(1.0 + 14 / 31) and got[5.0] is None


def _brute_mi(x: np.ndarray, y: np.ndarray, k: int = 3) -> float:
    n = len(x)
    psi = lambda v: float(_digamma_np(v))
    ks, ns, ms = [], [], []
    for i in range(n):
        same = np.abs(x[y == y[i]] - x[i])
        same = np.sort(same)[1:]
        ki = min(k, (y == y[i]).sum() - 1)
        r = same[ki - 1]
        ms.append((np.abs(x - x[i]) < r).sum())
        ks.append(ki)
        ns.append((y == y[i]).sum())
    return max(0.0, psi(n) + np.mean([psi(v) for v in ks]) - np.mean([psi(v) for v in ns])
               - np.mean([psi(v) for v in ms]))


def _digamma_np(x: float) -> float:
    shift = sum(1.0 / (x + j) for j in range(6))
    u = x + 6.0
    return math.log(u) - 0.5 / u - 1 / (12 * u ** 2) + 1 / (120 * u ** 4) - 1 / (252 * u ** 6) + 1 / (240 * u ** 8) - shift


def test_digamma_is_accurate():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    vals = [1.0, 2.0, 3.0, 10.0, 1500.0]
    got = spark.createDataFrame([(v,) for v in vals], "x double").select(digamma("x").alias("d")).collect()
    euler = 0.5772156649015329
    assert got[0].d == pytest.approx(-euler, abs=1e-10)
    assert got[1].d == pytest.approx(1 - euler, abs=1e-10)
    assert got[2].d == pytest.approx(1.5 - euler, abs=1e-10)


def test_report_matches_the_worked_example(spark):
    pairs = spark.createDataFrame(list(zip([0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 3, 1])), "t int, p int")
    got = {r.name: r for r in classification_report(pairs, "t", "p").collect()}
    assert [round(got[c].f1, 6) for c in ("0", "1", "2", "3")] == [0.8, 0.4, 0.0, 0.0]
    assert got["accuracy"].f1 == 0.5 and got["accuracy"].precision is None and got["accuracy"].support == 6
    assert got["macro avg"].f1 == pytest.approx(0.3)
    assert got["weighted avg"].f1 == pytest.approx(0.533333, abs=1e-6)
    assert got["3"].support == 0


def test_shares_entropy_and_weights(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "c string")
    shares = {r.c: r.share for r in class_distribution(df, "c").collect()}
    assert shares == {"a": 0.5, "b": 0.25, "c": 0.25}
    assert label_entropy(df, "c").collect()[0].entropy_bits == pytest.approx(1.5)
    single = spark.createDataFrame([("a",), ("a",)], "c string")
    assert label_entropy(single, "c").collect()[0].entropy_bits == 0.0
    w = {r.c: r.weight for r in balanced_weights(spark.createDataFrame([(0,), (0,), (0,), (1,)], "c int"), "c")
         .collect()}
    assert w[0] == pytest.approx(2 / 3) and w[1] == pytest.approx(2.0)


def test_minmax_scale_constant_column_is_zero(spark):
    df = spark.createDataFrame([(2.0, 7.0), (4.0, 7.0), (10.0, 7.0)], "x double, y double")
    got = minmax_scale(df, ["x", "y"]).orderBy("x").collect()
    assert [r.x for r in got] == [0.0, 0.25, 1.0] and [r.y for r in got] == [0.0, 0.0, 0.0]


def test_holdout_is_exact_and_independent_of_partitioning(spark):
    base = spark.range(1003).select(F.col("id").cast("double").alias("lat"),
                                    (F.col("id") % 7).cast("double").alias("lon"),
                                    F.lit(dt.datetime(2001, 1, 2)).cast("timestamp_ntz").alias("time"))
    a = holdout(base.repartition(1), 0.2, 1337)
    b = holdout(base.repartition(13, "lon"), 0.2, 1337)
    ka = {(r.lat, r.lon) for r in a.filter("holdout").collect()}
    kb = {(r.lat, r.lon) for r in b.filter("holdout").collect()}
    assert len(ka) == 201 and ka == kb
    other = {(r.lat, r.lon) for r in holdout(base, 0.2, 7).filter("holdout").collect()}
    assert len(other) == 201 and other != ka


def test_row_index_has_no_gaps(spark):
    df = spark.range(2500).select((F.col("id") % 9).alias("b"), (F.col("id") * 7 % 2500).alias("k"))
    got = with_row_index(df.repartition(5), ["b", "k"], F.col("b"), "pos").orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(2500))
    assert [(r.b, r.k) for r in got] == sorted((r.b, r.k) for r in got)


def test_lower_median_is_exact(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.random(999), 3)
    df = spark.createDataFrame([("g", float(v)) for v in vals] + [("h", 0.5), ("h", 0.25)], "g string, v double")
    got = {r.g: r.median for r in lower_median(df, ["g"], n_buckets=16).collect()}
    s = np.sort(vals)
    assert got["g"] == s[math.ceil(len(s) / 2) - 1] and got["h"] == 0.25


def test_axis_bounds_mirror_and_single_centre(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (3.0,), (3.0,)], "lat double")
    got = {r.center: (r.lower, r.upper) for r in axis_bounds(df, "lat").collect()}
    assert got == {0.0: (-0.5, 0.5), 1.0: (0.5, 2.0), 3.0: (2.0, 4.0)}
    one = {r.center: (r.lower, r.upper) for r in axis_bounds(spark.createDataFrame([(5.0,)], "lat double"),
                                                              "lat").collect()}
    assert one == {5.0: (5.0 - 0.03125, 5.0 + 0.03125)}


def test_scalars(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 8, 29), -1, 2), (dt.datetime(1969, 12, 31, 12), 4, None)],
                               "t timestamp_ntz, c int, d int")
    got = df.select(epoch_seconds("t").alias("s"), from_epoch_seconds(epoch_seconds("t")).alias("back"),
                    recode("c", {-1: 5}).alias("r"), severity_category("d").alias("cat"),
                    severity_color("c").alias("col"), format_score(F.lit("SPEI12"), F.lit(0.08314)).alias("line")
                    ).collect()
    assert got[0].s == 1503964800.0 and got[0].back == dt.datetime(2017, 8, 29)
    assert got[1].s == -43200.0
    assert got[0].r == 5 and got[1].r == 4
    assert got[0].cat == "D2" and got[1].cat is None
    assert got[0].col == "#E1E1E1" and got[1].col == "#BD0026"
    assert got[0].line == "SPEI12: FI = 0.0831"


def test_monthly_axis_holds_the_firsts_of_months(spark):
    from gridspark.operators.temporal import expected_time_axis
    times = spark.sql("SELECT explode(array(TIMESTAMP_NTZ'2001-01-15', TIMESTAMP_NTZ'2001-04-01')) AS time")
    assert [str(r.time)[:10] for r in expected_time_axis(times, "month").orderBy("time").collect()] \
        == ["2001-02-01", "2001-03-01", "2001-04-01"]
