"""Weekly rows stay where their cell is: jobs shuffle the stored rows once and send no grid to the driver."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from gridspark.operators.clean import dedupe_grid
from gridspark.operators.merge import merge
from gridspark.plans import  quality
from gridspark.schema import KEY

DAY = dt.datetime(2020, 1, 7)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _grid_joins(plan: str) -> list[str]:
    """Joins on the coordinates of cells."""
    return re.findall(r"\w+Join \[[^\]]*\blat#[^\n]*", plan)


def _shuffles_of_cell_weeks(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\([^\n]*\blat#[^\n]*", plan)


def test_merge_keeps_keys_of_all_tables_or_of_any(spark):
    a = spark.createDataFrame([(DAY, 1.0, 1.0, 5), (DAY, 1.0, 2.0, None), (DAY, None, 1.0, 7)], "time timestamp_ntz, lat double, lon double, a int")
    b = spark.createDataFrame([(DAY, 1.0, 2.0, 0.5), (DAY, 3.0, 1.0, 0.1)], "time timestamp_ntz, lat double, lon double, b double")
    assert [(r.lat, r.lon, r.a, r.b) for r in merge([a, b]).collect()] == [(1.0, 2.0, None, 0.5)]
    rows = merge([a, b], KEY, outer=True).where("lat is not null").collect()
    assert sorted((r.lat, r.lon, r.a or 0, r.b or 0) for r in rows) == [(1.0, 1.0, 5, 0), (1.0, 2.0, 0, 0.5), (3.0, 1.0, 0, 0.1)]


def test_sentinel_audit_interpolates_once(spark, data_root):
    plan = _plan(quality.sentinel_blend_audit(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning(cell_id") == 1


def test_checking_many_columns_keeps_the_plan_small(spark):
    columns = [f"v{i}" for i in range(12)]
    rows = spark.createDataFrame([(DAY, 1.0, 1.0, *[0.5] * 12)], "time timestamp_ntz, lat double, lon double, " + ", ".join(f"{c} double" for c in columns))
    clean, _ = dedupe_grid(rows, columns, "grid")
    assert clean._jdf.queryExecution().optimizedPlan().validConstraints().size() < 100
    assert [tuple(r)[3:] for r in clean.collect()] == [(0.5,) * 12]
