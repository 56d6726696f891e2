"""Plan shapes: filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import re

from gridspark.plans import  layers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_week_map_pushes_the_date_to_the_label_scan(spark, data_root):
    plan = _plan(layers.usdm_observed_map_layer(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(time,2017-08-29T00:00)" in plan
