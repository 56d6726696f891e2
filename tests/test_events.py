"""Drought events against a flood fill over a small grid made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np

from gridspark.operators.components import connected_components
from gridspark.plans import events


def flood_fill(classes: dict[tuple[int, int, int], int]) -> list[list[tuple[int, int, int]]]:
    left, found = {k for k, c in classes.items() if c is not None and c >= 1}, []
    while left:
        todo, own = [left.pop()], []
        while todo:
            own.append(p := todo.pop())
            near = {tuple(p[i] + d * (i == k) for i in range(3)) for k in range(3) for d in (-1, 1)} & left
            left -= near
            todo += near
        found.append(sorted(own))
    return found


def test_events_equal_a_flood_fill(spark, tmp_path):
    rng, start = np.random.default_rng(11), dt.datetime(2001, 1, 2)
    grid = {(w, i, j): int(c) if c < 5 else None for (w, i, j), c in np.ndenumerate(rng.choice([-1, 0, 1, 2, 4, 5], (9, 8, 8), p=[.35, .3, .2, .05, .05, .05]))}
    # The fourth week is missing as a date: its neighbours on the axis touch.
    time = lambda w: start + dt.timedelta(days=7 * (w + (w >= 4)))
    place = lambda i, j: (25.03125 + i / 16, -0.21875 + j / 16)
    rows = [(time(w), *place(i, j), c, 20010104, start) for (w, i, j), c in grid.items()]
    rows += [(*r[:3], 3, 20000101, start) for r in rows[:40]]  # restated since
    spark.createDataFrame(rows, "time timestamp_ntz, lat double, lon double, USDM int, release long, issued_at timestamp").write.parquet(f"{tmp_path}/usdm_releases.parquet")
    want = []
    for own in flood_fill(grid):
        weeks = [w for w, _, _ in own]
        peak = min(set(weeks), key=lambda w: (-weeks.count(w), w))
        want.append((time(own[0][0]), *place(*own[0][1:]), time(weeks[-1]), len(set(weeks)), len({p[1:] for p in own}), len(own), time(peak), weeks.count(peak), max(grid[p] for p in own)))
    for block in ((32, 64, 64), (2, 3, 2)):
        got = events.drought_event_catalog(spark, str(tmp_path), block=block)
        assert sorted(map(tuple, got.collect())) == sorted(want)
    assert events.drought_event_catalog(spark, str(tmp_path), min_class=5).count() == 0


def test_components_of_long_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(50)] + [(200, 200), (300, 301)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert {n: c for n, c in got.items() if n != c} == {**{i: 0 for i in range(1, 61)}, **{100 + i: 100 for i in range(1, 50)}, 301: 300}
