"""Polygons of drought areas against a flood fill over a small grid made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np

from gridspark.plans import areas

RELEASES = "time timestamp_ntz, lat double, lon double, USDM int, release long, issued_at timestamp"


def flood_fill(grid: np.ndarray) -> list[set[tuple[int, int]]]:
    left, found = {k for k, c in np.ndenumerate(grid) if c < 9}, []
    while left:
        todo, own = [left.pop()], set()
        while todo:
            own.add(p := todo.pop())
            near = {(p[0] + i, p[1] + j) for i, j in ((0, 1), (1, 0), (0, -1), (-1, 0))}
            near = {q for q in near & left if grid[q] == grid[p]}
            left -= near
            todo += near
        found.append(own)
    return found


def inside(ring: list[tuple[float, float]], x: float, y: float) -> bool:
    return sum(a[0] == b[0] and a[0] > x and min(a[1], b[1]) < y < max(a[1], b[1]) for a, b in zip(ring, ring[1:])) % 2 == 1


def signed_area(ring: list[tuple[float, float]]) -> float:
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:])) / 2


def test_polygons_cover_each_area_exactly(spark, tmp_path):
    rng, start = np.random.default_rng(5), dt.datetime(2001, 1, 2)
    # 9 stands for a missing class. One row of the grid is missing everywhere, so the cells beside it are taller.
    weeks = [rng.choice([-1, 0, 4, 9], (11, 12), p=[.62, .2, .1, .08]) for _ in range(3)]
    lats = [30.03125 + (i + (i > 4)) / 16 for i in range(11)]
    lons = [-100.03125 + j / 16 for j in range(12)]
    rows = [(start + dt.timedelta(7 * w), lats[i], lons[j], int(c) if c < 9 else None, 20010104, start)
            for w, grid in enumerate(weeks) for (i, j), c in np.ndenumerate(grid)]
    spark.createDataFrame(rows, RELEASES).write.parquet(f"{tmp_path}/usdm_releases.parquet")
    for block in ((32, 64, 64), (1, 3, 4)):
        got = {(r.time, r.lat, r.lon): r for r in areas.drought_area_polygons(spark, str(tmp_path), block).collect()}
        seen = 0
        for w, grid in enumerate(weeks):
            for own in flood_fill(grid):
                i, j = min(own)
                r = got[start + dt.timedelta(7 * w), lats[i], lons[j]]
                rings = [list(zip(ring[::2], ring[1::2])) for ring in r.rings]
                assert (r.USDM, r.n_cells) == (grid[i, j], len(own))
                covered = {(a, b) for a in range(11) for b in range(12) if sum(inside(q, lons[b], lats[a]) for q in rings) % 2}
                assert covered == own
                assert [signed_area(q) > 0 for q in rings] == [True] + [False] * (len(rings) - 1)
                starts = [q[0][::-1] for q in rings]
                assert starts == sorted(starts)
                for q in rings:
                    assert q[0] == q[-1] and len(set(q)) == len(q) - 1 and q[0][::-1] == min(p[::-1] for p in q)
                    upright = [a[0] == b[0] for a, b in zip(q, q[1:])]
                    assert all(a != b for a, b in zip(upright, upright[1:] + upright[:1]))
                seen += 1
        assert seen == len(got)


def test_corners_alone_join_nothing():
    # An area around a gap that touches the outside at one corner: eight sides outside, four around the gap.
    up = areas.STEPS[1]
    cells = {0, 1, 2, up, 2 * up, 2 * up + 1, up + 2} - {2 * up + 2}
    sides = [4 * (c + at) + way for c in cells for step, at, way in ((-up, 0, 0), (1, 1, 1), (up, up + 1, 2), (-1, up, 3)) if c + step not in cells]
    assert [len(r) - 1 for r in areas.rings(sides)] == [6, 4]
