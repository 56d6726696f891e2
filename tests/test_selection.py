"""Feature selection against conditional information computed row by row."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from gridspark.operators.selection import select_features


def information(pairs: list[tuple]) -> float:
    n, both, a, b = len(pairs), Counter(pairs), Counter(p[0] for p in pairs), Counter(p[1] for p in pairs)
    return sum(k / n * math.log(k * n / (a[x] * b[y])) for (x, y), k in both.items())


def plain_selection(rows: list[dict], features: list[str]) -> list[tuple]:
    cut = {f: [max(1, math.ceil(10 * r[f])) for r in rows] for f in features}
    label = [r["c"] for r in rows]

    def given(f, s):
        parts = [[(x, c) for x, k, c in zip(cut[f], cut[s], label) if k == b] for b in set(cut[s])]
        return sum(len(p) / len(rows) * information(p) for p in parts)
    alone, done = {f: information(list(zip(cut[f], label))) for f in features}, []
    while len(done) < len(features):
        score = {f: min((given(f, d[1]) for d in done), default=alone[f]) for f in features if f not in [d[1] for d in done]}
        best = min(f for f in score if score[f] >= max(score.values()) - 1e-9)
        done.append((len(done), best, alone[best], score[best]))
    return done


def check(got, want):
    assert [(r.position, r.feature) for r in got] == [w[:2] for w in want]
    assert np.allclose([(r.mi_nats, r.added_nats) for r in got], [w[2:] for w in want], atol=1e-9)
    assert all(a.added_nats >= b.added_nats - 1e-9 for a, b in zip(got[1:], got[2:]))


def test_a_copy_adds_nothing(spark):
    rng = np.random.default_rng(4)
    rows = [{"b": float(x), "a": float(x), "z": float(y), "noise": float(e), "c": int(x * 3) - 1 + 5 * int(y > 0.7)} for x, y, e in 1 - rng.random((800, 3))]
    features = ["b", "z", "noise", "a"]
    got = select_features(spark.createDataFrame(rows).repartition(3), features, "c").collect()
    check(got, plain_selection(rows, features))
    assert got[0].feature == "a" and got[1].feature == "z" and got[-1].feature == "b" and abs(got[-1].added_nats) < 1e-9
    assert select_features(spark.createDataFrame(rows).limit(0), features, "c").count() == 4
