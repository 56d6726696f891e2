"""Choosing features that each add information about a class to those already chosen.

One pass over the rows counts, for every pair of features, how often their
bins and the class occur together. These counts have the size of features,
bins and classes, whatever the number of rows; everything after them is small.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joint_counts(df: DataFrame, features: list[str], label: str, bins: int) -> tuple[dict[tuple[int, int], np.ndarray], int]:
    """For each pair of features their joint counts (bin, bin, class), and the number of rows.

    A value p in (0, 1] lies in the smallest whole bin at or above ``bins * p``.
    """
    classes = sorted(r[0] for r in df.select(label).distinct().collect())
    pairs, shape = list(combinations_with_replacement(range(len(features)), 2)), (bins, bins, len(classes))

    def count(batches):
        total = np.zeros((len(pairs), int(np.prod(shape))), np.int64)
        for b in batches:
            at = [np.clip(np.ceil(bins * b[f].to_numpy()).astype(np.int64), 1, bins) - 1 for f in features]
            kind = np.searchsorted(classes, b[label].to_numpy())
            for k, (i, j) in enumerate(pairs):
                total[k] += np.bincount((at[i] * bins + at[j]) * len(classes) + kind, minlength=total.shape[1])
        pair, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(place), pa.array(total[pair, place])], ["pair", "place", "n"])
    rows = df.select(label, *features).mapInArrow(count, "pair long, place long, n long").groupBy("pair", "place").agg(F.sum("n").alias("n")).collect()
    found = np.zeros((len(pairs), int(np.prod(shape))))
    for r in rows:
        found[r.pair, r.place] = r.n
    return {p: found[k].reshape(shape) for k, p in enumerate(pairs)}, int(found[0].sum()) if pairs else 0


def information(counts: np.ndarray) -> float:
    """Mutual information in nats between the rows and columns of a table of counts."""
    share = counts / max(1.0, counts.sum())
    expected = share.sum(axis=1, keepdims=True) * share.sum(axis=0, keepdims=True)
    seen = share > 0
    return float((share[seen] * np.log(share[seen] / expected[seen])).sum())


def select_features(df: DataFrame, features: list[str], label: str, bins: int = 10, tie: float = 1e-9) -> DataFrame:
    """position, feature, mi_nats and added_nats of every feature.

    The first is the one whose bins tell most about the class. Then follows,
    again and again, the feature that still tells most when any one of those
    chosen is known: ``added_nats`` is the smallest information it has within
    the bins of one of them. Ties go to the first name. ``df`` holds no nulls;
    without rows all information is 0.
    """
    counts, n = joint_counts(df, features, label, bins)
    alone = [information(counts[i, i].sum(axis=1)) for i in range(len(features))]

    def given(i: int, known: int) -> float:
        table = counts[i, known].swapaxes(0, 1) if i <= known else counts[known, i]
        return float(sum(t.sum() / max(1, n) * information(t) for t in table))
    added, order, left = list(alone), [], set(range(len(features)))
    while left:
        best = max(added[i] for i in left)
        chosen = min((i for i in left if added[i] >= best - tie), key=lambda i: features[i])
        order.append((len(order), features[chosen], alone[chosen], added[chosen]))
        left.remove(chosen)
        for i in left:
            added[i] = min(given(i, chosen), added[i] if len(order) > 1 else np.inf)
    return df.sparkSession.createDataFrame(order, "position int, feature string, mi_nats double, added_nats double")
