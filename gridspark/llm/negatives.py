"""Hard negatives: integer scores only where stored angles leave a wanted score possible."""
from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.sources.sinks import materialize

STORED = "vec_id long, label long, v array<double>, norm double, angles array<double>, home int, near double"
LAST = 2**63 - 1  # stands for a missing vec_id, which sorts behind all others


def matrix(column, width: int | None = None) -> np.ndarray:
    """A column of number lists as rows of ``width`` numbers; shorter lists end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0)) if width is None else width
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def angles_to(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The angle of every vector to every direction; a zero vector is at right angles to all."""
    sizes = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    return np.arccos(np.clip(vectors / sizes @ directions.T, -1, 1))


def stored_angles(table: DataFrame, scale: int, references: int) -> DataFrame:
    """The vectors in whole numbers with norms and angles, neighbours in angle side by side, in the shared folder."""
    good = f"label is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs({scale} * double(x)) < double('infinity'))"
    rows = table.where(good).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1
    chosen = [r.v for r in rows.orderBy(F.xxhash64("vec_id"), "v").limit(references).select("v").collect()]
    directions = matrix(pa.array(chosen, pa.list_(pa.float64())), width) if chosen else np.ones((1, width))
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-300)

    def run(batches):
        for b in batches:
            v = np.floor(scale * matrix(b["v"], width))
            angles = angles_to(v, directions)
            columns = [b["vec_id"], b["label"], pa.array(list(v), pa.list_(pa.float64())), pa.array(np.linalg.norm(v, axis=1)), pa.array(list(angles), pa.list_(pa.float64())),
                       pa.array(angles.argmin(axis=1), pa.int32()), pa.array(angles.min(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in STORED.split(", ")])
    order = ["label", "home", "near", "vec_id"]
    return materialize(rows.mapInArrow(run, STORED).repartitionByRange(*order).sortWithinPartitions(*order), "angles")


class Best:
    """The best partners of each query so far, among scores from ``low`` to ``high``.

    A query is a vector (its place in ``anchors``) with its own score range;
    partners have the same label or, without ``same``, another one.
    """

    def __init__(self, anchors: dict, of: np.ndarray, low: np.ndarray, high: np.ndarray, most: int, same: bool):
        self.a, self.of, self.floor, self.high, self.most, self.same = anchors, of, low.copy(), high, most, same
        self.found = [np.empty(0, np.int64)] * 3
        self.new, self.n_new = [], 0

    def _possible(self, norms: np.ndarray, angles: np.ndarray) -> np.ndarray:
        """Queries for which some vector of a window can have a wanted score.

        By the triangle inequality, a vector's angle to an anchor is at least
        the difference and at most the sum of their angles to any direction.
        The score bounds give way by more than all rounding can amount to.
        """
        own, low, high = self.a["angles"], angles.min(axis=0), angles.max(axis=0)
        near = np.maximum(own - high, low - own).max(axis=1).clip(0)
        far = np.where(own + high <= np.pi, own + high, np.where(own + low >= np.pi, 2 * np.pi - own - low, np.pi)).min(axis=1)
        up, down, least, greatest = np.cos(near), np.cos(far), norms.min(), norms.max()
        slack = 1 + 1e-6 * self.a["norm"] * greatest
        upper = self.a["norm"] * np.where(up > 0, greatest, least) * up + slack
        lower = self.a["norm"] * np.where(down > 0, least, greatest) * down - slack
        return (upper[self.of] >= self.floor) & (lower[self.of] <= self.high)

    def add(self, ids: np.ndarray, labels: np.ndarray, v: np.ndarray, norms: np.ndarray, angles: np.ndarray, at_once: int = 4096) -> None:
        """Score the vectors of one window with the queries that may want them."""
        here = np.isin(self.a["label"], labels) if self.same else ~np.isin(self.a["label"], labels) | (len(set(labels.tolist())) > 1)
        wanted = np.flatnonzero(here[self.of] & self._possible(norms, angles))
        for k in range(0, len(wanted), at_once):
            queries = wanted[k:k + at_once]
            own, back = np.unique(self.of[queries], return_inverse=True)
            if self.a["norm"][own].max() * norms.max() < 2**53:  # sums of whole numbers stay exact
                scores = (self.a["v"][own] @ v.T).astype(np.int64)[back]
            else:
                whole = np.frompyfunc(int, 1, 1)
                scores = (whole(self.a["v"][own]) @ whole(v).T).astype(np.int64)[back]
            at = self.of[queries][:, None]
            fits = (scores >= self.floor[queries][:, None]) & (scores <= self.high[queries][:, None])
            fits &= ((self.a["label"][at] == labels) == self.same) & (self.a["vec_id"][at] != ids)
            i, j = np.nonzero(fits)
            self.new.append((queries[i], scores[i, j], ids[j]))
            self.n_new += len(i)
        if self.n_new > 100_000:
            self.settle()

    def settle(self) -> list[np.ndarray]:
        """Keep the best of each query and raise its floor to the last of them."""
        queries, scores, ids = (np.concatenate(x) for x in zip(self.found, *self.new))
        order = np.lexsort((ids, -scores, queries))
        queries, scores, ids = queries[order], scores[order], ids[order]
        place = np.arange(len(queries)) - np.searchsorted(queries, queries)
        self.found = [x[place < self.most] for x in (queries, scores, ids)]
        last = place == self.most - 1
        self.floor[queries[last]] = scores[last]
        self.new, self.n_new = [], 0
        return self.found


def search(vectors: DataFrame, anchors: dict, of: np.ndarray, low: np.ndarray, high: np.ndarray, most: int, same: bool, window: int = 256) -> DataFrame:
    """query, score and vec_id of the ``most`` best partners of each query, equal scores by vec_id."""
    shared = vectors.sparkSession.sparkContext.broadcast((anchors, of, low, high))

    def run(batches):
        best = Best(*shared.value, most, same)
        for b in batches:
            ids, labels, norms = b["vec_id"].fill_null(LAST).to_numpy(), b["label"].to_numpy(), b["norm"].to_numpy()
            v, angles = matrix(b["v"]), matrix(b["angles"])
            for k in range(0, len(ids), window):
                best.add(*(x[k:k + window] for x in (ids, labels, v, norms, angles)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.settle()], ["query", "score", "vec_id"])
    found = vectors.select("vec_id", "label", "v", "norm", "angles").mapInArrow(run, "query long, score long, vec_id long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    found = materialize(found.withColumn("rank", rank).where(F.col("rank") <= most), "partners")
    shared.destroy()
    return found


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                   scale: int = 256, references: int = 16, at_once: int = 20_000) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Scores are inner products of the components ``floor(scale * x)``. A
    positive is one of an anchor's ``positives`` best others of its label. Its
    negatives are the ``negatives`` best rows of other labels whose score lies
    between the two ``percent`` of the positive's score. Equal scores go by
    vec_id, missing ones last.

    Rows without vec_id are no anchors. Rows without label or vector, or with a component that is null or not
    finite, take no part. Shorter vectors end in zeros. Rows that share an
    anchor's vec_id count as the anchor itself. Scores must fit in 64 bits.
    Anchors are searched for ``at_once`` at a time, so any number of them fits.
    """
    spark, vectors = table.sparkSession, stored_angles(table, scale, references)
    waiting, out = vectors.where(is_anchor).where("vec_id is not null").select("vec_id", "label", "v", "norm", "angles").toLocalIterator(), None
    while rows := list(islice(waiting, at_once)):
        anchors = {c: np.array([r[c] for r in rows]) for c in rows[0].asDict()}
        n = len(rows)
        near = search(vectors, anchors, np.arange(n), np.full(n, -LAST), np.full(n, LAST), positives, True).orderBy("query", "rank").collect()
        of, scores = (np.array([r[c] for r in near], np.int64) for c in ("query", "score"))
        if not len(of):
            continue
        found = search(vectors, anchors, of, -(-percent[0] * scores // 100), percent[1] * scores // 100, negatives, False)
        pairs = spark.createDataFrame([(k, int(anchors["vec_id"][r.query]), r.vec_id, r.score) for k, r in enumerate(near)], "query long, anchor_id long, positive_id long, positive_score long")
        part = found.join(F.broadcast(pairs), "query")
        out = part if out is None else out.unionByName(part)
    if out is None:
        out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, vec_id long, positive_score long, score long")
    known = [F.when(F.col(c) != LAST, F.col(c)).alias(name) for c, name in (("positive_id", "positive_id"), ("vec_id", "negative_id"))]
    return out.select("anchor_id", known[0], "rank", known[1], "positive_score", F.col("score").alias("negative_score"))
