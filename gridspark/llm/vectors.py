"""Embedding near-duplicates by an exact metric range join over pivot cells."""
from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.simhash import merge_labels
from gridspark.operators.components import connected_components
from gridspark.sources.sinks import materialize


def unit(vectors) -> np.ndarray:
    x = np.stack([np.asarray(v, float) for v in vectors])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def vector_groups(table: DataFrame, cosine: float = 0.98, per_cell: int = 2000, block: int = 2000) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row.

    Rows link when their labels are equal and not null and their cosine is at
    least ``cosine``. Vectors that are null, empty, zero or not finite link with
    nothing. Equal vectors are compared once and counted as often as they occur.

    Each label is dealt over one pivot per ``per_cell`` vectors. A vector lives
    in the cell of its nearest pivot and is copied to those cells whose border,
    the plane midway between both pivots, lies within the link distance: by the
    triangle inequality no other cell holds a partner. Large cells are compared
    block by block.
    """
    radius = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    good = F.expr("label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    key = F.struct("label", "embedding")
    rows = table.select(F.col("vec_id").cast("long"), "label", "embedding")
    distinct = materialize(rows.where(good).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    kind = [F.col("label").cast("int").alias("label"), F.size("embedding").alias("dim")]
    spread = distinct.groupBy(*kind).agg(F.least(F.ceil(F.count("*") / per_cell), F.lit(4096)).cast("int").alias("cells"))
    k = spread.agg(F.max("cells")).first()[0] or 1
    pivots = {}
    for r in distinct.orderBy(F.xxhash64("node")).limit(k).select("embedding").collect() if k > 1 else []:
        pivots.setdefault(len(r[0]), []).append(r[0])
    pivots = {n: unit(v) for n, v in pivots.items()}

    def cells(batches):
        for b in batches:
            dims, wanted = b["dim"].to_numpy(), b["cells"].to_numpy()
            for dim, n in set(zip(dims.tolist(), wanted.tolist())):
                t = b.filter(pa.array((dims == dim) & (wanted == n)))
                p = pivots.get(dim, np.ones((1, dim)) / math.sqrt(dim))[:n]
                square = 2 - 2 * unit(t["v"].flatten().to_numpy().reshape(-1, dim)) @ p.T
                home = square.argmin(axis=1)
                between = np.sqrt(np.maximum(0, 2 - 2 * p @ p.T))
                row, cell = np.nonzero(square - square.min(axis=1, keepdims=True) <= 2 * radius * between[home] + 1e-7)
                t = t.select(["label", "dim", "node", "copies", "v"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*t.columns, pa.array(cell, pa.int32()), pa.array(cell == home[row])], [*t.schema.names, "cell", "home"])
    sized = distinct.select(*kind, "node", "copies", F.col("embedding").cast("array<double>").alias("v")).join(spread, ["label", "dim"])
    placed = materialize(sized.mapInArrow(cells, "label int, dim int, node long, copies long, v array<double>, cell int, home boolean"), "cells")
    group = ["label", "dim", "cell"]
    sizes = placed.groupBy(*group).agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    placed = placed.join(sizes, group).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = placed.where("home").select(*group, F.col("part").alias("i"), other.alias("j"), F.lit(True).alias("left"), "node", "copies", "v")
    right = placed.select(*group, other.alias("i"), F.col("part").alias("j"), F.lit(False).alias("left"), "node", "copies", "v")

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        a, b = pdf[pdf.left], pdf[~pdf.left]
        empty = pd.DataFrame({"node": [], "links": [], "other": []}).astype("int64")
        if a.empty or b.empty:
            return empty
        i, j = np.nonzero(unit(a.v) @ unit(b.v).T >= cosine)
        an, bn, count = a.node.to_numpy(), b.node.to_numpy(), b.copies.to_numpy()
        i, j = i[an[i] != bn[j]], j[an[i] != bn[j]]
        names, where = np.unique(np.concatenate([an, bn]), return_inverse=True)
        labels = merge_labels(np.arange(len(names)), where[i], where[len(an) + j])
        links = np.bincount(i, weights=count[j], minlength=len(an)).astype("int64")
        far = np.flatnonzero(labels != np.arange(len(names)))
        return pd.concat([pd.DataFrame({"node": an, "links": links, "other": an}), pd.DataFrame({"node": names[far], "links": 0, "other": names[labels[far]]})])
    found = materialize(left.unionByName(right).groupBy(*group, "i", "j").applyInPandas(compare, "node long, links long, other long"), "near")
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = distinct.join(links, "node", "left").join(parts, "node", "left").select(
        F.xxhash64(key).alias("h"), F.col("label").alias("l"), F.col("embedding").alias("e"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    rows = rows.withColumn("ok", F.coalesce(good, F.lit(False))).withColumn("k", F.when(F.col("ok"), F.xxhash64(key)))
    joined = rows.join(named, (F.col("k") == F.col("h")) & (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e")), "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.expr("vec_id = component_id"))
