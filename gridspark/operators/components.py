"""Connected components: of links held in memory, and of a table of links of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.sources.sinks import materialize


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places, the smallest place reachable by the links (a[i], b[i])."""
    labels = np.arange(n)
    while (labels[a] != labels[b]).any():
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (columns a and b); a component is named by its smallest node.

    In every round each node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows, until nothing moves. Each round is
    written to the shared folder, and no node's neighbours are gathered in one place.
    """
    links = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low")
    links, before = materialize(links.distinct(), "links"), None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
        upper = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        least = upper.groupBy("high").agg(F.min("low").alias("least"))
        lower = upper.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = materialize(lower.unionByName(least.withColumnRenamed("least", "low")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
