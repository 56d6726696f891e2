"""Global positions and an exact, partition-independent holdout split.

A global ``row_number()`` would pull every row into one task.  Instead the
sort key is cut into ordered buckets: each bucket is counted, the counts
(one row per bucket) give each bucket's offset, and ``row_number()`` runs
inside each bucket only.  The bucket table is small by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.schema import KEY


def with_row_index(df: DataFrame, order_by: list[str | Column], bucket: Column,
                   position: str = "position") -> DataFrame:
    """Consecutive 0-based positions in ``order_by`` order.

    ``bucket`` must be monotone in that order (equal-or-greater bucket for a
    later row), such as the week for key order or the top bits of a hash for
    hash order.
    """
    keyed = df.withColumn("__bucket", bucket)
    counts = keyed.groupBy("__bucket").agg(F.count("*").alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("__bucket", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    inner = F.row_number().over(Window.partitionBy("__bucket").orderBy(*order_by))
    ranked = keyed.withColumn("__rn", inner)
    return (ranked.join(F.broadcast(offsets), "__bucket")
            .withColumn(position, (F.col("__offset") + F.col("__rn") - 1).cast("bigint"))
            .drop("__bucket", "__offset", "__rn"))


def key_hash(seed: int, key: list[str] = KEY) -> Column:
    """A 63-bit non-negative hash of the seed and the key's binary values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), 1)


def holdout(df: DataFrame, fraction: float = 0.2, seed: int = 1337, key: list[str] = KEY,
            flag: str = "holdout") -> DataFrame:
    """Flag exactly ``round(fraction * n)`` rows (halves to even), chosen by seeded hash order.

    The choice depends only on the seed and the (unique) key, never on
    partitioning.  Rows are ordered by a hash of (seed, key), ties by the key,
    and the first ones are held out.  Two histograms of the hash's leading bits
    find the 24-bit prefix where the cut falls; only its rows are sorted, and
    every other row is flagged by comparison, without a shuffle.
    """
    hashes = df.select(key_hash(seed, key).alias("h"), *key)
    cut = hashes.agg(F.lit(0).cast("bigint").alias("prefix"),
                     F.bround(F.count("*") * F.lit(fraction)).cast("bigint").alias("need"))
    for shift in (51, 39):
        inside = hashes.join(F.broadcast(cut), F.shiftright("h", shift + 12) == F.col("prefix"))
        bins = inside.groupBy(F.shiftright("h", shift).alias("bin"), "need").agg(F.count("*").alias("n"))
        bins = bins.withColumn("upto", F.sum("n").over(Window.orderBy("bin"))).filter("upto >= need")
        first = F.min_by(F.struct("bin", (F.col("need") - F.col("upto") + F.col("n")).alias("need")), "bin")
        cut = bins.agg(first.alias("b")).select(F.col("b.bin").alias("prefix"), "b.need")
    last = hashes.join(F.broadcast(cut), F.shiftright("h", 39) == F.col("prefix"))
    last = last.withColumn("rn", F.row_number().over(Window.orderBy("h", *key))).filter("rn <= need")
    last = last.agg(F.max(F.struct("h", *key)).alias("__last"))
    here = F.struct(key_hash(seed, key).alias("h"), *key)
    return (df.crossJoin(F.broadcast(last))
            .withColumn(flag, F.coalesce(here <= F.col("__last"), F.lit(False))).drop("__last"))
