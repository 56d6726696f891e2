"""K-d tree sharding: weighted median splits along the widest metadata dimension."""
from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.sources.sinks import materialize

BITS = 48


def position(c: Column) -> Column:
    """A text value's place in [0, 1): equal values stay together."""
    return F.coalesce(F.crc32(c.cast("string").cast("binary")), F.lit(0)) / 2.0 ** 32


def kd_shards(rows: DataFrame, dimensions: list[str], size: str, target_bytes: float) -> DataFrame:
    """``rows`` with the columns shard and slot (gapless from 0 within a shard).

    ``dimensions`` are numbers in [0, 1]; nulls count as 0. A node of k leaves is
    split at the point that gives its lower k // 2 leaves their share of the
    bytes, until each leaf holds about ``target_bytes``. The point is found
    exactly by histograms of 4096 bins, each refining one bin of the last; ties
    along a dimension are ordered by a hash of the row. Empty tables stay empty.
    """
    mix = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 28))
    total = rows.agg(F.sum(size)).first()[0] or 0
    leaves = max(1, round(total / target_bytes)) if total else 1
    at = rows.select(F.struct(*rows.columns).alias("row"), F.col(size).cast("long").alias("w"), mix.alias("mix"), F.array(*[F.coalesce(F.col(d).cast("double"), F.lit(0.0)) for d in dimensions]).alias("dims"), F.lit(0).alias("shard"), F.lit(leaves).alias("k"))
    for _ in range(math.ceil(math.log2(leaves)) if leaves > 1 else 0):
        at = materialize(at, "tree")
        spread = F.array(*[F.max(F.col("dims")[j]) - F.min(F.col("dims")[j]) for j in range(len(dimensions))])
        nodes = at.where("k > 1").groupBy("shard", "k").agg(F.sum("w").alias("all"), spread.alias("s"))
        nodes = nodes.select("shard", F.expr("cast(array_position(s, array_max(s)) as int)").alias("axis"), F.expr("all * floor(k / 2) / k").alias("goal"), F.lit(0).cast("long").alias("prefix"))
        # The place along the axis: 20 bits of the value, then 28 bits that break ties.
        place = F.floor(F.expr("dims[axis - 1]") * (2 ** 20 - 1)) * (1 << 28) + F.col("mix")
        for shift in range(BITS - 12, -1, -12):
            inside = at.join(nodes, "shard").withColumn("p", place).where(F.shiftright("p", shift + 12) == F.col("prefix"))
            bins = inside.groupBy("shard", "axis", "goal", F.shiftright("p", shift).alias("bin")).agg(F.sum("w").alias("w"))
            upto = F.sum("w").over(Window.partitionBy("shard").orderBy("bin"))
            first = bins.withColumn("upto", upto).where("upto >= goal").groupBy("shard", "axis").agg(F.min_by(F.struct("bin", "goal", "upto", "w"), "bin").alias("b"))
            nodes = materialize(first.select("shard", "axis", F.expr("b.goal - (b.upto - b.w)").alias("goal"), F.col("b.bin").alias("prefix")), "cuts")
        cuts = nodes.select("shard", "axis", F.col("prefix").alias("cut"))
        right = F.coalesce(place > F.col("cut"), F.lit(False))
        half = F.floor(F.col("k") / 2).cast("int")
        at = at.join(cuts, "shard", "left").select("row", "w", "mix", "dims", F.when(right, F.col("shard") + half).otherwise(F.col("shard")).alias("shard"),
                                                   F.when(F.col("k") == 1, F.col("k")).when(right, F.col("k") - half).otherwise(half).alias("k"))
    parts = max(256, rows.count() // (leaves * 50_000))
    at = materialize(at.select("row", "shard", F.pmod("mix", F.lit(parts)).alias("part")), "leaves")
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    counts = at.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", before.alias("before"))
    slot = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return at.withColumn("slot", slot).join(counts, ["shard", "part"]).select("row.*", "shard", (F.col("slot") + F.col("before")).cast("long").alias("slot"))
