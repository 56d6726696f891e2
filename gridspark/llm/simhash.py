"""SimHash near-duplicates: fingerprints, bit-sliced comparison, connected groups."""
from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.batches import in_parts
from gridspark.operators.components import connected_components
from gridspark.sources.sinks import materialize


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64 majority bits over the XXH64 hashes of the word shingles; no words give zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    h = np.fromiter((digest(b" ".join(words[i:i + shingle]), 42) for i in range(n)), "<u8", n)
    ones = sum(np.unpackbits(h[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for i in range(0, n, 65536))
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def close_rows(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Positions i with left[i] and right[i] at most ``radius`` bits apart.

    Bit planes are compared eight rows a byte; carry-save counters start so
    that they overflow just beyond the radius, and the block is abandoned once
    every row has overflowed.
    """
    x = left ^ right
    planes = np.packbits(np.unpackbits(x.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T, axis=1)
    width = max(1, radius.bit_length())
    start = 2 ** width - 1 - radius
    counters = [np.full(planes.shape[1], 255 if start >> k & 1 else 0, np.uint8) for k in range(width)]
    over = np.zeros(planes.shape[1], np.uint8)
    for k, carry in enumerate(planes):
        for j in range(width):
            counters[j], carry = counters[j] ^ carry, counters[j] & carry
        over |= carry
        if k % 8 == 7 and (over == 255).all():
            return np.empty(0, np.int64)
    return np.flatnonzero(np.unpackbits(~over, count=len(x)))


def group_blocks(block: np.ndarray, fps: np.ndarray, radius: int) -> np.ndarray:
    """For each row, the smallest position of its group among the rows of its block.

    ``block`` is sorted. Step s compares every row with the one s places on, in
    all blocks at once; blocks that have become one group take no further part.
    """
    starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
    sizes = np.diff(np.r_[starts, len(block)])
    first, end = np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)
    labels, live = np.arange(len(block)), np.arange(len(block))
    step = 1
    while len(live := live[live + step < end[live]]):
        for lo in range(0, len(live), 1 << 16):
            i = live[lo:lo + (1 << 16)]
            i = i[close_rows(fps[i], fps[i + step], radius)]
            if len(i):
                labels = merge_labels(labels, i, i + step)
        if step & (step - 1) == 0:
            whole = np.logical_and.reduceat(labels == first, starts)
            live = live[~np.repeat(whole, sizes)[live]]
        step += 1
    return labels


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair (a, b); a group's label is its smallest position."""
    while True:
        la, lb = labels[a], labels[b]
        if (la == lb).all():
            return labels
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _link_blocks(radius: int):
    def link(batches):
        held = None

        def edges(t):
            block, fps, ids = (t[c].to_numpy() for c in ("block", "fp", "node"))
            labels = group_blocks(block, fps.astype(np.int64).view(np.uint64), radius)
            far = np.flatnonzero(labels != np.arange(len(labels)))
            return pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(ids[labels[far]])], ["a", "b"])

        for batch in batches:
            t = pa.Table.from_batches([batch])
            t = t if held is None else pa.concat_tables([held, t]).combine_chunks()
            block = t["block"].to_numpy()
            cut = int(np.searchsorted(block, block[-1])) if len(block) else 0
            if cut:
                yield edges(t.slice(0, cut))
            held = t.slice(cut)
        if held is not None and len(held):
            yield edges(held)
    return link


def simhash_groups(docs: DataFrame, radius: int = 3, shingle: int = 3, crowd: int = 2000) -> DataFrame:
    """doc_id, fp and component_id (smallest doc_id reachable by links of at most ``radius`` bits).

    Null, empty and repeated texts have equal fingerprints and so share a
    group. Rows without doc_id, which must be below 2^62, name no group: one of only such rows has a null component_id. Equal fingerprints are compared once. Two fingerprints within the
    radius agree in one of radius + 1 blocks of bits, so only rows that share
    a block are compared. Of a block value shared by more than ``crowd``
    fingerprints, only rows that also agree in one of radius + 1 fields of the
    other bits are: by the same argument no link is lost.
    """
    def prints(batches):
        for b in in_parts(batches):
            fps = np.array([fingerprint(t, shingle) for t in b["text"].to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(fps)], ["doc_id", "fp"])

    fps = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(prints, "doc_id long, fp long"), "fingerprints")
    # Fingerprints of documents without doc_id alone get a number beyond all ids.
    spare = F.shiftrightunsigned(F.xxhash64("fp"), 2) + 2**62
    nodes = materialize(fps.groupBy("fp").agg(F.coalesce(F.min("doc_id"), spare).alias("node")), "nodes")
    width = min(24, 64 // (radius + 1))
    narrow = min(24, (64 - width) // (radius + 1))

    def field(value, k: int, start: int, size: int):
        return F.shiftrightunsigned(value, start + k * size).bitwiseAND(2 ** size - 1) + F.lit(k << size)

    # Each block of bits, with the fingerprint rotated so that the block comes lowest.
    turned = [F.shiftrightunsigned("fp", k * width).bitwiseOR(F.shiftleft("fp", 64 - k * width)) for k in range(radius + 1)]
    keyed = nodes.select("node", "fp", F.explode(F.array(*[F.struct(field("fp", k, 0, width).alias("block"), t.alias("turned")) for k, t in enumerate(turned)])).alias("b"))
    crowded = keyed.groupBy("b.block").count().where(F.col("count") > crowd).select(F.col("block").alias("full"))
    keyed = keyed.join(F.broadcast(crowded), F.col("b.block") == F.col("full"), "left")
    second = F.array(*[field("b.turned", k, width, narrow) + 1 for k in range(radius + 1)])
    second = F.explode(F.when(F.col("full").isNull(), F.array(F.lit(0).cast("long"))).otherwise(second))
    keyed = keyed.select("node", "fp", F.col("b.block").alias("block"), second.alias("second"))
    keyed = keyed.select("node", "fp", (F.shiftleft("block", 32) + F.col("second")).alias("block")).repartition("block").sortWithinPartitions("block")
    parts = connected_components(keyed.mapInArrow(_link_blocks(radius), "a long, b long"))
    named = nodes.join(parts, "node", "left").select("fp", F.coalesce("component", "node").alias("c"))
    named = named.select("fp", F.when(F.col("c") < 2**62, F.col("c")).alias("component_id"))
    return fps.join(named, "fp").select("doc_id", "fp", "component_id")
