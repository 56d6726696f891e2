"""Reversible line deduplication: exact reference counts behind sharded cuckoo filters.

A line index is a folder with two tables: ``counts``, in how many documents each
long line stands, and ``filters``, per shard of the keys a cuckoo filter of the
repeated ones. New and deleted documents change both; the rest of the corpus is not read again.
"""
from __future__ import annotations

from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gridspark.llm.batches import in_parts
from gridspark.session import new_work_dir
from gridspark.sources.sinks import materialize

SPACE = " \t\n\v\f\r"


class CuckooFilter:
    """16-bit marks in buckets of four; ``add`` and ``remove`` undo each other."""

    def __init__(self, keys: int):
        self.mask = (1 << max(4, (keys // 3).bit_length())) - 1
        self.slots = [[] for _ in range(self.mask + 1)]

    def _places(self, key: int):
        mark = (key >> 40 & 0xFFFF) or 1
        first = key & self.mask
        return mark, first, first ^ (mark * 0x5BD1E995 & self.mask)

    def add(self, key: int) -> None:
        mark, place, other = self._places(key)
        place = place if len(self.slots[place]) < 4 else other
        for _ in range(500):
            self.slots[place].append(mark)
            if len(self.slots[place]) <= 4:
                return
            mark = self.slots[place].pop(0)
            place ^= mark * 0x5BD1E995 & self.mask
        self.slots[place].append(mark)  # a full filter keeps the mark in a longer bucket

    def remove(self, key: int) -> None:
        mark, a, b = self._places(key)
        for place in (a, b):
            if mark in self.slots[place]:
                self.slots[place].remove(mark)
                return

    def __contains__(self, key: int) -> bool:
        mark, a, b = self._places(key)
        return mark in self.slots[a] or mark in self.slots[b]

    def to_bytes(self) -> bytes:
        sizes = np.fromiter(map(len, self.slots), np.uint32)
        return np.uint32(len(sizes)).tobytes() + sizes.tobytes() + np.fromiter(chain.from_iterable(self.slots), np.uint16).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        n = int(np.frombuffer(data, np.uint32, 1)[0])
        ends, marks = np.frombuffer(data, np.uint32, n, 4).cumsum().tolist(), np.frombuffer(data, np.uint16, offset=4 + 4 * n).tolist()
        out = cls(0)
        out.mask, out.slots = n - 1, [marks[a:b] for a, b in zip([0, *ends], ends)]
        return out


def filter_key(key: bytes) -> int:
    """The half of a line's key that the filter of its shard holds; the shard is the key's first byte."""
    return int.from_bytes(key[8:], "little")


def line_keys(text: str | None, least: int):
    """(line number, 128-bit key) of each line with at least ``least`` characters once stripped."""
    for i, line in enumerate((text or "").split("\n")):
        if len(line) >= least and len(line := line.strip(SPACE)) >= least:
            yield i, xxhash.xxh3_128_digest(line.encode().lower())


def line_references(docs: DataFrame, least: int = 40) -> DataFrame:
    """One row (key, doc_id) for each distinct long line of a document."""
    def refs(batches):
        for b in in_parts(batches):
            rows = [(k, d) for d, t in zip(b["doc_id"].to_pylist(), b["text"].to_pylist()) for k in {k for _, k in line_keys(t, least)}]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64())], ["key", "doc_id"])
    return docs.select("doc_id", "text").mapInArrow(refs, "key binary, doc_id long")


def update_line_index(spark: SparkSession, folder: str, before: str | None = None, added: DataFrame | None = None,
                      removed: DataFrame | None = None, least: int = 40, min_docs: int = 5) -> str:
    """Write to the new ``folder`` the line index ``before`` (none: an empty one) with documents added and removed.

    ``removed`` holds the documents as they were when added. ``least`` and
    ``min_docs`` must stay the same for all versions of an index. Each filter
    is changed in a task of its own, by the keys that became or ceased to be repeated.
    """
    none, zero = spark.createDataFrame([], "key binary, n long, old long"), F.lit(0).cast("long")
    parts = [line_references(docs, least).select("key", F.lit(sign).cast("long").alias("n"), zero.alias("old"))
             for docs, sign in ((added, 1), (removed, -1)) if docs is not None]
    if before:
        parts.append(spark.read.parquet(f"{before}/counts").where("n_docs > 0").select("key", F.col("n_docs").alias("n"), F.col("n_docs").alias("old")))
    counts = reduce(DataFrame.unionByName, parts, none).groupBy("key").agg(F.sum("n").alias("n_docs"), F.sum("old").alias("n_before"))
    counts.where((F.col("n_docs") > 0) | (F.col("n_before") > 0)).write.parquet(f"{folder}/counts")

    def shard(key: Column) -> Column:
        return F.conv(F.hex(F.substring(key, 1, 1)), 16, 10).cast("int")

    def change(keys: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        # Room for the keys to double before a filter's buckets grow longer.
        found = CuckooFilter.from_bytes(old["filter"][0]) if len(old) else CuckooFilter(2 * len(keys))
        for key, repeated in zip(keys["key"], keys["repeated"]):
            (found.add if repeated else found.remove)(filter_key(key))
        return pd.DataFrame({"shard": [int((old if len(old) else keys)["shard"].iloc[0])], "filter": [found.to_bytes()]})
    turned = spark.read.parquet(f"{folder}/counts").where((F.col("n_docs") >= min_docs) != (F.col("n_before") >= min_docs))
    turned = turned.select(shard(F.col("key")).alias("shard"), "key", (F.col("n_docs") >= min_docs).alias("repeated"))
    filters = spark.read.parquet(f"{before}/filters") if before else spark.createDataFrame([], "shard int, filter binary")
    turned.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(change, "shard int, filter binary").write.parquet(f"{folder}/filters")
    return folder


def dedup_lines(docs: DataFrame, least: int = 40, min_docs: int = 5, filter_keys: int = 2_000_000, counts: bool = True, index: str | None = None) -> DataFrame:
    """Every row of ``docs`` with the kept text and, with ``counts``, n_lines and n_dropped (in place of columns of those names).

    Lines found in ``min_docs`` documents stay only in the largest doc_id; a
    row without doc_id counts as smaller than all others. Rows may share one.
    Null and empty texts are one empty line. ``index`` is the folder of the
    line index of ``docs``; without it, one is made. Up to ``filter_keys`` repeated
    keys are sent to the tasks as cuckoo filters, so that only their lines meet
    the exact table; beyond that bound every long line does.
    """
    spark = docs.sparkSession
    index = index or update_line_index(spark, new_work_dir(spark, "line_index"), added=docs, least=least, min_docs=min_docs)
    # Both tables of keys are written, so that Spark knows their size and can send small ones to the lines: a very common line then stays spread.
    repeated = materialize(spark.read.parquet(f"{index}/counts").where(F.col("n_docs") >= min_docs).select("key"), "repeated_keys")
    shards = None
    if repeated.count() <= filter_keys:
        shards = spark.sparkContext.broadcast({r["shard"]: CuckooFilter.from_bytes(r["filter"]) for r in spark.read.parquet(f"{index}/filters").collect()})

    def hits(batches):
        for b in in_parts(batches):
            rows = [(k, d) for d, t in zip(b["doc_id"].to_pylist(), b["text"].to_pylist()) for k in {k for _, k in line_keys(t, least)}
                    if shards is None or filter_key(k) in shards.value.get(k[0], ())]
            yield pa.RecordBatch.from_arrays([pa.array([r[j] for r in rows], t) for j, t in enumerate((pa.binary(), pa.int64()))], ["key", "doc_id"])

    def cut(batches):
        for b in in_parts(batches):
            out, columns = [], dict(zip(names, b["doc"].flatten()))
            for t, drop in zip(columns["text"].to_pylist(), b["drop"].to_pylist()):
                lines, drop = (t or "").split("\n"), set(drop or ())
                gone = {i for i, k in line_keys(t, least) if k in drop} if drop else ()
                out.append(("\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)))
            made = (("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64()))[:3 if counts else 1]
            columns |= {c: pa.array([r[j] for r in out], t) for j, (c, t) in enumerate(made)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    docs = docs.drop("n_lines", "n_dropped") if counts else docs
    names = docs.columns
    found = docs.select("doc_id", "text").mapInArrow(hits, "key binary, doc_id long")
    found = materialize(found.join(repeated, "key"), "repeated_lines")
    keepers = materialize(found.groupBy("key").agg(F.max("doc_id").alias("keeper")), "line_keepers")
    drops = found.join(keepers, "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper"))).groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("key").alias("drop"))
    kind = StructType([*(StructField("text", StringType()) if f.name == "text" else f for f in docs.schema), *([StructField("n_lines", LongType()), StructField("n_dropped", LongType())] if counts else [])])
    return docs.select(F.struct("*").alias("doc")).join(drops, F.col("doc.doc_id").eqNullSafe(F.col("id")), "left").select("doc", "drop").mapInArrow(cut, kind)
