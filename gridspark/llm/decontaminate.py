"""Benchmark decontamination with a stored positional inverted index of the corpus."""
from __future__ import annotations

from collections import defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.batches import in_parts
from gridspark.sources.sinks import materialize

# ASCII letters are lower-cased, digits kept, every other ASCII byte separates words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
INDEX = "terms binary, ends binary, positions binary, doc_ids array<bigint>, starts binary"
FOUND = "block long, doc_ids array<bigint>, starts binary, edges binary, docs array<int>, items array<array<string>>"
HITS = "doc_id long, n_words long, n_hit long, n_items long, items string"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def build_index(docs: DataFrame, block_words: int = 400_000) -> DataFrame:
    """The index, written to the shared folder: one row per block of whole documents.

    A block holds its terms, each term's sorted word positions, and the
    documents' first positions; one position is left free between documents.
    """
    def row(ids, starts, words):
        inverse, terms = pd.factorize(np.array(words, object))
        order = np.argsort(inverse, kind="stable")
        doc = np.searchsorted(starts, np.arange(len(words)), side="right") - 1
        at = (np.arange(len(words)) + doc).astype("<i4")[order]
        ends = np.cumsum(np.bincount(inverse, minlength=len(terms))).astype("<i4")
        firsts = (np.array(starts) + np.arange(len(starts))).astype("<i4")
        cells = [b"\n".join(terms), ends.tobytes(), at.tobytes(), ids, firsts.tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([c], pa.list_(pa.int64()) if c is ids else pa.binary()) for c in cells], ["terms", "ends", "positions", "doc_ids", "starts"])

    def index(batches):
        ids, starts, words = [], [0], []
        for b in in_parts(batches):
            for d, t in zip(b["doc_id"].to_pylist(), b["text"].to_pylist()):
                words += words_of(t)
                ids.append(d)
                starts.append(len(words))
                if len(words) >= block_words:
                    yield row(ids, starts, words)
                    ids, starts, words = [], [0], []
        if ids:
            yield row(ids, starts, words)
    return materialize(docs.select("doc_id", "text").mapInArrow(index, INDEX).withColumn("block", F.monotonically_increasing_id()), "positions")


def item_windows(items: list, window: int) -> dict[tuple, set]:
    """Each distinct run of ``window`` words (or the whole shorter item) with its items."""
    found = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found[tuple(words[i:i + window])].add(str(item))
    return found


def matches(lists: list[np.ndarray], slop: int = 0) -> np.ndarray:
    """First positions of a phrase, given the positions of each of its words.

    Lists are shifted by their word's offset and intersected from the rarest
    on; with ``slop`` every word may stand that far from its exact place.
    """
    order = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    start = lists[order[0]] - order[0]
    for k in order[1:]:
        if not len(start):
            break
        near = np.searchsorted(lists[k], start + k - slop)
        start = start[(near < len(lists[k])) & (lists[k][np.minimum(near, len(lists[k]) - 1)] <= start + k + slop)]
    return start


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 0, max_items: int = 100_000) -> DataFrame:
    """Per document: n_words, n_hit (words inside any occurrence), n_items and the sorted item ids.

    Documents without words, null texts included, have zeros. The index is
    searched for at most ``max_items`` benchmark texts at a time, so that a
    benchmark of any size fits in memory; what the searches find in a document
    is united before it is counted.
    """
    def search(batches):
        for b in batches:
            for block, ids, first, *cells in zip(*(b[c].to_pylist() for c in ("block", "doc_ids", "starts", "terms", "ends", "positions"))):
                terms = cells[0].split(b"\n")
                ends, at, starts = (np.frombuffer(c, "<i4") for c in (*cells[1:], first))
                place = {t: k for k, t in enumerate(terms)} if len(ends) else {}
                hit, items_of = np.zeros(int(starts[-1]) + window + 1, np.int32), defaultdict(set)
                for words, owners in shared.value.items():
                    where = [place.get(w) for w in words]
                    if None in where:
                        continue
                    for s in matches([at[ends[k - 1] if k else 0:ends[k]] for k in where], slop):
                        hit[max(0, s)] += 1
                        hit[s + len(words)] -= 1
                        items_of[int(np.searchsorted(starts, s, side="right")) - 1] |= owners
                edges = np.flatnonzero(np.diff(np.cumsum(hit) > 0, prepend=False)).astype("<i4")  # first word of a range, first word after it, and so on
                row = [block, ids, first, edges.tobytes(), list(items_of), [list(x) for x in items_of.values()]]
                kinds = [pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], ["block", "doc_ids", "starts", "edges", "docs", "items"])

    def count(batches):
        for b in batches:
            for ids, first, parts in zip(*(b[c].to_pylist() for c in ("doc_ids", "starts", "parts"))):
                starts = np.frombuffer(first, "<i4")
                hit, items_of = np.zeros(int(starts[-1]) + window + 1, np.int32), defaultdict(set)
                for part in parts:
                    edges = np.frombuffer(part["edges"], "<i4")
                    hit[edges[::2]] += 1
                    hit[edges[1::2]] -= 1
                    for k, names in zip(part["docs"], part["items"]):
                        items_of[k].update(names)
                inside = np.concatenate([[0], np.cumsum(np.cumsum(hit) > 0)])
                last = starts[1:] - 1
                names = [",".join(sorted(items_of.get(k, ()))) for k in range(len(ids))]
                out = [last - starts[:-1], inside[last] - inside[starts[:-1]], [len(items_of.get(k, ())) for k in range(len(ids))]]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(pa.array(np.asarray(x, np.int64)) for x in out), pa.array(names, pa.string())], ["doc_id", "n_words", "n_hit", "n_items", "items"])

    index, rest, found = build_index(docs), benchmark.select("item_id", "text").toLocalIterator(), None
    while (items := list(islice(rest, max_items))) or found is None:
        shared = docs.sparkSession.sparkContext.broadcast(dict(item_windows(items, window)))
        part = materialize(index.mapInArrow(search, FOUND), "passages")
        shared.destroy()
        found = part if found is None else found.unionByName(part)
    blocks = found.groupBy("block").agg(F.first("doc_ids").alias("doc_ids"), F.first("starts").alias("starts"), F.collect_list(F.struct("edges", "docs", "items")).alias("parts"))
    return blocks.mapInArrow(count, HITS).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
