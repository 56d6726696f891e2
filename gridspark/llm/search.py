"""Ranked lexical search: best-first document intervals bounded by range maxima of the posting lists."""
from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.decontaminate import words_of
from gridspark.sources.sinks import materialize

INDEX = "terms binary, ends binary, docs binary, counts binary, doc_ids binary, sizes binary, n_docs long, n_words long"
LAST = 2**63 - 1  # stands for a missing doc_id, which sorts behind all others


def index_documents(docs: DataFrame, block_words: int = 500_000) -> DataFrame:
    """An inverted index in the shared folder: one row per block of whole documents.

    A block holds its terms, and for each of them the documents with it, by
    ascending doc_id, and how often they hold it; then the number of words of
    each document. Null texts have no words.
    """
    names = [c.split()[0] for c in INDEX.split(", ")]

    def row(ids, texts):
        order = np.argsort(ids, kind="stable")
        words = [texts[k] for k in order]
        sizes = np.array([len(w) for w in words])
        inverse, terms = pd.factorize(np.array([w for own in words for w in own], object))
        keys, counts = np.unique(inverse * len(ids) + np.repeat(np.arange(len(ids)), sizes), return_counts=True)
        ends = np.searchsorted(keys, np.arange(1, len(terms) + 1) * len(ids))
        cells = [b"\n".join(terms), ends.astype("<i4").tobytes(), (keys % len(ids)).astype("<i4").tobytes(), counts.astype("<i4").tobytes(), np.array(ids, "<i8")[order].tobytes(), sizes.astype("<i8").tobytes()]
        return pa.RecordBatch.from_arrays([*(pa.array([c], pa.binary()) for c in cells), pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())])], names)

    def index(batches):
        ids, texts, held = [], [], 0
        for b in batches:
            for d, t in zip(b["doc_id"].to_pylist(), b["text"].to_pylist()):
                ids.append(LAST if d is None else d)
                texts.append(words_of(t))
                held += len(texts[-1])
                if held >= block_words or len(ids) >= block_words:
                    yield row(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield row(ids, texts)
    return materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX), "search_index")


class Postings:
    """The posting lists of some terms in one block, laid end to end, with a sparse table of range maxima."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int):
        sizes = ends - starts
        take = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        self.docs, self.impacts, self.n = docs[take], np.r_[impacts[take], 0], n_docs
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.keys = np.r_[np.repeat(np.arange(len(sizes)), sizes) * n_docs + self.docs, LAST]
        # Level k holds the place of the greatest impact among the 2^k postings from each place on.
        self.table = [np.arange(len(take), dtype=np.int32)]
        for k in range(int(sizes.max(initial=1)).bit_length() - 1):
            a, b = self.table[-1][:-2 ** k], self.table[-1][2 ** k:]
            best = np.where(self.impacts[a] >= self.impacts[b], a, b)
            self.table.append(np.r_[best, self.table[-1][len(best):]])
        self.table = np.array(self.table)

    def maxima(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of the greatest impact in each range of postings; empty ranges give a place without impact."""
        level = np.frexp(np.maximum(end - first, 1))[1] - 1
        full = end > first
        a = self.table[level, np.where(full, first, 0)]
        b = self.table[level, np.where(full, end - (1 << level), 0)]
        return np.where(full, np.where(self.impacts[a] >= self.impacts[b], a, b), len(self.docs))

    def search(self, terms: np.ndarray, weights: np.ndarray, most: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """(scores, documents) of the ``most`` best by score, then by place; those below ``floor`` may be missing.

        An interval's bound is the sum of its terms' greatest weighted impacts.
        The intervals with the highest bounds are split at the document of
        their greatest impact, which gets its exact score, until no bound
        reaches the last of the best.
        """
        first, end, low = self.starts[terms][None], self.ends[terms][None], np.zeros(1, np.int64)
        scores, found, last, wide = np.empty(0, np.int64), np.empty(0, np.int64), -1, 4
        top = self.maxima(first, end)
        while True:
            gains = self.impacts[top] * weights
            bound = gains.sum(axis=1)
            live = (bound >= max(1, floor)) & ((bound > floor) | (low < last) | (last < 0))
            first, end, low, top, gains, bound = (x[live] for x in (first, end, low, top, gains, bound))
            if not len(bound):
                return scores, found
            pick = np.argpartition(-bound, min(wide, len(bound)) - 1)[:wide]
            at = np.arange(len(pick))
            doc = self.docs[top[pick][at, gains[pick].argmax(axis=1)]].astype(np.int64)
            place = np.searchsorted(self.keys, terms * self.n + doc[:, None])
            held = self.keys[place] == terms * self.n + doc[:, None]
            scores, found = np.r_[scores, (self.impacts[place] * held * weights).sum(axis=1)], np.r_[found, doc]
            best = np.lexsort((found, -scores))[:most]
            scores, found = scores[best], found[best]
            if len(best) == most and scores[-1] >= floor:
                floor, last = int(scores[-1]), int(found[-1])
            keep = np.ones(len(bound), bool)
            keep[pick] = False
            halves = [(first[pick], place, low[pick]), (place + held, end[pick], doc + 1)]
            first, end, low = (np.concatenate([x[keep], *new]) for x, new in zip((first, end, low), zip(*halves)))
            top = np.concatenate([top[keep], *(self.maxima(a, b) for a, b, _ in halves)])
            wide = min(2 * wide, 1024)


def portions(items, most_words: int):
    """Lists of (item_id, word counts) with about ``most_words`` words at most, or one longer item."""
    part, held = [], 0
    for item, text in items:
        words = Counter(words_of(text))
        if part and held + len(words) > most_words:
            yield part
            part, held = [], 0
        part.append((item, words))
        held += len(words)
    if part:
        yield part


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 10, most_words: int = 1_000_000) -> DataFrame:
    """item_id, rank, doc_id and score of the ``most`` best documents for every row of ``items``.

    Scores are integers: a word's rarity times its saturating, length-adjusted
    frequency, summed over the item's words, repeats included. Equal scores
    rank by doc_id, missing ones last; documents with score 0 are left out, so
    items without text, words or matches have no rows. Rows of ``items`` that
    share an item_id are ranked each on its own. Items are sent to the tasks in
    portions of about ``most_words`` distinct words, so any number of them fits.
    """
    spark, index = docs.sparkSession, index_documents(docs)
    n, total = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()

    def count(wanted):
        def run(batches):
            for b in batches:
                seen: dict[bytes, int] = defaultdict(int)
                for terms, ends in zip(b["terms"].to_pylist(), b["ends"].to_pylist()):
                    for t, k in zip(terms.split(b"\n"), np.diff(np.frombuffer(ends, "<i4"), prepend=0).tolist()):
                        if t in wanted.value:
                            seen[t] += k
                yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["term", "n"])
        return run

    def search(shared):
        def run(batches):
            weights, queries = shared.value
            best = {q: (np.empty(0, np.int64), np.empty(0, np.int64)) for q in range(len(queries))}
            for b in batches:
                for terms, *cells in zip(*(b[c].to_pylist() for c in ("terms", "ends", "docs", "counts", "doc_ids", "sizes"))):
                    ends, at, counts, ids, sizes = (np.frombuffer(c, k) for c, k in zip(cells, ("<i4", "<i4", "<i4", "<i8", "<i8")))
                    known = {t: k for k, t in enumerate(terms.split(b"\n")) if t in weights} if len(ends) else {}
                    if not known:
                        continue
                    tf, places = counts.astype(np.int64), np.array(list(known.values()))
                    impacts = 1_000_000_000 * tf // (1000 * tf + 8 * (25 + 75 * sizes * n // total)[at])
                    lists = Postings(np.r_[0, ends][places], ends[places], at, impacts, len(ids))
                    local = {t: k for k, t in enumerate(known)}
                    for q, (_, words) in enumerate(queries):
                        own = [(local[t], weights[t] * k) for t, k in words.items() if t in local]
                        if own:
                            held, names = best[q]
                            scores, found = lists.search(*np.array(own, np.int64).T, most, int(held[-1]) if len(held) == most else 0)
                            scores, names = np.r_[held, scores], np.r_[names, ids[found]]
                            order = np.lexsort((names, -scores))[:most]
                            best[q] = scores[order], names[order]
            kinds = ("query", "item", "doc_id", "score")
            rows = [(q, str(queries[q][0]) if queries[q][0] is not None else None, None if d == LAST else d, s) for q, (scores, names) in best.items() for s, d in zip(scores.tolist(), names.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array([r[j] for r in rows], pa.string() if j == 1 else pa.int64()) for j in range(4)], kinds)
        return run

    out = None
    for k, part in enumerate(portions(items.select("item_id", "text").toLocalIterator(), most_words)):
        wanted = spark.sparkContext.broadcast({t for _, words in part for t in words})
        found = index.select("terms", "ends").mapInArrow(count(wanted), "term binary, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
        weights = {bytes(r.term): math.floor(1000 * math.log((2 * n + 2) / (2 * r.n + 1))) for r in found}
        shared = spark.sparkContext.broadcast((weights, part))
        hits = materialize(index.mapInArrow(search(shared), "query long, item string, doc_id long, score long").withColumn("part", F.lit(k)), "search_hits")
        wanted.destroy()
        shared.destroy()
        out = hits if out is None else out.unionByName(hits)
    if out is None:
        out = spark.createDataFrame([], "query long, item string, doc_id long, score long, part int")
    order = Window.partitionBy("part", "query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    kind = items.schema["item_id"].dataType
    return out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(F.col("item").cast(kind).alias("item_id"), "rank", "doc_id", "score")
