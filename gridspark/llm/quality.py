"""Quality scores by co-training a text view and a metadata view."""
from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.sources.sinks import materialize


def text_view(text: str | None) -> list[float]:
    """Shares of character kinds, word length, and repetition of words and lines."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    n, kinds, words = max(1, len(raw)), np.bincount(raw, minlength=256), (text or "").split()
    lines = (text or "").split("\n")
    few = max(1, len(words))
    return [kinds[65:91].sum() / n, kinds[97:123].sum() / n, kinds[48:58].sum() / n, kinds[32] / n, kinds[128:].sum() / n, kinds[33:48].sum() / n,
            (kinds[58:65].sum() + kinds[91:97].sum()) / n, kinds[123:127].sum() / n, min(1.0, n / few / 20), len(set(words)) / few, len(set(lines)) / len(lines)]


def metadata_view(source: str | None, lang: str | None, size: int) -> list[float]:
    """Length and hashed source and language; no word of the text."""
    x = [0.0] * 48
    x[hash_of(source) % 32] = 1.0
    x[32 + hash_of(lang) % 12] = 1.0
    x[44:46] = [np.log1p(size) / 10, float(size < 200)]
    return x


def hash_of(value: str | None) -> int:
    import zlib
    return zlib.crc32((value or "").encode())


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Newton steps for a ridge logistic regression; its outputs are calibrated probabilities."""
    x, w = np.c_[x, np.ones(len(x))], np.zeros(x.shape[1] + 1)
    for _ in range(15):
        p = predict(x[:, :-1], w)
        w += np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w


def predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000, rounds: int = 4, sure: float = 0.95) -> DataFrame:
    """doc_id, score and keep for every document.

    ``labels`` has doc_id and quality. Both views are fitted on at most
    ``sample`` labelled rows and as many unlabelled ones; each round a view hands the rows it is sure of to the
    other. The final score weighs the views' log odds on the labelled rows.
    Null texts count as empty; without labels every score is 0.5.
    """
    def views(batches):
        for b in batches:
            out = [[*text_view(t), *metadata_view(s, g, len(t or ""))] for t, s, g in zip(*(b[c].to_pylist() for c in ("text", "source", "lang")))]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(out, pa.list_(pa.float64()))], ["doc_id", "x"])
    seen = materialize(docs.select(F.col("doc_id").cast("long"), "text", "source", "lang").mapInArrow(views, "doc_id long, x array<double>"), "views")
    labels = labels.where("quality is not null").select("doc_id", "quality")
    marked = seen.join(labels, "doc_id"), seen.join(labels, "doc_id", "left_anti").withColumn("quality", F.lit(None).cast("int"))
    rows = [r for part in marked for r in part.orderBy(F.xxhash64("doc_id")).limit(sample).select("x", "quality").collect()]
    x, y = np.array([r.x for r in rows]).reshape(len(rows), -1 if rows else 1), np.array([-1 if r.quality is None else r.quality for r in rows])
    known, split = y >= 0, len(text_view(""))
    model = None
    if len(set(y[known])) == 2:
        sides, guess = [x[:, :split], x[:, split:]], [y.copy(), y.copy()]
        for _ in range(rounds):
            fits = [fit_logistic(s[g >= 0], g[g >= 0]) for s, g in zip(sides, guess)]
            for k in (0, 1):
                p = predict(sides[k], fits[k])
                pick = ~known & ((p > sure) | (p < 1 - sure))
                guess[1 - k][pick] = p[pick] > 0.5
        odds = np.stack([np.log(p / (1 - p)) for p in (predict(s, f) for s, f in zip(sides, fits))], axis=1)
        model = fits, fit_logistic(odds[known], y[known])

    def score(batches):
        for b in batches:
            x = np.array(b["x"].to_pylist()).reshape(b.num_rows, -1)
            p = np.full(len(x), 0.5)
            if model and len(x):
                both = [predict(v, f) for v, f in zip((x[:, :split], x[:, split:]), model[0])]
                p = predict(np.stack([np.log(q / (1 - q)) for q in both], axis=1), model[1])
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(p)], ["doc_id", "score"])
    return seen.mapInArrow(score, "doc_id long, score double").withColumn("keep", F.col("score") >= 0.5)
