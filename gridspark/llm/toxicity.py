"""Toxic spans by a linear-chain conditional random field over word evidence."""
from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from gridspark.llm.batches import in_parts
from gridspark.llm.quality import fit_logistic, predict
from gridspark.sources.sinks import materialize

WORD = re.compile(r"[^\W\d_]+")


def fold(text: str | None) -> str:
    """Lower case, each character in its place; the few that grow in lower case keep their first part."""
    low = (text or "").lower()
    return low if len(low) == len(text or "") else "".join(c.lower()[0] for c in text)


def affixes(word: str) -> list[str]:
    """A word and its beginnings of four to six letters: stems carry insults across endings."""
    return [word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) > n)]


def learn_evidence(labelled: DataFrame, least: int = 4, ratio: float = 12.0, most: int = 200_000) -> dict[str, float]:
    """Log odds of the affixes far more frequent in toxic texts (``most`` strongest at most).

    An affix needs ``least`` toxic texts, and odds that exceed ``ratio`` even one
    standard error lower. So rare insults count however many texts there are.
    ``labelled`` holds each text once, or copies would pass for evidence.
    """
    def count(batches):
        for b in batches:
            seen = Counter()
            for t, x in zip(b["text"].to_pylist(), b["toxic"].to_pylist()):
                seen.update({(a, x) for w in set(WORD.findall(fold(t))) for a in affixes(w)})
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.int32()), pa.array(list(seen.values()), pa.int64())], ["affix", "toxic", "n"])
    totals = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0) + 1, totals.get(0, 0) + 1
    counts = labelled.mapInArrow(count, "affix string, toxic int, n long").groupBy("affix").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("t"), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("c"))
    odds = F.log((F.col("t") / bad) / ((F.col("c") + 0.5) / good))
    error = F.sqrt(1 / F.col("t") + 1 / (F.col("c") + 0.5))
    return {r[0]: r[1] for r in counts.where((F.col("t") >= least) & (odds - error > math.log(ratio))).select("affix", odds.alias("o")).orderBy(F.desc("o"), "affix").limit(most).collect()}


def token_evidence(text: str | None, evidence: dict[str, float]) -> list[tuple[int, int, int, float]]:
    """(token number, start, end, log odds) of the tokens with evidence."""
    low = fold(text)
    strong = {w: max(evidence.get(a, 0.0) for a in affixes(w)) for w in set(WORD.findall(low))}
    if not any(strong.values()):
        return []
    return [(i, m.start(), m.end(), strong[m[0]]) for i, m in enumerate(WORD.finditer(low)) if strong[m[0]]]


def marginals(tokens: list[tuple], weights: np.ndarray) -> np.ndarray:
    """Probability of the toxic tag at each token with evidence, by forward-backward.

    ``weights``: bias, slope on the evidence, and the logit of leaving each tag
    (clean, toxic). Plain tokens between two such tokens are summed out by a power of their matrix.
    """
    stay = np.exp(np.array([[0.0, weights[2]], [weights[3], 0.0]]))
    plain = stay * np.exp([0.0, weights[0]])
    plain = plain / np.linalg.eigvals(plain).real.max()  # high powers neither vanish nor overflow
    steps, before = [], 0
    for i, _, _, e in tokens:
        step = np.linalg.matrix_power(plain, i - before) @ (stay * np.exp([0.0, min(30.0, weights[0] + weights[1] * e)]))
        steps.append(step / step.sum())
        before = i + 1
    forward, backward = [np.array([1.0, 0.0])], [np.ones(2)]
    for s in steps:
        forward.append((f := forward[-1] @ s) / f.sum())
    for s in reversed(steps[1:]):
        backward.append((g := s @ backward[-1]) / g.sum())
    p = np.array(forward[1:]) * np.array(backward[::-1])
    return p[:, 1] / p.sum(axis=1)


def log_total(tokens: list[tuple], size: int, weights: np.ndarray) -> float:
    """Logarithm of the summed weights of all taggings of a text of ``size`` tokens."""
    stay = np.exp(np.array([[0.0, weights[2]], [weights[3], 0.0]]))
    plain = stay * np.exp([0.0, weights[0]])
    top = np.linalg.eigvals(plain).real.max()
    plain, total, state, before = plain / top, (size - len(tokens)) * math.log(top), np.array([1.0, 0.0]), 0
    for i, _, _, e in tokens:
        state = state @ np.linalg.matrix_power(plain, i - before) @ (stay * np.exp([0.0, weights[0] + weights[1] * e]))
        total, state, before = total + math.log(state.sum()), state / state.sum(), i + 1
    return total + math.log((state @ np.linalg.matrix_power(plain, size - before)).sum())


def fit_field(texts: list[tuple[list[tuple], int, int]], rounds: int = 20) -> np.ndarray:
    """Weights of the field that make the tags of whole texts likeliest, by Newton steps.

    A text is its tokens with evidence, its number of tokens and its label; in
    toxic texts the tokens with evidence are tagged toxic, all others clean.
    """
    w, seen = np.array([-4.0, 1.0, -2.0, 0.0]), np.zeros(4)
    for tokens, size, toxic in texts:
        at = {t[0] for t in tokens} if toxic else set()
        seen += [len(at), sum(t[3] for t in tokens if t[0] in at), sum(i - 1 not in at for i in at), sum(i + 1 not in at and i + 1 < size for i in at)]

    def loss(w):
        return sum(log_total(tokens, size, w) for tokens, size, _ in texts) - seen @ w + 0.05 * w @ w
    h, unit = 1e-3, np.eye(4)
    for _ in range(rounds if texts else 0):
        here, side = loss(w), [(loss(w + h * d), loss(w - h * d)) for d in unit]
        slope = np.array([(a - b) / (2 * h) for a, b in side])
        curve = np.diag([max(1e-3, (a + b - 2 * here) / h ** 2) for a, b in side])
        for i in range(4):
            for j in range(i):
                curve[i, j] = curve[j, i] = (loss(w + h * (unit[i] + unit[j])) - side[i][0] - side[j][0] + here) / h ** 2
        step = np.linalg.solve(curve + 0.01 * np.diag(np.diag(curve)), slope)
        while loss(np.clip(w - step, -12, 12)) > here and np.abs(step).max() > 1e-4:
            step = step / 2
        w = np.clip(w - step, -12, 12)
        if np.abs(step).max() < 1e-2:
            break
    return w


def summary(text: str | None, tokens: list[tuple], p: np.ndarray) -> list[float]:
    """What a document's marginals add up to: expected toxic tokens, their evidence, and their share of the text."""
    toxic = float(p.sum())
    return [np.log1p(toxic), np.log1p(sum(q * t[3] for q, t in zip(p, tokens))), np.log1p(5000 * toxic / (len(text or "") + 100))]


def last_hash(share: float) -> int:
    """The hash up to which about this share of all values lies; hashes spread evenly over signed 64-bit numbers."""
    return min(2**63 - 1, int(share * 2**64) - 2**63)


def sample_texts(labelled: DataFrame, sample: int) -> DataFrame:
    """Distinct labelled texts, about ``sample`` at most, chosen by a hash of the text."""
    labelled = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample / max(1, labelled.select(F.xxhash64("text"), "toxic").distinct().count()))
    return materialize(labelled.where(F.xxhash64("text") <= last_hash(share)).distinct(), "labelled_texts")


def labelled_texts(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """text and toxic of about ``sample`` labelled documents at most, each text once.

    Only ids and hashes of the texts meet the labels; the texts chosen by their
    hash are then fetched by the ids of one document each.
    """
    marks = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    marks = docs.select("doc_id", F.xxhash64("text").alias("h")).join(marks, "doc_id").groupBy("h", "toxic").agg(F.min("doc_id").alias("id"))
    marks = materialize(marks, "label_marks")
    chosen = marks.where(F.col("h") <= last_hash(min(1.0, sample / max(1, marks.count()))))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).where(F.xxhash64("text") == F.col("h")).select("text", "toxic")


def scored(docs: DataFrame, columns: list[str], labelled: DataFrame, sample: int = 20_000, sequences: int = 60) -> DataFrame:
    """Every row's ``columns`` as the struct ``row``, with score, spans and predicted; see :func:`score_toxicity`."""
    labelled = sample_texts(labelled, sample)
    evidence = learn_evidence(labelled)
    texts = []
    for kind in (0, 1):
        for r in labelled.where(F.col("toxic") == kind).orderBy(F.xxhash64("text")).limit(sequences).toLocalIterator():
            texts.append((token_evidence(r.text, evidence), len(WORD.findall(fold(r.text))), kind))
    model = docs.sparkSession.sparkContext.broadcast((evidence, fit_field(texts)))

    def tagged(text):
        found = token_evidence(text, model.value[0])
        return found, marginals(found, model.value[1]) if found else np.zeros(0)

    def sums(batches):
        for b in in_parts(batches):
            x = [summary(t, *tagged(t)) for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), b["toxic"]], ["x", "toxic"])
    known = labelled.mapInArrow(sums, "x array<double>, toxic int").collect()
    y = np.array([r.toxic for r in known])
    curve = fit_logistic(np.array([r.x for r in known]), y) if len(set(y)) == 2 else None

    def score(batches):
        for b in in_parts(batches):
            x, spans = [], []
            for t in b["text"].to_pylist():
                found, p = tagged(t)
                x.append(summary(t, found, p))
                spans.append([{"start": s, "end": e} for (_, s, e, _), q in zip(found, p) if q >= 0.5])
            scores = predict(np.array(x).reshape(-1, 3), curve) if curve is not None else np.zeros(len(x))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([b["row"], pa.array(scores, pa.float64()), pa.array(spans, kind)], ["row", "score", "spans"])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), "text")
    spans = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))
    kind = StructType([rows.schema["row"], StructField("score", DoubleType()), StructField("spans", spans)])
    return rows.mapInArrow(score, kind).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_toxicity(docs: DataFrame, labelled: DataFrame, sample: int = 20_000, sequences: int = 60) -> DataFrame:
    """doc_id, score, predicted and the character spans tagged toxic, for every document.

    ``labelled`` has text and toxic. At most about ``sample`` of its
    distinct texts, chosen by a hash of the text, give the evidence, and
    ``sequences`` toxic and as many clean ones of them, whole, the tagged
    tokens: in toxic documents, tokens with evidence are toxic. A
    document's marginals are summed up, and a logistic curve fitted on the same
    sample turns the sums into its score, so that one doubtful word in a long
    text doesn't condemn it. Texts without evidence, null and empty ones
    included, share the lowest score; without labels of both kinds all score 0.
    """
    return scored(docs, ["doc_id"], labelled, sample, sequences).select(F.col("row.doc_id").cast("long").alias("doc_id"), "score", "spans", "predicted")


def drop_toxic(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, each judged by its own text."""
    return scored(docs, docs.columns, labelled).where("predicted = 0").select("row.*")
