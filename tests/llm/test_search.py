"""Pieces, ranked search and hard negatives against plain Python over small rows made up for the tests."""
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.llm import negatives, pieces, search

ODD = [(1, None), (2, ""), (3, " \t\n "), (4, "é" * 50_000 + " x y"), (None, "no number at all"), (5, "twice"), (5, "twice")]


def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library_and_cover_the_text(spark):
    from sentencepiece import SentencePieceProcessor
    coder = SentencePieceProcessor(model_file=model())
    data = [*ODD, (10, "  Two  spaces, a ▁ mark,\r\n</s> and \u0000 日本語 🎉!"), (11, "word " * 5000)]
    docs = spark.createDataFrame([(*r, 7) for r in data], "doc_id long, text string, ids int")
    coded = pieces.encode_pieces(docs, model()).collect()
    assert sorted((str(r.doc_id), r.ids) for r in coded) == sorted((str(d), coder.encode(t or "", add_eos=True)) for d, t in data)
    texts = dict(data)
    for r in coded:
        raw = (texts[r.doc_id] or "").encode()
        assert r.bounds[0] == 0 and r.bounds[-2] == r.bounds[-1] == len(raw) and r.bounds == sorted(r.bounds)
        for k, i in enumerate(r.ids[:-1]):
            if not coder.is_byte(i):
                assert raw[r.bounds[k]:r.bounds[k + 1]].decode().replace(" ", "▁") in (coder.id_to_piece(i), coder.id_to_piece(i).removeprefix("▁"))
    back = {r.doc_id: r.text for r in pieces.decode_pieces(pieces.encode_pieces(docs, model()), model()).collect()}
    assert back == {d: coder.decode(coder.encode(t or "")) for d, t in data}
    assert pieces.encode_pieces(docs.limit(0), model()).count() == 0


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf", "identity"])
@pytest.mark.parametrize("option", ["add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"])
def test_normalisation_follows_the_compiled_map(rules, option):
    from sentencepiece import SentencePieceNormalizer
    rng, coder = np.random.default_rng(5), pieces.Encoder(model())
    for given in (True, False):
        own = SentencePieceNormalizer(rule_name=rules, **{option: given})
        spec = pieces.fields(own.serialized_normalizer_spec())
        coder.map = pieces.CharacterMap(spec[2]) if spec.get(2) else None
        coder.first, coder.trim, coder.mark = spec.get(3, 1), spec.get(4, 1), pieces.MARK if spec.get(5, 1) else b" "
        for _ in range(400):
            text = "".join(rng.choice(list("ab  é̈ｅﬁ①\u0001\t　가각㈱é▁"), rng.integers(0, 12)))
            data, source = coder.normalise(text)
            assert data.decode() == own.normalize(text)
            assert len(source) == len(data) and (np.diff(source) >= 0).all()


def test_replaced_characters_keep_their_place():
    from sentencepiece import SentencePieceNormalizer
    rules = pieces.CharacterMap(pieces.fields(SentencePieceNormalizer(rule_name="nfkc").serialized_normalizer_spec())[2])
    data, source = rules.replace("aﬁé")
    assert data.decode() == "afié" and source.tolist() == [0, 1, 1, 4, 4]


def ranked(docs, items, most):
    """Every document scored for every item, as the formula says."""
    words = [(d, Counter(w.decode() for w in search.words_of(t))) for d, t in docs]
    words = [(d, c, sum(c.values())) for d, c in words if c]
    n, total, df = len(words), sum(x[2] for x in words), Counter(t for _, c, _ in words for t in c)
    out = []
    for item, text in items:
        scores = [(-sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * (25 + 75 * size * n // total)))
                        for t, k in Counter(w.decode() for w in search.words_of(text)).items() if t in c), math.inf if d is None else d) for d, c, size in words]
        out += [(item, r + 1, None if d == math.inf else d, -s) for r, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:most])]
    return out


def test_best_documents_equal_a_full_ranking(spark, monkeypatch):
    rng = np.random.default_rng(6)
    draw = lambda n: " ".join(f"W{int(k)}" for k in rng.zipf(1.3, n) % 300)
    docs = [*ODD, *((10 + i, draw(rng.integers(1, 80))) for i in range(600)), *((1000 + i, "the same few words W1") for i in range(300))]
    items = [*((f"i{k}", draw(12)) for k in range(15)), ("same", "words, WORDS and W1!"), ("none", "unseen"), ("null", None), ("i1", "no number")]
    table = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, terms string").repartition(3)
    bench = spark.createDataFrame([(*r, 0) for r in items], "item_id string, text string, rank int")
    build = search.index_documents
    for block, part in ((500_000, 1_000_000), (700, 40)):
        monkeypatch.setattr(search, "index_documents", lambda d, block=block: build(d, block))
        got = search.rank_documents(table, bench, 7, part).collect()
        key = lambda r: (r[0], r[1], -r[3], str(r[2]))
        assert sorted(map(tuple, got), key=key) == sorted(ranked(docs, items, 7), key=key)
    assert search.rank_documents(table.limit(0), bench).count() == search.rank_documents(table, bench.limit(0)).count() == 0


def test_hard_negatives_equal_a_full_search(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 8))
    data = [(i, int(rng.integers(4)), list(map(float, centres[i % 6] + rng.normal(size=8) * (0.1 if i % 2 else 1)))) for i in range(500)]
    data += [(500 + i, i % 3, data[7][2]) for i in range(90)] + [(700, 1, [0.0] * 8), (800, 2, [1e6] * 8), (810, 1, [-1e6] * 8), (801, 1, [1e6, 5.0])]
    odd = [(900, None, [1.0] * 8), (910, 1, None), (920, 1, [1.0] * 7 + [None]), (930, 1, [float("nan")] * 8), (940, 1, [float("inf")] * 8)]
    table = spark.createDataFrame([(*r, 0.0) for r in data + odd], "vec_id long, label int, embedding array<double>, norm double").repartition(3)
    whole = {i: [math.floor(256 * x) for x in v] + [0] * (8 - len(v)) for i, _, v in data}
    want = []
    for a, label, _ in data:
        if a % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(whole[a], whole[i])), i, own) for i, own, _ in data if i != a)
            for p, i, _ in [s for s in scores if s[2] == label][:3]:
                fits = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:4]
                want += [(a, i, r + 1, s[1], -p, -s[0]) for r, s in enumerate(fits)]
    for at_once in (1000, 20):
        got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, 3, 4, references=5, at_once=at_once).collect()
        assert sorted(map(tuple, got)) == sorted(want)
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_far_windows_are_not_scored():
    rng = np.random.default_rng(8)
    v = np.floor(256 * np.concatenate([np.eye(8)[k] + rng.normal(size=(100, 8)) * 0.02 for k in range(8)]))
    angles, norms = negatives.angles_to(v, np.eye(8)), np.linalg.norm(v, axis=1)
    anchors = {"vec_id": np.array([1000]), "label": np.array([9]), "v": v[:1], "norm": norms[:1], "angles": angles[:1]}
    best = negatives.Best(anchors, np.array([0]), np.array([30_000]), np.array([negatives.LAST]), 5, False)
    assert [bool(best._possible(norms[k:k + 100], angles[k:k + 100])[0]) for k in range(0, 800, 100)] == [True] + [False] * 7
