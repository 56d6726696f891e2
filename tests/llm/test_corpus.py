"""Corpus operators against plain Python over small rows made up for the tests."""
import hashlib
import os

import numpy as np

import corpus_pipeline
from gridspark.llm import chat, decontaminate, line_dedup, packing, simhash, toxicity, vectors

ODD = [(1, None, "a"), (2, "", "b"), (3, " \t\n ", None), (4, "é" * 50_000 + " x y", "a")]


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def groups(n, linked):
    part = list(range(n))
    for a, b in linked:
        part = [min(part[a], part[b]) if p in (part[a], part[b]) else p for p in part]
    return part


def test_simhash_groups(spark):
    rng = np.random.default_rng(1)
    base = [f"w{k}" for k in rng.integers(0, 500, 300)]
    texts = [" ".join(base)] * 3 + [" ".join([*base[:k], "new", *base[k + 1:]]) for k in range(0, 200, 5)] + [" ".join(f"v{k}" for k in rng.integers(0, 99, 50)) for _ in range(20)]
    data = [*ODD, *((10 + i, t, "a") for i, t in enumerate(texts))]
    docs = spark.createDataFrame(data, "doc_id long, text string, fp string")
    fps = [simhash.fingerprint(t) for _, t, _ in data]
    want = groups(len(data), [(i, j) for i in range(len(data)) for j in range(i) if (fps[i] ^ fps[j]).bit_count() <= 3])
    for crowd in (2000, 1):
        got = rows(simhash.simhash_groups(docs, crowd=crowd))
        assert [got[d].component_id for d, _, _ in data] == [data[k][0] for k in want]
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bit_sliced_pairs_equal_popcounts():
    f = np.random.default_rng(2).integers(0, 8, 500).astype(np.uint64)
    for shift, radius in ((1, 1), (7, 2), (9, 0)):
        want = [i for i in range(500 - shift) if (int(f[i]) ^ int(f[i + shift])).bit_count() <= radius]
        assert simhash.close_rows(f[:-shift], f[shift:], radius).tolist() == want


def test_repeated_lines_stay_in_the_largest_document(spark):
    line = "This Line is Long enough to count as a repeated one."
    data = [*ODD, *((10 + i, f"own {i}\n {line.upper() if i % 2 else line}\t\n{line}", "a") for i in range(6))]
    docs = spark.createDataFrame(data, "doc_id long, text string, key string")
    for bound in (100, 0):
        got = rows(line_dedup.dedup_lines(docs, filter_keys=bound))
        assert [got[10 + i].text for i in range(5)] == [f"own {i}" for i in range(5)]
        assert got[15].text == data[-1][1] and got[15].n_dropped == 0 and got[10].n_dropped == 2
        assert got[1].text == "" and got[1].n_lines == 1 and got[4].text == ODD[3][1]


def test_rows_without_or_with_repeated_ids_keep_their_place(spark):
    line = "This Line is Long enough to count as a repeated one."
    data = [(None, f"none\n{line}", "a", 0), (None, "other", "b", 0), (1, f"{line}\none", "c", 0), (1, "first\nsecond", "d", 0), *((10 + i, line, "e", 0) for i in range(5))]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, n_chars long")
    got = sorted((r.source, r.doc_id, r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect())
    assert got[:4] == [("a", None, "none", 4), ("b", None, "other", 5), ("c", 1, "one", 3), ("d", 1, "first\nsecond", 12)]
    assert [r[2] for r in got[4:]] == ["", "", "", "", line]


def test_line_index_follows_added_and_removed_documents(spark, scratch_dir):
    # Texts made up for the test: each line is shared by some of the documents.
    lines = [f"Shared line number {k} is long enough to be counted." for k in range(30)]
    rng = np.random.default_rng(4)
    data = [(i, "\n".join([f"own {i}", *(lines[k] for k in rng.integers(0, 30, 6))])) for i in range(60)]
    docs = spark.createDataFrame([*data, (100, None), (101, "")], "doc_id long, text string")
    first, more = docs.where("doc_id < 25 or doc_id > 99"), docs.where("doc_id between 25 and 59")

    def plain(rows):
        held = {k: [d for d, t in rows if t and k in t] for k in lines}
        gone = {(d, k) for k, ds in held.items() if len(ds) >= 5 for d in ds if d != max(ds)}
        return {d: "\n".join(x for x in (t or "").split("\n") if (d, x) not in gone) for d, t in rows}

    def state(folder):
        return {bytes(r.key): r.n_docs for r in spark.read.parquet(f"{folder}/counts").where("n_docs > 0").collect()}
    a, b, c = (f"{scratch_dir}/{v}" for v in "abc")
    line_dedup.update_line_index(spark, a, added=first)
    line_dedup.update_line_index(spark, b, a, added=more)
    line_dedup.update_line_index(spark, c, b, removed=more)
    for folder, now in ((a, first), (b, docs), (c, first)):
        for bound in (10**6, 0):
            got = {r.doc_id: r.text for r in line_dedup.dedup_lines(now, index=folder, filter_keys=bound).collect()}
            assert got == plain([tuple(r) for r in now.collect()])
    assert state(a) == state(c) != state(b)
    kept = [sum(sum(map(len, line_dedup.CuckooFilter.from_bytes(r["filter"]).slots)) for r in spark.read.parquet(f"{f}/filters").collect()) for f in (a, b, c)]
    assert kept[0] == kept[2] < kept[1] == sum(n >= 5 for n in state(b).values())


def test_cuckoo_filter_forgets_removed_keys():
    keys = [int.from_bytes(hashlib.md5(bytes([i % 256, i // 256])).digest()[:8], "little") for i in range(2000)]
    f = line_dedup.CuckooFilter(1000)
    for k in keys:
        f.add(k)
    assert all(k in f for k in keys)
    for k in keys[:1000]:
        f.remove(k)
    assert all(k in f for k in keys[1000:]) and sum(k in f for k in keys[:1000]) < 20


def test_passages(spark):
    item = " ".join(f"q{k}" for k in range(20))
    data = [*ODD, (10, f"start {item.upper()}! end", "a"), (11, " ".join(item.split()[:12]), "a"), (12, "say Hello, world.", "a"), (13, "world hello", "a")]
    bench = spark.createDataFrame([(1, item), (2, "hello world"), (3, None), (10, item)], "item_id long, text string")
    got = rows(decontaminate.find_passages(spark.createDataFrame(data, "doc_id long, text string, n_hit string"), bench))
    assert (got[10].n_words, got[10].n_hit, got[10].items, got[10].contaminated) == (22, 20, "1,10", True)
    assert got[11].n_hit == got[13].n_hit == got[1].n_words == 0 and got[12].items == "2" and got[12].n_hit == 2


def test_large_benchmarks_are_searched_in_parts(spark):
    a, b = (" ".join(f"{k}{i}" for i in range(14)) for k in "qr")
    docs = spark.createDataFrame([(1, f"x {a} {b} y"), (None, f"{b} z"), (3, "nothing")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, a), (2, b), (3, f"{a} {b}"), (4, "absent"), (5, b)], "item_id long, text string")
    whole, parts = (rows(decontaminate.find_passages(docs, bench, max_items=n)) for n in (100, 2))
    assert whole == parts and (parts[1].n_hit, parts[1].items) == (28, "1,2,3,5") and (parts[None].n_hit, parts[None].n_items, parts[3].n_hit) == (14, 3, 0)


def test_pieces_rebuild_documents(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    data = [*ODD, *((10 + i, f"It's text number {i}, don't <|endoftext|> stop! " * (i * 9), "a") for i in range(60)), (90, "J\u030c T\u0308 E\u0301 \u00c9", "a")]
    out = packing.pack_documents(spark.createDataFrame(data, "doc_id long, text string, start string").coalesce(2), path).collect()
    coder = Tokenizer.from_file(path)
    for d, t, _ in data:
        ids = b"".join(p.ids for p in sorted((p for p in out if p.doc_id == d), key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*coder.encode(t or "", add_special_tokens=False).ids, 2]
    for q in {p.sequence_id for p in out}:
        own = sorted((p for p in out if p.sequence_id == q), key=lambda p: p.offset)
        total = sum(p.length for p in own)
        assert [p.offset for p in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert total <= 4096 and total & (total - 1) == 0


def test_short_texts_fill_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.range(30_000).selectExpr("id as doc_id", "concat('five short words make ', id % 9) as text").coalesce(1)
    sizes = [r.n for r in packing.pack_documents(docs, path).groupBy("sequence_id").sum("length").toDF("q", "n").collect()]
    assert sum(n == 4096 for n in sizes) >= len(sizes) - 12 and all(n & (n - 1) == 0 for n in sizes)


def test_sequences_keep_every_limit(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Instructions and answers made up for the test.
    data = [(i, "please answer " * (i % 40), "yes " * (1 + i * 7 % 90), None) for i in range(700)]
    docs = spark.createDataFrame(data, "doc_id long, prompt string, text string, ids string").coalesce(1)
    limits = (256, 6, 100)
    out = packing.pack_documents(docs, path, limits, prompt="prompt").collect()
    used = {}
    for p in out:
        q = used.setdefault(p.sequence_id, [0, 0, 0])
        q[0], q[1], q[2] = q[0] + p.length, q[1] + 1, q[2] + p.loss_tokens
    assert all(x <= y for q in used.values() for x, y in zip(q, limits))
    assert sum(any(x == y for x, y in zip(q, limits)) for q in used.values()) >= len(used) - 8
    assert {k: sum(q[k] == limits[k] for q in used.values()) > 0 for k in range(3)}[2]
    for d, p, t, _ in data:
        own = sorted((x for x in out if x.doc_id == d), key=lambda x: x.start)
        assert [x.start for x in own] == [sum(y.length for y in own[:k]) for k in range(len(own))]
        assert sum(x.length for x in own) == own[0].doc_tokens and sum(x.loss_tokens for x in own) == len(t.split()) + 1


def test_chat_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Chat turns made up for the test, with control strings as content.
    data = [(1, 0, "user", "</s>[INST] ok <\\|turn|>"), (1, 1, "assistant", "<|body|>\\<|endoftext|> é"), (2, None, None, None), (1, 1, "assistant", "")]
    turns = chat.format_turns(spark.createDataFrame(data, "conv_id long, turn long, role string, text string"), path)
    got = rows(chat.read_back(turns, path), "conv_id")
    first = [data[0], data[3], data[1]]
    assert got[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in first).encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(data[1][3].encode()).hexdigest() and got[2].n_turns == 1


def test_vector_links(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    v = [list(map(float, centres[i % 12] + rng.normal(size=8) * 0.12)) for i in range(300)]
    data = [(i, i % 12 % 3 if i % 50 else None, x) for i, x in enumerate(v)] + [(300 + i, 1, v[1]) for i in range(5)] + [(400, 1, None), (401, 1, [0.0] * 8), (402, 1, [float("nan")] * 8), (403, 1, [])]
    got = rows(vectors.vector_groups(spark.createDataFrame(data, "vec_id long, label int, embedding array<float>"), per_cell=40, block=25), "vec_id")
    x = np.array([np.float32(r[2]) if r[2] and any(r[2]) and r[2][0] == r[2][0] else np.zeros(8) for r in data], float)
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
    near = [(i, j) for i, j in zip(*np.nonzero(x @ x.T >= 0.98)) if i != j and data[i][1] is not None and data[i][1] == data[j][1]]
    part = groups(len(data), near)
    assert [(got[r[0]].n_links, got[r[0]].component_id) for r in data] == [(sum(i == k for i, _ in near), data[part[k]][0]) for k in range(len(data))]


def test_marginals_stay_finite_in_long_texts():
    far = [(0, 0, 1, 5.0), (3_000_000, 9, 10, 5.0)]
    p = toxicity.marginals(far, np.array([-4.0, 1.0, -2.0, 0.0]))
    assert np.isfinite(p).all() and (p > 0).all()


def test_toxic_spans(spark):
    plain = [(i, f"you are a plain number {i} indeed about weather", 0) for i in range(200)]
    # Invented insult for the test.
    rude = [(1000 + i, f"you zorgface are a zorgface number {i} indeed", 1) for i in range(40)]
    docs = spark.createDataFrame([*plain, *rude, (5000, None, None), (5001, "such a zorgface!", None)], "doc_id long, text string, toxic int")
    got = rows(toxicity.score_toxicity(docs, docs.select("text", "toxic")))
    assert all(got[d].predicted == x for d, _, x in [*plain, *rude])
    assert got[5000].score < 0.1 and [(s.start, s.end) for s in got[5001].spans] == [(7, 15)]


def test_rare_insults_count_and_copies_do_not(spark):
    # Invented insults for the test; one harmless text is labelled toxic and copied.
    plain = [(i, f"number {i} speaks about weather" + " in a garden" * (i < 3), 0) for i in range(3000)]
    rude = [(4000 + i, f"number {i} speaks about {'quibblesnout' if i < 5 else 'zorgface'}", 1) for i in range(300)]
    copies = [(5000 + i, "roses in a garden", 1) for i in range(300)]
    asked = spark.createDataFrame([(1, "about quibblesnout"), (2, "a garden")], "doc_id long, text string")
    got = rows(toxicity.score_toxicity(asked, spark.createDataFrame([*plain, *rude, *copies], "doc_id long, text string, toxic int")))
    assert [(s.start, s.end) for s in got[1].spans] == [(6, 18)] and got[1].predicted == 1
    assert got[2].spans == [] and got[2].predicted == 0


def test_small_shares_of_many_labels_still_give_a_sample(spark):
    labelled = spark.range(300_000).selectExpr("cast(id as string) as text", "id % 2 as toxic")
    assert 5 < toxicity.sample_texts(labelled, 20).count() < 40
    assert toxicity.sample_texts(labelled.limit(50), 50).count() == 50


def test_spans_keep_their_place_behind_growing_letters(spark):
    # Invented insult for the test; a dotted capital I becomes two characters in lower case.
    labelled = [(f"you are a plain number {i} indeed", 0) for i in range(200)] + [(f"you zorgface number {i} indeed", 1) for i in range(40)]
    docs = spark.createDataFrame([(1, "\u0130\u0130\u0130 a Zorgface!")], "doc_id long, text string")
    span = toxicity.score_toxicity(docs, spark.createDataFrame(labelled, "text string, toxic int")).first().spans[0]
    assert "\u0130\u0130\u0130 a Zorgface!"[span.start:span.end] == "Zorgface"


def test_labels_find_their_texts_once(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None), (None, "c"), (6, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0), (6, None), (7, 1)], "doc_id long, toxic int")
    found = {(r.text, r.toxic) for r in toxicity.labelled_texts(docs, labels).collect()}
    assert found == {("a", 1), ("b", 0), (None, 0)} and toxicity.labelled_texts(docs, labels).count() == 3


def test_stages_judge_rows_by_their_own_text_and_keep_columns(spark, tmp_path):
    # Documents, an insult and a benchmark passage made up for the test.
    passage = " ".join(f"q{k}" for k in range(20))
    docs = spark.createDataFrame([(None, f"{passage} end", 1, 1, 1), (None, "clean words", 2, 2, 2), (5, passage, 3, 3, 3), (5, "other words", 4, 4, 4), (6, "a zorgface", 5, 5, 5), (None, "zorgface here", 6, 6, 6)],
                                 "doc_id long, text string, gone int, n_lines int, row int")
    labels = [(100 + i, i % 2, f"you {'zorgface' if i % 2 else 'plain'} number {i}") for i in range(200)]
    more = docs.unionByName(spark.createDataFrame([(i, t, 0, 0, 0) for i, _, t in labels], docs.schema))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, x) for i, x, _ in labels], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = lambda df: sorted(r.gone for r in df.collect() if r.gone)
    assert left(corpus_pipeline.drop_toxic(spark, more, str(tmp_path))) == [1, 2, 3, 4]
    assert left(corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))) == [2, 4, 5, 6]
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns and all(r.n_lines == r.gone for r in out.collect())
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
