"""Shards, license matches and quality scores over small rows made up for the tests."""
from gridspark.llm import licenses, quality, shards


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "1 + id % 7 as size", "if(id % 3 = 0, 0.5, id % 11 / 11) as a", "0.2 as b")
    for n in (1, 5):
        got = shards.kd_shards(docs, ["a", "b"], "size", docs.selectExpr("sum(size)").first()[0] / n).collect()
        for k in range(n):
            own = [r for r in got if r.shard == k]
            assert abs(sum(r["size"] for r in own) - 8000 / n) < 30
            assert sorted(r.slot for r in own) == list(range(len(own)))
        assert len({r.doc_id for r in got}) == 2000
    assert shards.kd_shards(docs.limit(0), ["a"], "size", 10).count() == 0


def test_license_statements_are_found(spark):
    filler = " ".join(f"w{k}" for k in range(300))
    data = [(1, f"{filler} released under the MIT license {filler}"), (2, filler), (3, None), (4, ""), (5, licenses.STATEMENTS["GPL-3.0"])]
    got = {(r.doc_id, r.license) for r in licenses.license_matches(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert got == {(1, "MIT"), (5, "GPL-3.0")}


def test_common_notices_tags_and_full_texts_are_found(spark):
    filler = " ".join(f"w{k}" for k in range(300))
    notice = "under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or later"
    cases = [("(c) Someone. All rights reserved.", "All-Rights-Reserved"), ("# SPDX-License-Identifier: MIT", "MIT"), ("// SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
             ("Mozilla Public License, v. 2.0.", "MPL-2.0"), ("Licensed under CC BY 4.0.", "CC-BY-4.0"), ("see https://creativecommons.org/licenses/by-nc-sa/3.0/", "CC-BY-NC-SA-3.0"),
             (notice.format("General", 2), "GPL-2.0"), (notice.format("Lesser General", "2.1"), "LGPL-2.1"), ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
             ("Apache License\n  Version 2.0, January 2004\nTERMS AND CONDITIONS", "Apache-2.0"), ("all the rights are reserved", None)]
    data = [(i, f"{filler} {text} {filler}") for i, (text, _) in enumerate(cases)]
    got = {(r.doc_id, r.license) for r in licenses.license_matches(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert got == {(i, name) for i, (_, name) in enumerate(cases) if name}


def test_few_labels_among_many_documents_are_all_used(spark):
    data = [(i, "calm words in a plain sentence" if i % 2 else "LOUD!! NOISE!! %%% ###", None, "en") for i in range(4000)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    got = quality.score_quality(docs, labels, sample=30).collect()
    assert all(r.keep == bool(r.doc_id % 2) for r in got) and len(got) == 4000


def test_quality_separates_noise(spark):
    data = [(i, "calm words in a plain sentence" if i % 2 else "LOUD!! NOISE!! %%% ###", None, "en") for i in range(200)] + [(900, None, None, None)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    got = {r.doc_id: r.keep for r in quality.score_quality(docs, labels).collect()}
    assert all(got[i] == bool(i % 2) for i in range(200)) and len(got) == 201


def test_quality_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert quality.score_quality(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
