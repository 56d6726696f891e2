"""License scan: MinHash bands over text windows, then exact shingle containment."""
from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Short license statements as they are commonly written.
STATEMENTS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
}

GNU = [("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0")]
CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# Further wordings: names with versions, which also head the full texts, source file notices, tags, and
# passages that only one license has. Words that tell two licenses apart are in over a fifth of the shingles.
NOTICES = [
    ("All-Rights-Reserved", "All rights reserved."),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MIT", "under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("ISC", "under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "under the BSD License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "provided with the distribution. THIS SOFTWARE IS PROVIDED"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("BSL-1.0", "Boost Software License - Version 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("CC0-1.0", "CC0 1.0"),
    *((f"{k}-{v}", f"GNU {name} Public License{by}{v.removesuffix('.0')}") for k, name, v in GNU for by in (", version ", " v")),
    *((f"{k}-{v}", f"terms of the GNU {name} Public License as published by the Free Software Foundation, either version {v.removesuffix('.0')} of the License") for k, name, v in GNU),
    *((f"CC-{k}-{v}", text) for k, name in CREATIVE.items() for v in ("2.0", "2.5", "3.0", "4.0") for text in (f"CC {k} {v}", f"Creative Commons {name} {v}", f"creativecommons.org/licenses/{k}/{v}")),
    *((k, f"SPDX-License-Identifier: {k}") for k in ("Apache-2.0", "MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "EPL-2.0", "BSL-1.0", "Unlicense", "Zlib", *(f"{k}-{v}" for k, _, v in GNU))),
]


def shingles(text: Column, *lengths: int) -> Column:
    """For each length, the hashes of the runs of so many words; a shorter text is one run."""
    w = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda x: x != "")

    def runs(w: Column, n: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - n, F.lit(0))), lambda i: F.xxhash64(F.array_join(F.slice(w, i + 1, n), " ")))
    return once(w, lambda w: F.array(*[runs(w, n) for n in lengths]))


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, not for every element of an inner function."""
    return F.transform(F.array(value), use)[0]


def license_matches(docs: DataFrame, statements: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """doc_id, license, containment: licenses with a statement of which a text holds ``least`` of the shingles.

    Without ``statements``, those of this module are looked for. One of fewer
    than five words is a single shingle, so texts are also cut at its length.

    A window spans twice the longest statement's shingles and half overlaps the
    next, so that it holds any statement whole. Windows that share a band value
    with a statement are verified by their exact shingles. Statements are a few
    shingles long and would rarely give a long window's minimum, so each MinHash
    band covers one shingle: a shared shingle then collides with certainty.
    Null and empty texts match nothing.
    """
    spark = docs.sparkSession
    known = [*(statements or STATEMENTS).items(), *([] if statements else NOTICES)]
    listed = F.inline(F.array(*[F.struct(F.lit(k).alias("license"), F.lit(s).alias("statement")) for k, s in known]))
    templates = spark.range(1).select(listed).select("license", "statement", shingles(F.col("statement"), 5)[0].alias("want"))
    wanted = templates.collect()
    hashes = ",".join(f"{h}L" for h in sorted({h for r in wanted for h in r.want}))
    lengths = {min(5, len(re.findall(r"[^\W_]+", r.statement))) for r in wanted} | {5}
    keys = templates.select("license", "want", F.explode("want").alias("one")).withColumn("band", F.xxhash64("one", F.lit(0)))
    span = max(len(r.want) for r in wanted) + 1
    # Shingles that no statement has are left out as soon as the windows are cut.
    runs = docs.select("doc_id", F.explode(shingles(F.col("text"), *sorted(lengths))).alias("a")).where(f"exists(a, x -> x in ({hashes}))")
    windows = runs.select("doc_id", F.explode(F.expr(f"transform(sequence(0, size(a) - 1, {span}), i -> filter(slice(a, i + 1, {2 * span}), x -> x in ({hashes})))")).alias("have"))
    marked = windows.select("doc_id", "have", F.explode(F.array_distinct(F.transform("have", lambda x: F.xxhash64(x, F.lit(0))))).alias("band"))
    share = F.size(F.array_intersect("want", "have")) / F.size(F.array_distinct("want"))
    return marked.join(F.broadcast(keys), "band").select("doc_id", "license", share.alias("c")).groupBy("doc_id", "license").agg(F.max("c").alias("containment")).where(F.col("containment") >= least)
