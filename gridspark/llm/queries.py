"""Corpus jobs over a folder of tables, each f(spark, folder) -> DataFrame."""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import decontaminate, licenses, line_dedup, packing, pieces, quality, search, shards, simhash, toxicity, vectors
from gridspark.sources.sinks import materialize
from gridspark.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    g = simhash.simhash_groups(read_table(spark, root, "documents"))
    return g.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from each document because many documents share them."""
    d = line_dedup.dedup_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return d.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents tokenized and packed into sequences of at most 4096 tokens."""
    p = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return p.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding within its label."""
    return vectors.vector_groups(read_table(spark, root, "embeddings"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in each document."""
    m = decontaminate.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return m.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.col("items").cast("binary"), 256).alias("items_sha256"), "contaminated")


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A sample of the labelled texts outside the held-out fifth."""
    return toxicity.labelled_texts(docs, labels.where(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) != 0))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and toxic spans of every document."""
    docs = read_table(spark, root, "documents")
    s = toxicity.score_toxicity(docs, training_texts(docs, read_table(spark, root, "labels")))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    return s.select("doc_id", held.alias("held_out"), "score", "predicted", "spans")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, close in source, language and length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        shards.position(F.col("source")).alias("source"), shards.position(F.col("lang")).alias("lang"), F.least(F.log1p(F.length(text)) / 20, F.lit(1.0)).alias("long"))
    docs = materialize(docs, "sizes")
    total = docs.agg(F.sum("size")).first()[0] or 8
    s = shards.kd_shards(docs, ["source", "lang", "long"], "size", total / 8)
    return s.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned outside the held-out fifth."""
    labels = read_table(spark, root, "labels").where(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) != 0)
    return quality.score_quality(read_table(spark, root, "documents"), labels)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License statements found in each document."""
    return licenses.license_matches(read_table(spark, root, "documents"))


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded into word pieces and decoded again."""
    path = tokenizer_file("piece_bpe_32k.model")
    coded = pieces.decode_pieces(pieces.encode_pieces(read_table(spark, root, "documents"), path), path)
    digest = [F.sha2(c.cast("binary"), 256) for c in (F.array_join(F.col("ids").cast("array<string>"), " "), F.col("text"))]
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest[0].alias("ids_sha256"), digest[1].alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark text best."""
    return search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
