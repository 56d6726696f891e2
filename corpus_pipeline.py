"""The corpus pipeline: documents in, packed training sequences out."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import decontaminate, line_dedup, packing, queries, simhash, toxicity
from gridspark.sources.sinks import materialize
from gridspark.sources.tables import read_table


def _without(docs: DataFrame, key: Column, gone: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose key is not in ``gone``, written first so that the join knows how few there are."""
    gone = materialize(gone.select("doc_id"), "gone")
    return docs.join(gone, key == gone["doc_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents not predicted toxic."""
    return toxicity.drop_toxic(docs, queries.training_texts(docs, read_table(spark, root, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that many of them share; n_chars follows the text."""
    size = F.length("text").cast("long").alias("n_chars")
    return line_dedup.dedup_lines(docs, counts=False).select(*[size if c == "n_chars" else c for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group."""
    return _without(docs, docs["doc_id"], simhash.simhash_groups(docs).where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a telling share of benchmark passages; each row is judged by its own text."""
    key = F.xxhash64(docs["doc_id"], docs["text"])
    found = decontaminate.find_passages(docs.select(key.alias("doc_id"), "text"), read_table(spark, root, "benchmark"))
    return _without(docs, key, found.where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the remaining documents in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_repeated_lines), ("near-duplicates", drop_near_duplicates),
          ("decontamination", drop_contaminated), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, each written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
