"""From raw documents to training batches: language, exact and near copies, benchmark leaks, packing.

Every stage takes (spark, docs, folder) and returns a table; all but the last
return the columns of ``docs``.  Documents without a doc_id are never dropped
as copies or leaks.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm import corpus_jobs, decontaminate, exact_dedup, language_id, near_dedup, packing, token_counts
from segmenta.llm.staging import staged


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` less the rows whose doc_id is in ``dropped``."""
    return docs.join(staged(dropped.select("doc_id").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language of the labelled ones can be told; without any labels, those without letters."""
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    others = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in ("doc_id", "text")])
    texts = docs.select("doc_id", "text", F.struct("text", others.alias("others")).alias("row"))
    told = language_id.identify(texts, model, carry="row").where(F.col("lang_pred") != language_id.UNKNOWN)
    return told.select(*["doc_id" if c == "doc_id" else "row.text" if c == "text" else F.col("row.others")[c].alias(c) for c in docs.columns])


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return _without(docs, exact_dedup.deduplicated_table(docs).where("not kept"), "copies")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-equal texts."""
    return _without(docs, near_dedup.near_duplicate_groups(docs, width=5, percent=80).where("not kept"), "near-copies")


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, decontaminate.leaked_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")), "leaks")


def batched(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal what is left into padded batches, measured in tokens of the model to be trained."""
    return packing.packed(token_counts.token_lengths(docs, corpus_jobs.tokenizer_path()), F.col("n_tokens"))


STAGES = [
    ("language identification", identified),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("benchmark decontamination", without_leaks),
    ("packing", batched),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
