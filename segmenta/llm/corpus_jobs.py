"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its whole result."""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm import decontaminate, exact_dedup, language_id, near_dedup, packing, repeated_strings, sentence_spans, simhash_groups, token_counts, url_filter, warc
from segmenta.session import work_path

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]
CONTEXT_TOKENS = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer of the model to be trained."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with sentences that an earlier document already holds, and what is left of them."""
    return sentence_spans.without_repeated_spans(_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each distinct text, and how many rows share that text."""
    return exact_dedup.deduplicated_table(_table(spark, folder, "documents"))


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that start earlier in the corpus."""
    return repeated_strings.without_repeated_strings(_table(spark, folder, "documents")).drop("kept")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs overlap by four fifths."""
    return near_dedup.near_duplicate_groups(_table(spark, folder, "documents"), width=4, percent=80)


def close_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return simhash_groups.simhash_groups(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain most of a benchmark item, with the item."""
    return decontaminate.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit(docs.where(~language_id.held_out()))
    return language_id.identify(docs, model).select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score", "spans")


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document dealt into padded batches of sequences with similar numbers of tokens."""
    return packing.packed(token_counts.token_lengths(_table(spark, folder, "documents"), tokenizer_path()), F.col("n_tokens"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a WARC archive and read back; equal payloads are stored once."""
    return warc.archived_pages(_table(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its characters."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_tokens(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed the context of the model to be trained.

    ``cache`` is a shared folder in which counts last from run to run, so that only
    new texts are encoded.  Without one, a run starts a cache of its own and encodes every distinct text.
    """
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_path(), cache or work_path(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
