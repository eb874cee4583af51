"""Exact deduplication of incoming documents against immutable snapshots.

A snapshot holds one entry per distinct text, dealt into buckets by digest,
and a static binary-fuse filter per bucket.  A new batch is first grouped by
digest on its own; each distinct digest is then screened by the filter of its
bucket, and only positives are joined with the exact entries, where all 32
digest bytes and the text's length must agree.
"""
from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm import fuse_filter
from segmenta.llm.staging import staged

BUCKET_DIGESTS = 1 << 18  # digests for which one task builds or applies a filter

GROUP = "digest binary, n_bytes bigint, keep_id bigint, group_size bigint"


@dataclass
class Snapshot:
    """``entries``: one row per distinct text and its bucket; ``filters``: one row per bucket."""

    entries: DataFrame
    filters: DataFrame
    buckets: int


def digested(docs: DataFrame) -> DataFrame:
    """doc_id with the SHA-256 and length of its text, runs of white space taken as one space (null: empty)."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").cast("bigint").alias("n_bytes"))


def grouped(rows: DataFrame) -> DataFrame:
    """One row per distinct text: smallest doc_id and number of rows."""
    return rows.groupBy("digest", "n_bytes").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def _keys(digests: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The first 8 bytes of each digest."""
    return np.frombuffer(b"".join(x.as_py()[:8] for x in digests), np.uint64)


def _in_bucket(groups: DataFrame, buckets: int) -> DataFrame:
    return groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int"))


def take_snapshot(groups: DataFrame, expected_batch: int = 0) -> Snapshot:
    """Freeze grouped texts; ``expected_batch`` is the number of texts a later batch may bring."""
    groups = staged(groups, "snapshot-groups")
    buckets = max(1, math.ceil(max(groups.count(), expected_batch) / BUCKET_DIGESTS))
    entries = _in_bucket(groups, buckets)

    def build(table: pa.Table) -> pa.Table:
        return pa.table({"bucket": table.column("bucket")[:1], "filter": pa.array([fuse_filter.build(_keys(table.column("digest")))], pa.binary())})

    filters = entries.select("bucket", "digest").groupBy("bucket").applyInArrow(build, "bucket int, filter binary")
    return Snapshot(entries, staged(filters, "snapshot-filters"), buckets)


def already_held(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The groups of ``batch`` whose text the snapshot holds, with ``held_id`` and ``held_size``."""
    def screen(new: pa.Table, filters: pa.Table) -> pa.Table:
        if not new.num_rows or not filters.num_rows:
            return new.slice(0, 0)
        return new.filter(pa.array(fuse_filter.contains(filters.column("filter")[0].as_py(), _keys(new.column("digest")))))

    positives = staged(_in_bucket(batch, snapshot.buckets).groupBy("bucket").cogroup(snapshot.filters.groupBy("bucket"))
                       .applyInArrow(screen, f"{GROUP}, bucket int"), "screened").drop("bucket")
    held = snapshot.entries.select("digest", "n_bytes", F.col("keep_id").alias("held_id"), F.col("group_size").alias("held_size"))
    return positives.join(held, ["digest", "n_bytes"])


def exact_duplicates(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compare two sets of rows (doc_id, text): a frozen snapshot and a new batch.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest doc_id
    with an equal text), ``group_size``, ``kept`` and ``text_sha256``.  Texts are
    equal when they are identical after every run of white space is replaced by
    one space; null counts as empty.  A row without doc_id is kept only if no
    equal row has one.  Rows that repeat the kept doc_id are kept as well.
    """
    old, new = staged(digested(earlier), "digests"), staged(digested(later), "digests")
    batch = staged(grouped(new), "batch-groups")
    snapshot = take_snapshot(grouped(old), batch.count())
    matched = staged(already_held(batch, snapshot), "matched")
    across = matched.select("digest", F.least("keep_id", "held_id").alias("keep_id"),
                            (F.col("group_size") + F.col("held_size")).alias("group_size"))
    alone = snapshot.entries.select("digest", "keep_id", "group_size").unionByName(
        batch.select("digest", "keep_id", "group_size")).where("group_size > 1")
    repeated = staged(alone.join(matched.select("digest"), "digest", "left_anti").unionByName(across), "repeated")
    return (old.unionByName(new).join(repeated, "digest", "left")
            .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def deduplicated_table(docs: DataFrame) -> DataFrame:
    """``exact_duplicates`` for one table: its lower half by doc_id is the snapshot, the rest the batch."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = F.lit(0 if low is None else (low + high) // 2)
    is_old = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    return exact_duplicates(docs.where(is_old), docs.where(~is_old))
