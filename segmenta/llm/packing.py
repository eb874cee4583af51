"""Batches of similar length with the least padding.

Every text becomes one or more sequences of at most ``max_tokens``.  Dynamic
programming over the global histogram of their lengths picks the bucket
boundaries that waste the fewest padding tokens; batches that fill a token
budget then form inside each bucket.
"""
from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmenta.llm.staging import staged

SHARD_ROWS = 200_000  # sequences that one window task numbers


def bucket_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> tuple[list[int], int]:
    """Upper limits of at most ``buckets`` buckets with the least padding, and that padding.

    ``lengths`` are distinct and ascending.  The cost of a bucket from length i
    to length j is ``lengths[j]`` times its sequences, less their tokens.
    """
    n = len(lengths)
    if not n:
        return [], 0
    rows = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths, dtype=np.int64)])
    best = np.concatenate([[0], np.full(n, np.iinfo(np.int64).max // 2)])
    origins = []
    for _ in range(min(buckets, n)):
        now, origin = best.copy(), np.full(n + 1, -1)
        for j in range(1, n + 1):
            cost = best[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            at = int(cost.argmin())
            if cost[at] < now[j]:
                now[j], origin[j] = cost[at], at
        origins.append(origin)
        best = now
    limits, j = [], n
    for origin in reversed(origins):
        if j and origin[j] >= 0:
            limits.append(int(lengths[j - 1]))
            j = int(origin[j])
    return limits[::-1], int(best[n])


def word_count() -> Column:
    """Words of ``text`` (null: none), the default measure of length."""
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def packed(docs: DataFrame, tokens: Column | None = None, max_tokens: int = 2048, buckets: int = 8,
           batch_tokens: int = 65_536) -> DataFrame:
    """Deal the texts of ``docs`` (doc_id, text) into padded batches.

    Returns one row per sequence: ``doc_id``, ``part`` (0 for the first
    ``max_tokens`` tokens of a document, and so on), ``start``, ``n_tokens``,
    ``padded_to`` (its bucket's length), ``batch`` (number inside the bucket)
    and ``slot`` (place in the batch).  A batch of a bucket of length b holds
    ``batch_tokens // b`` sequences, only the last of a bucket may hold fewer.
    A text without tokens gives one row with 0 tokens and no bucket or batch.
    """
    if max_tokens < 1 or batch_tokens < max_tokens:
        raise ValueError("a batch must have room for one sequence of max_tokens")
    measured = docs.select("doc_id", (word_count() if tokens is None else tokens).alias("total"))
    last = F.greatest(F.lit(0), F.ceil(F.col("total") / max_tokens) - 1).cast("int")
    cut = measured.select("doc_id", "total", F.explode(F.sequence(F.lit(0), last)).alias("part")).select(
        "doc_id", "part", (F.col("part").cast("bigint") * max_tokens).alias("start"),
        F.least(F.lit(max_tokens), F.col("total") - F.col("part").cast("bigint") * max_tokens).cast("bigint").alias("n_tokens"))
    cut = staged(cut, "sequences")
    histogram = cut.where("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").collect()
    limits, _ = bucket_boundaries(*(np.array([r[k] for r in histogram], dtype=np.int64) for k in (0, 1)), buckets)
    bucket = F.lit(None).cast("bigint")
    for limit in reversed(limits):
        bucket = F.when(F.col("n_tokens") <= limit, F.lit(limit).cast("bigint")).otherwise(bucket)
    shards = max(1, math.ceil(sum(r[1] for r in histogram) / SHARD_ROWS)) * 4
    placed = cut.withColumn("padded_to", F.when(F.col("n_tokens") > 0, bucket)).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "part"), F.lit(shards)))
    sizes = placed.groupBy("padded_to", "shard").count()
    earlier = Window.partitionBy("padded_to").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged(sizes.select("padded_to", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")), "offsets")
    within = F.row_number().over(Window.partitionBy("padded_to", "shard").orderBy("doc_id", "part")) - 1
    room = F.floor(F.lit(batch_tokens) / F.col("padded_to"))
    return (placed.withColumn("within", within)
            .join(offsets, placed.shard.eqNullSafe(offsets.shard) & placed.padded_to.eqNullSafe(offsets.padded_to))
            .select("doc_id", "part", "start", "n_tokens", placed.padded_to, (F.col("before") + F.col("within")).alias("place"))
            .select("doc_id", "part", "start", "n_tokens", "padded_to",
                    F.floor(F.col("place") / room).alias("batch"), F.when(room.isNotNull(), F.col("place") % room).alias("slot")))
