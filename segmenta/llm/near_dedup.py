"""Near-duplicate groups of documents: banded MinHash, odd sketches, then a check on full sets.

A document's set holds its distinct runs of ``width`` words.  Two documents
are linked when ``100 * |A & B| >= percent * |A | B|``, and a group is
everything reachable over links.

1. Documents with the same set become one class, so exact copies cost one
   aggregation and never meet in a join.
2. Each class gets 240 MinHash samples.  Their values, cut into bands, name the
   buckets in which similar classes meet; folded into a parity bitmap (an odd
   sketch) they estimate a pair's similarity from one XOR and a bit count.  A
   second bitmap holds the parity of the full set: its XOR count never exceeds
   the true difference, so a pair that it rules out is no link for certain.
3. In every bucket each member is compared with one random member, so work
   stays linear in the bucket.  Links found this way already join most groups.
4. Only buckets that still hold members of several groups are searched pair by
   pair, across groups, and only pairs whose sketches agree leave the join.
5. A pair becomes a link after its full sets are compared.

With 48 bands of 5 samples a pair at similarity 0.8 shares no bucket with a
chance of 5e-9; the sketch margin is six standard deviations.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.llm import textops
from segmenta.llm.components import smallest_reachable
from segmenta.llm.staging import staged

BANDS, ROWS = 48, 5
SAMPLES = BANDS * ROWS
SKETCH_LONGS = 16
PARITY_LONGS = 32
BLOCK_MEMBERS = 2048  # of a bucket that one task compares with as many others
_random = np.random.default_rng(5)
_FACTORS = (_random.integers(1, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _random.integers(1, 1 << 32, SAMPLES, dtype=np.uint32)[:, None]
_SLOT_SALTS = _random.integers(1, 1 << 63, SAMPLES, dtype=np.uint64)

_SIGNATURE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                        ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())), ("parity", pa.list_(pa.int64()))])


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct run hashes of each text."""
    for _, data, offsets in textops.chunks(column):
        runs, bounds = textops.shingles(textops.words_of(data, offsets), width)
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            yield np.unique(runs[lo:hi])


def _minhash(members: np.ndarray) -> np.ndarray:
    low = np.full(SAMPLES, np.uint32(0xFFFFFFFF))
    short = (members >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(low, (short[at:at + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=low)
    return low


def _parity(hashes: np.ndarray, longs: int) -> np.ndarray:
    """One bit per slot: whether an odd number of hashes falls there."""
    slots = (hashes >> np.uint64(32)) * np.uint64(64 * longs) >> np.uint64(32)
    odd = np.bincount(slots.astype(np.int64), minlength=64 * longs).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, sketches, parities = [], [], [], [], []
            for members in _sets(batch.column("text"), width):
                sizes.append(len(members))
                keys.append(hashlib.blake2b(members.tobytes(), digest_size=16).digest() if len(members) else None)
                samples = _minhash(members)
                parts = samples.reshape(BANDS, ROWS).astype(np.uint64)
                key = np.arange(BANDS, dtype=np.uint64)
                for j in range(ROWS):
                    key = textops.mix(key * np.uint64(0x100000001B3) + parts[:, j])
                bands.append(key.view(np.int64))
                sketches.append(_parity(textops.mix(samples.astype(np.uint64) ^ _SLOT_SALTS), SKETCH_LONGS))
                parities.append(_parity(members, PARITY_LONGS))

            def lists(rows: list[np.ndarray], each: int) -> pa.Array:
                flat = np.concatenate(rows) if rows else np.zeros(0, np.int64)
                return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * each), pa.array(flat))

            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 lists(bands, BANDS), lists(sketches, SKETCH_LONGS), lists(parities, PARITY_LONGS)], schema=_SIGNATURE)
    return run


def _set_bytes(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = pa.array([s.tobytes() for s in _sets(batch.column("text"), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), held], names=["doc_id", "members"])
    return run


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left_members"), batch.column("right_members")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                at = np.searchsorted(b, a)
                shared = int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _may_link(left: str, right: str, percent: int) -> Column:
    """False if the full sets' parities rule a pair out, or its sketches put it six standard deviations below the threshold."""
    wanted = percent / 100
    floor = wanted - 6 * (wanted * (1 - wanted) / SAMPLES) ** 0.5
    bits = 64 * SKETCH_LONGS
    most = bits / 2 * (1 - (1 - 2 / bits) ** (2 * SAMPLES * (1 - floor)))
    collisions = 12  # spread of the sketch itself: samples that fall on one bit cancel out
    apart = lambda kind, longs: sum((F.bit_count(F.col(f"{left}.{kind}{i}").bitwiseXOR(F.col(f"{right}.{kind}{i}"))) for i in range(longs)), F.lit(0))
    both, differ = F.col(f"{left}.n") + F.col(f"{right}.n"), apart("f", PARITY_LONGS)
    return (apart("s", SKETCH_LONGS) <= F.lit(int(most) + collisions)) & (100 * (both - differ) >= percent * (both + differ))


def _links(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of doc_ids whose full sets are similar enough."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # Texts are dealt by doc_id at every size: a broadcast of the needed ids would grow with the corpus.
    sets = staged(docs.join(needed.hint("merge"), "doc_id", "left_semi").select("doc_id", "text")
                  .mapInArrow(_set_bytes(width), "doc_id bigint, members binary").dropDuplicates(["doc_id"]), "near-sets")
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("members").alias("left_members")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("members").alias("right_members")), "b"))
    return staged(both.select("a", "b", "left_members", "right_members")
                  .mapInArrow(_confirmed(percent), "a bigint, b bigint"), "near-links")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by near-equal text.

    Returns one row per input row: ``doc_id, n_shingles, component_id`` (the
    smallest doc_id reachable over links) and ``kept`` (true for that row).
    A null, empty or blank text has no set: it is linked with nothing and kept.
    Rows that repeat a doc_id with the same text share its group.  A null
    doc_id gets a null component and is kept.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    signed = staged(docs.mapInArrow(
        _signatures(width), "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, sketch array<bigint>, parity array<bigint>"),
        "near-signatures")
    named = signed.where("set_key is not null and doc_id is not null")
    classes = staged(named.groupBy("set_key").agg(F.min("doc_id").alias("rep")), "near-classes")
    sketch = F.struct(F.col("n_shingles").alias("n"), *[F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_LONGS)],
                      *[F.col("parity")[i].alias(f"f{i}") for i in range(PARITY_LONGS)])
    reps = staged(named.join(classes.select(F.col("rep").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "left_semi")
                  .dropDuplicates(["doc_id", "set_key"])
                  .select(F.col("doc_id").alias("rep"), "bands", sketch.alias("sketch")), "near-reps")

    banded = reps.select("rep", F.explode("bands").alias("bucket"))
    hubs = staged(banded.groupBy("bucket")
                  .agg(F.count(F.lit(1)).alias("members"),
                       F.min(F.struct(F.xxhash64("rep", "bucket").alias("draw"), "rep"))["rep"].alias("hub"))
                  .where("members > 1"), "near-hubs")
    met = staged(banded.join(hubs, "bucket"), "near-met")
    left = reps.select(F.col("rep").alias("a"), F.col("sketch").alias("x"))
    right = reps.select(F.col("rep").alias("b"), F.col("sketch").alias("y"))
    first = staged(met.where("rep <> hub")
                   .select(F.least("rep", "hub").alias("a"), F.greatest("rep", "hub").alias("b")).distinct()
                   .join(left, "a").join(right, "b").where(_may_link("x", "y", percent)).select("a", "b"),
                   "near-pairs")
    links = _links(first, docs, width, percent)
    groups = smallest_reachable(links)

    placed = (met.where("members > 2").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
              .withColumn("component", F.coalesce("component", "rep")))
    mixed = staged(placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).cast("int").alias("blocks"))
                   .where("low < high").select("bucket", "blocks"), "near-mixed")
    open_members = staged(placed.join(mixed, "bucket").select("bucket", "blocks", "rep", "component")
                          .join(reps.select("rep", "sketch"), "rep"), "near-open")
    # Texts on one template share buckets without being near-equal.  A large bucket is compared block by
    # block: each member meets every block of the other side once, so no task holds a whole bucket.
    own, others = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    one = open_members.select("bucket", own.alias("row"), others.alias("column"),
                              F.col("rep").alias("a"), F.col("component").alias("ca"), F.col("sketch").alias("x"))
    two = open_members.select("bucket", others.alias("row"), own.alias("column"),
                              F.col("rep").alias("b"), F.col("component").alias("cb"), F.col("sketch").alias("y"))
    second = staged(one.join(two, ["bucket", "row", "column"]).where((F.col("a") < F.col("b")) & (F.col("ca") != F.col("cb"))
                                                                     & _may_link("x", "y", percent))
                    .select("a", "b").distinct().join(first, ["a", "b"], "left_anti"), "near-more-pairs")
    if not second.isEmpty():
        groups = smallest_reachable(links.unionByName(_links(second, docs, width, percent)))

    owners = staged(classes.join(groups.withColumnRenamed("node", "rep"), "rep", "left")
                    .select("set_key", F.coalesce("component", "rep").alias("component_id")), "near-owners")
    return (signed.select("doc_id", "n_shingles", "set_key").join(owners, "set_key", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
