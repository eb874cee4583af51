"""Groups of documents with close SimHash fingerprints, compared at the anchors of a covering code.

A fingerprint has 64 bits: bit i is 1 if it is set in more than half of the
XXH64 hashes of the text's word runs.  Two fingerprints are linked when they
differ in at most three bits, and a group is everything reachable over links.

1. Documents with one fingerprint count once, so copies never meet in a join.
2. Of two linked fingerprints, one half of 32 bits differs in at most one bit.
   The anchors of a half are the words of the Hamming code of length 31.  It
   covers every pattern within distance 1, so the half of one fingerprint has an
   anchor at distance 1 at most, and that of the other lies within 1 + 1 = 2 of
   the same anchor.
3. So each fingerprint asks at its nearest anchor and is copied to all anchors
   within distance 2 (16 a half), and each anchor compares who asks with who is there.
4. A crowded anchor is cut into blocks, and pairs of blocks are compared in tasks of their own.
   Only a spanning forest of the links leaves a task, so dense groups stay small.
"""
from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.components import smallest_reachable
from segmenta.llm.staging import staged

SEED = 42
APART = 3
BLOCK = 4096  # fingerprints that one task compares with as many others at one anchor
SIZED_BY = 16  # crowded anchors are recognised by every sixteenth fingerprint; this decides only how work is split
PIECE = 1 << 20  # bytes of a text whose words are held at a time
_GAP = re.compile(rb"[\x20\x09-\x0D]")

_LENGTH = 31
_CHECKS = [sum(1 << i for i in range(_LENGTH) if (i + 1) >> j & 1) for j in range(5)]


def _flips() -> np.ndarray:
    """For each syndrome, the bits to flip for every code word within distance 2, the nearest first."""
    table = np.full((_LENGTH + 1, 16), -1, dtype=np.int64)
    table[0, 0] = 0  # a code word has no other one within distance 2
    for s in range(1, _LENGTH + 1):
        pairs = [(i, i ^ s) for i in range(1, _LENGTH + 1) if i != s and i < i ^ s]
        table[s] = [1 << s - 1] + [(1 << a - 1) | (1 << b - 1) for a, b in pairs]
    return table


_FLIPS = _flips()


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text with A-Z lower-cased, a piece of the text at a time."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + PIECE)
        end = gap.start() if gap else len(text)
        yield text[at:end].lower().split()
        at = end


def fingerprint(text: bytes, width: int = 3) -> np.uint64:
    """The SimHash of all runs of ``width`` words; a shorter text is one run, one without words gives 0."""
    ones, runs, held = np.zeros(64, np.int64), 0, []

    def count(hashes: np.ndarray) -> None:
        nonlocal ones, runs
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
        runs += len(hashes)

    for words in _words(text):
        held += words
        if len(held) >= width:
            joined = map(b" ".join, zip(*(held[i:] for i in range(width))))
            count(np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in joined), np.uint64, len(held) - width + 1))
            held = held[len(held) - width + 1:]
    if not runs and held:
        count(np.array([xxhash.xxh64_intdigest(b" ".join(held), SEED)], np.uint64))
    return np.packbits(2 * ones > runs, bitorder="little").view(np.uint64)[0]


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", width) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])
    return run


def anchors(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, anchor, asks): where each fingerprint is copied to, and its nearest anchors, at which it asks."""
    rows, found, asks = [], [], []
    for half in (0, 1):
        bits = (fingerprints >> np.uint64(32 * half)).astype(np.int64) & (1 << _LENGTH) - 1
        syndrome = sum((np.bitwise_count(bits & check).astype(np.int64) & 1) << j for j, check in enumerate(_CHECKS))
        flips = _FLIPS[syndrome]
        row, nth = np.nonzero(flips >= 0)
        at = (bits[:, None] ^ flips)[row, nth] | half << _LENGTH
        nearest = nth == 0
        rows += [row, row[nearest]]
        found += [at, at[nearest]]
        asks += [np.zeros(len(at), bool), np.ones(int(nearest.sum()), bool)]
    return np.concatenate(rows), np.concatenate(found), np.concatenate(asks)


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held = batch.column("fingerprint").to_numpy()
        row, anchor, asks = anchors(held.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(held[row]), pa.array(asks)], names=["anchor", "fingerprint", "asks"])


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each of n nodes to the smallest one it reaches over (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        for end in (root[a], root[b], a, b):
            np.minimum.at(after, end, low)
        after = after[after]
        if (after == root).all():
            linked = np.flatnonzero(root != np.arange(n))
            return linked, root[linked]
        root = after


def _compared(held: np.ndarray, asks: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between who asks and who is there; each group lies together, who asks first, and ends before ``ends``."""
    here = np.flatnonzero(asks)
    away = np.searchsorted(np.cumsum(~asks), np.cumsum(~asks)[here] + 1)  # the first one after those who ask
    one, other, found = [], [], 0
    while True:
        inside = away < ends[here]
        here, away = here[inside], away[inside]
        if not len(here):
            break
        close = (np.bitwise_count(held[here] ^ held[away]) <= APART) & (held[here] != held[away])
        one.append(here[close])
        other.append(away[close])
        found += int(close.sum())
        if found > 1 << 20:
            a, b = _forest(len(held), np.concatenate(one), np.concatenate(other))
            one, other, found = [a], [b], 0
        away = away + 1
    if not one:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return _forest(len(held), np.concatenate(one), np.concatenate(other))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links found in rows sorted by anchor and block pair, those who ask first; a group may span batches."""
    def links(table: pa.Table) -> pa.RecordBatch:
        anchor, pair = table.column("anchor").to_numpy(), table.column("pair").to_numpy()
        held = table.column("fingerprint").to_numpy()
        last = np.flatnonzero(np.append((anchor[1:] != anchor[:-1]) | (pair[1:] != pair[:-1]), True))
        ends = np.repeat(last + 1, np.diff(last, prepend=-1))
        a, b = _compared(held.view(np.uint64), table.column("asks").to_numpy(), ends)
        return pa.RecordBatch.from_arrays([pa.array(held[a]), pa.array(held[b])], names=["a", "b"])

    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        anchor, pair = waiting.column("anchor").to_numpy(), waiting.column("pair").to_numpy()
        open_rows = np.flatnonzero((anchor != anchor[-1]) | (pair != pair[-1]))
        done = int(open_rows[-1]) + 1 if len(open_rows) else 0
        if done:
            yield links(waiting.slice(0, done))
            waiting = waiting.slice(done)
    if waiting is not None:
        yield links(waiting)


def _links(distinct: DataFrame, block: int) -> DataFrame:
    """(a, b): links that join all fingerprints of a group."""
    shape = "anchor bigint, fingerprint bigint, asks boolean"
    sample = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(SIZED_BY)) == 0).mapInArrow(_placed, shape)
    crowded = staged(sample.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) * SIZED_BY / F.lit(block)).cast("int").alias("parts"))
                     .where("parts > 1"), "simhash-crowded")
    placed = (distinct.mapInArrow(_placed, shape).join(crowded, "anchor", "left")
              .withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("own", F.pmod(F.hash("fingerprint"), "parts")))
    # Who asks in block i meets who is there in block j in the pair i * parts + j.
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.when(F.col("asks"), F.col("own") * F.col("parts") + k)
                        .otherwise(k * F.col("parts") + F.col("own")))
    dealt = placed.select("anchor", F.explode(pairs).alias("pair"), "fingerprint", "asks")
    return (dealt.repartition("anchor", "pair").sortWithinPartitions("anchor", "pair", F.desc("asks"))
            .mapInArrow(_linked, "a bigint, b bigint"))


def simhash_groups(docs: DataFrame, width: int = 3, block: int = BLOCK) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by SimHash fingerprints that differ in at most three bits.

    Returns one row per input row: ``doc_id, fingerprint`` (16 lowercase hex
    digits) and ``component_id``, the smallest doc_id reachable over links.  A
    null, empty or blank text has fingerprint 0 and is linked like any other.
    Rows that repeat a doc_id are fingerprinted each.  A null doc_id is never a
    component_id; rows whose group has no other doc_id get null.  Other columns
    are ignored.
    """
    marked = staged(docs.select("doc_id", "text").mapInArrow(_fingerprints(width), "doc_id bigint, fingerprint bigint"), "simhash")
    distinct = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    groups = smallest_reachable(staged(_links(distinct.select("fingerprint"), block).distinct(), "simhash-links"))
    placed = staged(distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "simhash-placed")
    owners = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    owned = staged(placed.join(owners, "component").select("fingerprint", "component_id"), "simhash-owners")
    return marked.join(owned, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
