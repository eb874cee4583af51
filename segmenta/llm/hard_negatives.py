"""Hard negatives for contrastive training, from exact integer scores of embeddings.

A component x counts as floor(256 x), and a score is the inner product of two
such vectors.  Scores are exact: the matrices are multiplied modulo several
primes below 1024, where every sum of 64 products stays below 2**24 and so is
exact in float32, and the Chinese remainder theorem gives back the signed score.
The longest vector bounds all scores and decides how many primes that takes.

All vectors are compared with all anchors in pairs of bounded blocks.  A first
pass finds each anchor's positives, a second one its negatives below them.  Each
pair of blocks keeps only the rows that can still be among the best, and windows
over those select the final ones.
"""
from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmenta.llm.staging import staged
from segmenta.operators.blocks import paired_sides

LEVELS = 256
PRIMES = (1021, 1019, 1013, 1009, 997)
TERMS = 64  # products of residues up to 510 in size that add up exactly in float32
LARGEST = 1 << 46  # scores up to this size leave room for a row number in 64 bits
ROW_BITS = 16
BLOCK = 8192
_SLICE = 64  # anchors scored at a time
_NONE = np.int64(-1 << 63)


def _rest(x: np.ndarray, prime: int) -> np.ndarray:
    return x - x // prime * prime


def exact_products(left: np.ndarray, right: np.ndarray, largest: int) -> np.ndarray:
    """``left @ right.T`` of integer matrices, exact if no product exceeds ``largest`` in size."""
    total, modulus = np.zeros((len(left), len(right)), np.int64), 1
    for prime in PRIMES:
        if modulus > 2 * largest:
            break
        a, b = (((_rest(m + prime // 2, prime)) - prime // 2).astype(np.float32) for m in (left, right))
        part = np.zeros(total.shape, np.int64)
        for at in range(0, left.shape[1], TERMS):
            part += (a[:, at:at + TERMS] @ b[:, at:at + TERMS].T).astype(np.int64)
        # The one number below modulus * prime that has both the old and the new remainder.
        total += modulus * _rest(_rest(part - total, prime) * pow(modulus, -1, prime), prime)
        modulus *= prime
    return np.where(total > modulus // 2, total - modulus, total)


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """The vectors of a column; one with fewer than ``size`` components ends in zeros."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _ranked(anchors: pa.Table, rows: pa.Table, size: int, largest: int, same_label: bool):
    """For some anchors and rows at a time: the anchors' places, the rows' ids, and sorted keys of score and row."""
    ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
    order = np.argsort(ids)
    vectors, asking = _matrix(rows.column("vector"), size)[order], _matrix(anchors.column("vector"), size)
    ids, labels = ids[order], labels[order]
    own, own_label = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
    for low in range(0, len(ids), 1 << ROW_BITS):
        some = slice(low, low + (1 << ROW_BITS))
        backwards = (1 << ROW_BITS) - 1 - np.arange(len(ids[some]))  # of equal scores the smaller id comes first
        for at in range(0, len(own), _SLICE):
            part = slice(at, at + _SLICE)
            keys = (exact_products(asking[part], vectors[some], largest) << ROW_BITS) + backwards
            fits = (labels[some] == own_label[part, None]) == same_label
            keys[~fits | (ids[some] == own[part, None])] = _NONE
            keys.sort(axis=1)
            yield range(at, at + len(keys)), ids[some], keys


def _score_and_id(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> ROW_BITS, ids[(1 << ROW_BITS) - 1 - (keys & (1 << ROW_BITS) - 1)]


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0, np.int64)] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)


def _positives(count: int, size: int, largest: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        own, out = anchors.column("vec_id").to_numpy(), []
        for places, ids, keys in _ranked(anchors, rows, size, largest, True):
            best = keys[:, -count:]
            at, nth = np.nonzero(best != _NONE)
            score, found = _score_and_id(best[at, nth], ids)
            out.append((own[places.start + at], found, score))
        return _table(out, ["anchor_id", "positive_id", "positive_score"])
    return run


def _negatives(count: int, window: tuple[int, int], size: int, largest: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        own, found = anchors.column("vec_id").to_numpy(), anchors.column("found").to_pylist()
        out = []
        for places, ids, keys in _ranked(anchors, rows, size, largest, False):
            for place, row in zip(places, keys):
                scores = np.array([p["positive_score"] for p in found[place]], np.int64)
                least, most = -(-window[0] * scores // 100), window[1] * scores // 100
                starts = np.searchsorted(row, least << ROW_BITS)
                ends = np.searchsorted(row, most + 1 << ROW_BITS)
                for positive, start, end in zip(found[place], starts, ends):
                    chosen = row[max(start, end - count):end]
                    if len(chosen):
                        score, negative = _score_and_id(chosen, ids)
                        each = np.ones(len(chosen), np.int64)
                        out.append((each * own[place], each * positive["positive_id"], each * positive["positive_score"], negative, score))
        return _table(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return run


def _whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, with integer components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * LEVELS))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    return (usable.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
            .agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector"))).alias("row")).select("vec_id", "row.*"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), block: int = BLOCK) -> DataFrame:
    """Negatives that score close below an anchor's positives.

    ``vectors`` has vec_id, embedding (an array of numbers) and label;
    ``is_anchor`` tells from vec_id which rows are anchors.  Higher scores come
    first, ties by smaller vec_id.  An anchor's positives are its first
    ``positives`` other rows with its label.  For each of them the result has the
    first ``negatives`` rows with another label whose score is between
    ``window[0]`` and ``window[1]`` per cent of the positive's:
    ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``.

    Rows with a null vec_id or label, a null vector, or a null or non-finite
    component take no part.  Of rows that share a vec_id the one with the least
    label, then the least vector, counts.  A shorter vector counts as if it ended
    in zeros.  Vectors longer than 32,768 (in Euclidean length) are refused.  Other columns are ignored.
    """
    rows = staged(_whole_vectors(vectors), "negative-vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    known = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_anchor).alias("anchors"),
                     F.max(squares).alias("largest"), F.max(F.size("vector")).alias("size")).first()
    largest, size = int(known["largest"] or 0) + 1, known["size"] or 0
    if largest > LARGEST:
        raise ValueError("a vector is too long for exact scores; scale the vectors down")
    anchors = rows.where(is_anchor)

    def compared(asking: DataFrame, keys: list[str], run: Callable, schema: str) -> DataFrame:
        left, right, _ = paired_sides(asking, rows, "vec_id", known["anchors"], known["rows"], block)
        return left.groupBy(*keys, "_pair").cogroup(right.groupBy(*keys, "_pair")).applyInArrow(run, schema)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = (compared(anchors, ["label"], _positives(positives, size, largest), "anchor_id bigint, positive_id bigint, positive_score bigint")
            .withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= positives))
    found = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))
    asking = staged(anchors.join(found, "vec_id"), "negative-anchors")
    close = compared(asking, [], _negatives(negatives, window, size, largest),
                     "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (close.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
