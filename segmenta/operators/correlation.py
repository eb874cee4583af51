"""Pearson correlations of many columns from one pass over the rows.

Each task reduces its rows to one matrix of co-moments: for every pair of columns
the count, means and sums of squares and products over the rows where both have
a value.  Such matrices merge exactly (Chan, Golub and LeVeque, 1983), so a
table of any size sends a few numbers per task and pair.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIELDS = ["n", "ma", "mb", "aa", "bb", "ab"]


def _co_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's co-moments, gathered around the first value of each column so that constant columns give exactly 0."""
    sums, pivot = None, None
    for batch in batches:
        present = np.column_stack([~c.is_null().to_numpy(zero_copy_only=False) for c in batch.columns])
        x = np.column_stack([c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in batch.columns])
        unclear = np.isnan(x)
        if sums is None:
            sums, pivot = np.zeros((5, x.shape[1], x.shape[1])), np.full(x.shape[1], np.nan)
        usable = present & ~unclear
        for at in np.flatnonzero(np.isnan(pivot) & usable.any(0)):
            pivot[at] = x[usable[:, at].argmax(), at]
        x = np.where(usable, x - np.where(np.isnan(pivot), 0.0, pivot), 0.0)
        held = present.astype(float)
        sums += [held.T @ held, x.T @ held, (x * x).T @ held, x.T @ x, unclear.T.astype(float) @ held]
    if sums is None:
        return
    n, a, squares, products, unclear = sums
    a_pairs, b_pairs = np.triu_indices(len(n))
    n, one, other = n[a_pairs, b_pairs], a[a_pairs, b_pairs], a[b_pairs, a_pairs]
    unclear = (unclear + unclear.T)[a_pairs, b_pairs] > 0
    each, base = np.maximum(n, 1), np.nan_to_num(pivot)
    moments = [n, base[a_pairs] + one / each, base[b_pairs] + other / each,
               squares[a_pairs, b_pairs] - one * one / each, squares[b_pairs, a_pairs] - other * other / each,
               np.where(unclear, np.nan, products[a_pairs, b_pairs] - one * other / each)]
    yield pa.RecordBatch.from_arrays([pa.array(a_pairs.astype(np.int32)), pa.array(b_pairs.astype(np.int32)), *map(pa.array, moments)],
                                     names=["a", "b", *_FIELDS])


def _merged(x: Column, y: Column) -> Column:
    """The co-moments of two sets of rows together."""
    n = x["n"] + y["n"]
    share = F.when(n > 0, y["n"] / n).otherwise(0.0)
    da, db, both = y["ma"] - x["ma"], y["mb"] - x["mb"], x["n"] * share
    # The means of a side without rows say nothing.
    first = lambda one, other, step: F.when(x["n"] == 0, other).otherwise(one + step * share)
    return F.struct(n.alias("n"), first(x["ma"], y["ma"], da).alias("ma"), first(x["mb"], y["mb"], db).alias("mb"),
                    (x["aa"] + y["aa"] + da * da * both).alias("aa"), (x["bb"] + y["bb"] + db * db * both).alias("bb"),
                    (x["ab"] + y["ab"] + da * db * both).alias("ab"))


def corr_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long-form correlation matrix (col_a, col_b, corr), diagonal included.

    Each pair counts the rows where both columns have a value.  The correlation is
    null for fewer than two of them or where a column does not vary there.
    """
    schema = "a int, b int, " + ", ".join(f"{f} double" for f in _FIELDS)
    parts = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInArrow(_co_moments, schema)
    none = F.struct(*[F.lit(0.0).alias(f) for f in _FIELDS])
    whole = parts.groupBy("a", "b").agg(F.aggregate(F.collect_list(F.struct(*_FIELDS)), none, _merged).alias("m"))
    spread = F.sqrt(F.col("m.aa") * F.col("m.bb"))
    known = whole.select("a", "b", F.when((F.col("m.n") >= 2) & (spread > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("m.ab") / spread))).alias("corr"))
    names = F.array(*[F.lit(c) for c in cols])
    pairs = df.sparkSession.range(len(cols) ** 2).select((F.col("id") % len(cols)).cast("int").alias("i"), F.floor(F.col("id") / len(cols)).cast("int").alias("j"))
    return (pairs.join(known, (F.least("i", "j") == known.a) & (F.greatest("i", "j") == known.b), "left")
            .select(names[F.col("i")].alias("col_a"), names[F.col("j")].alias("col_b"),
                    F.when(F.col("i") != F.col("j"), F.col("corr")).when(F.col("corr").isNotNull(), 1.0).alias("corr")))
