"""Exact ranks, quantile scores and medians without sending a group to one task.

A window ``rank() OVER (PARTITION BY g ORDER BY v)`` moves every row of a
group into one task, so a segment holding a third of all customers would
sit on one executor (and a window with no partition key moves the whole
table there).  Instead:

1. rows are reduced to distinct ``(group, value)`` pairs with their counts
   (partial aggregation, so a hot value costs only its map-side combine);
2. the pairs are range-partitioned on ``(group, value)`` and materialised,
   so the range bounds are fixed once;
3. each slice gets running counts from a window keyed by ``(slice, group)``,
   which never holds more than one range slice;
4. counts carried across slices come from a table with one row per
   ``(slice, group)`` pair that occurs: at most slices + groups rows.

Every result is exact, whatever the skew.
"""
from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.session import cut_lineage


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    if not cols:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def value_ranks(df: DataFrame, value: str, groups: list[str] | None = None,
                partitions: int | None = None, weight: str | None = None) -> DataFrame:
    """Distinct ``(groups..., value)`` with their row ``count``, ``below`` and ``n``.

    ``below`` is the number of rows of the same group with a smaller value
    (so ``below + 1`` is the SQL ``rank()``); ``n`` is the group's number of
    rows with a value.  Rows whose value is null are left out.  With
    ``weight``, each row counts as that many rows.
    """
    groups = list(groups or [])
    keys = [*groups, value]
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys)
              .agg((F.sum(weight) if weight else F.count(F.lit(1))).cast("bigint").alias("count")))
    ranged = cut_lineage(counts.repartitionByRange(max(1, n_parts), *keys)
                         .withColumn("_slice", F.spark_partition_id()))

    earlier_in_slice = (Window.partitionBy("_slice", *groups).orderBy(value)
                        .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn(
        "_local", F.coalesce(F.sum("count").over(earlier_in_slice), F.lit(0)))

    per_slice = ranged.groupBy("_slice", *groups).agg(F.sum("count").alias("_t"))
    earlier_slices = (Window.partitionBy(*groups).orderBy("_slice")
                      .rowsBetween(Window.unboundedPreceding, -1))
    whole_group = Window.partitionBy(*groups)
    offsets = per_slice.select(
        "_slice", *groups,
        F.coalesce(F.sum("_t").over(earlier_slices), F.lit(0)).alias("_offset"),
        F.sum("_t").over(whole_group).alias("n"))

    o = offsets.alias("o")
    joined = local.join(o, _null_safe_on(local, o, ["_slice", *groups]))
    return joined.select(*[local[c] for c in keys], local["count"],
                         (local["_local"] + o["_offset"]).cast("bigint").alias("below"),
                         o["n"].cast("bigint"))


def quantile_scores(df: DataFrame, columns: dict[str, tuple[str, bool]],
                    buckets: int = 5) -> DataFrame:
    """Add a rank-based bucket score for each column: 1 + (buckets * below) div n.

    ``columns`` maps a value column to ``(score name, descending)``.  Equal
    values always share a score; with ``descending`` the smallest values
    score ``buckets``; null values score null.  All columns are ranked in one
    pass.  Because a score only grows with the value, it is fixed by at most
    ``buckets - 1`` cut values per column: those (a few numbers) are
    collected and applied as literals, so no row is joined or shuffled again
    and a value shared by a large share of the rows causes no skew.
    """
    names = list(columns)
    stacked = (df.select(*[F.col(c).cast("double").alias(c) for c in names])
               .unpivot([], names, "_metric", "_value"))
    ranks = value_ranks(stacked, "_value", ["_metric"])
    cuts = ranks.groupBy("_metric").agg(*[
        F.min(F.when(F.lit(buckets) * F.col("below") >= F.lit(j) * F.col("n"),
                     F.col("_value"))).alias(f"_cut{j}")
        for j in range(1, buckets)])
    found = {r["_metric"]: [r[f"_cut{j}"] for j in range(1, buckets)] for r in cuts.collect()}
    out = []
    for c, (name, descending) in columns.items():
        v = F.col(c).cast("double")
        score = F.lit(1)
        for cut in found.get(c, []):
            if cut is not None:
                score = score + F.when(v >= F.lit(cut), 1).otherwise(0)
        if descending:
            score = F.lit(buckets + 1) - score
        out.append(F.when(v.isNotNull(), score).cast("int").alias(name))
    return df.select("*", *out)


def quantile_score(df: DataFrame, value: str, name: str, buckets: int = 5,
                   descending: bool = False) -> DataFrame:
    """One-column form of :func:`quantile_scores`."""
    return quantile_scores(df, {value: (name, descending)}, buckets)


def group_medians(df: DataFrame, value: str, groups: list[str], name: str) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values when even)."""
    ranks = value_ranks(df, value, groups)
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1

    def holds(position):
        return (F.col("below") < position) & (position <= F.col("below") + F.col("count"))

    return (ranks.where(holds(lo) | holds(hi))
            .groupBy(*groups)
            .agg(((F.max(F.when(holds(lo), F.col(value))) +
                   F.max(F.when(holds(hi), F.col(value)))) / 2).alias(name)))


def group_quantiles(df: DataFrame, value: str, groups: list[str], probs: dict[str, float],
                    weight: str | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group, one column per entry of ``probs``.

    Interpolates linearly between the values at 0-based positions
    floor(p * (n - 1)) and ceil(p * (n - 1)), as Spark's ``percentile`` does,
    but without holding a group's values in one task.
    """
    ranks = value_ranks(df, value, groups, weight=weight)

    def holds(position):
        return (F.col("below") <= position) & (position < F.col("below") + F.col("count"))

    wanted, parts = None, []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        near = holds(lo) | holds(hi)
        wanted = near if wanted is None else wanted | near
        parts += [F.max(F.when(holds(lo), F.col(value))).alias(f"_{name}_lo"),
                  F.max(F.when(holds(hi), F.col(value))).alias(f"_{name}_hi"),
                  F.max(pos).alias(f"_{name}_pos")]
    found = ranks.where(wanted).groupBy(*groups).agg(*parts)
    out = []
    for name in probs:
        v_lo, v_hi, pos = (F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_pos"))
        lo, hi = F.floor(pos), F.ceil(pos)
        blended = (hi - pos) * v_lo + (pos - lo) * v_hi
        out.append(F.when((lo == hi) | (v_lo == v_hi), v_lo).otherwise(blended).alias(name))
    return found.select(*groups, *out)
