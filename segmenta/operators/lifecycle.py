"""Customers over time: segments under one stored model, yearly snapshots, and who orders again."""
from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmenta.functions.values import days_between, elapsed_days, money_total, parse_timestamp, sales_amount, timestamp_literal
from segmenta.operators import kmeans
from segmenta.operators.features import FEATURES, RFM
from segmenta.operators.profile import moments
from segmenta.operators.rfm import KEY, rfm
from segmenta.session import cut_lineage, staged_table

MODEL = "cluster int, centre array<double>, means array<double>, deviations array<double>"


@dataclass(frozen=True)
class SegmentModel:
    """Centres in scaled space, and the means and deviations that scale RFM values for them."""

    centres: np.ndarray
    means: list[float]
    deviations: list[float]

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, [float(v) for v in c], self.means, self.deviations) for i, c in enumerate(self.centres)]
        spark.createDataFrame(rows, MODEL).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> SegmentModel:
        rows = spark.read.schema(MODEL).parquet(path).orderBy("cluster").collect()
        return SegmentModel(np.array([r.centre for r in rows]), *((rows[0].means, rows[0].deviations) if rows else ([], [])))

    def scaled(self) -> list[Column]:
        """The scaled RFM columns; a value that was constant in the fit becomes 0."""
        return [((F.col(c) - F.lit(m)) / F.lit(d) if d else F.lit(0.0)).alias(z)
                for c, z, m, d in zip(RFM, FEATURES, self.means, self.deviations)]

    def assign(self, table: DataFrame, name: str = "cluster") -> DataFrame:
        """``table`` with the nearest centre's number; null without a recency, or if the fit saw no customer."""
        if not len(self.centres):
            return table.withColumn(name, F.lit(None).cast("int"))
        near = F.when(F.col("recency").isNotNull(), kmeans.nearest(FEATURES, self.centres)).cast("int")
        return table.select("*", *self.scaled()).withColumn(name, near).drop(*FEATURES)


def fit_segments(table: DataFrame, k: int = 4, seed: int = 42) -> SegmentModel:
    """k-means segments of the customers in an RFM table that have a recency."""
    points = table.where(F.col("recency").isNotNull())
    stats = moments(points, RFM)
    if not stats["recency"]["n"]:
        return SegmentModel(np.zeros((0, len(RFM))), [], [])
    scale = SegmentModel(np.zeros((0, len(RFM))), [float(stats[c]["mean"]) for c in RFM],
                         [float((stats[c]["ss"] / stats[c]["n"]) ** 0.5) for c in RFM])
    scaled = cut_lineage(points.select(KEY, *scale.scaled()))
    return SegmentModel(kmeans.fit_kmeans(scaled, KEY, FEATURES, [k], seed)[k], scale.means, scale.deviations)


def updated_segments(known: DataFrame, arrived: DataFrame, model: SegmentModel) -> DataFrame:
    """Bring an RFM table up to date with new sales rows and place its customers anew, without refitting.

    Only the new sales rows are read: the latest order is the smaller recency,
    and counts and totals add up.  ``previous_cluster`` is the segment before.
    """
    before = model.assign(known, "previous_cluster")
    added = rfm(arrived).withColumn("previous_cluster", F.lit(None).cast("int"))
    merged = before.unionByName(added).groupBy(KEY).agg(
        F.min("recency").alias("recency"), F.sum("frequency").alias("frequency"),
        money_total("monetary").alias("monetary"), F.max("previous_cluster").alias("previous_cluster"))
    return model.assign(merged)


def yearly_rfm(sales: DataFrame, first: int, last: int) -> DataFrame:
    """RFM of every customer on 1 January of each year, from the orders before that day.

    Sales are first reduced to one row per customer and year, and only those
    few rows are repeated for the later snapshots that include them.
    """
    snapshot = F.greatest(F.year("_ts") + 1, F.lit(first))
    yearly = (sales.where(F.col(KEY).isNotNull())
              .select(KEY, parse_timestamp("order_date").alias("_ts"), "order_id", sales_amount("sales").alias("_amount"))
              .withColumn("_from", snapshot).where(F.col("_ts").isNotNull() & (F.col("_from") <= last))
              .groupBy(KEY, "_from").agg(F.max("_ts").alias("_last"), F.count("order_id").alias("_n"), money_total("_amount").alias("_money")))
    zero = F.lit(0)
    return (yearly.withColumn("_year", F.explode(F.sequence("_from", F.lit(last))))
            .groupBy(KEY, "_year").agg(F.max("_last").alias("_last"), F.sum("_n").alias("frequency"), money_total("_money").alias("monetary"))
            .select(F.make_date("_year", F.lit(1), F.lit(1)).alias("as_of"), KEY,
                    days_between("_last", F.make_timestamp_ntz("_year", F.lit(1), F.lit(1), zero, zero, zero)).alias("recency"),
                    "frequency", "monetary"))


def segment_history(sales: DataFrame, first: int = 2020, last: int = 2025, k: int = 4, seed: int = 42) -> DataFrame:
    """Each customer's segment in every yearly snapshot, under the model of the last one."""
    snapshots = staged_table(yearly_rfm(sales, first, last), "yearly-rfm")
    model = fit_segments(snapshots.where(F.year("as_of") == last), k, seed)
    # A customer is in every snapshot after its first, so the row before is the year before.
    earlier = F.lag("cluster").over(Window.partitionBy(KEY).orderBy("as_of"))
    return model.assign(snapshots).withColumn("previous_cluster", earlier)


def _state_at(cutoff: dt.datetime, days: int, prefix: str) -> list[Column]:
    """Aggregates: RFM from the orders before ``cutoff``, and whether one follows within ``days``."""
    start, end = timestamp_literal(cutoff), timestamp_literal(cutoff + dt.timedelta(days=days))
    before = F.col("_ts") < start
    return [elapsed_days(F.max(F.when(before, F.col("_ts"))), cutoff).alias(f"{prefix}recency"),
            F.count(F.when(before, F.col("order_id"))).alias(f"{prefix}frequency"),
            money_total(F.when(before, F.col("_amount"))).alias(f"{prefix}monetary"),
            F.coalesce(F.bool_or((F.col("_ts") >= start) & (F.col("_ts") < end)), F.lit(False)).alias(f"{prefix}reordered")]


def _signals(prefix: str = "") -> list[Column]:
    """What the forecast weighs: RFM on a log scale, since their effects level off."""
    recency, frequency, monetary = (F.col(prefix + c).cast("double") for c in RFM)
    return [F.log1p(recency).alias("s0"), F.log1p(frequency).alias("s1"), (F.signum(monetary) * F.log1p(F.abs(monetary))).alias("s2"),
            (F.log1p(recency) * F.log1p(frequency)).alias("s3")]


def reorder_forecast(sales: DataFrame, cutoff: dt.datetime = dt.datetime(2024, 10, 3), days: int = 90) -> DataFrame:
    """Chance that each customer with an order before ``cutoff`` orders again within ``days``, and whether it did.

    Logistic regression learns from the state ``days`` before the cutoff and what
    followed until the cutoff, so later orders change no forecast.  If all or none
    of those customers ordered again, everyone gets their smoothed share.
    """
    typed = (sales.where(F.col(KEY).isNotNull())
             .select(KEY, parse_timestamp("order_date").alias("_ts"), "order_id", sales_amount("sales").alias("_amount"))
             .where(F.col("_ts").isNotNull()))
    states = staged_table(typed.groupBy(KEY).agg(*_state_at(cutoff - dt.timedelta(days=days), days, "past_"), *_state_at(cutoff, days, "")),
                          "reorder-states")
    past = states.where("past_recency is not null").select(*_signals("past_"), F.col("past_reordered").cast("double").alias("label"))
    n, again = past.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < again < n:
        names = ["s0", "s1", "s2", "s3"]
        fit = LogisticRegression(regParam=1e-3).fit(VectorAssembler(inputCols=names, outputCol="features").transform(past))
        score = sum((F.col(c) * F.lit(float(w)) for c, w in zip(names, fit.coefficients)), F.lit(float(fit.intercept)))
        chance = 1 / (1 + F.exp(-score))
    else:
        chance = F.lit((again + 1) / (n + 2))
    bounded = F.greatest(F.least(chance, F.lit(1 - 1e-9)), F.lit(1e-9))
    return (states.where("recency is not null").select("*", *_signals())
            .select(KEY, *RFM, "reordered", bounded.alias("probability")))
