"""A silver RFM table kept current while bronze rows arrive.

The stream aggregates per customer (latest order time, rows with an order
id, exact decimal sales total) in Spark's state store, which the
checkpoint keeps across restarts.  Each micro-batch emits only the changed
customers (update mode) and upserts them.

The table is cut into hash buckets, each with two slots.  A batch rewrites only
the buckets of its customers, each into the slot that is not current, and then
names the current slots in a one-row table, which also has two turns.  So a
batch costs as much as the buckets it touches, at most two versions of a bucket
are kept, and a stop at any moment leaves the last finished state whole.  A
replayed batch starts from the state before it, so no row counts twice.  Late
rows are ordinary rows here: no watermark, nothing is dropped.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.values import (AS_OF_DEFAULT, elapsed_days, money_total,
                                       parse_timestamp, sales_amount)
from segmenta.session import work_path

KEY = "customer_id"


BUCKETS = 64  # of a new table; an existing one keeps its number
ROWS = f"{KEY} string, recency bigint, frequency bigint, monetary double, bucket int, slot int"


def _current_slots(spark: SparkSession, table: str, before: int | None = None) -> list[int] | None:
    """The current slot of each bucket, after the last batch or the last one ``before`` a batch."""
    turns = spark.read.schema("batch bigint, slots array<int>, turn int").parquet(f"{table}/current")
    if before is not None:
        turns = turns.where(F.col("batch") < before)
    last = turns.orderBy(F.desc("batch")).first()
    return last.slots if last else None


def _rows(spark: SparkSession, table: str, slots: list[int]) -> DataFrame:
    current = F.element_at(F.array(*[F.lit(s) for s in slots]), F.col("bucket") + 1)
    return spark.read.schema(ROWS).parquet(f"{table}/rows").where(F.col("slot") == current)


def _replace(df: DataFrame, path: str, *parts: str) -> None:
    """Write ``df``, replacing only the partitions that it holds."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def _upsert(table: str, as_of: dt.datetime, buckets: int):
    def run(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        slots = (_current_slots(spark, table, batch_id) if batch_id else None) or [0] * buckets
        rows = changed.select(KEY, elapsed_days("_last", as_of).alias("recency"),
                              F.col("frequency").cast("bigint").alias("frequency"),
                              F.col("_money").alias("monetary"),
                              F.pmod(F.xxhash64(KEY), F.lit(len(slots))).cast("int").alias("bucket")).persist()
        touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
        merged = rows
        if batch_id:
            held = _rows(spark, table, slots).where(F.col("bucket").isin(touched)).drop("slot")
            merged = held.join(rows.select(KEY), KEY, "left_anti").unionByName(rows)
        slots = [1 - s if b in touched else s for b, s in enumerate(slots)]
        slot = F.element_at(F.array(*[F.lit(s) for s in slots]), F.col("bucket") + 1)
        _replace(merged.withColumn("slot", slot).repartition("bucket"), f"{table}/rows", "bucket", "slot")
        _replace(spark.createDataFrame([(batch_id, slots, batch_id % 2)], "batch bigint, slots array<int>, turn int"),
                 f"{table}/current", "turn")
        rows.unpersist()
    return run


def start_silver_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        as_of: dt.datetime = AS_OF_DEFAULT, files_per_trigger: int | None = None, buckets: int = BUCKETS):
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.parquet(source).where(F.col(KEY).isNotNull())
    totals = (rows.select(KEY, parse_timestamp("order_date").alias("_ts"), "order_id",
                          sales_amount("sales").alias("_amount"))
              .groupBy(KEY)
              .agg(F.max("_ts").alias("_last"), F.count("order_id").alias("frequency"),
                   money_total("_amount").alias("_money")))
    return (totals.writeStream.outputMode("update").foreachBatch(_upsert(table, as_of, buckets))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_silver(spark: SparkSession, table: str) -> DataFrame:
    return _rows(spark, table, _current_slots(spark, table)).drop("bucket", "slot")


def stream_sales_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Run the silver stream over all sales rows; return the current silver table."""
    root = work_path(spark, "silver_stream")
    # A pattern, since a stream takes no plain path of a table stored as one file.
    query = start_silver_stream(spark, f"{folder}/order_rows.parque[t]", f"{root}/silver",
                                f"{root}/checkpoint")
    query.awaitTermination()
    return read_silver(spark, f"{root}/silver")
