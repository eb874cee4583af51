"""Sales per order day, kept current while lines, late lines and corrections arrive.

A sales line may be delivered again, and its latest version counts.  The stream
keeps the counting version of every line in its state.  When a better one
arrives it takes the old one back: minus one line and its amount on the old
day, plus one on the new day.  Lines are kept together in groups of
``NEIGHBOURS`` consecutive numbers, which bounds the state of a group and saves
calls.  No watermark drops late lines.  The state lies on the executors' disks
(RocksDB), in as many parts as the first rows need for each to stay small.

Each micro-batch adds its few changes per day to the stored table and writes it
as snapshot ``v=<batch id>``; a one-row pointer names the current snapshot.  A
replayed batch starts from the same state and rewrites the same snapshot, so a
restart neither loses nor repeats a line.
"""
from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import NumericType

from segmenta.functions.values import money_from_parts, money_parts, parse_timestamp, sales_amount
from segmenta.plans.sales_jobs import CLEAN_SALES_SQL
from segmenta.plans.sql_text import money_sum
from segmenta.session import work_path

NEIGHBOURS = 64
PART_LINES = 250_000  # lines that one task sorts and keeps
_STATE = "spark.sql.streaming.stateStore"
_CHANGES = "order_day string, lines bigint, sales double"
_PARTS = ["small", "large", "huge"]

DAILY_SALES_SQL = (f"SELECT CAST(order_ts AS DATE) AS order_day, count(*) AS lines, {money_sum('sales')} AS sales "
                   f"FROM ({CLEAN_SALES_SQL}) WHERE order_ts IS NOT NULL GROUP BY 1")


def _rank(fields: list[str | None], numeric: list[bool]) -> list[tuple]:
    """Orders equally late versions column by column: null least, NaN greatest, text by code point."""
    numbers = [float(f) if n and f is not None else 0.0 for f, n in zip(fields, numeric)]
    return [(f is not None, math.isnan(x), 0.0 if math.isnan(x) else x, "" if n or f is None else f)
            for f, n, x in zip(fields, numeric, numbers)]


def _changes(names: list[str], numeric: list[bool]):
    row_id, loaded_at = names.index("row_id"), names.index("loaded_at")

    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = json.loads(state.get[0]) if state.exists else {}
        before = {}
        for frame in frames:
            for text, day, sales in frame[["fields", "day", "amount"]].itertuples(index=False):
                fields = json.loads(text)
                line, at = fields[row_id], fields[loaded_at]
                new, old = [at, fields, day, None if pd.isna(sales) else sales], held.get(str(line))
                if old and (at, _rank(new[1], numeric) if at == old[0] else []) <= (old[0], _rank(old[1], numeric) if at == old[0] else []):
                    continue
                before.setdefault(str(line), old)
                held[str(line)] = new
        state.update((json.dumps(held),))
        rows = [(old[2], -1, None if old[3] is None else -old[3]) for old in before.values() if old]
        rows += [(held[line][2], 1, held[line][3]) for line in before]
        yield pd.DataFrame([r for r in rows if r[0]], columns=["order_day", "lines", "sales"]).astype({"lines": "int64", "sales": "float64"})
    return run


def _add(table: str):
    def run(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        amount = F.when(~F.isnan("sales"), F.col("sales"))
        days = changes.groupBy(F.col("order_day").cast("date").alias("order_day")).agg(
            F.sum("lines").alias("lines"), *[p.alias(n) for p, n in zip(money_parts(amount), _PARTS)])
        if batch_id > 0:
            days = spark.read.parquet(f"{table}/v={batch_id - 1}").unionByName(days)
        # Each part is added up in a task of its own; only the days, not their sums in the making, meet in one file.
        types = dict(zip(_PARTS, ("decimal(38,18)", "decimal(38,7)", "double")))
        (days.groupBy("order_day").agg(F.sum("lines").alias("lines"), *[F.sum(p).cast(types[p]).alias(p) for p in _PARTS])
         .repartition(1).write.mode("overwrite").parquet(f"{table}/v={batch_id}"))
        spark.createDataFrame([(batch_id,)], "version bigint").write.mode("overwrite").parquet(f"{table}/_current")
    return run


@contextmanager
def _settings(spark: SparkSession, wanted: dict) -> Iterator[None]:
    """Settings for a stream to start with; it keeps them when the session has its own back."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_daily_sales(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_trigger: int | None = None):
    """Start the stream over the sales rows under ``source``; it ends when all of them are taken.

    A stream that starts again keeps the kind and number of state parts that its checkpoint names.
    """
    stored = spark.read.parquet(source)
    schema = stored.schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # All columns are needed to order equally late versions; one text takes less room in the shuffle than an array of them.
    rows = reader.parquet(source).select(
        F.floor(F.col("row_id") / NEIGHBOURS).alias("near"), F.to_json(F.array(*[F.col(c).cast("string") for c in schema.names])).alias("fields"),
        F.to_date(parse_timestamp("order_date")).cast("string").alias("day"), sales_amount("sales").alias("amount"))
    numeric = [isinstance(f.dataType, NumericType) for f in schema]

    changes = rows.groupBy("near").applyInPandasWithState(_changes(schema.names, numeric), _CHANGES, "held string", "update", "NoTimeout")
    writer = (changes.writeStream.outputMode("update").foreachBatch(_add(table))
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(stored.count() / PART_LINES))
    with _settings(spark, {"spark.sql.shuffle.partitions": parts, f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
                           f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}):
        return writer.start()


def read_daily_sales(spark: SparkSession, table: str) -> DataFrame:
    """One row per order day with lines: ``order_day, lines, sales``."""
    version = spark.read.parquet(f"{table}/_current").first()["version"]
    days = spark.read.parquet(f"{table}/v={version}").where("lines > 0")
    return days.select("order_day", "lines", money_from_parts([F.col(p) for p in _PARTS]).alias("sales"))


def stream_sales_to_days(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over all sales rows; return the current daily table."""
    root = work_path(spark, "daily_sales")
    # A pattern, since a stream takes no plain path of a table stored as one file.
    start_daily_sales(spark, f"{folder}/order_rows.parque[t]", f"{root}/days", f"{root}/checkpoint").awaitTermination()
    return read_daily_sales(spark, f"{root}/days")
