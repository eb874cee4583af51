"""Dense 0-based numbering of rows in a total order, without a single task.

A window ``row_number() OVER (ORDER BY ...)`` with no partition moves every
row into one task.  Instead the rows are range-partitioned and sorted within
partitions, each partition counts its rows, and the (partition-count sized)
list of offsets is applied as a literal.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.session import staged_table


def with_dense_index(df: DataFrame, order_cols: list[str], name: str = "idx",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 0-based position of each row in ``order_cols`` order.

    ``order_cols`` should be unique; rows tied on them get distinct but
    arbitrary positions.  Spark samples range bounds anew for every job, so the
    ranged rows are written first: counting and numbering see the same ranges.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = staged_table(df.repartitionByRange(max(1, n_parts), *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()), "ranged")
    counts = {r["_pid"]: r["n"] for r in
              ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(pid, 0)
    if not offsets:
        offsets = [0]
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]).cast("array<bigint>"),
                          F.col("_pid") + 1)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ranged.withColumn(name, (offset + local).cast("bigint")).drop("_pid", "_mid")
