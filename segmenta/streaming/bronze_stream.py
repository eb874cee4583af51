"""Incremental bronze ingest with Structured Streaming.

Deliveries are read as a stream; each micro-batch's files are parsed with
the same code as the batch ingest and written under ``batch=<id>`` of the
bronze and quarantine tables.  A batch that is replayed after a stop
rewrites its own folder, and the checkpoint records which batches are
committed, so a restart neither loses nor repeats a file.  ``file_id`` is
also de-duplicated in streaming state (a re-sent file has a new id and is
ingested again, as it should be).  No watermark drops late files.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmenta.session import work_path
from segmenta.sources import delivered_csv


def _write_batch(bronze: str, quarantine: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        delivered_csv.write_deliveries(batch, f"{bronze}/batch={batch_id}", f"{quarantine}/batch={batch_id}")
    return run


def start_bronze_stream(spark: SparkSession, source: str, bronze: str, quarantine: str,
                        checkpoint: str, files_per_trigger: int | None = None):
    """Start the ingest stream over the delivery table files under ``source``."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source).dropDuplicates(["file_id"])
    return (stream.writeStream.foreachBatch(_write_batch(bronze, quarantine))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    return delivered_csv.read_deliveries(spark, bronze).drop("batch")


def stream_deliveries_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest stream until every delivered file is taken; return the bronze rows."""
    root = work_path(spark, "bronze_stream")
    # A pattern, since a stream takes no plain path of a table stored as one file.
    query = start_bronze_stream(spark, f"{folder}/landing_files.parque[t]", f"{root}/bronze",
                                f"{root}/quarantine", f"{root}/checkpoint")
    query.awaitTermination()
    return read_bronze(spark, f"{root}/bronze")
