"""Jobs that follow customers over time; each takes (spark, folder)."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmenta.operators import lifecycle
from segmenta.plans.ingest_jobs import bronze_from_deliveries, silver_rfm
from segmenta.session import work_path
from segmenta.sources.tables import read_table, table_overwrite, table_scan


def update_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Take newly delivered files into the RFM table and place every customer by the stored segment model."""
    root = work_path(spark, "segment-update")
    known = silver_rfm(read_table(spark, folder, "order_rows"), f"{root}/silver")
    lifecycle.fit_segments(known).save(spark, f"{root}/model")
    model = lifecycle.SegmentModel.load(spark, f"{root}/model")
    updated = lifecycle.updated_segments(known, bronze_from_deliveries(spark, folder), model)
    table = table_overwrite(updated.select("customer_id", "recency", "frequency", "monetary", "previous_cluster", "cluster"),
                            f"{root}/silver_updated")
    return table_scan(spark, table)


def segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's segment on 1 January of 2020 to 2025."""
    return lifecycle.segment_history(read_table(spark, folder, "order_rows"))


def reorder_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Which customers order again in the last quarter of 2024, forecast and outcome."""
    return lifecycle.reorder_forecast(read_table(spark, folder, "order_rows"))
