"""Scaled, keyed customer feature tables that the clustering jobs share."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.functions.values import AS_OF_DEFAULT
from segmenta.operators.profile import zscore_population
from segmenta.operators.rfm import rfm, rfm_assemble

RFM = ["recency", "frequency", "monetary"]
FEATURES = ["recency_z", "frequency_z", "monetary_z"]


def scale_rfm(table: DataFrame) -> DataFrame:
    """Customers with a recency, each RFM column z-scored (population deviation)."""
    points = table.where(F.col("recency").isNotNull())
    return zscore_population(points, RFM, keep=["customer_id"])


def customer_features(sales: DataFrame, as_of: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """Scaled silver RFM: the point set of the customer-level clusterings."""
    return scale_rfm(rfm(sales, as_of))


def row_weighted_features(sales: DataFrame, table: DataFrame | None = None) -> DataFrame:
    """Data-anchored RFM scaled as if each customer's row stood once per sales row; ``table`` is that RFM, if known."""
    points = (rfm_assemble(sales) if table is None else table).where(F.col("recency").isNotNull())
    scaled = zscore_population(points, RFM, weight="frequency",
                               keep=["customer_id", F.col("frequency").alias("weight")])
    return scaled
