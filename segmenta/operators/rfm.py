"""Recency, frequency and monetary value (RFM) per customer.

Two definitions exist and both are kept:

* :func:`rfm` is the silver-table reduction: recency is measured to a fixed
  anchor day and frequency counts rows that carry an order id.
* :func:`rfm_assemble` is the exploratory one: recency is measured to the
  latest order in the data and frequency counts every row.

Each is one ``groupBy(customer_id)`` with partial aggregation before the
shuffle, so a customer holding a large share of all rows costs no more
than the map-side combine of its rows.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.functions.values import (
    AS_OF_DEFAULT,
    days_between,
    elapsed_days,
    money_total,
    parse_timestamp,
    sales_amount,
)
from segmenta.session import staged_table

KEY = "customer_id"


def rfm(sales: DataFrame, as_of: dt.datetime = AS_OF_DEFAULT,
        customer: str = KEY, order: str = "order_id", date: str = "order_date",
        amount: str = "sales") -> DataFrame:
    """Silver RFM: one row per non-null customer.

    recency = whole days from the customer's latest order time to ``as_of``;
    frequency = rows with a non-null order id; monetary = total sales.
    """
    return (
        sales.where(F.col(customer).isNotNull())
        .select(
            F.col(customer).alias(KEY),
            parse_timestamp(date).alias("_ts"),
            F.col(order).alias("_order"),
            sales_amount(amount).alias("_amount"),
        )
        .groupBy(KEY)
        .agg(
            F.max("_ts").alias("_last"),
            F.count("_order").alias("frequency"),
            money_total("_amount").alias("monetary"),
        )
        .select(KEY, elapsed_days("_last", as_of).alias("recency"),
                "frequency", "monetary")
    )


def latest_order_time(sales: DataFrame, date: str = "order_date"):
    """Greatest order time in the whole table (all rows, any customer)."""
    return sales.agg(F.max(parse_timestamp(date)).alias("latest")).first()["latest"]


def recency_vs_latest(sales: DataFrame, customer: str = KEY,
                      date: str = "order_date") -> DataFrame:
    """Days from each customer's latest order to the latest order in the data."""
    latest = latest_order_time(sales, date)
    last = (sales.where(F.col(customer).isNotNull())
            .groupBy(F.col(customer).alias(KEY))
            .agg(F.max(parse_timestamp(date)).alias("_last")))
    return last.select(KEY, _days_to(latest, "_last").alias("recency"))


def _days_to(latest, col: str) -> F.Column:
    if latest is None:
        return F.lit(None).cast("bigint")
    return elapsed_days(col, latest)


def frequency_rows(sales: DataFrame, customer: str = KEY) -> DataFrame:
    """Rows per customer, whatever their order id."""
    return (sales.where(F.col(customer).isNotNull())
            .groupBy(F.col(customer).alias(KEY))
            .agg(F.count(F.lit(1)).alias("frequency")))


def monetary_sum(sales: DataFrame, customer: str = KEY,
                 amount: str = "sales") -> DataFrame:
    """Total sales amount per customer, 0 when it has no amount."""
    return (sales.where(F.col(customer).isNotNull())
            .groupBy(F.col(customer).alias(KEY))
            .agg(money_total(sales_amount(amount)).alias("monetary")))


def rfm_assemble(sales: DataFrame, customer: str = KEY, date: str = "order_date",
                 amount: str = "sales") -> DataFrame:
    """Data-anchored RFM.

    The exploration joins three separate reductions; here they are fused
    into one aggregate, which gives the same rows with one shuffle.  The
    anchor (latest order time over all rows) is a one-row aggregate taken
    first and inlined as a literal.
    """
    return assembled(sales.select(F.col(customer).alias(KEY), parse_timestamp(date).alias("order_date"),
                                  sales_amount(amount).alias("sales")))


def assembled(typed: DataFrame) -> DataFrame:
    """:func:`rfm_assemble` of rows whose order_date and sales are parsed already."""
    latest = typed.agg(F.max("order_date")).first()[0]
    return (typed.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("frequency"), money_total("sales").alias("monetary"))
            .select(KEY, _days_to(latest, "_last").alias("recency"), "frequency", "monetary"))


def attach_by_customer(sales: DataFrame, per_customer: DataFrame,
                       customer: str = KEY) -> DataFrame:
    """Left-join per-customer columns onto every sales row.

    Sales columns keep their order and values; rows without a customer get
    nulls.  No row order is promised.  The per-customer side is written out
    first: its size then tells whether it can be broadcast, and where it
    cannot, adaptive execution may split a customer who holds many rows over
    several tasks, which a join straight after a ``groupBy`` on the key rules out.
    """
    extra = [c for c in per_customer.columns if c != KEY]
    right = staged_table(per_customer.withColumnRenamed(KEY, "_key"), "per-customer")
    joined = sales.join(right, sales[customer] == right["_key"], "left")
    return joined.select(*[sales[c] for c in sales.columns], *extra)


def attach_rfm(sales: DataFrame) -> DataFrame:
    """Each sales row with its customer's data-anchored RFM."""
    return attach_by_customer(sales, rfm_assemble(sales))
