"""Checks of deliveries and sales lines, and what each month's report knew."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmenta.functions.values import money_from_parts, money_parts, parse_timestamp, sales_amount
from segmenta.operators.ranking import group_medians
from segmenta.session import cut_lineage, staged_table
from segmenta.sources.delivered_csv import parse_deliveries


def delivery_check(files: DataFrame) -> DataFrame:
    """One row per delivered file with what would disturb later jobs.

    ``first_file_id`` is the earliest file (by arrival, then number) with the
    same bytes.  Of its ``lines``, ``bad_lines`` do not fit the header.  Of the
    good ones the rest are counted: without a customer, with a date or an
    amount that cannot be read, and with a row number that a good line of an
    earlier file has (``seen_before``).  The files are parsed once.
    """
    order = F.struct("arrived_at", "file_id")
    named = files.select(order.alias("file"), F.sha2("content", 256).alias("digest"))
    first = named.groupBy("digest").agg(F.min("file").alias("first"))

    def unread(c: str, value: Column) -> Column:
        return F.col(c).isNotNull() & value.isNull()

    good = ~F.col("quarantined")
    dates = unread("order_date", parse_timestamp("order_date", strict=False)) | unread("ship_date", parse_timestamp("ship_date", strict=False))
    faults = {"bad_lines": ~good, "no_customer": good & F.col("customer_id").isNull(), "bad_dates": good & dates,
              "bad_amounts": good & unread("sales", sales_amount("sales"))}
    counted = (parse_deliveries(files).groupBy("file_id", "row_id")
               .agg(F.count(F.lit(1)).alias("lines"), *[F.count_if(c).alias(name) for name, c in faults.items()]))
    by_row = staged_table(counted.join(files.select("file_id", "arrived_at"), "file_id"), "delivered-rows")
    rows = by_row.where("row_id is not null").groupBy("row_id").agg(F.min(order).alias("first_seen"))
    seen = F.when(F.col("first_seen") < order, F.col("lines"))
    per_file = by_row.join(rows, "row_id", "left").groupBy("file_id").agg(
        *[F.sum(c).alias(c) for c in ("lines", *faults)], F.sum(seen).alias("seen_before"))
    counts = ["lines", *faults, "seen_before"]
    return (named.join(first, "digest").select(F.col("file.file_id").alias("file_id"), F.col("first.file_id").alias("first_file_id"))
            .join(per_file, "file_id", "left")
            .select("file_id", "first_file_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))


def suspect_amounts(lines: DataFrame, factor: float = 2.0) -> DataFrame:
    """Sales lines whose price before discount is more than ``factor`` times off their product's median.

    ``lines`` are current sales lines, one per row_id.  Lines without a product,
    amount, positive quantity or discount below 1 are left out.  The medians are
    exact and come from range-partitioned ranks, so no product sits in one task.
    """
    units = F.col("quantity") * (1 - F.col("discount"))
    priced = cut_lineage(
        lines.where("product_id is not null and sales is not null and quantity > 0 and discount < 1")
        .select("row_id", "customer_id", "product_id", "sales", units.alias("units"), (F.abs("sales") / units).alias("unit_price")))
    usual = group_medians(priced, "unit_price", ["product_id"], "usual_price")
    off = (F.col("unit_price") > factor * F.col("usual_price")) | (F.col("unit_price") * factor < F.col("usual_price"))
    expected = F.col("usual_price") * F.col("units") * F.when(F.col("sales") < 0, -1).otherwise(1)
    return priced.join(usual, "product_id").where(off).select(
        "row_id", "customer_id", "product_id", "sales", expected.alias("expected_sales"), "unit_price", "usual_price")


def sales_as_reported(df: DataFrame) -> DataFrame:
    """Sales per order month as the report at the end of each loading month showed them.

    A report counts each row_id once, in the latest version loaded by then (of
    several, the greatest row).  A version counts from its loading month until
    the next version's, so lines are first summed by these two months, and only
    the sums, as many as months allow, are repeated for each report.
    """
    versions = (df.groupBy("row_id", F.trunc("loaded_at", "month").alias("since"))
                .agg(F.max(F.struct(F.col("loaded_at").alias("_at"), *df.columns)).alias("_v")))
    until = F.lead("since").over(Window.partitionBy("row_id").orderBy("since"))
    sums = ["small", "large", "huge"]
    spans = (versions.select("since", until.alias("until"), F.trunc(parse_timestamp("_v.order_date"), "month").alias("order_month"),
                             sales_amount("_v.sales").alias("amount"))
             .groupBy("since", "until", "order_month")
             .agg(F.count(F.lit(1)).alias("lines"), *[p.alias(n) for p, n in zip(money_parts("amount"), sums)]))
    spans = cut_lineage(spans)
    last = F.lit(spans.agg(F.max("since")).first()[0]).cast("date")
    shown = F.sequence("since", F.coalesce(F.add_months("until", -1), last), F.expr("interval 1 month"))
    reports = (spans.where("order_month is not null")
               .select("order_month", "lines", *sums, F.explode(shown).alias("report_month"))
               .groupBy("report_month", "order_month")
               .agg(F.sum("lines").alias("lines"), money_from_parts([F.sum(n) for n in sums]).alias("sales")))
    final = F.max(F.when(F.col("report_month") == last, F.col("sales"))).over(Window.partitionBy("order_month"))
    return reports.select("report_month", "order_month", "lines", "sales", F.coalesce(final, F.lit(0.0)).alias("final_sales"))
