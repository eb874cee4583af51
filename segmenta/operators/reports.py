"""Row-level projections and sales reports over the raw sales table."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from segmenta.functions.values import (
    AS_OF_DEFAULT,
    days_between,
    elapsed_days,
    negative_part,
    parse_timestamp,
    positive_part,
    sales_amount,
    timestamp_literal,
    money_total,
)

PLACE = ["row_id", "loaded_at"]


def table_shape(df: DataFrame) -> DataFrame:
    """Rows, columns and cells of a table (cells = rows x columns)."""
    n_cols = len(df.columns)
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(n_cols).cast("int").alias("columns"),
        (F.col("rows") * F.lit(n_cols)).cast("bigint").alias("cells"))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in a total order (repeatable); a top-k, not a sort."""
    order_by = order_by or ["row_id", "loaded_at"]
    return df.orderBy(*order_by).limit(n)


def cast_double(df: DataFrame, col: str = "sales") -> DataFrame:
    """The amount text of every row and the number it reads as."""
    return df.select(*PLACE, F.col(col).alias("sales_text"),
                     sales_amount(col).alias("sales"))


def select_rename(df: DataFrame, mapping: dict[str, str], keep: list[str] = PLACE) -> DataFrame:
    """Pick and rename columns, values unchanged."""
    return df.select(*keep, *[F.col(src).alias(dst) for src, dst in mapping.items()])


def select_numeric(df: DataFrame) -> DataFrame:
    """Every column whose stored type is numeric, in table order."""
    return df.select(*[f.name for f in df.schema.fields
                       if isinstance(f.dataType, NumericType)])


def parse_dates(df: DataFrame, cols: dict[str, str] | None = None) -> DataFrame:
    """Date texts -> timestamps, each column on its own."""
    cols = cols or {"order_date": "order_ts", "ship_date": "ship_ts"}
    return df.select(*PLACE, *[parse_timestamp(s).alias(d) for s, d in cols.items()])


def elapsed_days_rows(df: DataFrame, as_of: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """Whole days from each row's order time to ``as_of``."""
    return df.select(*PLACE, elapsed_days(parse_timestamp("order_date"), as_of).alias("days"))


def days_since_min_columns(df: DataFrame, cols: list[str]) -> list:
    """Expressions: days since each column's own earliest time.

    The minimums are one small aggregate taken first and inlined.
    """
    mins = df.agg(*[F.min(parse_timestamp(c)).alias(c) for c in cols]).first()
    out = []
    for c in cols:
        if mins[c] is None:
            out.append(F.lit(None).cast("bigint").alias(f"{c}_numeric"))
        else:
            lo = timestamp_literal(mins[c])
            out.append(days_between(lo, parse_timestamp(c)).alias(f"{c}_numeric"))
    return out


def days_since_min(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    cols = cols or ["order_date", "ship_date"]
    return df.select(*PLACE, *days_since_min_columns(df, cols))


def extract_year(df: DataFrame, col: str = "order_date") -> DataFrame:
    return df.select(*PLACE, F.year(parse_timestamp(col)).cast("int").alias("year"))


def sign_split(df: DataFrame, col: str = "profit") -> DataFrame:
    """Positive and negative parts of a signed amount (0 otherwise)."""
    return df.select(*PLACE, F.col(col).alias("profit"),
                     positive_part(col).alias("positive_profit"),
                     negative_part(col).alias("negative_profit"))


def sales_by_city(df: DataFrame) -> DataFrame:
    """Total sales per exact city text; null cities are left out."""
    return (df.where(F.col("city").isNotNull())
            .groupBy("city")
            .agg(money_total(sales_amount("sales")).alias("sales")))


def top_cities(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cities with the greatest total sales, ranked from 1.

    A top-k: each partition keeps its best ``n`` before the final merge.
    Ties are ranked by city text in code-point order.
    """
    from pyspark.sql import Window
    best = sales_by_city(df).orderBy(F.desc("sales"), "city").limit(n)
    w = Window.orderBy(F.desc("sales"), "city")
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "city", "sales")


def yearly_sales_profit(df: DataFrame) -> DataFrame:
    """Sales and profit per order year; the yearly net profit is split by sign."""
    year = F.year(parse_timestamp("order_date"))
    per_year = (df.select(year.alias("year"), sales_amount("sales").alias("_s"), "profit")
                .where(F.col("year").isNotNull())
                .groupBy("year")
                .agg(money_total("_s").alias("sales"),
                     money_total("profit").alias("profit")))
    return per_year.select(F.col("year").cast("int").alias("year"), "sales", "profit",
                           positive_part("profit").alias("positive_profit"),
                           negative_part("profit").alias("negative_profit"))


def histogram(values: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bin counts of ``col``; the last bin is closed; empty bins kept.

    An empty range (all values equal) is widened by 0.5 on each side.
    """
    spark = values.sparkSession
    stats = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    empty = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return empty.select("bin", F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"),
                            F.lit(0).cast("bigint").alias("customers"))
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col(col).cast("double") - F.lit(lo)) / F.lit(width)),
                F.lit(bins - 1)).cast("int")
    counts = values.where(F.col(col).isNotNull()).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("customers"))
    return (empty.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")))


def frequency_histogram(df: DataFrame, bins: int = 20) -> DataFrame:
    from segmenta.operators.rfm import frequency_rows
    return histogram(frequency_rows(df), "frequency", bins)


def current_lines(df: DataFrame) -> DataFrame:
    """One typed row per sales line (``row_id``), in its latest delivered version.

    The version with the latest ``loaded_at`` counts; of several, the greatest
    row, compared column by column.  All values come from that one version.  A
    date text in no known layout fails the job.
    """
    latest = df.groupBy("row_id").agg(F.max(F.struct(F.col("loaded_at").alias("_at"), *df.columns)).alias("_v"))
    typed = {"order_date": parse_timestamp("_v.order_date").alias("order_ts"),
             "ship_date": parse_timestamp("_v.ship_date").alias("ship_ts"),
             "sales": sales_amount("_v.sales").alias("sales")}
    return latest.select(*[typed.get(c, F.col(f"_v.{c}")) for c in df.columns])
