"""Profiling and feature preparation: codes, variances, correlations, z-scores.

All moments are single-pass aggregates; the few resulting numbers are
inlined as literals for the row-level arithmetic, so nothing of data size
reaches the driver.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from segmenta.functions.values import days_between, money_total, parse_timestamp, sales_amount, timestamp_literal
from segmenta.operators.ranking import group_medians, group_quantiles
from segmenta.session import cut_lineage, staged_table

LITERAL_CODES = 100


def label_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value, code): distinct non-null values coded 0..m-1 in code-point order.

    Spark orders strings by UTF-8 bytes, which is code-point order.  The
    codes come from a dense index over the distinct values, not from a
    single-task window.
    """
    from segmenta.operators.indexing import with_dense_index
    parts = [df.where(F.col(c).isNotNull())
             .select(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")).distinct()
             for c in cols]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    indexed = with_dense_index(values, ["column", "value"], "_i")
    firsts = indexed.groupBy("column").agg(F.min("_i").alias("_first"))
    return (indexed.join(firsts, "column")
            .select("column", "value", (F.col("_i") - F.col("_first")).cast("int").alias("code")))


def label_encode(df: DataFrame, cols: list[str], suffix: str = "_encoded") -> DataFrame:
    """Add ``<col>_encoded`` integer codes for each column in ``cols``.

    Up to ``LITERAL_CODES`` codes are looked up in a literal map, without a
    shuffle; longer lists are joined.
    """
    codes = cut_lineage(label_codes(df, cols))
    found = codes.limit(LITERAL_CODES + 1).collect()
    out = df
    for c in cols:
        if len(found) <= LITERAL_CODES:
            pairs = [F.lit(x) for r in found if r["column"] == c for x in (r["value"], r["code"])]
            code = F.create_map(*pairs)[F.col(c).cast("string")] if pairs else F.lit(None)
            out = out.withColumn(c + suffix, code.cast("int"))
            continue
        table = (codes.where(F.col("column") == c)
                 .select(F.col("value").alias(f"_{c}_v"), F.col("code").alias(c + suffix)))
        out = out.join(table, out[c].cast("string") == table[f"_{c}_v"], "left").drop(f"_{c}_v")
    return out


def variance_filter(df: DataFrame, cols: list[str], threshold: float = 0.0099) -> DataFrame:
    """Population variance of each column and whether it exceeds ``threshold``."""
    stats = df.agg(*[F.var_pop(c).alias(c) for c in cols])
    rows = [F.struct(F.lit(c).alias("column"), F.col(c).alias("variance"),
                     F.coalesce(F.col(c) > F.lit(threshold), F.lit(False)).alias("kept"))
            for c in cols]
    return stats.select(F.inline(F.array(*rows)))


AMOUNT_COLUMNS = ["sales", "quantity", "discount", "profit"]


def amount_columns(df: DataFrame) -> list:
    """The four amounts with sales read as a number."""
    return [sales_amount("sales").alias("sales"), "quantity", "discount", "profit"]


def typed_sales(df: DataFrame) -> DataFrame:
    """The columns that the profiles use, with texts parsed once and written out."""
    times = [parse_timestamp(c).alias(c) for c in ("order_date", "ship_date")]
    return staged_table(df.select("customer_id", *amount_columns(df), *times, "segment", "ship_mode"), "typed-sales")


def extended_columns(typed: DataFrame) -> DataFrame:
    """Customer and the eight row columns of the extended profile, from :func:`typed_sales`."""
    dates = ["order_date", "ship_date"]
    first = typed.agg(*[F.min(c).alias(c) for c in dates]).first()
    days = [(F.lit(None).cast("bigint") if first[c] is None else days_between(timestamp_literal(first[c]), c)).alias(f"{c}_numeric") for c in dates]
    coded = label_encode(typed, ["segment", "ship_mode"])
    return coded.select("customer_id", *AMOUNT_COLUMNS, *days, "segment_encoded", "ship_mode_encoded")


EXTENDED = AMOUNT_COLUMNS + ["order_date_numeric", "ship_date_numeric",
                             "segment_encoded", "ship_mode_encoded"]


def _exact_sum(c, dtype) -> F.Column:
    """Sum without rounding for integral input (decimal), plain double otherwise."""
    if isinstance(dtype, IntegralType):
        return F.sum(F.col(c).cast("decimal(38,0)")).cast("double")
    return F.sum(F.col(c).cast("double"))


def moments(df: DataFrame, cols: list[str], weight: str | None = None) -> dict:
    """Count, mean and sum of squared deviations per column, in two passes.

    The mean comes from an exact sum; the squared deviations are then
    summed around that mean, which stays accurate for large offsets (such
    as 13-digit row ids) where one-pass formulas lose digits.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    w = F.col(weight).cast("double") if weight else None
    first_aggs = []
    for c in cols:
        present = F.col(c).isNotNull()
        if weight:
            first_aggs += [F.sum(F.when(present, w)).alias(f"n_{c}"),
                           money_total(w * F.col(c)).alias(f"s_{c}")]
        else:
            first_aggs += [F.count(c).alias(f"n_{c}"), _exact_sum(c, types[c]).alias(f"s_{c}")]
    first = df.agg(*first_aggs).first()
    out = {}
    for c in cols:
        n = first[f"n_{c}"] or 0
        out[c] = {"n": n, "mean": (first[f"s_{c}"] / n) if n else None}
    second_aggs = []
    for c in cols:
        mean = out[c]["mean"]
        if mean is None:
            second_aggs.append(F.lit(None).cast("double").alias(f"d_{c}"))
            continue
        dev = (F.col(c).cast("double") - F.lit(mean)) ** 2
        second_aggs.append(F.sum(w * dev if weight else dev).alias(f"d_{c}"))
    second = df.agg(*second_aggs).first()
    for c in cols:
        out[c]["ss"] = second[f"d_{c}"]
    return out


def zscore_population(df: DataFrame, cols: list[str], suffix: str = "_z",
                      weight: str | None = None, keep: list | None = None) -> DataFrame:
    """(x - mean) / population deviation; a constant column becomes 0.

    With ``weight`` the moments are weighted, exactly as if each row stood
    ``weight`` times.
    """
    stats = moments(df, cols, weight)
    out = []
    for c in cols:
        m = stats[c]
        sd = (m["ss"] / m["n"]) ** 0.5 if m["n"] and m["ss"] is not None else None
        if not sd:
            out.append(F.lit(0.0).alias(c + suffix))
        else:
            out.append(((F.col(c) - F.lit(m["mean"])) / F.lit(sd)).alias(c + suffix))
    return df.select(*(keep or []), *out)


def zscore_sample(df: DataFrame, cols: list[str], keep: list, suffix: str = "_z") -> DataFrame:
    """(x - mean) / sample deviation; null for constant or under-two-value columns."""
    stats = moments(df, cols)
    out = []
    for c in cols:
        m = stats[c]
        sd = (m["ss"] / (m["n"] - 1)) ** 0.5 if m["n"] >= 2 and m["ss"] is not None else 0.0
        if not sd:
            out.append(F.lit(None).cast("double").alias(c + suffix))
        else:
            out.append(((F.col(c).cast("double") - F.lit(m["mean"])) / F.lit(sd)).alias(c + suffix))
    return df.select(*keep, *out)


def box_stats(values: DataFrame, group_cols: list[str], value_col: str = "value",
              weight_col: str | None = None) -> DataFrame:
    """Box-plot figures per group: quartiles, whiskers and outlier count.

    Rows are first reduced to (group, value, count), so repeated values cost
    one entry each; the exact interpolated quartiles come from range-
    partitioned ranks, so no group's values are held by one task.
    """
    w = F.col(weight_col) if weight_col else F.lit(1)
    counted = (values.where(F.col(value_col).isNotNull())
               .groupBy(*group_cols, value_col).agg(F.sum(w).cast("bigint").alias("_n")))
    as_double = counted.select(*group_cols, F.col(value_col).cast("double").alias(value_col), "_n")
    q = (group_quantiles(as_double, value_col, group_cols,
                         {"q1": 0.25, "median": 0.5, "q3": 0.75}, weight="_n")
         .withColumn("iqr", F.col("q3") - F.col("q1"))
         .withColumn("_lo", F.col("q1") - 1.5 * F.col("iqr"))
         .withColumn("_hi", F.col("q3") + 1.5 * F.col("iqr")))
    v = F.col(value_col).cast("double")
    figures = (counted.join(q, group_cols)
               .groupBy(*group_cols, "q1", "median", "q3")
               .agg(F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
                    F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
                    F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("_n"))
                          .otherwise(0)).cast("bigint").alias("outliers")))
    return figures


def segment_profile(rows: DataFrame, segment: str = "cluster", customer: str = "customer_id",
                    metrics: tuple[str, ...] = ("recency", "frequency", "monetary")) -> DataFrame:
    """Describe each segment of a labelled export (one row per sales row).

    Per segment: ``customers`` (distinct non-null customers), ``rows`` (all
    sales rows, those without a customer included) and the mean and exact
    median of each per-customer metric over the segment's customers.  Rows
    without a segment form the null segment.
    """
    per_row = rows.groupBy(segment).agg(F.count(F.lit(1)).alias("rows"))
    customers = (rows.where(F.col(customer).isNotNull())
                 .groupBy(customer, segment)
                 .agg(*[F.max(m).alias(m) for m in metrics]))
    means = customers.groupBy(segment).agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(m).alias(f"{m}_mean") for m in metrics])
    parts = [means, *[group_medians(customers, m, [segment], f"{m}_median") for m in metrics]]
    out = per_row
    for part in parts:
        p = part.withColumnRenamed(segment, "_seg")
        out = out.join(p, out[segment].eqNullSafe(p["_seg"]), "left").drop("_seg")
    ordered = [segment, "customers", "rows"]
    for m in metrics:
        ordered += [f"{m}_mean", f"{m}_median"]
    return out.select(segment, F.coalesce(F.col("customers"), F.lit(0)).cast("bigint")
                      .alias("customers"), "rows", *ordered[3:])
