"""Jobs over the raw sales rows: RFM, reports, profiles and feature scaling.

Each job reads ``order_rows`` from the given folder.  Where SQL can state
the answer, a DuckDB reference statement sits beside the job as a
``*_SQL`` constant; the tests run both and compare.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.values import parse_timestamp, sales_amount
from segmenta.operators import behaviour, profile, reports
from segmenta.operators import rfm as rfm_ops
from segmenta.operators.correlation import corr_matrix
from segmenta.operators.ranking import quantile_scores
from segmenta.plans.sql_text import (AS_OF, DATA_RFM_CTE, RFM_CTE, TYPED_ROWS, amount,
                                     days, money_sum, timestamp)
from segmenta.session import work_path
from segmenta.sources.tables import read_table, table_overwrite, table_scan

SALES = "order_rows"


def sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALES)


# ---------------------------------------------------------------- RFM
def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Silver RFM per customer, anchored on 2025-01-01."""
    return rfm_ops.rfm(sales_rows(spark, folder))


RFM_SQL = f"WITH typed AS ({TYPED_ROWS}), {RFM_CTE} SELECT * FROM rfm"


def rfm_scores(rfm: DataFrame, buckets: int = 5) -> DataFrame:
    """Quintile R, F and M scores (1..buckets) per customer, plus the RFM cell.

    Scores come from exact ranks over all customers: the most recent, most
    frequent and highest-spending customers score highest, and equal values
    share a score.
    """
    scored = quantile_scores(rfm, {"recency": ("r_score", True), "frequency": ("f_score", False),
                                   "monetary": ("m_score", False)}, buckets)
    cell = F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")])
    return scored.select("customer_id", "recency", "frequency", "monetary",
                         "r_score", "f_score", "m_score", cell.alias("rfm_cell"))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_scores(customer_rfm(spark, folder))


def _score_sql(col: str, descending: bool = False) -> str:
    score = f"(1 + (5 * (rank() OVER (ORDER BY {col}) - 1)) // count({col}) OVER ())"
    if descending:
        score = f"(6 - {score})"
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE CAST({score} AS INTEGER) END"


RFM_SCORES_SQL = (
    f"WITH typed AS ({TYPED_ROWS}), {RFM_CTE}, s AS (SELECT *, "
    f"{_score_sql('recency', True)} AS r_score, {_score_sql('frequency')} AS f_score, "
    f"{_score_sql('monetary')} AS m_score FROM rfm) "
    "SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, "
    "CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) "
    "AS rfm_cell FROM s")


def customer_recency_vs_latest(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_ops.recency_vs_latest(sales_rows(spark, folder))


RECENCY_VS_LATEST_SQL = (f"WITH typed AS ({TYPED_ROWS}), {DATA_RFM_CTE} "
                         f"SELECT customer_id, recency FROM drfm")


def customer_frequency_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_ops.frequency_rows(sales_rows(spark, folder))


FREQUENCY_ROWS_SQL = (f"WITH typed AS ({TYPED_ROWS}), {DATA_RFM_CTE} "
                      f"SELECT customer_id, frequency FROM drfm")


def customer_monetary(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_ops.monetary_sum(sales_rows(spark, folder))


MONETARY_SUM_SQL = (f"WITH typed AS ({TYPED_ROWS}), {DATA_RFM_CTE} "
                    f"SELECT customer_id, monetary FROM drfm")


def customer_rfm_data_anchored(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_ops.rfm_assemble(sales_rows(spark, folder))


RFM_ASSEMBLE_SQL = f"WITH typed AS ({TYPED_ROWS}), {DATA_RFM_CTE} SELECT * FROM drfm"


def sales_with_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_ops.attach_rfm(sales_rows(spark, folder))


ATTACH_RFM_SQL = (f"WITH typed AS ({TYPED_ROWS}), {DATA_RFM_CTE} "
                  f"SELECT o.*, d.recency, d.frequency, d.monetary "
                  f"FROM order_rows o LEFT JOIN drfm d USING (customer_id)")


# ---------------------------------------------------------------- reports
def city_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_city(sales_rows(spark, folder))


SALES_BY_CITY_SQL = (f"WITH typed AS ({TYPED_ROWS}) SELECT city, {money_sum('amount')} AS sales "
                     f"FROM typed WHERE city IS NOT NULL GROUP BY city")


def best_cities(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_cities(sales_rows(spark, folder))


TOP_CITIES_SQL = (f"WITH c AS ({SALES_BY_CITY_SQL}) SELECT CAST(row_number() OVER "
                  f"(ORDER BY sales DESC, city) AS INTEGER) AS rank, city, sales FROM c "
                  f"ORDER BY sales DESC, city LIMIT 10")


def sales_profit_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_sales_profit(sales_rows(spark, folder))


YEARLY_SALES_PROFIT_SQL = (
    f"WITH typed AS ({TYPED_ROWS}), y AS (SELECT CAST(year(order_ts) AS INTEGER) AS year, "
    f"{money_sum('amount')} AS sales, {money_sum('profit')} AS profit FROM typed "
    f"WHERE order_ts IS NOT NULL GROUP BY 1) SELECT year, sales, profit, "
    f"CASE WHEN profit > 0 THEN profit ELSE 0.0 END AS positive_profit, "
    f"CASE WHEN profit < 0 THEN profit ELSE 0.0 END AS negative_profit FROM y")


def customer_frequency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.frequency_histogram(sales_rows(spark, folder))


FREQUENCY_HISTOGRAM_SQL = (
    "WITH f AS (SELECT customer_id, count(*) AS frequency FROM order_rows "
    "WHERE customer_id IS NOT NULL GROUP BY 1), "
    "r AS (SELECT CAST(min(frequency) AS DOUBLE) AS lo0, CAST(max(frequency) AS DOUBLE) AS hi0 FROM f), "
    "e AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, "
    "CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r), "
    "w AS (SELECT lo, (hi - lo) / 20 AS width FROM e), "
    "b AS (SELECT CAST(least(floor((frequency - lo) / width), 19) AS INTEGER) AS bin, count(*) AS n "
    "FROM f, w GROUP BY 1), "
    "bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20)) "
    "SELECT bins.bin, lo + bins.bin * width AS lower, lo + (bins.bin + 1) * width AS upper, "
    "CAST(coalesce(b.n, 0) AS BIGINT) AS customers FROM bins CROSS JOIN w LEFT JOIN b USING (bin)")


def sales_table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return reports.table_shape(sales_rows(spark, folder))


TABLE_SHAPE_SQL = ("SELECT count(*) AS rows, CAST(23 AS INTEGER) AS columns, "
                   "count(*) * 23 AS cells FROM order_rows")


def sales_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.preview(sales_rows(spark, folder))


PREVIEW_SQL = "SELECT * FROM order_rows ORDER BY row_id, loaded_at LIMIT 5"


def sales_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cast_double(sales_rows(spark, folder))


CAST_DOUBLE_SQL = (f"SELECT row_id, loaded_at, sales AS sales_text, {amount('sales')} AS sales "
                   f"FROM order_rows")


def rfm_input_columns(spark: SparkSession, folder: str) -> DataFrame:
    return reports.select_rename(sales_rows(spark, folder), {
        "customer_id": "customer", "order_id": "order_ref",
        "order_date": "ordered_on", "sales": "amount_text"})


SELECT_RENAME_SQL = ("SELECT row_id, loaded_at, customer_id AS customer, order_id AS order_ref, "
                     "order_date AS ordered_on, sales AS amount_text FROM order_rows")


def numeric_sales_columns(spark: SparkSession, folder: str) -> DataFrame:
    return reports.select_numeric(sales_rows(spark, folder))


SELECT_NUMERIC_SQL = "SELECT row_id, quantity, discount, profit FROM order_rows"


def sales_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.parse_dates(sales_rows(spark, folder))


PARSE_DATES_SQL = (f"SELECT row_id, loaded_at, {timestamp('order_date')} AS order_ts, "
                   f"{timestamp('ship_date')} AS ship_ts FROM order_rows")


def order_age_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.elapsed_days_rows(sales_rows(spark, folder))


ELAPSED_DAYS_SQL = (f"SELECT row_id, loaded_at, {days(timestamp('order_date'), AS_OF)} AS days "
                    f"FROM order_rows")


def days_since_first(spark: SparkSession, folder: str) -> DataFrame:
    return reports.days_since_min(sales_rows(spark, folder))


DAYS_SINCE_MIN_SQL = (
    f"WITH typed AS ({TYPED_ROWS}) SELECT row_id, loaded_at, "
    f"{days('(SELECT min(order_ts) FROM typed)', 'order_ts')} AS order_date_numeric, "
    f"{days('(SELECT min(ship_ts) FROM typed)', 'ship_ts')} AS ship_date_numeric FROM typed")


def order_years(spark: SparkSession, folder: str) -> DataFrame:
    return reports.extract_year(sales_rows(spark, folder))


EXTRACT_YEAR_SQL = (f"SELECT row_id, loaded_at, CAST(year({timestamp('order_date')}) AS INTEGER) "
                    f"AS year FROM order_rows")


def profit_parts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sign_split(sales_rows(spark, folder))


SIGN_SPLIT_SQL = ("SELECT row_id, loaded_at, profit, "
                  "CASE WHEN profit > 0 THEN profit ELSE 0.0 END AS positive_profit, "
                  "CASE WHEN profit < 0 THEN profit ELSE 0.0 END AS negative_profit FROM order_rows")


# ---------------------------------------------------------------- profiles
def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    return profile.label_codes(sales_rows(spark, folder), ["segment", "ship_mode"])


LABEL_ENCODE_SQL = (
    "WITH v AS (SELECT DISTINCT 'segment' AS \"column\", segment AS value FROM order_rows "
    "WHERE segment IS NOT NULL UNION ALL SELECT DISTINCT 'ship_mode', ship_mode FROM order_rows "
    "WHERE ship_mode IS NOT NULL) SELECT \"column\", value, CAST(row_number() OVER "
    "(PARTITION BY \"column\" ORDER BY value COLLATE \"binary\") - 1 AS INTEGER) AS code FROM v")


def amount_variances(spark: SparkSession, folder: str) -> DataFrame:
    rows = sales_rows(spark, folder)
    return profile.variance_filter(rows.select(*profile.amount_columns(rows)),
                                   profile.AMOUNT_COLUMNS)


VARIANCE_FILTER_SQL = (
    f"WITH typed AS ({TYPED_ROWS}), v AS (SELECT var_pop(amount) AS s, var_pop(quantity) AS q, "
    f"var_pop(discount) AS d, var_pop(profit) AS p FROM typed) "
    f"SELECT 'sales' AS \"column\", s AS variance, coalesce(s > 0.0099, false) AS kept FROM v "
    f"UNION ALL SELECT 'quantity', q, coalesce(q > 0.0099, false) FROM v "
    f"UNION ALL SELECT 'discount', d, coalesce(d > 0.0099, false) FROM v "
    f"UNION ALL SELECT 'profit', p, coalesce(p > 0.0099, false) FROM v")


def amount_correlations(spark: SparkSession, folder: str) -> DataFrame:
    rows = sales_rows(spark, folder)
    return corr_matrix(rows.select(*profile.amount_columns(rows)), profile.AMOUNT_COLUMNS)


def extended_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return corr_matrix(profile.extended_columns(profile.typed_sales(sales_rows(spark, folder))), profile.EXTENDED)


def extended_rfm_correlations(spark: SparkSession, folder: str) -> DataFrame:
    typed = profile.typed_sales(sales_rows(spark, folder))
    with_rfm = rfm_ops.attach_by_customer(profile.extended_columns(typed), rfm_ops.assembled(typed))
    return corr_matrix(with_rfm, profile.EXTENDED + ["recency", "frequency", "monetary"])


def _corr_sql(source: str, cols: list[str]) -> str:
    parts = []
    for a in cols:
        for b in cols:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count({b}, {a}) >= 2 "
                f"AND regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0 THEN "
                + ("1.0" if a == b else
                   f"regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))")
                + f" END AS corr FROM src")
    return f"WITH {source} " + " UNION ALL ".join(parts)


_AMOUNTS_SRC = (f"typed AS ({TYPED_ROWS}), src AS (SELECT amount AS sales, CAST(quantity AS DOUBLE) "
                f"AS quantity, discount, profit FROM typed)")
CORR_MATRIX_SQL = _corr_sql(_AMOUNTS_SRC, profile.AMOUNT_COLUMNS)

_EXTENDED_SRC = (
    f"typed AS ({TYPED_ROWS}), {DATA_RFM_CTE}, "
    f"seg AS (SELECT value, row_number() OVER (ORDER BY value COLLATE \"binary\") - 1 AS code "
    f"FROM (SELECT DISTINCT segment AS value FROM order_rows WHERE segment IS NOT NULL)), "
    f"sm AS (SELECT value, row_number() OVER (ORDER BY value COLLATE \"binary\") - 1 AS code "
    f"FROM (SELECT DISTINCT ship_mode AS value FROM order_rows WHERE ship_mode IS NOT NULL)), "
    f"src AS (SELECT t.amount AS sales, CAST(t.quantity AS DOUBLE) AS quantity, t.discount, t.profit, "
    f"CAST({days('(SELECT min(order_ts) FROM typed)', 't.order_ts')} AS DOUBLE) AS order_date_numeric, "
    f"CAST({days('(SELECT min(ship_ts) FROM typed)', 't.ship_ts')} AS DOUBLE) AS ship_date_numeric, "
    f"CAST(seg.code AS DOUBLE) AS segment_encoded, CAST(sm.code AS DOUBLE) AS ship_mode_encoded, "
    f"CAST(d.recency AS DOUBLE) AS recency, CAST(d.frequency AS DOUBLE) AS frequency, d.monetary "
    f"FROM typed t LEFT JOIN seg ON t.segment = seg.value LEFT JOIN sm ON t.ship_mode = sm.value "
    f"LEFT JOIN drfm d ON t.customer_id = d.customer_id)")
CORR_MATRIX_EXTENDED_SQL = _corr_sql(_EXTENDED_SRC, profile.EXTENDED)
CORR_MATRIX_RFM_SQL = _corr_sql(_EXTENDED_SRC,
                                profile.EXTENDED + ["recency", "frequency", "monetary"])


def scaled_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Silver RFM of customers with a recency, z-scored with population deviation."""
    from segmenta.operators.features import customer_features
    return customer_features(sales_rows(spark, folder))


ZSCORE_POPULATION_SQL = (
    f"WITH typed AS ({TYPED_ROWS}), {RFM_CTE}, p AS (SELECT * FROM rfm WHERE recency IS NOT NULL), "
    f"s AS (SELECT avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency) AS mf, "
    f"stddev_pop(frequency) AS sf, avg(monetary) AS mm, stddev_pop(monetary) AS sm FROM p) "
    f"SELECT customer_id, CASE WHEN sr > 0 THEN (recency - mr) / sr ELSE 0.0 END AS recency_z, "
    f"CASE WHEN sf > 0 THEN (frequency - mf) / sf ELSE 0.0 END AS frequency_z, "
    f"CASE WHEN sm > 0 THEN (monetary - mm) / sm ELSE 0.0 END AS monetary_z FROM p, s")


def scaled_numeric_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = sales_rows(spark, folder)
    return profile.zscore_sample(rows, ["row_id", "quantity", "discount", "profit"],
                                 keep=["row_id", "loaded_at"])


def _zscore_sample_sql(cols: list[str]) -> str:
    means = ", ".join(f"avg({c}) AS m_{c}, count({c}) AS n_{c}" for c in cols)
    devs = ", ".join(f"sqrt(sum(({c} - m_{c}) ^ 2) / (max(n_{c}) - 1)) AS s_{c}" for c in cols)
    zs = ", ".join(f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} END AS {c}_z" for c in cols)
    return (f"WITH m AS (SELECT {means} FROM order_rows), "
            f"s AS (SELECT {devs} FROM order_rows, m GROUP BY ALL) "
            f"SELECT row_id, loaded_at, {zs} FROM order_rows, m, s")


ZSCORE_SAMPLE_SQL = _zscore_sample_sql(["row_id", "quantity", "discount", "profit"])


def scaled_rfm_row_weighted(spark: SparkSession, folder: str) -> DataFrame:
    from segmenta.operators.features import row_weighted_features
    return row_weighted_features(sales_rows(spark, folder))


ZSCORE_ROW_WEIGHTED_SQL = (
    f"WITH typed AS ({TYPED_ROWS}), {DATA_RFM_CTE}, p AS (SELECT * FROM drfm WHERE recency IS NOT NULL), "
    f"m AS (SELECT sum(frequency * recency) / sum(frequency) AS mr, "
    f"sum(frequency * frequency) / sum(frequency) AS mf, sum(frequency * monetary) / sum(frequency) AS mm, "
    f"sum(frequency) AS w FROM p), "
    f"s AS (SELECT sqrt(sum(frequency * (recency - mr) ^ 2) / w) AS sr, "
    f"sqrt(sum(frequency * (frequency - mf) ^ 2) / w) AS sf, "
    f"sqrt(sum(frequency * (monetary - mm) ^ 2) / w) AS sm FROM p, m GROUP BY w) "
    f"SELECT customer_id, frequency AS weight, "
    f"CASE WHEN sr > 0 THEN (recency - mr) / sr ELSE 0.0 END AS recency_z, "
    f"CASE WHEN sf > 0 THEN (frequency - mf) / sf ELSE 0.0 END AS frequency_z, "
    f"CASE WHEN sm > 0 THEN (monetary - mm) / sm ELSE 0.0 END AS monetary_z FROM p, m, s")


# ---------------------------------------------------------------- behaviour
def monthly_retention(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.cohort_retention(sales_rows(spark, folder))


COHORT_RETENTION_SQL = (
    f"WITH typed AS ({TYPED_ROWS}), m AS (SELECT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month, "
    f"amount FROM typed WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL), "
    "c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1), "
    "size AS (SELECT cohort_month, count(*) AS customers FROM c GROUP BY 1), "
    "grid AS (SELECT cohort_month, customers, CAST(unnest(generate_series(CAST(cohort_month AS TIMESTAMP), "
    "(SELECT CAST(max(month) AS TIMESTAMP) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month FROM size), "
    f"cell AS (SELECT cohort_month, month, count(DISTINCT customer_id) AS active, {money_sum('amount')} AS sales "
    "FROM m JOIN c USING (customer_id) GROUP BY 1, 2) "
    "SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, customers, "
    "coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retention, coalesce(sales, 0.0) AS sales "
    "FROM grid LEFT JOIN cell USING (cohort_month, month)")


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.bought_together(sales_rows(spark, folder))


BOUGHT_TOGETHER_SQL = (
    "WITH h AS (SELECT DISTINCT order_id, product_id FROM order_rows WHERE order_id IS NOT NULL AND product_id IS NOT NULL), "
    "p AS (SELECT product_id, count(*) AS n FROM h GROUP BY 1), "
    "j AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders "
    "FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2) "
    "SELECT product_a, product_b, orders, orders / pa.n AS confidence_a_b, orders / pb.n AS confidence_b_a, "
    "orders * (SELECT count(DISTINCT order_id) FROM h) / (pa.n * pb.n) AS lift "
    "FROM j JOIN p pa ON product_a = pa.product_id JOIN p pb ON product_b = pb.product_id")


def recommended_products(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.product_recommendations(sales_rows(spark, folder))


PRODUCT_RECOMMENDATIONS_SQL = (
    "WITH h AS (SELECT DISTINCT customer_id, product_id FROM order_rows WHERE customer_id IS NOT NULL AND product_id IS NOT NULL), "
    "n AS (SELECT product_id, count(*) AS buyers FROM h GROUP BY 1), "
    "s AS (SELECT a.product_id AS owned, b.product_id, count(*) / any_value(buyers) AS share FROM h a JOIN h b USING (customer_id) "
    "JOIN n ON n.product_id = a.product_id WHERE a.product_id <> b.product_id GROUP BY 1, 2), "
    "c AS (SELECT customer_id, count(*) AS holdings FROM h GROUP BY 1), "
    "r AS (SELECT h.customer_id, s.product_id, round(sum(share) / any_value(holdings), 9) AS score FROM h JOIN s ON h.product_id = owned "
    "JOIN c ON c.customer_id = h.customer_id GROUP BY 1, 2), "
    "k AS (SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank, "
    "product_id, score FROM r ANTI JOIN h USING (customer_id, product_id) WHERE score > 0) SELECT * FROM k WHERE rank <= 10")


def clean_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales lines in their latest version as a table, replacing it whole, and read it back."""
    table = work_path(spark, "clean-sales") + "/sales_lines"
    table_overwrite(reports.current_lines(sales_rows(spark, folder)), table)
    return table_scan(spark, table)


LINE_COLUMNS = ["row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
                "segment", "country", "city", "state", "postal_code", "region", "product_id", "category",
                "sub_category", "product_name", "sales", "quantity", "discount", "profit", "source_file", "loaded_at"]
_TYPED = {"order_date": "order_ts", "ship_date": "ship_ts", "sales": "amount AS sales"}
CLEAN_SALES_SQL = (
    f"WITH typed AS ({TYPED_ROWS}) SELECT {', '.join(_TYPED.get(c, c) for c in LINE_COLUMNS)} FROM typed "
    "QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC, "
    f"{', '.join(f'typed.{c} DESC NULLS LAST' for c in LINE_COLUMNS)}) = 1")
