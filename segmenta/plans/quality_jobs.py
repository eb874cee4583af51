"""Jobs that check deliveries and amounts and replay monthly reports, with reference SQL."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmenta.operators import quality, reports
from segmenta.plans.sales_jobs import CLEAN_SALES_SQL, LINE_COLUMNS
from segmenta.plans.sql_text import TYPED_ROWS, money_sum
from segmenta.sources.tables import read_table


def checked_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.delivery_check(read_table(spark, folder, "landing_files"))


def lines_with_suspect_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.suspect_amounts(reports.current_lines(read_table(spark, folder, "order_rows")))


SUSPECT_AMOUNTS_SQL = (
    f"WITH p AS (SELECT *, quantity * (1 - discount) AS units, abs(sales) / (quantity * (1 - discount)) AS unit_price "
    f"FROM ({CLEAN_SALES_SQL}) WHERE product_id IS NOT NULL AND sales IS NOT NULL AND quantity > 0 AND discount < 1), "
    "u AS (SELECT product_id, median(unit_price) AS usual_price FROM p GROUP BY 1) "
    "SELECT row_id, customer_id, product_id, sales, usual_price * units * CASE WHEN sales < 0 THEN -1 ELSE 1 END AS expected_sales, "
    "unit_price, usual_price FROM p JOIN u USING (product_id) WHERE unit_price > 2 * usual_price OR unit_price < usual_price / 2")


def monthly_reports(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sales_as_reported(read_table(spark, folder, "order_rows"))


SALES_AS_REPORTED_SQL = (
    f"WITH typed AS ({TYPED_ROWS}), "
    "m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(loaded_at)), date_trunc('month', max(loaded_at)), "
    "INTERVAL 1 MONTH)) AS DATE) AS report_month FROM order_rows), "
    "v AS (SELECT * FROM typed JOIN m ON loaded_at < report_month + INTERVAL 1 MONTH "
    "QUALIFY row_number() OVER (PARTITION BY report_month, row_id ORDER BY loaded_at DESC, "
    f"{', '.join(f'typed.{c} DESC NULLS LAST' for c in LINE_COLUMNS)}) = 1), "
    "r AS (SELECT report_month, CAST(date_trunc('month', order_ts) AS DATE) AS order_month, count(*) AS lines, "
    f"{money_sum('amount')} AS sales FROM v WHERE order_ts IS NOT NULL GROUP BY 1, 2) "
    "SELECT r.*, coalesce(f.sales, 0.0) AS final_sales FROM r LEFT JOIN "
    "(SELECT order_month, sales FROM r WHERE report_month = (SELECT max(report_month) FROM m)) f USING (order_month)")
