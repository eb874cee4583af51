"""Every job that SQL can state is compared with its DuckDB statement."""
import math

import duckdb
import pytest

from segmenta.plans import quality_jobs as Q
from segmenta.plans import sales_jobs as J

PAIRS = [
    (J.customer_rfm, J.RFM_SQL), (J.customer_recency_vs_latest, J.RECENCY_VS_LATEST_SQL),
    (J.customer_frequency_rows, J.FREQUENCY_ROWS_SQL), (J.customer_monetary, J.MONETARY_SUM_SQL),
    (J.customer_rfm_data_anchored, J.RFM_ASSEMBLE_SQL), (J.sales_with_rfm, J.ATTACH_RFM_SQL),
    (J.city_sales, J.SALES_BY_CITY_SQL), (J.best_cities, J.TOP_CITIES_SQL),
    (J.sales_profit_by_year, J.YEARLY_SALES_PROFIT_SQL),
    (J.customer_frequency_histogram, J.FREQUENCY_HISTOGRAM_SQL),
    (J.sales_table_shape, J.TABLE_SHAPE_SQL), (J.sales_preview, J.PREVIEW_SQL),
    (J.sales_amounts, J.CAST_DOUBLE_SQL), (J.rfm_input_columns, J.SELECT_RENAME_SQL),
    (J.numeric_sales_columns, J.SELECT_NUMERIC_SQL), (J.sales_timestamps, J.PARSE_DATES_SQL),
    (J.order_age_days, J.ELAPSED_DAYS_SQL), (J.days_since_first, J.DAYS_SINCE_MIN_SQL),
    (J.order_years, J.EXTRACT_YEAR_SQL), (J.profit_parts, J.SIGN_SPLIT_SQL),
    (J.category_codes, J.LABEL_ENCODE_SQL), (J.amount_variances, J.VARIANCE_FILTER_SQL),
    (J.amount_correlations, J.CORR_MATRIX_SQL),
    (J.extended_correlations, J.CORR_MATRIX_EXTENDED_SQL),
    (J.extended_rfm_correlations, J.CORR_MATRIX_RFM_SQL),
    (J.scaled_rfm, J.ZSCORE_POPULATION_SQL), (J.scaled_numeric_rows, J.ZSCORE_SAMPLE_SQL),
    (J.scaled_rfm_row_weighted, J.ZSCORE_ROW_WEIGHTED_SQL),
    (J.monthly_retention, J.COHORT_RETENTION_SQL),
    (J.products_bought_together, J.BOUGHT_TOGETHER_SQL),
    (J.clean_sales_table, J.CLEAN_SALES_SQL),
    (J.customer_rfm_scores, J.RFM_SCORES_SQL),
    (Q.lines_with_suspect_amounts, Q.SUSPECT_AMOUNTS_SQL),
    (Q.monthly_reports, Q.SALES_AS_REPORTED_SQL),
    (J.recommended_products, J.PRODUCT_RECOMMENDATIONS_SQL),
]
ODD_PAIRS = PAIRS[:8] + PAIRS[-7:]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def compare(spark, folder, job, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_rows AS SELECT * FROM '{folder}/order_rows.parquet'")
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, folder).collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
    assert got == want


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, data_dir, job, sql):
    compare(spark, f"{data_dir}/sf0.001", job, sql)


@pytest.mark.parametrize("job,sql", ODD_PAIRS, ids=[p[0].__name__ for p in ODD_PAIRS])
def test_job_matches_sql_on_odd_rows(spark, data_dir, job, sql):
    import os
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row table set beside the scale folders")
    compare(spark, odd, job, sql)


def test_rfm_plan_has_one_shuffle_and_no_python(spark, data_dir):
    df = J.customer_rfm(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_recommendations_from_many_blocks(spark, data_dir, monkeypatch):
    from segmenta.operators import behaviour
    monkeypatch.setattr(behaviour, "SCORE_BLOCK", (60, 500))
    compare(spark, f"{data_dir}/sf0.001", J.recommended_products, J.PRODUCT_RECOMMENDATIONS_SQL)
