"""Customers over time: values against SQL, segments against a plain nearest-centre search."""
import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from segmenta.operators import lifecycle
from segmenta.operators.rfm import rfm
from segmenta.plans import lifecycle_jobs
from segmenta.plans.sql_text import TYPED_ROWS

RFM = ["recency", "frequency", "monetary"]


def _typed(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_rows AS SELECT * FROM '{folder}/order_rows.parquet'")
    con.execute(f"CREATE VIEW typed AS {TYPED_ROWS}")
    return con


def _rfm_before(con, day):
    """RFM at a day from the orders before it, by customer."""
    rows = con.execute(
        f"SELECT customer_id, CAST(floor(epoch(TIMESTAMP '{day}' - max(order_ts)) / 86400) AS BIGINT), count(order_id), "
        f"coalesce(sum(amount), 0) FROM typed WHERE customer_id IS NOT NULL AND order_ts < TIMESTAMP '{day}' GROUP BY 1").fetchall()
    return {r[0]: r[1:] for r in rows}


def _means_are_nearest(values, labels, means, deviations, centres):
    z = (np.array(values, float) - means) / deviations
    d = ((z[:, None] - centres[None]) ** 2).sum(2)
    assert (d[np.arange(len(z)), labels] <= d.min(1) + 1e-9).all()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_follows_one_model(spark, data_dir, name):
    rows = lifecycle_jobs.segment_history(spark, f"{data_dir}/{name}").collect()
    con = _typed(f"{data_dir}/{name}")
    last = [r for r in rows if r.as_of.year == 2025]
    x = np.array([[r[c] for c in RFM] for r in last], float)
    means, deviations = x.mean(0), x.std(0)
    labels = np.array([r.cluster for r in last])
    centres = np.array([((x - means) / deviations)[labels == j].mean(0) for j in range(4)])
    held = {(r.as_of.year, r.customer_id): r.cluster for r in rows}
    assert len(held) == len(rows)
    for year in range(2020, 2026):
        mine = [r for r in rows if r.as_of.year == year]
        want = _rfm_before(con, f"{year}-01-01")
        assert {r.customer_id for r in mine} == set(want)
        for r in mine:
            assert (r.recency, r.frequency) == want[r.customer_id][:2] and math.isclose(r.monetary, want[r.customer_id][2], abs_tol=1e-6)
            assert r.previous_cluster == held.get((year - 1, r.customer_id))
        _means_are_nearest([[r[c] for c in RFM] for r in mine], [r.cluster for r in mine], means, deviations, centres)


def test_segments_of_no_customers(spark, scratch):
    empty = spark.createDataFrame([], "customer_id string, recency bigint, frequency bigint, monetary double")
    lifecycle.fit_segments(empty).save(spark, f"{scratch}/model")
    one = spark.createDataFrame([("a", 1, 1, 1.0)], empty.schema)
    assert lifecycle.SegmentModel.load(spark, f"{scratch}/model").assign(one).first().cluster is None


def _log_loss(rows, chance):
    return -sum(math.log(chance(r) if r.reordered else 1 - chance(r)) for r in rows) / len(rows)


def test_forecast_beats_the_past_share(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = lifecycle_jobs.reorder_forecast(spark, folder).collect()
    con = _typed(folder)
    want = _rfm_before(con, "2024-10-03")
    buyers = lambda a, b: {r[0] for r in con.execute(
        f"SELECT DISTINCT customer_id FROM typed WHERE customer_id IS NOT NULL AND order_ts >= '{a}' AND order_ts < '{b}'").fetchall()}
    after = buyers("2024-10-03", "2025-01-01")
    assert {r.customer_id for r in rows} == set(want)
    for r in rows:
        assert (r.recency, r.frequency) == want[r.customer_id][:2] and math.isclose(r.monetary, want[r.customer_id][2], abs_tol=1e-6)
        assert r.reordered == (r.customer_id in after) and 0 < r.probability < 1
    learned = set(_rfm_before(con, "2024-07-05"))
    share = len(learned & buyers("2024-07-05", "2024-10-03")) / len(learned)
    assert _log_loss(rows, lambda r: r.probability) < _log_loss(rows, lambda r: share)


def test_forecast_ignores_later_orders_and_constant_pasts(spark):
    rows = [("a", "o1", "1/5/2024", "10"), ("b", "o2", "2024-08-01", "n/a"), ("c", None, None, "5"), (None, "o3", "2024-01-01", "1"),
            ("a", "o4", "2024-12-01", "3")]
    sales = spark.createDataFrame(rows, "customer_id string, order_id string, order_date string, sales string")
    got = {r.customer_id: r for r in lifecycle.reorder_forecast(sales).collect()}
    assert set(got) == {"a", "b"} and got["a"].reordered and not got["b"].reordered
    fewer = lifecycle.reorder_forecast(sales.where("order_id is null or order_id <> 'o4'"))
    assert {r.customer_id: r.probability for r in fewer.collect()} == {k: r.probability for k, r in got.items()}
    assert lifecycle.reorder_forecast(sales.where(F.lit(False))).count() == 0
