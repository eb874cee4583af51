import datetime as dt

import pytest
from pyspark.sql import functions as F

from segmenta.functions.values import days_between, parse_timestamp, sales_amount, timestamp_literal


def test_sales_amount_reads_only_numbers(spark):
    texts = ["120", "-45.2", "12.3456", " 7.5 ", "1e3", "+.5", "n/a", "#VALUE!", "NaN", "--",
             "12.5 EUR", "1,204", "", None, "1e999", "inf"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(sales_amount("s")).collect()]
    assert got == [120.0, -45.2, 12.3456, 7.5, 1000.0, 0.5] + [None] * 10


def test_parse_timestamp_layouts(spark):
    texts = ["1/2/2019", "12/31/2024", "2021-03-05", "2021-03-05 14:07:09", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(parse_timestamp("d")).collect()]
    assert got == [dt.datetime(2019, 1, 2), dt.datetime(2024, 12, 31), dt.datetime(2021, 3, 5),
                   dt.datetime(2021, 3, 5, 14, 7, 9), None]


@pytest.mark.parametrize("bad", ["2021/03/05", "13/45/2020", "2/30/2021", "yesterday"])
def test_parse_timestamp_fails_on_unknown_text(spark, bad):
    df = spark.createDataFrame([(bad,)], "d string")
    with pytest.raises(Exception):
        df.select(parse_timestamp("d")).collect()


def test_days_between_floors_whole_days(spark):
    anchor = dt.datetime(2025, 1, 1)
    rows = [(dt.datetime(2024, 12, 31, 15, 0), 0), (dt.datetime(2024, 12, 30), 2),
            (dt.datetime(2025, 1, 1, 0, 0, 0, 1), -1), (dt.datetime(2025, 1, 2, 12), -2)]
    df = spark.createDataFrame([(r[0],) for r in rows], "t timestamp_ntz")
    got = [r[0] for r in df.select(days_between("t", timestamp_literal(anchor))).collect()]
    assert got == [r[1] for r in rows]


def test_days_between_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2024, 3, 9, 12),)], "t timestamp_ntz")
        got = df.select(days_between("t", F.lit("2024-03-11 11:30:00").cast("timestamp_ntz"))).first()[0]
        assert got == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_correlations_equal_pairwise_complete_ones(spark):
    import numpy as np
    import pandas as pd
    from segmenta.operators.correlation import corr_matrix
    rng = np.random.default_rng(5)
    x = pd.DataFrame(rng.normal(size=(400, 4)), columns=list("abcd"))
    x["b"] = 1e7 + 0.1 * x["a"] + 0.05 * x["b"]
    x["still"], x["gone"] = 0.1, None
    x.loc[::7, "a"] = x.loc[::5, "c"] = None
    rows = [tuple(None if pd.isna(v) else float(v) for v in r) for r in x.itertuples(index=False)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in x.columns)).repartition(6)
    got = {(r.col_a, r.col_b): r["corr"] for r in corr_matrix(df, list(x.columns)).collect()}
    want = x[list("abcd")].corr()
    assert len(got) == 36 and all(abs(got[a, b] - want.loc[a, b]) < 1e-6 for a in "abcd" for b in "abcd")
    assert all(got[c, o] is None for c in ("still", "gone") for o in x.columns)
    assert {r["corr"] for r in corr_matrix(df.limit(0), ["a", "b"]).collect()} == {None}
