"""Exact ranks, quantile scores, medians and segment profiles against brute force."""
import statistics

import pytest

from segmenta.operators.profile import segment_profile
from segmenta.operators.ranking import group_medians, quantile_score, value_ranks
from segmenta.plans.sales_jobs import rfm_scores

# Small made-up rows: a hot group "a" holding most rows, repeated values,
# a null value and a null group.
ROWS = ([("a", float(v % 7)) for v in range(40)] + [("a", None), ("b", 3.0), ("b", 3.0),
        ("b", -1.5), ("c", 2.0), (None, 5.0), (None, 1.0)])


@pytest.fixture()
def values(spark):
    return spark.createDataFrame(ROWS, "g string, v double")


def test_value_ranks_match_counting(values):
    got = {(r["g"], r["v"]): (r["count"], r["below"], r["n"])
           for r in value_ranks(values, "v", ["g"], partitions=3).collect()}
    kept = [(g, v) for g, v in ROWS if v is not None]
    want = {}
    for g, v in set(kept):
        same = [x for h, x in kept if h == g]
        want[(g, v)] = (same.count(v), sum(x < v for x in same), len(same))
    assert got == want


def test_value_ranks_without_groups(values):
    got = {r["v"]: r["below"] for r in value_ranks(values, "v", partitions=4).collect()}
    kept = [v for _, v in ROWS if v is not None]
    assert got == {v: sum(x < v for x in kept) for v in set(kept)}


def test_quantile_score_shares_ties_and_keeps_nulls(values):
    out = quantile_score(values, "v", "s", 5).collect()
    kept = [v for _, v in ROWS if v is not None]
    assert len(out) == len(ROWS)
    for r in out:
        if r["v"] is None:
            assert r["s"] is None
        else:
            assert r["s"] == 1 + (5 * sum(x < r["v"] for x in kept)) // len(kept)


def test_group_medians_match_statistics(values):
    got = {r["g"]: r["m"] for r in group_medians(values, "v", ["g"], "m").collect()}
    want = {}
    for g in {g for g, _ in ROWS}:
        xs = [v for h, v in ROWS if h == g and v is not None]
        want[g] = statistics.median(xs)
    assert got == want


def test_rfm_scores_order(spark):
    # Made-up customers: x is the most recent, most frequent, biggest spender.
    rfm = spark.createDataFrame(
        [("x", 1, 9, 900.0), ("y", 50, 1, 5.0), ("z", 50, 1, 5.0), ("w", None, 0, 0.0),
         ("u", 20, 4, 50.0)],
        "customer_id string, recency bigint, frequency bigint, monetary double")
    got = {r["customer_id"]: (r["r_score"], r["f_score"], r["m_score"], r["rfm_cell"])
           for r in rfm_scores(rfm).collect()}
    assert got["x"] == (5, 5, 5, "555")
    assert got["y"] == got["z"]
    assert got["w"][0] is None and got["w"][3] is None
    assert got["u"][0] > got["y"][0]


def test_segment_profile_matches_brute_force(spark):
    # Made-up export rows: customer c1 repeats on many rows, one row has no
    # customer and one customer has no segment.
    rows = ([("c1", 1, 10, 5, 100.0)] * 6 + [("c2", 1, 30, 1, 7.5), ("c3", 2, 3, 2, 40.0),
            ("c4", 2, 8, 4, 10.0), ("c5", None, 90, 1, 1.0), (None, None, None, None, None)])
    df = spark.createDataFrame(
        rows, "customer_id string, cluster int, recency bigint, frequency bigint, monetary double")
    got = {r["cluster"]: r.asDict() for r in segment_profile(df).collect()}
    for seg in (1, 2, None):
        seg_rows = [r for r in rows if r[1] == seg]
        custs = {r[0]: r for r in seg_rows if r[0] is not None}
        assert got[seg]["rows"] == len(seg_rows)
        assert got[seg]["customers"] == len(custs)
        for i, m in enumerate(("recency", "frequency", "monetary"), start=2):
            xs = [c[i] for c in custs.values()]
            assert got[seg][f"{m}_mean"] == pytest.approx(statistics.mean(xs))
            assert got[seg][f"{m}_median"] == pytest.approx(statistics.median(xs))


def test_group_quantiles_match_spark_percentile(spark, values):
    from pyspark.sql import functions as F

    from segmenta.operators.ranking import group_quantiles

    weighted = values.withColumn("w", (F.abs(F.hash("v")) % 3 + 1).cast("bigint"))
    probs = {"q1": 0.25, "q2": 0.5, "q3": 0.75, "p9": 0.9}
    got = {r["g"]: [r[k] for k in probs] for r in
           group_quantiles(weighted, "v", ["g"], probs, weight="w").collect()}
    want = {r["g"]: list(r["q"]) for r in weighted.where(F.col("v").isNotNull()).groupBy("g").agg(
        F.percentile("v", F.array(*[F.lit(p) for p in probs.values()]), F.col("w")).alias("q"))
        .collect()}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == pytest.approx(want[g])
