import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmenta.llm.hard_negatives import exact_products, hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def plain(rows):
    """Every score by plain integer arithmetic."""
    kept = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        kept[vec_id] = min(kept.get(vec_id, row), row)
    out = set()
    for a in [i for i in kept if i % 10 == 0]:
        scored = sorted((-sum(x * y for x, y in zip(kept[a][1], v)), i, label) for i, (label, v) in kept.items() if i != a)
        for positive, p, _ in [s for s in scored if s[2] == kept[a][0]][:5]:
            fits = [s for s in scored if s[2] != kept[a][0] and 30 * -positive <= -100 * s[0] <= 90 * -positive][:10]
            out |= {(a, p, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("block", [8192, 40])
def test_equals_plain_arithmetic(spark, block):
    rng = np.random.default_rng(3)
    rows = [(i, [round(float(x), 2) for x in rng.normal(0, 0.4, 70) + (i % 3) * 0.2], int(rng.integers(0, 3))) for i in range(150)]
    rows += [(200 + i, rows[7][1], i % 2) for i in range(12)]  # equal scores
    rows += [(7, rows[7][1], 0), (7, rows[8][1], 2), (300, [0.0] * 70, 1), (310, [], 1), (320, [1.5, -2.0], 0),
             (330, None, 1), (340, [1.0, None], 1), (350, [math.nan], 1), (360, [math.inf], 0), (370, [1.0], None), (None, [1.0], 1)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as rank", "2 as anchor_id", "3 as vector")
    got = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0, block=block).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows) and got


def test_products_are_exact_for_large_values():
    rng = np.random.default_rng(1)
    for size in (1, 300, 1_000_000):
        a, b = rng.integers(-size, size + 1, (5, 130)), rng.integers(-size, size + 1, (7, 130))
        a[0], b[0] = size, -size
        assert (exact_products(a, b, 130 * size * size) == a @ b.T).all()


def test_odd_tables(spark):
    anchor = F.col("vec_id") % 10 == 0
    assert hard_negatives(spark.createDataFrame([], SCHEMA), anchor).count() == 0
    assert hard_negatives(spark.createDataFrame([(0, [1.0], 1)], SCHEMA), anchor).count() == 0
    with pytest.raises(ValueError, match="too long"):
        hard_negatives(spark.createDataFrame([(0, [1e9], 1)], SCHEMA), anchor)
