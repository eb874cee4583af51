import hashlib
import random
import re

import numpy as np

from segmenta.llm import fuse_filter
from segmenta.llm.exact_dedup import deduplicated_table, exact_duplicates


def test_filter_holds_every_key_and_few_others():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 10, 1000, 200_000):
        keys = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        held = fuse_filter.build(np.concatenate([keys, keys[:5]]))
        assert fuse_filter.contains(held, keys).all()
        assert fuse_filter.contains(held, rng.integers(0, 1 << 63, 100_000, dtype=np.uint64)).mean() < 0.006
        assert len(held) < 24 + 1.3 * n + 400


def _expected(rows):
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    out = {}
    for i, text in norm.items():
        same = [j for j in norm if norm[j] == text]
        out[i] = (min(same), len(same), i == min(same), hashlib.sha256(text.encode()).hexdigest())
    return out


def test_equals_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "\n\t ", "a b", "a  b", "a b", " a b", "é", "z" * 100_000] + [f"t {i}" for i in range(50)]
    rows = [(i, rng.choice(texts)) for i in range(-20, 400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' as digest", "1 as keep_id")
    want = _expected(rows)
    for got in (deduplicated_table(docs), exact_duplicates(docs.where("doc_id % 3 = 0"), docs.where("doc_id % 3 <> 0"))):
        assert {r[0]: tuple(r)[1:] for r in got.collect()} == want


def test_empty_tables_and_null_ids(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert deduplicated_table(none).count() == 0
    rows = [(None, "a"), (4, "a"), (4, "a"), (None, "b")]
    got = deduplicated_table(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r.doc_id or -1, r.keep_id or -1, r.group_size, r.kept) for r in got.collect()) == [
        (-1, -1, 1, True), (-1, 4, 3, False), (4, 4, 3, True), (4, 4, 3, True)]
