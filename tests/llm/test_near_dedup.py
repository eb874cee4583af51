import random
import re

import pytest

from segmenta.llm import near_dedup
from segmenta.llm.components import smallest_reachable
from segmenta.llm.near_dedup import near_duplicate_groups


def brute_force(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[doc_id] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("width,block", [(4, near_dedup.BLOCK_MEMBERS), (5, 3)])
def test_groups_equal_all_pairs(spark, monkeypatch, width, block):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", block)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "one"), (4, "One"), (5, "one two"), (6, "É é"), (7, "é é"), (8, "x " * 9000)]
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.randint(20, 200))
        for _ in range(rng.choice([1, 1, 2, 12])):  # chains of growing difference around the threshold
            for _ in range(rng.randint(0, 5)):
                base = base[:]
                base[rng.randrange(len(base))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(base)))
            if rng.random() < 0.3:
                rows.append((len(rows), "\t".join(base).upper()))
    template = rng.choices(vocabulary, k=150)
    for _ in range(50):  # one template, different endings: alike, but mostly below the threshold
        rows.append((len(rows), " ".join(template + rng.choices(vocabulary, k=rng.randint(15, 40)))))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' as component_id", "1 as rep")
    got = near_duplicate_groups(docs.repartition(5), width, 80).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_force(rows, width, 80)


def test_empty_table_repeated_rows_and_null_ids(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicate_groups(none).count() == 0
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (7, "A b c d e f")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in got) == [(-1, None, True), (5, 5, True), (5, 5, True), (7, 5, False)]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, j) for j in range(101, 140)] + [(205, 203), (203, 209), (7, 7)]
    got = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    want = {i: 0 for i in range(61)} | {j: 100 for j in range(100, 140)} | {205: 203, 203: 203, 209: 203}
    assert got == want
