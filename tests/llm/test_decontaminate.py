import random

from segmenta.llm import decontaminate

FIELDS = "doc_id bigint, text string"


def _naive_tiles(doc, item, least):
    """Longest common run of unmarked words, again and again."""
    doc, item, covered = list(doc), list(item), 0
    while True:
        best = (0, 0, 0)
        for d in range(len(doc)):
            for i in range(len(item)):
                n = 0
                while d + n < len(doc) and i + n < len(item) and doc[d + n] is not None and doc[d + n] == item[i + n]:
                    n += 1
                if n > best[0]:
                    best = (n, d, i)
        n, d, i = best
        if n < least:
            return covered
        doc[d:d + n], item[i:i + n] = [None] * n, [0] * n
        covered += n


def test_equals_naive_tiling(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(30)]
    items = [(i, rng.choices(words, k=rng.randint(3, 40))) for i in range(12)]
    docs = []
    for n in range(60):
        text = rng.choices(words, k=rng.randint(0, 50))
        own = rng.choice(items)[1]
        cut = rng.randint(0, len(own))
        docs.append((n, text[:20] + own[cut:] + text[20:25] + own[:cut] + text[25:]))  # moved passages
    want = {(d, i, _naive_tiles(doc, item, 5)) for d, doc in docs for i, item in items}
    got = decontaminate.leaked_items(spark.createDataFrame([(d, " ".join(t)) for d, t in docs], FIELDS).repartition(3),
                                     spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id bigint, text string"))
    sizes = {i: len(t) for i, t in items}
    assert {(r.doc_id, r.item_id, r.matched_words) for r in got.collect()} == {x for x in want if x[2] >= 5 and x[2] >= 0.6 * sizes[x[1]]}


def test_phrases_of_many_items(spark):
    """Items that share phrases, some of them covered by nothing else, against naive tiling."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    phrases = [rng.choices(words, k=n) for n in (6, 6, 9)]
    items = [(i, rng.choice(phrases) + rng.choices(words, k=rng.randint(0, 9)) + rng.choice(phrases)) for i in range(40)]
    docs = [(n, rng.choices(words, k=5) + phrases[n % 3] + rng.choices(words, k=3) + rng.choice([rng.choice(items)[1], phrases[n % 2]])) for n in range(30)]
    sizes = {i: len(t) for i, t in items}
    want = {(d, i, _naive_tiles(doc, item, 5)) for d, doc in docs for i, item in items}
    got = decontaminate.leaked_items(spark.createDataFrame([(d, " ".join(t)) for d, t in docs], FIELDS),
                                     spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id, r.matched_words) for r in got.collect()} == {x for x in want if x[2] >= 5 and x[2] >= 0.6 * sizes[x[1]]}


def test_one_common_phrase_brings_no_candidates():
    rest = [" ".join(f"w{i}x{j}" for j in range(14)) for i in range(50)]
    index = decontaminate._item_index([f"which of the following is true {r}" for r in rest], 5, 0.6)
    assert len(index["seeds"]) == 50 * 16 and len(index["telling"]) == 50 * 14


def test_blocks_case_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 40)
    passage = "alpha beta gamma, delta epsilon zeta eta theta."
    docs = spark.createDataFrame([(1, None), (2, ""), (3, f"x {passage.upper()} y"), (4, "alpha beta"), (5, "q " * 50_000 + passage)], FIELDS)
    items = spark.createDataFrame([(7, passage, "c"), (7, passage, "c"), (8, None, "c"), (9, "alpha beta", "c"), (None, "", "c")], "item_id bigint, text string, doc_id string")
    got = sorted((r.doc_id, r.item_id, r.matched_words) for r in decontaminate.leaked_items(docs, items).collect())
    assert got == [(3, 7, 8), (3, 7, 8), (5, 7, 8), (5, 7, 8)]
    assert decontaminate.leaked_items(docs, items.limit(0)).count() == 0
    assert decontaminate.leaked_items(docs.limit(0), items).count() == 0
