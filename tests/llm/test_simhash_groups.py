import random
import re

import numpy as np
import xxhash

from segmenta.llm import simhash_groups as S


def plain_fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_groups(marks):
    """doc_id -> smallest doc_id reachable, by comparing all pairs."""
    low = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for i in marks:
            for j in marks:
                if (marks[i] ^ marks[j]).bit_count() <= 3 and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


def test_texts_are_grouped_like_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One"), (4, "one"), (5, "one two"), (6, "É é É"), (7, "w " * 3000), (8, "Ein Wort\x0bnoch")]
    for _ in range(25):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(60, 400))]
        for _ in range(rng.choice([1, 3, 6])):
            words = words[:]
            words[rng.randrange(len(words))] = "Other"
            rows.append((len(rows), "  ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as fingerprint", "2 as anchor")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in S.simhash_groups(docs).collect()}
    marks = {i: plain_fingerprint(t) for i, t in rows}
    low = plain_groups(marks)
    assert got == {i: (marks[i], low[i]) for i in marks}
    monkeypatch.setattr(S, "PIECE", 50)  # words held a few at a time give the same fingerprint
    assert all(int(S.fingerprint((t or "").encode())) == marks[i] for i, t in rows)


def test_links_equal_all_pairs_also_at_crowded_anchors(spark):
    rng = random.Random(4)
    marks = {0, 7, (1 << 64) - 1}
    for _ in range(60):  # chains of one to four changed bits around random centres
        mark = rng.getrandbits(64)
        for _ in range(6):
            marks.add(mark)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                mark ^= 1 << bit
    centre = rng.getrandbits(64)
    marks |= {centre ^ (a << 40) ^ (b << 60) for a in range(64) for b in range(8)}
    marks = sorted(marks)
    want = plain_groups(dict(enumerate(marks)))
    held = spark.createDataFrame([(int(np.uint64(m).astype(np.int64)),) for m in marks], "fingerprint bigint")
    for block in (S.BLOCK, 40):
        links = [(np.int64(r.a).astype(np.uint64), np.int64(r.b).astype(np.uint64)) for r in S._links(held, block).collect()]
        at = {m: i for i, m in enumerate(marks)}
        low = dict(enumerate(range(len(marks))))
        for _ in range(len(marks)):
            before = dict(low)
            for a, b in links:
                low[at[int(a)]] = low[at[int(b)]] = min(low[at[int(a)]], low[at[int(b)]])
            if low == before:
                break
        assert low == want


def test_odd_rows(spark):
    assert S.simhash_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    rows = [(5, "a b c d"), (5, "a b c d"), (None, "A b c d"), (None, "nothing like it here")]
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in S.simhash_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert got == [(-1, -1), (-1, 5), (5, 5), (5, 5)]
