import hashlib
import random

import numpy as np
import pytest

from segmenta.llm import repeated_strings
from segmenta.llm.repeated_strings import LENGTH, without_repeated_strings


def _expected(docs):
    seen, out = set(), {}
    for doc_id, text in sorted(docs.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            piece = data[i:i + LENGTH]
            if piece in seen:
                gone[i:i + LENGTH] = b"\1" * LENGTH
            seen.add(piece)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("crowd", [repeated_strings.CROWD, 3, 1])
def test_equals_plain_python(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_strings, "CROWD", crowd)
    rng = random.Random(7)
    make = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [make(n) for n in (98, 99, 100, 101, 102, 150, 300, 1000)]
    docs = {}
    for i in range(-10, 110):
        parts = [make(rng.randint(0, 60)) + rng.choice(shared) for _ in range(rng.randint(0, 4))]
        if parts and rng.random() < 0.4:  # one changed letter inside a shared passage
            at = rng.randrange(len(parts[0]))
            parts[0] = parts[0][:at] + "X" + parts[0][at + 1:]
        docs[i] = "".join(parts)
    docs |= {200: None, 201: "", 202: "a" * 350, 203: "ab" * 300, 204: "a" * 99, 205: docs[3], 206: docs[3], 207: "abc" * 400 + "ab" * 100, 208: "é" * 120}
    table = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string").selectExpr("*", "1 as start", "2 as anchor")
    got = {r.doc_id: tuple(r)[1:5] for r in without_repeated_strings(table.repartition(5)).collect()}
    want = _expected(docs)
    assert {i: (got[i], want[i]) for i in want if got.get(i) != want[i]} == {}
    assert len(got) == len(want)
    assert without_repeated_strings(table.limit(0)).count() == 0


def test_two_of_each_anchor_are_counted():
    anchors = np.array([5, 7, 5, 5, 9, 5], np.uint64)
    spare, frequent = repeated_strings._spare(anchors, np.array([9], np.uint64))
    assert spare.tolist() == [False, False, False, True, True, True] and frequent.tolist() == [9]
    many = np.full(repeated_strings.FREQUENT, 3, np.uint64)
    assert repeated_strings._spare(many, frequent)[1].tolist() == [3, 9]
    assert len(repeated_strings._spare(anchors[:0], frequent)[0]) == 0


def test_names_are_ranks_of_rows():
    rng = np.random.default_rng(1)
    columns = [rng.integers(0, 3, 500), rng.choice([-(1 << 63), -1, 0, (1 << 63) - 1], 500), *rng.integers(0, 1 << 30, (3, 5))[:, rng.integers(0, 5, 500)]]
    rows = list(zip(*(c.tolist() for c in columns)))
    place = {row: i for i, row in enumerate(sorted(set(rows)))}
    assert repeated_strings._names(*columns).tolist() == [place[row] for row in rows]
