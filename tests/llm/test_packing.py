import itertools
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from segmenta.llm import corpus_jobs
from segmenta.llm.packing import bucket_boundaries, packed


def test_boundaries_equal_all_choices():
    rng = np.random.default_rng(8)
    for n in range(1, 9):
        lengths, counts = np.sort(rng.choice(50, n, replace=False)) + 1, rng.integers(1, 20, n)
        for buckets in (1, 2, 3, 9):
            limits, waste = bucket_boundaries(lengths, counts, buckets)
            pad = lambda chosen: sum(c * (min(x for x in chosen if x >= m) - m) for m, c in zip(lengths, counts))
            best = min(pad((*some, lengths[-1])) for k in range(min(buckets, n)) for some in itertools.combinations(lengths[:-1], k))
            assert len(limits) <= buckets and waste == best == pad(limits)
    assert bucket_boundaries(np.array([], int), np.array([], int), 3) == ([], 0)


def test_batches_hold_every_token_once(spark):
    texts = [None, "", " \n"] + ["w " * n for n in [1, 1, 2, 3, 7, 8, 9, 16, 17, 40, 1000]] + ["a b c"] * 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 as part", "2 as batch")
    rows = packed(docs.repartition(3), max_tokens=8, buckets=3, batch_tokens=20).collect()
    total = Counter()
    batches = defaultdict(list)
    for r in rows:
        total[r.doc_id] += r.n_tokens
        assert r.start == 8 * r.part and r.n_tokens <= 8
        if r.n_tokens:
            assert r.n_tokens <= r.padded_to
            batches[r.padded_to, r.batch].append(r.slot)
        else:
            assert (r.padded_to, r.batch, r.slot) == (None, None, None)
    assert [total[i] for i in range(len(texts))] == [len((t or "").split()) for t in texts]
    for (length, number), slots in batches.items():
        last = number == max(n for size, n in batches if size == length)
        assert sorted(slots) == list(range(len(slots))) and (last or len(slots) == 20 // length) and len(slots) * length <= 20
    assert packed(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        packed(docs, max_tokens=10, batch_tokens=5)


def test_jobs_measure_sequences_in_tokens(spark, scratch):
    texts = [None, "", "unbelievably antidisestablishmentarian " * 900, "0123456789" * 700, "short text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for result in (corpus_jobs.packed_batches(spark, scratch), corpus_pipeline.batched(spark, docs, scratch)):
        total = Counter()
        for r in result.collect():
            total[r.doc_id] += r.n_tokens
            assert r.n_tokens <= 2048
        assert [total[i] for i in range(len(texts))] == [len(model.encode(t or "")) for t in texts]
