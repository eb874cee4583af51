import os

import pytest
import sentencepiece
import tokenizers

from segmenta.llm.token_counts import count_tokens

TEXTS = [None, "", " ", "a  b", "été 水 \x00", "<s> x </s> <|endoftext|>", "word " * 9000, "a  b", "new"]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_equal_the_library_and_are_cached(spark, scratch, name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        want = [len(model.encode(t or "")) for t in TEXTS]
    else:
        model = tokenizers.Tokenizer.from_file(path)
        want = [len(model.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    docs = spark.createDataFrame([*enumerate(TEXTS), (0, None), (None, "a  b"), (None, "only here")], "doc_id bigint, text string").selectExpr("*", "1 as n_tokens", "2 as digest")
    cache = f"{scratch}/counts"
    for part in (docs.where("doc_id < 4"), docs, docs):
        got = count_tokens(part, path, cache).collect()
        assert len(got) == part.count()
        assert all((r.n_tokens, r.n_bytes) == (want[r.doc_id], len((TEXTS[r.doc_id] or "").encode())) for r in got if r.doc_id is not None)
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS}) + 1
    assert count_tokens(docs.limit(0), path, cache).count() == 0


def test_the_job_reuses_stored_counts(spark, scratch):
    from segmenta.llm import corpus_jobs
    spark.createDataFrame([(1, "one two"), (2, "x " * 5000)], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    first, again = (sorted(corpus_jobs.document_tokens(spark, scratch, f"{scratch}/counts").collect()) for _ in range(2))
    assert first == again and [r.over_limit for r in first] == [False, True]
    stored = spark.read.parquet(f"{scratch}/counts")
    assert stored.count() == stored.distinct().count() == 2
