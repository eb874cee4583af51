import itertools
import random

import numpy as np

import corpus_pipeline
from segmenta.llm import language_id


def test_viterbi_equals_all_paths(monkeypatch):
    monkeypatch.setattr(language_id, "WINDOW", 3)
    rng = np.random.default_rng(4)
    sizes = [0, 1, 7, 3, 0, 6, 4, 8]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    scores = rng.normal(size=(bounds[-1], 3)) * 2
    labels = language_id.viterbi(scores, bounds, 1.5)

    def worth(path, own):
        return sum(own[i, p] for i, p in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))

    for lo, hi in zip(bounds[:-1], bounds[1:]):
        if lo < hi:
            best = max(worth(p, scores[lo:hi]) for p in itertools.product(range(3), repeat=int(hi - lo)))
            assert abs(worth(labels[lo:hi], scores[lo:hi]) - best) < 1e-9


WORDS = {"en": "the of and house water never reading", "de": "der und nicht häuser wasser über lesen", "ru": "и не дом вода никогда читать"}


def test_learned_languages_spans_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(" ".join(rng.choices(WORDS[lang].split(), k=40)), lang) for lang in WORDS for _ in range(30)]
    model = language_id.fit(spark.createDataFrame([*rows, (None, "en"), ("the", None)], "text string, lang string"))
    assert model.languages == ["de", "en", "ru"]
    mixed = "the house and the water " * 6 + "der über und nicht wasser " * 6
    texts = [None, "", "12 .. 34", "THE house of water", "und häuser lesen nicht über", "вода и дом никогда", mixed, "ⴰⴱ", "the " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "'x' as lang", "1 as score")
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 3, 4, 5, 8)] == ["und", "und", "und", "en", "de", "ru", "en"]
    assert got[7].lang_pred in model.languages and all(0 <= r.score <= 1 for r in got.values())
    signs = spark.createDataFrame(list(enumerate(["×", "2 × 3 ÷ 4", "٣٤٥", "१२३ ؟"])), "doc_id bigint, text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify(signs, model).collect()} == {("und", 0.0)}
    spans = [(s.lang, mixed.encode()[s.start:s.end].decode()) for s in got[6].spans]
    assert spans == [("en", mixed[:mixed.index("der")].strip()), ("de", mixed[mixed.index("der"):].strip())]


def test_a_small_sample_of_many_rows_still_teaches(spark):
    rows = spark.range(4000).selectExpr("concat('the house ', id) as text", "'en' as lang")
    assert language_id.fit(rows, sample_rows=40).languages == ["en"]


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    none = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert [r.lang_pred for r in language_id.identify(docs, none).collect()] == ["und"]
    assert language_id.identify(docs.limit(0), none).count() == 0


def test_pipeline_keeps_unlabelled_documents_with_letters(spark):
    texts = ["Plain words.", "été", "水", None, "", "12 + 3 = 15!"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.identified(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]
