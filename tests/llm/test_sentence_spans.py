import random
import re

from segmenta.llm.sentence_spans import LEAST_WORDS, without_repeated_spans


def _pieces(text):
    """Sentences of short lines: up to a stop or a line break, each with the white space after it."""
    return [p for p in re.findall(r"[^.!?\n]*[.!?\n]\s*|[^.!?\n]+$", text) if p.strip()]


def _long_enough(run, of):
    return len(run) >= min(3, of) and len(" ".join(run).split()) >= LEAST_WORDS


def _expected(docs):
    seen, out = {}, {}
    for doc_id, text in sorted(docs.items()):
        pieces = _pieces(text or "")
        plain = [" ".join(re.sub("[A-Z]", lambda m: m[0].lower(), p).split()) for p in pieces]
        n = len(pieces)
        ahead = {(i, next((j for j in range(i + 1, n + 1) if _long_enough(plain[i:j], n)), None)) for i in range(n)}
        behind = {(next((i for i in range(j - 1, -1, -1) if _long_enough(plain[i:j], n)), None), j) for j in range(1, n + 1)}
        gone, sources = set(), set()
        for i, j in sorted(run for run in ahead | behind if None not in run):
            key = tuple(plain[i:j])
            if key in seen:
                gone |= set(range(i, j))
                sources.add(seen[key])
            else:
                seen[key] = doc_id
        if gone:
            out[doc_id] = (sorted(sources), n, len(gone), "".join(p for i, p in enumerate(pieces) if i not in gone))
    return out


def test_equals_plain_python(spark):
    rng = random.Random(5)
    line = lambda: " ".join(rng.choice(["ab", "cd", "ef", "é"]) + str(rng.randint(0, 99)) for _ in range(rng.randint(1, 9))) + rng.choice([". ", "! ", "?\n", "\n"])
    shared = [[line() for _ in range(rng.randint(2, 8))] for _ in range(8)]
    docs = {i: "".join([line() for _ in range(rng.randint(0, 6))] + rng.choice(shared) * rng.choice([1, 1, 2]) + [line() for _ in range(rng.randint(0, 4))]) for i in range(80)}
    docs |= {100: None, 101: "", 102: " \n ", 103: docs[3], 104: docs[3].upper(), 105: "one two. " * 3000}
    table = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string").selectExpr("*", "1 as at", "2 as run")
    got = {r.doc_id: tuple(r)[1:] for r in without_repeated_spans(table.repartition(4)).collect()}
    assert got == _expected(docs)
    assert without_repeated_spans(table.limit(0)).count() == 0


def test_one_long_sentence_is_found_and_clean_text_stays(spark):
    passage = " ".join(f"word{i}{',' if i % 9 == 0 else ''}" for i in range(60)) + "."
    docs = spark.createDataFrame([(1, f"First own words.\n{passage}\nMore."), (2, "Nothing here repeats. " * 1), (3, f"Another start!\n{passage}\nOther end."), (None, passage)], "doc_id bigint, text string")
    assert [(r.doc_id, r.source_ids, r.text) for r in without_repeated_spans(docs).collect()] == [(3, [1], "Another start!\nOther end.")]


def test_passages_inside_long_sentences_are_found_wherever_they_start(spark):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    shared = [words(60) for _ in range(40)]
    docs = [(k * 100 + i, " ".join(words(20 + i * k) + passage + words(30))) for k in (1, 2) for i, passage in enumerate(shared)]
    got = {r.doc_id: r for r in without_repeated_spans(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    assert {i: r.source_ids for i, r in got.items()} == {200 + i: [100 + i] for i in range(40)}
    texts = dict(docs)
    for i, r in got.items():
        left = set(r.text.split())
        assert set(texts[i].split()) - left <= set(shared[i - 200]) and len(left & set(shared[i - 200])) < 40


def test_short_lines_and_text_without_spaces_are_found(spark):
    menu = "".join(f"{dish}\n" for dish in "Soup,Rice,Plain bread,Tea,Fish,Green salad,Cake,Beans,Milk,Old cheese,Eggs,Plums,Nuts".split(","))
    rng = random.Random(9)
    han = lambda n: "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(n))
    speech, thai = han(70), "".join(chr(rng.randint(0x0E01, 0x0E2E)) for _ in range(70))
    lines = "。".join(han(5) for _ in range(12)) + "。"
    docs = [(1, f"Monday.\n{menu}Closed."), (2, f"Tuesday!\n{menu}Open."), (3, han(31) + speech + han(20)), (4, han(44) + speech + han(9)),
            (5, f"x {thai}"), (6, f"{thai[:9]}{thai} y"), (7, f"{han(8)}。{lines}abc"), (8, f"{han(9)}！{lines}xyz"), (9, "No. Yes. Oh."), (10, "No. Yes. Oh.")]
    got = {r.doc_id: r for r in without_repeated_spans(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    assert {i: r.source_ids for i, r in got.items()} == {2: [1], 4: [3], 6: [5], 8: [7]}
    assert got[2].text == "Tuesday!\nOpen."
    assert got[8].text == docs[7][1].replace(lines, "")
    assert len(got[4].text) < 44 + 9 + 35 and len(got[6].text) < 9 + 2 + 35
