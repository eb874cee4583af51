import re

import numpy as np
import pyarrow as pa

from segmenta.llm import textops

ODD = ["", None, "  ", "a", "A b\tc\nd  e", "é ü x A", "one two three four five one two three four five", "\x0b\x0c z", "x" * 5000]


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_words_and_runs_equal_plain_python():
    names = {}
    for column in (pa.array(ODD), pa.array(ODD, pa.large_string()), pa.array(["pad", *ODD])[1:]):
        for first, data, offsets in textops.chunks(column):
            words = textops.words_of(data, offsets)
            runs, bounds = textops.shingles(words, 4)
            for d in range(len(offsets) - 1):
                want = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in _words(ODD[first + d])]
                lo, hi = words.bounds[d], words.bounds[d + 1]
                got = [bytes(data[s:e]).decode() for s, e in zip(words.starts[lo:hi], words.ends[lo:hi])]
                assert got == _words(ODD[first + d])
                sets = [tuple(want[i:i + 4]) for i in range(max(1, len(want) - 3))] if want else []
                assert bounds[d + 1] - bounds[d] == len(sets)
                for word, h in [*zip(want, words.hashes[lo:hi]), *zip(sets, runs[bounds[d]:bounds[d + 1]])]:
                    assert names.setdefault(word, h) == h
    assert len(set(map(int, names.values()))) == len(names)


def test_long_texts_stand_alone(monkeypatch):
    monkeypatch.setattr(textops, "CHUNK_BYTES", 10)
    texts = ["abc", "d" * 50, "", "ef gh", "i", "jk"]
    seen = [bytes(data[a:b]).decode() for _, data, offsets in textops.chunks(pa.array(texts))
            for a, b in zip(offsets[:-1], offsets[1:])]
    assert seen == texts
    assert np.all(np.diff([first for first, _, _ in textops.chunks(pa.array(texts))]) > 0)
