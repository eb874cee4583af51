"""Language identification with spans for mixed-language text.

A word's script narrows the languages it may belong to.  Each remaining
language scores the word by its byte trigrams and by the word itself, and a
Viterbi pass with a penalty for every switch labels the whole sequence of
words.  The document's language is the one that holds most of its letters.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.llm import textops

UNKNOWN = "und"
TRIGRAM_SLOTS, WORD_SLOTS = 1 << 16, 1 << 18
WINDOW = 256  # words that one step of the parallel Viterbi pass walks through

# Unicode ranges of the scripts told apart: name, first and last code point.
SCRIPTS = [
    ("Latin", 0x0041, 0x024F), ("Greek", 0x0370, 0x03FF), ("Cyrillic", 0x0400, 0x052F), ("Armenian", 0x0530, 0x058F),
    ("Hebrew", 0x0590, 0x05FF), ("Arabic", 0x0600, 0x077F), ("Devanagari", 0x0900, 0x097F), ("Bengali", 0x0980, 0x09FF),
    ("Tamil", 0x0B80, 0x0BFF), ("Telugu", 0x0C00, 0x0C7F), ("Thai", 0x0E00, 0x0E7F), ("Georgian", 0x10A0, 0x10FF),
    ("Hangul jamo", 0x1100, 0x11FF), ("Latin additional", 0x1E00, 0x1EFF), ("Kana", 0x3040, 0x30FF), ("Han", 0x3400, 0x9FFF), ("Hangul", 0xAC00, 0xD7AF),
]
_LETTERS = np.array([chr(point).isalpha() for point in range(1 << 16)])  # the ranges also hold signs and digits
_ASCII_LETTERS = np.zeros(256, bool)
_ASCII_LETTERS[[*range(65, 91), *range(97, 123)]] = True


@dataclass
class LanguageModel:
    """Log-probabilities per language of hashed trigrams and words, and the scripts each language uses."""

    languages: list[str]
    trigrams: np.ndarray
    words: np.ndarray
    scripts: np.ndarray


def _scripts(data: np.ndarray) -> np.ndarray:
    """For each byte, 1 + the number of the script whose letter starts there, else 0."""
    found = _ASCII_LETTERS[data].astype(np.int8)
    leads = np.flatnonzero(data >= 0xC3)
    if len(leads):
        padded = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.int64)
        lead, second, third = padded[leads], padded[leads + 1] & 63, padded[leads + 2] & 63
        point = np.where(lead < 0xE0, (lead & 31) << 6 | second, (lead & 15) << 12 | second << 6 | third)
        point[lead >= 0xF0] = 0
        at = np.searchsorted([first for _, first, _ in SCRIPTS], point, "right") - 1
        inside = _LETTERS[point] & (at >= 0) & (point <= np.array([last for _, _, last in SCRIPTS])[at])
        found[leads[inside]] = at[inside] + 1
    return found


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[textops.Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of letters, trigram slot per byte, word slots, and letters and script per word."""
    words = textops.words_of(data, offsets, gaps=textops.PUNCTUATION | _DIGITS)
    folded = data.copy()
    capital = (data >= 65) & (data <= 90)
    folded[capital] += 32
    folded[(textops.PUNCTUATION | _DIGITS)[data]] = 32
    around = np.concatenate([[32], folded, [32]]).astype(np.uint32)
    slots = (around[:-2] * np.uint32(0x9E3779B1) ^ around[1:-1] * np.uint32(0x85EBCA77) ^ around[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    script = _scripts(data)
    if len(words.starts):
        cuts = np.stack([words.starts, words.ends], 1).ravel()
        ends_open = cuts[-1] == len(data)
        padded = np.concatenate([script, np.zeros(1, np.int8)]) if ends_open else script
        per_word = np.maximum.reduceat(padded, cuts)[::2]
        letters = np.add.reduceat((padded > 0).astype(np.int32), cuts)[::2]
    else:
        per_word, letters = np.zeros(0, np.int8), np.zeros(0, np.int32)
    return words, slots, (words.hashes % np.uint64(WORD_SLOTS)).astype(np.int64), letters, per_word


_DIGITS = np.zeros(256, bool)
_DIGITS[48:58] = True


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sparse counts (lang, kind, slot, n) of one task's rows."""
    held: dict[tuple[str, int], np.ndarray] = {}
    sizes = {0: TRIGRAM_SLOTS, 1: WORD_SLOTS, 2: len(SCRIPTS) + 1}
    for batch in batches:
        labels = np.array(batch.column("lang").to_pylist(), dtype=object)
        for first, data, offsets in textops.chunks(batch.column("text")):
            words, slots, word_slots, _, scripts = _features(data, offsets)
            own = labels[first:first + len(offsets) - 1]
            by_byte = np.repeat(np.arange(len(own)), np.diff(offsets))
            by_word = np.repeat(np.arange(len(own)), np.diff(words.bounds))
            for lang in set(own):
                mine = own == lang
                for kind, (values, rows) in enumerate([(slots, by_byte), (word_slots, by_word), (scripts, by_word)]):
                    counts = np.bincount(values[mine[rows]], minlength=sizes[kind])
                    held[lang, kind] = held.get((lang, kind), 0) + counts
    for (lang, kind), counts in held.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(at), pa.string()), pa.array(np.full(len(at), kind, np.int32)), pa.array(at.astype(np.int32)),
             pa.array(counts[at].astype(np.int64))], names=["lang", "kind", "slot", "n"])


def fit(labelled: DataFrame, sample_rows: int = 20_000) -> LanguageModel:
    """Learn from rows (text, lang); null labels and texts are left out.

    At most about ``sample_rows`` rows are used, drawn by a hash of the text;
    more add nothing to tables of this size.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    share = min(1.0, sample_rows / max(1, labelled.select("lang").count()))
    drawn = labelled.where(F.shiftrightunsigned(F.xxhash64("text"), 2) < F.lit(int(share * (1 << 62))))
    counts = drawn.mapInArrow(_count, "lang string, kind int, slot int, n bigint").groupBy("lang", "kind", "slot").agg(F.sum("n").alias("n")).toArrow()
    coded = counts["lang"].combine_chunks().dictionary_encode()
    names = coded.dictionary.to_pylist()
    languages = sorted(names)
    column = np.array([languages.index(name) for name in names], dtype=np.int64)[coded.indices.to_numpy()]
    kinds, slots, n = (counts[c].to_numpy() for c in ("kind", "slot", "n"))
    tables = []
    for kind, size in enumerate((TRIGRAM_SLOTS, WORD_SLOTS, len(SCRIPTS) + 1)):
        table = np.zeros((size, len(languages)))
        own = kinds == kind
        table[slots[own], column[own]] = n[own]
        tables.append(table)
    rates = [np.log((t + 0.5) / (t.sum(0) + 0.5 * len(t))).astype(np.float32) for t in tables[:2]]
    used = tables[2] > 0.001 * tables[2].sum(0)
    return LanguageModel(languages, *rates, used)


def _walk(scores: np.ndarray, state: np.ndarray, penalty: float, back: np.ndarray | None = None) -> np.ndarray:
    """Carry path scores through (window, step, language); ``back`` takes the language each best path came from."""
    for step in range(scores.shape[1]):
        best = state.max(-1, keepdims=True) - penalty
        if back is not None:
            back[:, step] = np.where(state >= best, np.arange(state.shape[-1]), state.argmax(-1)[..., None])
        now = scores[:, step]
        state = np.maximum(state, best) + (now[:, None] if state.ndim == 3 else now)
    return state


def viterbi(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word; ``bounds`` are those of the texts.

    Texts are cut into windows that run side by side.  A first pass finds each
    window's best score from every language to every other, which links the
    windows of a text exactly; a second pass then labels the words.
    """
    n, kinds = scores.shape
    sizes = np.diff(bounds)
    per_text = -(-sizes // WINDOW)
    text_of = np.repeat(np.arange(len(sizes)), per_text)
    if not n:
        return np.zeros(0, np.int64)
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts = bounds[text_of] + nth * WINDOW
    ends = np.minimum(starts + WINDOW, bounds[text_of + 1])
    at = starts[:, None] + np.arange(min(WINDOW, int((ends - starts).max())))
    inside = at < ends[:, None]
    grid = np.where(inside[..., None], scores[np.minimum(at, n - 1)], 0.0)
    entry = np.zeros((len(starts), kinds))
    links = np.flatnonzero(nth > 0)
    exits = np.full(len(starts), -1)
    if len(links):
        own = np.where(np.eye(kinds, dtype=bool), 0.0, -np.inf)
        long = np.flatnonzero(per_text[text_of] > 1)
        across = np.zeros((len(starts), kinds, kinds))
        across[long] = _walk(grid[long], np.broadcast_to(own, (len(long), kinds, kinds)), penalty)
        for w in links:
            entry[w] = (entry[w - 1][:, None] + across[w - 1]).max(0)
    back = np.zeros((*grid.shape[:2], kinds), np.int8)
    final = _walk(grid, entry, penalty, back)
    last = np.append(np.flatnonzero(nth == 0)[1:], len(starts)) - 1
    exits[last] = final[last].argmax(1)
    labels = np.zeros(grid.shape[:2], np.int64)

    def trace(rows: np.ndarray) -> np.ndarray:
        state = exits[rows]
        for step in range(grid.shape[1] - 1, -1, -1):
            labels[rows, step] = state
            state = back[rows, step, state]
        return state

    # Last windows of all texts first, then the ones before them.
    from_end = np.repeat(per_text, per_text) - 1 - nth
    order = np.argsort(from_end, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(from_end[order])) + 1):
        came = trace(rows)
        exits[rows[nth[rows] > 0] - 1] = came[nth[rows] > 0]
    return labels[inside]


def _label(model: LanguageModel, data: np.ndarray, offsets: np.ndarray, penalty: float) -> tuple[textops.Words, np.ndarray, np.ndarray, np.ndarray]:
    words, slots, word_slots, letters, scripts = _features(data, offsets)
    scores = np.zeros((len(words.starts), len(model.languages)))
    for at in range(len(model.languages)):
        sums = np.concatenate([[0.0], np.cumsum(model.trigrams[:, at][slots], dtype=np.float64)])
        scores[:, at] = (sums[words.ends] - sums[words.starts]) + model.words[:, at][word_slots]
    allowed = model.scripts[scripts]
    allowed[~allowed.any(1)] = True
    scores[~allowed] = -1e6
    scores -= scores.max(1, keepdims=True)  # a word's own length says nothing about its language
    scores = np.maximum(scores, -30.0)
    return words, scores, letters, viterbi(scores, words.bounds, penalty)


def identify(docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0, carry: str | None = None) -> DataFrame:
    """``doc_id, lang_pred, score`` and ``spans`` for every row of ``docs`` (doc_id, text).

    ``spans`` lists (lang, start, end) runs of words as byte ranges of the UTF-8
    text.  ``score`` is the share of letters in words labelled ``lang_pred``.  A text without any letter
    (null and empty ones too) gets ``und``, score 0 and no spans.  ``carry`` names
    one more column to pass on unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    span = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(**shared.value)
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        kinds = len(known.languages)
        for batch in batches:
            best, scores, spans, counts = [], [], [], []
            column = batch.column("text")
            for first, data, offsets in textops.chunks(column):
                n = len(offsets) - 1
                if not kinds:
                    best += [0] * n
                    scores += [0.0] * n
                    counts += [0] * n
                    continue
                words, own, letters, labels = _label(known, data, offsets, switch_penalty)
                text = np.repeat(np.arange(n), np.diff(words.bounds))
                held = np.bincount(text * kinds + labels, weights=letters, minlength=n * kinds).reshape(n, kinds)
                sums = np.stack([np.bincount(text, weights=own[:, k], minlength=n) for k in range(kinds)], 1)
                total = held.sum(1)
                top = np.where(total > 0, held.argmax(1), sums.argmax(1))
                share = np.where(total > 0, held[np.arange(n), top] / np.maximum(total, 1), 1 / kinds)
                for d in np.flatnonzero(total == 0):  # letters of scripts outside the table
                    if not any(map(str.isalpha, column[first + int(d)].as_py() or "")):
                        top[d], share[d] = kinds, 0.0
                best += top.tolist()
                scores += share.tolist()
                new = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(labels) != 0)])) if len(text) else np.zeros(0, int)
                stop = np.append(new[1:], len(text)) - 1 if len(new) else new
                spans.append(pa.StructArray.from_arrays(
                    [pa.array(names[labels[new]], pa.string()), pa.array(words.starts[new] - offsets[text[new]]),
                     pa.array(words.ends[stop] - offsets[text[new]])], fields=list(span)))
                counts += np.bincount(text[new], minlength=n).tolist()
            flat = pa.concat_arrays(spans) if spans else pa.array([], span)
            ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[np.array(best, dtype=int)], pa.string()), pa.array(scores, pa.float64()),
                 pa.ListArray.from_arrays(ends, flat), *[batch.column(c) for c in carried]],
                names=["doc_id", "lang_pred", "score", "spans", *carried])

    carried = [carry] if carry else []
    schema = "doc_id bigint, lang_pred string, score double, spans array<struct<lang:string,start:bigint,end:bigint>>"
    kinds = "".join(f", {c} {docs.schema[c].dataType.simpleString()}" for c in carried)
    return docs.select("doc_id", "text", *carried).mapInArrow(run, schema + kinds)


def held_out() -> Column:
    """True for the third of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
