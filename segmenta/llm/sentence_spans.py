"""Remove passages that repeat: runs of consecutive sentences seen earlier in the corpus.

Every run of ``RUN`` sentences, or of as many more as it takes to hold
``LEAST_WORDS`` words, is hashed and looked up among all documents.  The first
occurrence (smallest doc_id, then position) stays; sentences covered by any later
one go.  A sentence ends at ``.``, ``!``, ``?``, their full-width forms or a line
break.  One of more than ``LONGEST`` words is cut after every word whose hash is
the lowest among its neighbours.  So a long sentence is a run of its own, and equal
passages are cut alike wherever in a sentence they start.  Where one or a few
words repeat over and over, no hash is the lowest, and each word is a piece.
In scripts without spaces between words (Chinese, Japanese, Thai and others) each
character is taken as a word, and two of them count as one.
"""
from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm import textops
from segmenta.llm.staging import staged

RUN = 3
LONGEST = 16
NEAR = 4  # least words between two cuts in a long sentence, so that three pieces have LEAST_WORDS
LEAST_WORDS = 12  # three very short sentences ("No. Yes. Oh.") recur by chance

_marks = lambda text: np.isin(np.arange(256), list(text.encode()))
_STOPS, _CLOSERS = _marks(".!?"), _marks("\"')]}")

# Characters of scripts without spaces between words: Thai, Lao, Myanmar, Khmer, kana, Han and full-width forms.
# Signs that combine with the character before them stay with it.
_UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3000, 0x9FFF), (0xF900, 0xFAFF), (0xFF00, 0xFFDF)]:
    _UNSPACED[_first:_last + 1] = [unicodedata.category(chr(c))[0] != "M" for c in range(_first, _last + 1)]
_WIDE_STOPS = [ord(c) for c in "。！？．｡"]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[textops.Words, np.ndarray, np.ndarray]:
    """Words, also of scripts without spaces, with their weights (a spaced word has 2) and which are full-width stops."""
    words = textops.words_of(data, offsets)
    leads = np.flatnonzero(data >= 0xE0)
    if not len(leads):
        return words, np.full(len(words.starts), 2), np.zeros(len(words.starts), bool)
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
    point = (padded[leads] & 15) << 12 | (padded[leads + 1] & 63) << 6 | padded[leads + 2] & 63
    far = padded[leads] >= 0xF0
    alone = np.where(far, (padded[leads] == 0xF0) & (padded[leads + 1] >= 0xA0), _UNSPACED[point])  # U+20000 and up: more Han
    at, after = leads[alone], (leads + 3 + far)[alone]
    after = after[(padded[after] < 128) & ~textops.SPACES[padded[after]] & (after < len(data))]
    starts = np.union1d(words.starts, np.concatenate([at, after]))
    ends = np.minimum(words.ends[np.searchsorted(words.starts, starts, "right") - 1], np.append(starts[1:], len(data)))
    weights = np.full(len(starts), 2)
    weights[np.searchsorted(starts, at)] = 1
    stops = np.zeros(len(starts), bool)
    stops[np.searchsorted(starts, leads[alone & ~far & np.isin(point, _WIDE_STOPS)])] = True
    hashes = textops.range_hashes(textops.folded_codes(data), starts, ends)
    return textops.Words(hashes, starts, ends, np.searchsorted(starts, offsets)), weights, stops


def _cut(ends: np.ndarray) -> np.ndarray:
    """Number of the piece each word is in; ``ends`` marks the last words of pieces."""
    return np.concatenate([[0], np.cumsum(ends)[:-1]]).astype(np.int64) if len(ends) else np.zeros(0, np.int64)


def _lows(hashes: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """Words whose hash is the lowest among ``NEAR - 1`` words on either side, ``NEAR`` words or more from their piece's ends."""
    low = np.ones(len(hashes), bool)
    for j in range(1, NEAR + 1):
        same = piece[j:] == piece[:-j]
        low[-j:] = False
        low[:-j] &= same
        if j < NEAR:
            low[:j] = False
            low[:-j] &= hashes[:-j] <= hashes[j:]
            low[j:] &= same & (hashes[j:] < hashes[:-j])
    return low


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[textops.Words, np.ndarray]:
    """Sentences in the form of ``textops.Words``, and the weight of all words before each and at the end."""
    words, weights, stops = _words(data, offsets)
    if not len(words.starts):
        return words, np.zeros(1, np.int64)
    last = data[words.ends - 1]
    inner = data[np.maximum(words.ends - 2, words.starts)]
    final = np.where(_CLOSERS[last], inner, last)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    ends = stops | _STOPS[final] | (breaks[np.append(words.starts[1:], len(data))] > breaks[words.ends])
    ends[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = True
    piece = _cut(ends)
    ends |= _lows(words.hashes, piece) & (np.bincount(piece)[piece] > LONGEST)
    piece = _cut(ends)
    ends |= np.bincount(piece)[piece] > 4 * LONGEST
    stop = np.flatnonzero(ends) + 1
    start = np.concatenate([[0], stop[:-1]])
    return textops.Words(textops.range_hashes(words.hashes, start, stop), words.starts[start], words.ends[stop - 1],
                         np.searchsorted(start, words.bounds)), np.concatenate([[0], np.cumsum(weights)])[np.append(start, len(weights))]


def runs_of(units: textops.Words, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First sentence of each run, and the one after its last.

    From every sentence the shortest run that is long enough goes forward, and to
    every sentence one comes from behind, so that the runs inside a passage reach
    both its ends.  A text of fewer than ``RUN`` sentences is one run.
    """
    at = np.arange(len(units.hashes))
    low, high = (np.repeat(b, np.diff(units.bounds)) for b in (units.bounds[:-1], units.bounds[1:]))
    least = np.minimum(RUN, high - low)
    stop = np.maximum(at + least, np.searchsorted(before, before[:-1] + 2 * LEAST_WORDS))
    start = np.minimum(at + 1 - least, np.searchsorted(before, before[1:] - 2 * LEAST_WORDS, "right") - 1)
    ahead, behind = stop <= high, start >= low
    # A run from behind that is also the shortest from its first sentence is there already.
    behind[behind] = stop[start[behind]] != at[behind] + 1
    return np.concatenate([at[ahead], start[behind]]), np.concatenate([stop[ahead], at[behind] + 1])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for first, data, offsets in textops.chunks(batch.column("text")):
            units, before = sentences(data, offsets)
            start, stop = runs_of(units, before)
            text = np.searchsorted(units.bounds, start, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(textops.range_hashes(units.hashes, start, stop).view(np.int64)), pa.array(ids[first + text]),
                 pa.array((start - units.bounds[text]).astype(np.int32)), pa.array((stop - start).astype(np.int32))],
                names=["run", "doc_id", "at", "n"])


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, texts = [], [], []
        found = batch.column("found")
        for first, data, offsets in textops.chunks(batch.column("text")):
            units, _ = sentences(data, offsets)
            for d in range(len(offsets) - 1):
                lo, hi = units.bounds[d], units.bounds[d + 1]
                runs = found[first + d].values
                start, stop = (runs.field(k).to_numpy() for k in ("at", "stop"))
                gone = np.cumsum(np.bincount(start, minlength=hi - lo + 1) - np.bincount(stop, minlength=hi - lo + 1))[:-1] > 0
                # A sentence takes the white space after it along.
                edges = np.concatenate([[offsets[d]], units.starts[lo + 1:hi], [offsets[d + 1]]])
                keep = np.repeat(~gone, np.diff(edges))
                texts.append(data[offsets[d]:offsets[d + 1]][keep].tobytes().decode())
                totals.append(int(hi - lo))
                removed.append(int(gone.sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source_ids"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
            names=["doc_id", "source_ids", "n_sentences", "n_removed", "text"])


def without_repeated_spans(docs: DataFrame) -> DataFrame:
    """The documents of ``docs`` (doc_id, text) that lose sentences, with the text that is left.

    Returns ``doc_id, source_ids`` (documents where the removed runs occur
    first), ``n_sentences, n_removed`` and ``text``.  Documents that are not
    returned stay as they are; among them are null, empty and blank texts and rows
    without doc_id.  A text of fewer than ``RUN`` sentences is one run.  Rows that
    repeat a doc_id with the same text are treated alike.
    """
    runs = staged(docs.where("doc_id is not null and text is not null").select("doc_id", "text")
                  .mapInArrow(_runs, "run bigint, doc_id bigint, at int, n int"), "runs")
    first = staged(runs.groupBy("run").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("times"))
                   .where("times > 1").select("run", F.col("first.doc_id").alias("source_id"), F.col("first.at").alias("source_at")), "first-runs")
    later = runs.join(first, "run").where("doc_id <> source_id or at <> source_at")
    marked = staged(later.groupBy("doc_id").agg(F.collect_list(F.struct("at", (F.col("at") + F.col("n")).alias("stop"))).alias("found"), F.collect_set("source_id").alias("source_ids")), "repeated-runs")
    return docs.select("doc_id", "text").join(marked, "doc_id").select("doc_id", "text", "found", F.sort_array("source_ids").alias("source_ids")).mapInArrow(
        _cleaned, "doc_id bigint, source_ids array<bigint>, n_sentences bigint, n_removed bigint, text string")
