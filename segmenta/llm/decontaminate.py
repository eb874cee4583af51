"""Find benchmark items inside training documents by greedy string tiling.

Running Karp-Rabin hashes of ``min_match`` words seed the matches.  For every
document and item that share enough seeds, the longest match is marked in both
texts again and again until none of ``min_match`` words is left, so each word
counts once and passages are found in any order.  An item is a leak when its
marked words reach the wanted share of its length.

A phrase that many items hold brings no document and item together by itself:
as long as an item's most common seeds cover less than the wanted share of it,
a leak must also hold one of its other seeds, and only those are looked up.
"""
from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm import textops

BLOCK_BYTES = 32 << 20  # item text that one pass over the documents carries to every task
_SCREEN_BITS = 22


def tile(doc: np.ndarray, item: np.ndarray, hits: list[tuple[int, int]], min_match: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in doc, start in item, words) over word hashes.

    ``hits`` are the positions at which ``min_match`` words agree.  Of equally
    long matches the first in the document is taken.
    """
    doc_free, item_free = np.ones(len(doc), bool), np.ones(len(item), bool)
    found = []
    while True:
        runs: dict[tuple[int, int], int] = {}
        live = [h for h in hits if doc_free[h[0]:h[0] + min_match].all() and item_free[h[1]:h[1] + min_match].all()]
        for d, i in sorted(live, reverse=True):
            runs[d, i] = runs.get((d + 1, i + 1), 0) + 1
        if not runs:
            return found
        (d, i), length = min(runs.items(), key=lambda run: (-run[1], run[0]))
        length += min_match - 1
        doc_free[d:d + length] = item_free[i:i + length] = False
        found.append((d, i, length))
        hits = live


def _telling(seeds: np.ndarray, at: np.ndarray, item: np.ndarray, sizes: np.ndarray, min_match: int, coverage: float) -> np.ndarray:
    """Which seeds must be looked up: all but each item's most common ones, which alone cover too little of it."""
    _, same, counts = np.unique(seeds, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(counts[same] > 1)
    shared = shared[np.lexsort((at[shared], -counts[same][shared], item[shared]))]
    telling, current, full = np.ones(len(seeds), bool), -1, False
    for seed, place, owner in zip(shared.tolist(), at[shared].tolist(), item[shared].tolist()):
        if owner != current:
            current, full, covered = owner, False, 0
        if full:
            continue
        covered |= ((1 << min_match) - 1) << place
        full = covered.bit_count() >= coverage * sizes[owner]
        telling[seed] = full
    return telling


def _item_index(texts: list[str], min_match: int, coverage: float) -> dict[str, np.ndarray]:
    """Word hashes and seeds of all items, and the telling seeds sorted by hash with their item."""
    data, offsets = textops.text_buffer(pa.array(texts, pa.large_string()))
    words = textops.words_of(data, offsets, gaps=textops.PUNCTUATION)
    runs, bounds = textops.shingles(words, min_match)
    item = np.repeat(np.arange(len(texts)), np.diff(bounds))
    at = np.arange(len(runs)) - bounds[item]
    whole = np.diff(words.bounds)[item] >= min_match
    seeds, item, at = runs[whole], item[whole], at[whole]
    telling = _telling(seeds, at, item, np.diff(words.bounds), min_match, coverage)
    order = np.argsort(seeds[telling], kind="stable")
    screen = np.zeros(1 << _SCREEN_BITS, bool)
    screen[seeds[telling] >> np.uint64(64 - _SCREEN_BITS)] = True
    return {"words": words.hashes, "bounds": words.bounds, "seeds": seeds, "seed_bounds": np.searchsorted(item, np.arange(len(texts) + 1)),
            "telling": seeds[telling][order], "item": item[telling][order], "screen": screen}


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All members of the ranges [low, high), each with the number of its range."""
    sizes = high - low
    owner = np.repeat(np.arange(len(low)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner]


def _hits(sorted_runs: np.ndarray, order: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the document and in the item at which their seeds agree."""
    low, high = (np.searchsorted(sorted_runs, seeds, side) for side in ("left", "right"))
    in_item, place = _spread(low, high)
    return order[place], in_item


def _matches(docs: DataFrame, ids: list, texts: list[str], min_match: int, coverage: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((ids, _item_index(texts, min_match, coverage)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, index = shared.value
        sizes = np.diff(index["bounds"])
        for batch in batches:
            rows = []
            for first, data, offsets in textops.chunks(batch.column("text")):
                words = textops.words_of(data, offsets, gaps=textops.PUNCTUATION)
                runs, bounds = textops.shingles(words, min_match)
                at = np.flatnonzero(index["screen"][runs >> np.uint64(64 - _SCREEN_BITS)])
                low, high = (np.searchsorted(index["telling"], runs[at], side) for side in ("left", "right"))
                owner, seed = _spread(low, high)
                met = np.unique(np.stack([np.searchsorted(bounds, at[owner], "right") - 1, index["item"][seed]]), axis=1)
                current = -1
                for doc, item in met.T.tolist():
                    if doc != current:
                        current, doc_runs = doc, runs[bounds[doc]:bounds[doc + 1]]
                        order = np.argsort(doc_runs, kind="stable")
                        sorted_runs = doc_runs[order]
                    in_doc, in_item = _hits(sorted_runs, order, index["seeds"][index["seed_bounds"][item]:index["seed_bounds"][item + 1]])
                    reached = np.zeros(sizes[item], bool)
                    reached[np.unique(in_item)[:, None] + np.arange(min_match)] = True
                    if reached.sum() < coverage * sizes[item]:  # tiles cannot cover more than the seeds do
                        continue
                    hits = list(zip(in_doc.tolist(), in_item.tolist()))
                    own = words.hashes[words.bounds[doc]:words.bounds[doc + 1]]
                    tiles = tile(own, index["words"][index["bounds"][item]:index["bounds"][item + 1]], hits, min_match)
                    covered = sum(t[2] for t in tiles)
                    if covered >= coverage * sizes[item]:
                        rows.append((batch.column("doc_id")[first + doc].as_py(), ids[item], int(sizes[item]), covered, len(tiles), max(t[2] for t in tiles)))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["doc_id", "item_id", "item_words", "matched_words", "tiles", "longest_tile"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, item_id bigint, item_words bigint, matched_words bigint, tiles bigint, longest_tile bigint")


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, coverage: float = 0.6) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it contains.

    Words are compared without case (A-Z) and ASCII punctuation.  Returns
    ``doc_id, item_id, item_words, matched_words, tiles, longest_tile``.  Null
    and empty texts, and items with fewer than ``min_match`` words, match
    nothing.  Repeated rows are each reported.  A benchmark larger than one
    block is compared block after block, each against all documents.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found.append(_matches(docs, [r.item_id for r in own], [r.text for r in own], min_match, coverage))
    return reduce(DataFrame.unionByName, found)
