"""Remove every byte string of ``LENGTH`` bytes that also starts earlier in the corpus.

A string's anchor is its smallest hash of ``GRAM`` bytes (the first of equal
ones).  Equal strings have equal anchors, so starts are dealt by anchor and only
anchors that occur twice are looked at further.  Starts that share one anchor
occurrence form a fragment.  A fragment that repeats as a whole is settled by an
aggregation.  Fragments that share an anchor but differ are sorted together with
a difference cover modulo 3: triples at positions 1 and 2 (mod 3) are sorted and
named, the names of triples of names follow until they span 81 bytes, the
remaining suffixes are merged through them, and adjacent prefixes are compared.
An anchor with more than ``CROWD`` different fragments, such as a common phrase in
ever new surroundings, would overload one task; its strings are told apart by
their own hashes in an aggregation instead, with the same result.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.llm import textops
from segmenta.llm.staging import staged

LENGTH, GRAM = 100, 40
SORT_BYTES = 1 << 20  # fragments that are sorted together; those of one anchor always are
FREQUENT = 16  # occurrences in one chunk of text from which a task remembers an anchor
CROWD = 1 << 12  # different fragments of one anchor that one task sorts
_CODES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """For every start, the position of the smallest hash among the grams of its string."""
    window = LENGTH - GRAM + 1
    low = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while 2 * span <= window:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = window - span
    return ((np.minimum(low[:-rest], low[rest:]) if rest else low) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _spare(anchors: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which occurrences are not needed to tell that their anchor repeats, and the frequent anchors so far.

    Two occurrences tell it; of anchors found frequent before, two were passed on then.
    """
    order = np.argsort(anchors, kind="stable")
    ranked = anchors[order]
    first = np.flatnonzero(np.concatenate([[True], np.diff(ranked) != 0])) if len(anchors) else order
    counts = np.diff(np.append(first, len(anchors)))
    rank = np.empty(len(anchors), np.int64)
    rank[order] = np.arange(len(anchors)) - np.repeat(first, counts)
    return (rank > 1) | np.isin(anchors, frequent), np.union1d(frequent, ranked[first[counts >= FREQUENT]])


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fragment, dealt by its anchor; spare ones are dealt by their place and name their anchor apart."""
    frequent = np.zeros(0, np.uint64)
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for first, data, offsets in textops.chunks(batch.column("text")):
            if len(data) < LENGTH:
                continue
            at = np.arange(len(data) - GRAM + 1)
            codes = _CODES[data]
            grams = textops.range_hashes(codes, at, at + GRAM)
            anchor = _anchors(grams)
            text = np.searchsorted(offsets, np.arange(len(anchor)), "right") - 1
            inside = np.arange(len(anchor)) + LENGTH <= offsets[text + 1]
            new = np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(text) != 0) | (np.diff(inside.astype(np.int8)) != 0)])
            start = np.flatnonzero(new)
            stop = np.append(start[1:], len(anchor))
            start, stop = start[inside[start]], stop[inside[start]]
            place = textops.mix((anchor[start] - start).astype(np.uint64))
            spare, frequent = _spare(grams[anchor[start]], frequent)
            own = grams[anchor[start]].view(np.int64)
            apart = textops.mix(start.astype(np.uint64) + textops.mix(ids[first + text[start]].astype(np.uint64))).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(spare, apart, own)), pa.array(own, mask=~spare),
                 pa.array((textops.range_hashes(codes, start, stop + LENGTH - 1) ^ place).view(np.int64)),
                 pa.array(ids[first + text[start]]), pa.array(start - offsets[text[start]]), pa.array((stop - start).astype(np.int32))],
                names=["dealt", "spare", "fragment", "doc_id", "start", "starts"])


def _ranks(values: np.ndarray) -> np.ndarray:
    """Place of each value among the distinct ones in sorted order."""
    order = np.argsort(values)
    new = np.zeros(len(order), np.int64)
    new[1:] = np.diff(values[order]) != 0
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _names(*columns: np.ndarray) -> np.ndarray:
    """Ranks of the rows of these columns in sorted order; equal rows share one.

    Columns are packed into one integer, which sorts several times faster than
    a list of columns; where they would not fit, ranks take their place.
    """
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    packed, size = np.zeros(len(columns[0]), np.int64), 1
    for column in columns:
        low, span = int(column.min()), int(column.max()) - int(column.min()) + 1
        if span > 1 << 31:
            column, low, span = _ranks(column), 0, len(column)
        if size * span > 1 << 62:
            packed, size = _ranks(packed), len(packed)
        packed, size = packed * span + (column - low), size * span
    return _ranks(packed)


def repeats(data: np.ndarray, starts: np.ndarray, age: np.ndarray) -> np.ndarray:
    """True for each start whose next ``LENGTH`` bytes also begin at a start of smaller ``age``."""
    text = np.concatenate([data.astype(np.int64) + 1, np.zeros(3 * LENGTH, np.int64)])
    n = len(data) + LENGTH
    cover = np.flatnonzero(np.arange(n) % 3)
    name = np.zeros(len(text), np.int64)
    name[cover] = _names(text[cover], text[cover + 1], text[cover + 2])
    for width in (3, 9, 27):  # names of triples of names: 9, 27, then 81 bytes
        name[cover] = _names(name[cover], name[cover + width], name[cover + 2 * width])
    found, age = np.zeros(len(starts), bool), _ranks(age)
    # Two starts meet in the list whose shift puts both on the cover; names overlap to span exactly LENGTH bytes.
    for classes, shift in (((1, 2), 0), ((0, 1), 1), ((0, 2), 2)):
        own = np.flatnonzero(np.isin(starts % 3, classes))
        at = starts[own]
        last = shift + (LENGTH - 81 - shift) // 3 * 3
        loose = [text[at + i] for i in (*range(shift), *range(last + 81, LENGTH))]
        prefix = _names(*loose, name[at + shift], name[at + last])
        order = np.argsort(prefix * len(age) + age[own])
        same = np.diff(prefix[order]) == 0
        found[own[order[1:][same]]] = True
    return found


def _sorted_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of starts (doc_id, low, high) that repeat, from fragments in order of their anchors."""
    held, size, last = [], 0, None

    def close() -> pa.RecordBatch:
        order = sorted(range(len(held)), key=lambda i: held[i][1:3])
        age_of = np.empty(len(held), np.int64)
        age_of[order] = np.arange(len(held))
        base = np.concatenate([[0], np.cumsum([len(h[4]) for h in held])])
        counts = np.array([h[3] for h in held])
        row = np.repeat(np.arange(len(held)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        # Fragments of one document can overlap; ages follow the true start, not the fragment's.
        true_start = np.array([h[2] for h in held])[row] + within
        age = _names(_names(np.array([h[1] for h in held]))[row], true_start)
        hit = repeats(np.frombuffer(b"".join(h[4] for h in held), np.uint8), base[row] + within, age)
        rows, places = row[hit], true_start[hit]
        new = np.concatenate([[True], (np.diff(rows) != 0) | (np.diff(places) != 1)]) if len(rows) else np.zeros(0, bool)
        low = np.flatnonzero(new)
        high = np.append(low[1:], len(rows)) - 1 if len(low) else low
        return pa.RecordBatch.from_arrays([pa.array(np.array([h[1] for h in held], np.int64)[rows[low]]), pa.array(places[low]), pa.array(places[high])],
                                          names=["doc_id", "low", "high"])

    for batch in batches:
        for anchor, *fragment in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc_id", "start", "starts", "content"))):
            if size >= SORT_BYTES and anchor != last:
                yield close()
                held, size = [], 0
            held.append((anchor, *fragment))
            size, last = size + len(fragment[-1]), anchor
    if held:
        yield close()


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted fragments of each document; of crowded anchors, the hash of every string."""
    names = ["anchor", "doc_id", "start", "starts", "content", "string"]
    for batch in batches:
        data, offsets = textops.text_buffer(batch.column("text"))
        for d, (doc_id, wanted) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("wanted").to_pylist())):
            own = data[offsets[d]:offsets[d + 1]]
            rows = [(w["anchor"], doc_id, w["start"], w["starts"], own[w["start"]:w["start"] + w["starts"] + LENGTH - 1].tobytes(), None)
                    for w in wanted if not w["crowded"]]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64()))], names=names)
            crowded = [w for w in wanted if w["crowded"]]
            if crowded:
                at = np.concatenate([np.arange(w["start"], w["start"] + w["starts"]) for w in crowded])
                anchor = np.repeat([w["anchor"] for w in crowded], [w["starts"] for w in crowded])
                strings = textops.range_hashes(_CODES[own], at, at + LENGTH).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64()), pa.array(np.full(len(at), doc_id), pa.int64()), pa.array(at), pa.array(np.ones(len(at), np.int32)),
                     pa.nulls(len(at), pa.binary()), pa.array(strings)], names=names)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = textops.text_buffer(batch.column("text"))
        rows = []
        for d, found in enumerate(batch.column("found").to_pylist()):
            own = data[offsets[d]:offsets[d + 1]]
            if found:
                edges = np.zeros(len(own) + 1, np.int64)
                np.add.at(edges, [f["low"] for f in found], 1)
                np.add.at(edges, [f["high"] + LENGTH for f in found], -1)
                gone = np.cumsum(edges)[:-1] > 0
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((len(own), int(gone.sum()), spans, own[~gone].tobytes()))
            else:
                rows.append((len(own), 0, 0, own.tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array([r[k] for r in rows], pa.int64()) for k in range(3)],
             pa.array([hashlib.sha256(r[3]).hexdigest() for r in rows], pa.string()), pa.array([r[3] for r in rows], pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and ``kept`` for every row of ``docs`` (doc_id, text).

    Texts are UTF-8 bytes (null: empty).  A byte goes if a string of ``LENGTH``
    bytes over it also starts at a smaller doc_id, or earlier in the same
    document; overlaps count, and strings are judged on the input.  ``kept`` are
    the bytes that stay, which may split a character.  doc_id must be unique and
    not null for a row to take part; others are returned as they are.
    """
    docs = docs.select("doc_id", "text")
    count = F.count(F.lit(1)).over(Window.partitionBy("dealt"))
    shared = staged(docs.where("doc_id is not null").mapInArrow(_fragments, "dealt bigint, spare bigint, fragment bigint, doc_id bigint, start bigint, starts int")
                    .withColumn("n", count).where("n > 1 or spare is not null")
                    .select(F.coalesce("spare", "dealt").alias("anchor"), "fragment", "doc_id", "start", "starts"), "shared-anchors")
    kinds = staged(shared.groupBy("anchor", "fragment").agg(F.min(F.struct("doc_id", "start", "starts")).alias("first"), F.count(F.lit(1)).alias("n")), "fragments")
    copies = (shared.join(kinds.where("n > 1").select("anchor", "fragment", "first"), ["anchor", "fragment"])
              .where("doc_id <> first.doc_id or start <> first.start")
              .select("doc_id", F.col("start").alias("low"), (F.col("start") + F.col("starts") - 1).alias("high")))
    several = staged(kinds.groupBy("anchor").count().where("count > 1")
                     .select("anchor", (F.col("count") > CROWD).alias("crowded")), "variant-anchors")
    wanted = staged(kinds.join(several, "anchor").groupBy(F.col("first.doc_id").alias("doc_id"))
                    .agg(F.collect_list(F.struct("anchor", "first.start", "first.starts", "crowded")).alias("wanted")), "wanted-fragments")
    pieces = staged(docs.join(wanted.hint("merge"), "doc_id").select("doc_id", "text", "wanted")
                    .mapInArrow(_contents, "anchor bigint, doc_id bigint, start bigint, starts int, content binary, string bigint"), "variants")
    variants = (pieces.where("string is null").drop("string").repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(_sorted_fragments, "doc_id bigint, low bigint, high bigint"))
    crowd = pieces.where("string is not null").select("anchor", "string", "doc_id", "start")
    oldest = staged(crowd.groupBy("anchor", "string").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n"), "crowded-strings")
    later = (crowd.join(oldest, ["anchor", "string"]).where("doc_id <> first.doc_id or start <> first.start")
             .select("doc_id", F.col("start").alias("low"), F.col("start").alias("high")))
    found = staged(copies.unionByName(variants).unionByName(later).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("found")), "repeated-starts")
    return docs.join(found.hint("merge"), "doc_id", "left").select("doc_id", "text", "found").mapInArrow(
        _removed, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
