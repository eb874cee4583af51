"""Least-cost repair of conversations whose turns are damaged or out of order.

A sound conversation is an optional system turn, then user and assistant turns
in strict alternation, each user turn answered; it may also be empty.  The repair
edits the turns in order, and an audit names the edits by their initials:

* Delete a turn (cost 2); blank and repeated turns must go.
* Insert an empty user or assistant turn (cost 5).
* Keep a turn as it is (cost 0).
* Rerole a turn to user or assistant (cost 1).

A truncated turn that stays costs 5 more.  Of several cheapest repairs the one
with the least audit in ASCII order counts.

The search is depth first with branch and bound.  A node is a turn and the role
before it.  Bounds on the cost of the rest of the conversation are found from its
end backwards, an explicit stack holds the open nodes, and a table per node drops
every prefix that is no better than one seen there before.

Only a few bytes a turn are kept for the search.  The texts are then edited as
they stream by in order, so a very long conversation never has to fit in memory.
"""
from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.llm.staging import staged

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
SPACES = " \t\n\x0b\x0c\r"
SOUND, MUST_GO, CUT_OFF = 0, 1, 2

# The role before a turn: none yet, system, user, assistant.  Only the first turn may be a system turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWS = (_USER, _USER, _ASSISTANT, _USER)
_INITIALS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_NEVER = 1 << 40


def _edits(state: int, role: int, fault: int) -> Iterator[tuple[str, int, int]]:
    """(initial, cost, role before the next turn) of each edit that uses up a turn, in ASCII order."""
    yield "D", DELETE, state
    if fault != MUST_GO:
        extra = TRUNCATED if fault == CUT_OFF else 0
        if role == _FOLLOWS[state] or (state == _START and role == _SYSTEM):
            yield "K", extra, role
        yield "R", REROLE + extra, _FOLLOWS[state]


def _bounds(roles: bytes, faults: bytes) -> array:
    """The least cost of the rest of a conversation, for each turn and role before it."""
    n = len(roles)
    least = array("q", bytes(32 * (n + 1)))
    rest = [0, _NEVER, _NEVER, 0]  # a conversation ends before it starts or after an answer
    for i in range(n, -1, -1):
        if i < n:
            rest = [min(cost + rest[after] for _, cost, after in _edits(state, roles[i], faults[i])) for state in range(4)]
        once = [min(rest[s], INSERT + rest[_FOLLOWS[s]]) for s in range(4)]
        rest = [min(rest[s], INSERT + once[_FOLLOWS[s]]) for s in range(4)]
        least[4 * i:4 * i + 4] = array("q", rest)
    return least


def cheapest_repair(roles: bytes, faults: bytes) -> tuple[int, str]:
    """Cost and audit of the best repair; ``roles`` and ``faults`` hold one code a turn."""
    n, least = len(roles), _bounds(roles, faults)
    limit = least[_START]
    seen = array("q", [_NEVER]) * (4 * (n + 1))
    path = bytearray()
    stack = [(0, _START, 0, 0, b"")]
    while stack:
        i, state, cost, depth, edit = stack.pop()
        if cost >= seen[4 * i + state]:
            continue  # reached before at no higher cost, and by a smaller audit
        seen[4 * i + state] = cost
        del path[depth:]
        path += edit
        if i == n and state in (_START, _ASSISTANT):
            break  # it costs no more than the bound of the whole, and every open node has a greater audit
        ways = [(i + 1, after, cost + more, e) for e, more, after in _edits(state, roles[i], faults[i])] if i < n else []
        ways.append((i, _FOLLOWS[state], cost + INSERT, "I"))
        for at, after, total, e in sorted(ways, key=lambda way: way[3], reverse=True):
            if total + least[4 * at + after] <= limit:
                stack.append((at, after, total, len(path), e.encode()))
    return limit, path.decode()


def _ordered(conversations: DataFrame) -> DataFrame:
    """Turns with their place among those of one number, null roles and texts as one space."""
    return conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.sha2("text", 256))


_ORDER = ["conv_id", "turn", "role", "digest"]  # nulls first
_REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")
_MESSAGES = "conv_id bigint, place bigint, role string, text string"


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, tuple]]:
    """Every row, and whether it opens a conversation."""
    last = ()
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            yield (row[0],) != last, row
            last = (row[0],)


class _Diagnosis:
    """What is known of one conversation while its turns pass by."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.roles, self.faults = conv_id, bytearray(), bytearray()
        self.first = self.last = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, end: str, repeated: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        fault = SOUND
        if not end:
            self.blank, fault = self.blank + 1, MUST_GO
        elif repeated:
            self.duplicate, fault = self.duplicate + 1, MUST_GO
        elif end not in ".!?":
            self.truncated, fault = self.truncated + 1, CUT_OFF
        code = _INITIALS.get(role, 0)
        if self.roles and (self.roles[-1], code) not in ((_SYSTEM, _USER), (_USER, _ASSISTANT), (_ASSISTANT, _USER)):
            self.illegal += 1
        self.roles.append(code)
        self.faults.append(fault)

    def report(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *cheapest_repair(bytes(self.roles), bytes(self.faults)))


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        current = None
        for opens, (conv_id, turn, role, end, repeated) in _by_conversation(batches):
            if opens:
                if current:
                    yield current.report()
                current = _Diagnosis(conv_id)
            current.add(turn, role, end, repeated)
        if current:
            yield current.report()
    kinds = [pa.int64()] * 7 + [pa.string()]
    return _batched(rows(), pa.schema([(part.split()[0], kind) for part, kind in zip(_REPORT.split(", "), kinds)]))


def repair_reports(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``conversations`` has conv_id, turn, role and text.  Turns are taken by
    number, those without one first; equal numbers by role, then by a digest of
    the text.  Only a turn's first fault counts: blank (no character but white
    space; so is a null text), duplicate (role and text of an earlier turn) or
    truncated (the last such character is none of ``.!?``).

    Returns one row per conv_id: ``gaps`` (missing turn numbers between the
    first and the last), ``blank, duplicate, truncated, illegal`` (neighbours
    that no sound conversation has), ``cost`` and ``audit``.  Turns with a null
    conv_id count as one conversation.  Other columns are ignored.
    """
    bare = F.rtrim("text", F.lit(SPACES))
    turns = _ordered(conversations).select("conv_id", "turn", "role", "digest", F.substring(bare, -1, 1).alias("end"))
    # Dealt once by conv_id, which serves the window and the search.
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    marked = turns.repartition("conv_id").withColumn("repeated", F.row_number().over(earlier) > 1)
    return (marked.sortWithinPartitions(*_ORDER, "repeated").select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), "end", "repeated")
            .mapInArrow(_reports, _REPORT))


def _messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        audit, at, state, place = "", 0, _START, 0

        def inserted(conv_id: int | None) -> Iterator[tuple]:
            nonlocal at, state, place
            while at < len(audit) and audit[at] == "I":
                at, state, place = at + 1, _FOLLOWS[state], place + 1
                yield conv_id, place, _ROLES[state], ""

        for opens, (conv_id, role, text, plan) in _by_conversation(batches):
            if opens:
                audit, at, state, place = plan, 0, _START, 0
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    keeps_system = edit == "K" and role[:1] == "s"
                    state, place = _SYSTEM if keeps_system else _FOLLOWS[state], place + 1
                    yield conv_id, place, role if edit == "K" else _ROLES[state], text
            yield from inserted(conv_id)
    return _batched(rows(), pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())]), 500)


def repaired_messages(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns left after the repairs of ``reports``: ``conv_id, place`` (from 1), ``role, text``.

    Each conversation lies in one partition, its turns in order.
    """
    plans = reports.select("conv_id", F.lit(False).alias("turns"), F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"),
                           F.lit("").alias("text"), F.lit("").alias("digest"), F.col("audit").alias("plan"))
    turns = _ordered(conversations).select("conv_id", F.lit(True).alias("turns"), "turn", "role", "text", "digest", F.lit("").alias("plan"))
    return (plans.unionByName(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turns", *_ORDER[1:])
            .select("conv_id", "role", "text", "plan").mapInArrow(_messages, _MESSAGES))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        current = None
        for opens, (conv_id, role, text) in _by_conversation(batches):
            if opens:
                if current:
                    yield current[0], current[1].hexdigest()
                current = conv_id, hashlib.sha256()
            else:
                current[1].update(b"\n")
            current[1].update(f"{role}:{text}".encode())
        if current:
            yield current[0], current[1].hexdigest()
    return _batched(rows(), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))


def transcript_digests(messages: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines; takes what :func:`repaired_messages` returns."""
    return messages.select("conv_id", "role", "text").mapInArrow(_digests, "conv_id bigint, sha256 string")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The reports of all conversations, written out once, and their repaired turns."""
    reports = staged(repair_reports(conversations), "repair-reports")
    return reports, repaired_messages(conversations, reports)
