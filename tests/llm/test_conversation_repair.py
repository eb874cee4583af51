import hashlib
import itertools
import random
import re

from segmenta.llm.conversation_repair import cheapest_repair, repair, transcript_digests

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NAMES = {"u": "user", "a": "assistant"}


def apply(audit, turns):
    """(cost, roles, lines) after an audit, or None if it does not fit the turns; a turn is (role, text, fault)."""
    cost, out, left = 0, [], list(turns)
    for edit in audit:
        due = "u" if not out or out[-1][0][0] in "sa" else "a"
        if edit == "I":
            cost += 5
            out.append((NAMES[due], ""))
            continue
        if not left:
            return None
        role, text, fault = left.pop(0)
        if edit == "D":
            cost += 2
            continue
        if fault in ("blank", "duplicate"):
            return None
        cost += (edit == "R") + 5 * (fault == "truncated")
        out.append((role if edit == "K" else NAMES[due], text))
    return None if left else (cost, "".join(r[:1] for r, _ in out), out)


def plain_repair(turns):
    """The best of all audits with up to four insertions."""
    best = None
    for size in range(len(turns), len(turns) + 5):
        for audit in itertools.product("DIKR", repeat=size):
            done = apply(audit, turns) if size - audit.count("I") == len(turns) else None
            if done and re.fullmatch("(s?(ua)+)?", done[1]):
                key = done[0], "".join(audit), done[2]
                best = key if best is None or key[:2] < best[:2] else best
    return best


def faults_of(turns):
    out, seen = [], set()
    for role, text in turns:
        bare = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_repairs_equal_all_audits(spark):
    # The turns are made up for this test.
    rng = random.Random(6)
    talks = {}
    for conv in range(70):
        turns = [(rng.choice(["user", "assistant", "system", "user", "assistant", "tool"]), rng.choice(["Yes.", "No!\n", "and then", "", "\t", "Why? ", "Why?"]))
                 for _ in range(rng.randint(1, 4))]
        talks[conv] = turns
    talks[70] = [("assistant", "A."), ("assistant", "B.")]
    talks[71] = [("system", "S.")]
    rows = [(conv, 3 * i, role, text) for conv, turns in talks.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as audit", "2 as digest").repartition(7)
    reports, messages = repair(table)
    got = {r.conv_id: r for r in reports.collect()}
    digests = {r.conv_id: r.sha256 for r in transcript_digests(messages).collect()}
    left = {}
    for r in sorted(messages.collect(), key=lambda r: (r.conv_id, r.place)):
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(got) == set(talks)
    for conv, turns in talks.items():
        judged = faults_of(turns)
        cost, audit, lines = plain_repair(judged)
        report = got[conv]
        assert (report.cost, report.audit, left.get(conv, [])) == (cost, audit, lines), turns
        assert [report.blank, report.duplicate, report.truncated] == [[f for _, _, f in judged].count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [r[0] for r, _ in turns]
        assert report.illegal == sum(x + y not in ("su", "ua", "au") for x, y in itertools.pairwise(initials))
        assert report.gaps == 2 * (len(turns) - 1)
        if lines:
            assert digests[conv] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()


def test_null_and_repeated_rows(spark):
    rows = [(1, None, "user", "First."), (1, None, "user", "First."), (1, 4, None, "x."), (1, 6, "user", None),
            (2, None, "user", "Q?"), (2, None, None, None), (None, 1, "user", "Q?"), (None, 2, "assistant", "A.")]
    reports, messages = repair(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    assert got == {1: (1, 1, 1, 0, 3, 5, "KDRD"), 2: (0, 1, 0, 0, 1, 4, "DD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert sorted((r.conv_id or 0, r.role, r.text) for r in messages.collect()) == [
        (0, "assistant", "A."), (0, "user", "Q?"), (1, "assistant", "x."), (1, "user", "First.")]
    reports, messages = repair(spark.createDataFrame([], SCHEMA))
    assert reports.count() == messages.count() == transcript_digests(messages).count() == 0


def test_a_very_long_conversation_is_searched_in_linear_time():
    rng = random.Random(1)
    n = 60_000
    roles, faults = bytes(rng.choices([0, 1, 2, 3], k=n)), bytes(rng.choices([0, 0, 0, 1, 2], k=n))
    cost, audit = cheapest_repair(roles, faults)
    assert len(audit) - audit.count("I") == n and 0 < cost <= 2 * n
