"""Conversation repair against a model that keeps every edit string.  All turns are made up for the test."""

import hashlib
import random

import pytest

from vitrina.llm import conversation_repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, place string"


def _model(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, hash) of ordered (turn, role, text) rows."""
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.split()
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else None if words[-1][-1] in ".!?" else "truncated")
        seen.add((role, text))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))

    def inserted(states):
        """All states with up to three insertions after them."""
        last, found = list(states.items()), list(states.items())
        for _ in range(3):
            last = [(r, (c + 3, e + "I", lines + (f"{ROLES[r]}:",))) for at, (c, e, lines) in last for r in NEXT[at] if r != "s"]
            found += last
        return found

    states = {"": (0, "", ())}
    for (_, role, text), fault in zip(rows, faults):
        ways = []
        for at, (cost, edits, lines) in inserted(states):
            ways.append((at, (cost + 4, edits + "D", lines)))
            if fault in ("blank", "duplicate"):
                continue
            cost += 3 * (fault == "truncated")
            if role[:1] in tuple(NEXT[at]):
                ways.append((role[:1], (cost, edits + "K", lines + (f"{role}:{text}",))))
            ways += [(r, (cost + 3, edits + "R", lines + (f"{ROLES[r]}:{text}",))) for r in NEXT[at] if r != "s"]
        states = {at: min(w for a, w in ways if a == at) for at in {a for a, _ in ways}}
    cost, audit, lines = min(w for at, w in inserted(states) if at in ("", "a"))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _repaired(spark, rows):
    edits, reports = conversation_repair.repair(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    found = reports.join(conversation_repair.digests(edits), "conv_id")
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    return {r.conv_id: tuple(r[n] for n in names) for r in found.collect()}


def _expected(rows):
    by_conv = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            by_conv.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    order = {c: sorted(t, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])) for c, t in by_conv.items()}
    return {c: _model(t) for c, t in order.items()}


def _turns(seed, conversations, longest):
    rng = random.Random(seed)
    roles, texts = ["system", "user", "assistant", "tool", None], ["Yes.", "No!", "Why?", "cut off", "", " \n ", None, "end. \t"]
    rows = []
    for conv in range(conversations):
        for turn in range(rng.randint(1, longest)):
            role = rng.choice(roles) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = rng.choice(texts) if rng.random() < 0.4 else f"Turn {rng.randint(0, 999)}."
            rows.append((conv, None if rng.random() < 0.05 else turn + rng.randint(0, 1), role, text))
    return rows


def test_repair_is_cheapest_and_first_in_order(spark):
    rows = _turns(1, 300, 9) + [(None, 1, "user", "Of no conversation.")]
    assert _repaired(spark, rows) == _expected(rows)


@pytest.fixture
def many_ranges(spark):
    """Keep even tiny ranges apart, so that one conversation is solved in several parts."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_a_long_conversation_is_repaired_in_parts(spark, many_ranges):
    rows = _turns(2, 3, 9) + [(7, *r[1:]) for r in _turns(3, 1, 1) + [(0, i, *r[2:]) for i, r in enumerate(_turns(4, 120, 9))]]
    assert _repaired(spark, rows) == _expected(rows)


def test_edits_give_the_repaired_rows(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Still there?"), (1, 2, "assistant", ""), (1, 3, "assistant", "Yes.")]
    edits, _ = conversation_repair.repair(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    got = [(r.edit, r.role, r.text) for r in edits.orderBy("place", "step").collect()]
    assert got == [("K", "user", "Hello."), ("I", "assistant", ""), ("K", "user", "Still there?"), ("D", "assistant", ""), ("K", "assistant", "Yes.")]


def test_no_turns(spark):
    assert _repaired(spark, []) == {}
