"""Repair conversations whose turns were lost, repeated, emptied, cut short or given to the wrong role.

A conversation is in order when a system turn, which it may lack, is followed by user and
assistant turns in alternation, the assistant last.  Reading it takes four states: nothing
read, or the last turn's role.  The repair is the cheapest series of edits that leads from
the first to a closed conversation, and the first of them in alphabetical order where
several cost the same.

It is found by halving: the costs of reaching each state from the front and those of going on
from it to the end meet in the middle, the best crossing is chosen, and both halves are solved
alone.  No table over all turns is kept.  The first cuts are those between the sorted ranges
that Spark deals turns into, so a conversation of any length is measured and solved in
parts, side by side, and only sixteen costs of each part meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import materialize

REROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
BLANKS = " \t\n\v\f\r"
#: States: nothing read, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What each state takes next, and the state that follows.
_NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The turn that an insertion or a change of role makes in each state.
_FITTING = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
#: Insertions that close a conversation in each state.
_CLOSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
#: One sign per turn: its role if the turn is sound, in upper case if it is cut short, a digit if it has to go.
_ROLES = "suax"
_SOUND, _CUT, _GONE = "suax", "SUAX", "1234"


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(edits, reports)`` for every conversation of ``turns``.

    Turns are taken in order of their number, null first, then role and text.  A turn's first
    fault counts: ``blank`` without a visible character, ``duplicate`` if role and text were
    seen earlier, ``truncated`` if it does not end in ``.``, ``!`` or ``?``.  Blank and duplicate turns are deleted
    (``D``, cost 4).  Others are kept (``K``), get the role of user or assistant (``R``, 3), or are
    deleted; a truncated one costs 3 more unless it is deleted.  Empty turns may be inserted anywhere (``I``, 3).

    ``edits(conv_id, place, step, edit, role, text)`` holds one row per edit, in order of
    ``place`` and ``step``; without those of ``D`` it is the repaired conversation.
    ``reports(conv_id, gaps, blank, duplicate, truncated, illegal, cost)`` counts turn numbers missing
    between the least and the greatest, faults, neighbours whose roles may not follow each other, and the cost.

    Null roles and texts count as one blank.  Turns of no conversation (a null id) are left out.
    An empty table gives empty results.  Other columns are ignored.
    """
    turns = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"),
    )
    ranges = turns.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
    ordered = materialize(
        ranges.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()), "repair-turns"
    )
    judged = materialize(_judged(ordered), "repair-faults")
    parts = judged.groupBy("conv_id", F.shiftright("place", 33).alias("part")).agg(
        F.min("place").alias("place"), F.array_sort(F.collect_list(F.struct("place", "sign"))).alias("signs")
    )
    parts = parts.select("conv_id", "place", F.concat_ws("", F.col("signs.sign")).alias("signs"))
    conv = parts.schema["conv_id"].dataType.simpleString()
    measured = materialize(parts.mapInPandas(_measure, f"conv_id {conv}, place long, signs string, steps string, illegal long"), "repair-parts")
    chains = measured.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "steps", "illegal", F.left("signs", F.lit(1)).alias("first"), F.right("signs", F.lit(1)).alias("last")))).alias("parts")
    )
    crossed = materialize(
        chains.mapInPandas(_cross, f"conv_id {conv}, cost long, illegal long, crossings array<struct<place:long,start:int,stop:int,last:boolean>>"), "repair-crossings"
    )
    bounds = crossed.select(F.inline("crossings"))
    solved = measured.select("place", "signs").join(bounds, "place").mapInPandas(_solve, "place long, edits string, roles string")
    edits = ordered.join(materialize(solved, "repair-edits"), "place").select(
        "conv_id", "place", F.posexplode(F.split("edits", "")).alias("step", "edit"), F.col("roles"), "role", "text"
    )
    given = F.substr("roles", F.col("step") + 1, F.lit(1))
    edits = edits.select(
        "conv_id", "place", "step", "edit",
        F.when(given == "u", "user").when(given == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
    )
    counts = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
    )
    return edits, counts.join(crossed.select("conv_id", "illegal", "cost"), "conv_id")


def digests(edits: DataFrame) -> DataFrame:
    """``(conv_id, audit, repaired_sha256)``: the edits as one word, and a hash of the repaired ``role:text`` lines.

    Each conversation is hashed turn by turn as it streams past, without being held.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, audit, lines, hashed = None, [], 0, hashlib.sha256()
        for frame in frames:
            out = []
            for c, edit, role, text in frame[["conv_id", "edit", "role", "text"]].itertuples(index=False, name=None):
                if c != conv:
                    if audit:
                        out.append((conv, "".join(audit), hashed.hexdigest()))
                    conv, audit, lines, hashed = c, [], 0, hashlib.sha256()
                audit.append(edit)
                if edit != "D":
                    hashed.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
            yield pd.DataFrame(out, columns=["conv_id", "audit", "repaired_sha256"])
        if audit:
            yield pd.DataFrame([(conv, "".join(audit), hashed.hexdigest())], columns=["conv_id", "audit", "repaired_sha256"])

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.mapInPandas(digest, f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, audit string, repaired_sha256 string")


def _judged(ordered: DataFrame) -> DataFrame:
    """Each turn's first fault and its sign; of turns with one role and text, only the first is no duplicate."""
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    told = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    light = ordered.select("conv_id", "turn", "place", F.left("role", F.lit(1)).alias("initial"), last.alias("last"), told.alias("told"))
    first = light.groupBy("conv_id", "told").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when(F.col("last") == "", "blank").when(F.col("new").isNull(), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    sign = (
        F.when(F.col("fault").isin("blank", "duplicate"), F.translate(role, _ROLES, _GONE))
        .when(F.col("fault") == "truncated", F.translate(role, _ROLES, _CUT))
        .otherwise(role)
    )
    return light.join(first, "place", "left").withColumn("fault", fault).select("conv_id", "turn", "place", "fault", sign.alias("sign"))


def _options(sign: str) -> list[list[tuple[int, int, str, str]]]:
    """For each state, the ways past a turn: (next state, cost, edits, roles given), the best to each next state."""
    role = _ROLES[max(s.find(sign) for s in (_SOUND, _CUT, _GONE))]
    options = []
    for state in range(4):
        ways = [(state, DELETE, "D", "-")]
        edits, roles, at, cost = "", "", state, CUT_SHORT if sign in _CUT else 0
        while len(edits) < 3 and sign not in _GONE:
            if role in _NEXT[at]:
                ways.append((_NEXT[at][role], cost, edits + "K", roles + "-"))
            fitting = _FITTING[at]
            at = _NEXT[at][fitting]
            ways.append((at, cost + REROLE, edits + "R", roles + fitting))
            edits, roles, cost = edits + "I", roles + fitting, cost + INSERT
        options.append([min((w for w in ways if w[0] == to), key=lambda w: w[1:]) for to in sorted({w[0] for w in ways})])
    return options


#: The ways past each kind of turn.
_WAYS = {sign: _options(sign) for sign in _SOUND + _CUT + _GONE}


def _forward(steps: list, low: int, high: int, state: int) -> dict[int, tuple[int, int]]:
    """From ``state`` over ``steps[low:high]``: the least cost of each state, and its place in alphabetical order of the edits.

    Edits that lead to different states differ before either ends, so their order never changes later.
    """
    reached = {state: (0, 0)}
    for i in range(low, high):
        best: dict[int, tuple] = {}
        for at, (cost, place) in reached.items():
            for to, more, edits, *_ in steps[i][at]:
                way = (cost + more, place, edits)
                if to not in best or way < best[to]:
                    best[to] = way
        order = sorted(best, key=lambda to: best[to][1:])
        reached = {to: (best[to][0], place) for place, to in enumerate(order)}
    return reached


def _backward(steps: list, low: int, high: int, ends: dict[int, int]) -> dict[int, int]:
    """The least cost from each state over ``steps[low:high]`` to one of ``ends``, whose own costs count."""
    for i in range(high - 1, low - 1, -1):
        costs = {at: min((more + ends[to] for to, more, *_ in steps[i][at] if to in ends), default=None) for at in range(4)}
        ends = {at: cost for at, cost in costs.items() if cost is not None}
    return ends


def best_path(steps: list, low: int, high: int, state: int, ends: dict[int, int]) -> list[int]:
    """The states after each of ``steps[low:high]`` on the cheapest path, the first in alphabetical order."""
    if high - low == 1:
        return [min((w for w in steps[low][state] if w[0] in ends), key=lambda w: (w[1] + ends[w[0]], w[2]))[0]]
    middle = (low + high) // 2
    front, back = _forward(steps, low, middle, state), _backward(steps, middle, high, ends)
    crossing = min((s for s in front if s in back), key=lambda s: (front[s][0] + back[s], front[s][1]))
    return best_path(steps, low, middle, state, {crossing: 0}) + best_path(steps, middle, high, crossing, ends)


def _ends() -> dict[int, int]:
    return {state: INSERT * n for state, n in _CLOSING.items()}


def _clashes(signs: str) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    roles = signs.translate(str.maketrans(_CUT + _GONE, _SOUND + _SOUND))
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def _measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add each part's costs and order from every state to every other, as one text of numbers."""
    for frame in frames:
        steps = []
        for signs in frame["signs"]:
            ways = [_WAYS[s] for s in signs]
            steps.append(" ".join(f"{at},{to},{cost},{place}" for at in range(4) for to, (cost, place) in _forward(ways, 0, len(ways), at).items()))
        yield frame.assign(steps=steps, illegal=[_clashes(s) for s in frame["signs"]])


def _cross(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The states in which the best repair enters and leaves each part of a conversation."""
    for frame in frames:
        rows = []
        for conv, parts in zip(frame["conv_id"], frame["parts"]):
            steps = []
            for part in parts:
                ways: list[list[tuple]] = [[], [], [], []]
                for step in part["steps"].split():
                    at, to, cost, place = map(int, step.split(","))
                    ways[at].append((to, cost, place))
                steps.append(ways)
            states = [START, *best_path(steps, 0, len(steps), START, _ends())]
            cost = sum(next(w[1] for w in s[a] if w[0] == b) for s, a, b in zip(steps, states, states[1:])) + _ends()[states[-1]]
            illegal = sum(p["illegal"] for p in parts) + sum(_clashes(a["last"] + b["first"]) for a, b in zip(parts, parts[1:]))
            crossings = [{"place": p["place"], "start": a, "stop": b, "last": p is parts[-1]} for p, a, b in zip(parts, states, states[1:])]
            rows.append((conv, cost, illegal, crossings))
        yield pd.DataFrame(rows, columns=["conv_id", "cost", "illegal", "crossings"])


def _solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each turn's edits between the states in which its part is entered and left."""
    for frame in frames:
        places, edits, roles = [], [], []
        for place, signs, start, stop, last in frame[["place", "signs", "start", "stop", "last"]].itertuples(index=False, name=None):
            steps = [_WAYS[s] for s in signs]
            states = [start, *best_path(steps, 0, len(steps), start, {stop: 0})]
            for i, (ways, a, b) in enumerate(zip(steps, states, states[1:])):
                _, _, edit, role = next(w for w in ways[a] if w[0] == b)
                places.append(place + i)
                edits.append(edit)
                roles.append(role)
            if last:
                edits[-1] += "I" * _CLOSING[stop]
                roles[-1] += {USER: "a", SYSTEM: "ua"}.get(stop, "")
        yield pd.DataFrame({"place": places, "edits": edits, "roles": roles})
