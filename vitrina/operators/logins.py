"""Login lockout: label attempts bot, locked, failed or ok by the 15-failure, 15-minute rule.

Per canonical phone, in time order: a missing or low bot score is ``bot`` and
changes nothing.  Otherwise the failure count resets when more than 15 minutes
passed since the last recorded failure; at 15 failures the attempt is ``locked``
and not recorded; an unknown phone or wrong password is ``failed``; else ``ok``
clears the state.

The rule is an ordered fold, which windows cannot express.  Two consecutive
scored attempts more than 15 minutes apart always start from a reset state, so
each phone's history splits at those gaps into independent sessions.  A session
that goes on for hours, as under a constant attack, is cut into blocks of time:

1. each block is first worked out as a function of the state in which it begins.
   That is a short table, because the state is forgotten soon: a count below the
   limit decides when the next lock begins, and a lock lasts 15 minutes at most;
2. these functions are applied one after the other, which gives every block its
   first state;
3. all blocks are folded side by side, batch by batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.phones import canonical_phone
from vitrina.functions.positions import block_running
from vitrina.operators.customers import account_by_phone
from vitrina.operators.quality import one_per_seq
from vitrina.session import materialize

#: Failures that lock a phone.
LOCK_AFTER = 15
#: A failure is forgotten once more than this many milliseconds have passed.
RESET_MS = 900_000
#: Scores below this are treated as bots; scores below FLAG_BELOW are flagged.
BOT_BELOW = 0.5
FLAG_BELOW = 0.7

#: Long sessions are cut into blocks of this many milliseconds (six hours).
BLOCK_MS = 6 * 3_600_000

FOLD_SCHEMA = "seq long, verdict string"
_PART = ["phone", "session", "block"]
_EFFECTS = (
    "phone string, session long, block long, first_ts long, counts array<int>, lasts array<long>, "
    "free_from array<long>, free_counts array<int>, free_lasts array<long>"
)


def session_fold(lock_after: int = LOCK_AFTER, reset_ms: int = RESET_MS):
    """The per-partition fold over rows sorted by (phone, session, block, ts_ms, seq), from each block's ``count`` and ``last``.

    Built by a factory so the function ships to executors by value, with no
    import of this package needed there.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = None
        count, last = 0, 0
        for pdf in batches:
            if pdf.empty:
                continue
            phones = pdf["phone"].to_numpy()
            sessions, blocks = pdf["session"].to_numpy(), pdf["block"].to_numpy()
            counts, lasts = pdf["count"].to_numpy(), pdf["last"].to_numpy()
            ts = pdf["ts_ms"].to_numpy()
            good = pdf["good"].to_numpy()
            out = np.empty(len(pdf), dtype=object)
            for i in range(len(pdf)):
                k = (phones[i], sessions[i], blocks[i])
                if k != key:
                    key, count, last = k, counts[i], lasts[i]
                if count and ts[i] - last > reset_ms:
                    count = 0
                if count >= lock_after:
                    out[i] = "locked"
                elif not good[i]:
                    out[i] = "failed"
                    count, last = count + 1, ts[i]
                else:
                    out[i] = "ok"
                    count, last = 0, 0
            yield pd.DataFrame({"seq": pdf["seq"].to_numpy(), "verdict": out})

    return fold


def exits(ts: np.ndarray, good: np.ndarray, lock_after: int = LOCK_AFTER, reset_ms: int = RESET_MS) -> tuple[list, list]:
    """The state (count, last failure) after a block of attempts, for every way to begin it.

    The first list holds the state for each count below the limit, if the first attempt comes
    in time to keep it.  The second holds it for a start from nothing at each attempt, and at the end.
    """
    n = len(ts)
    # Where a run of failures from each attempt on ends: at a success, or before an attempt that comes too late.
    stop = np.full(n + 1, n)
    for i in range(n - 1, -1, -1):
        stop[i] = i if good[i] else i + 1 if i + 1 < n and ts[i + 1] - ts[i] > reset_ms else stop[i + 1]
    released = np.searchsorted(ts, ts + reset_ms, side="right")
    fresh: list[tuple[int, int]] = [(0, 0)] * (n + 1)

    def after(count: int, i: int) -> tuple[int, int]:
        """The state at the end if ``count`` failures came before attempt ``i``."""
        end = int(stop[i])
        if end - i >= lock_after - count:
            lock = i + lock_after - count - 1
            return fresh[released[lock]] if released[lock] < n else (lock_after, int(ts[lock]))
        if end == n:
            return count + n - i, int(ts[n - 1])
        return fresh[end + 1 if good[end] else end]

    for i in range(n - 1, -1, -1):
        fresh[i] = after(0, i)
    return [after(count, 0) for count in range(lock_after)], fresh


def block_effects(lock_after: int = LOCK_AFTER, reset_ms: int = RESET_MS):
    """A function from sorted attempts to one row per block: its last state as a function of its first one."""

    def effect(key: tuple, parts: list[pd.DataFrame]) -> tuple:
        ts = np.concatenate([p["ts_ms"].to_numpy() for p in parts])
        kept, fresh = exits(ts, np.concatenate([p["good"].to_numpy(bool) for p in parts]), lock_after, reset_ms)
        # A lock from before ends within the reset time, so only starts up to then can be needed.
        last = min(int(np.searchsorted(ts, ts[0] + reset_ms, side="right")), len(ts) - 1)
        free = [i for i in range(last + 1) if i == last or fresh[i] != fresh[i + 1]]
        return (*key, int(ts[0]), *map(list, zip(*kept)), [int(ts[i]) for i in free], *map(list, zip(*[fresh[i] for i in free])))

    def effects(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, parts = None, []
        columns = [*_PART, "first_ts", "counts", "lasts", "free_from", "free_counts", "free_lasts"]
        for frame in frames:
            rows = []
            for k, part in frame.groupby(_PART, sort=False):
                if k != key and parts:
                    rows.append(effect(key, parts))
                    parts = []
                key = k
                parts.append(part)
            yield pd.DataFrame(rows, columns=columns)
        if parts:
            yield pd.DataFrame([effect(key, parts)], columns=columns)

    return effects


def first_states(lock_after: int = LOCK_AFTER, reset_ms: int = RESET_MS):
    """A function from sorted ``block_effects`` to the state in which each block begins."""

    def chain(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        session, count, last = None, 0, 0
        for frame in frames:
            rows = []
            for phone, number, block, first, counts, lasts, free_from, free_counts, free_lasts in frame.itertuples(index=False, name=None):
                if (phone, number) != session:
                    session, count, last = (phone, number), 0, 0
                if count and first - last > reset_ms:
                    count, last = 0, 0
                rows.append((phone, number, block, count, last))
                if count < lock_after:
                    count, last = int(counts[count]), int(lasts[count])
                else:
                    free = int(np.searchsorted(free_from, last + reset_ms, side="right"))
                    if free < len(free_from):
                        count, last = int(free_counts[free]), int(free_lasts[free])
            yield pd.DataFrame(rows, columns=[*_PART, "count", "last"])

    return chain


def scored_attempts(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Attempts (one per seq) with canonical phone, validity, bot flag and whether the login could succeed."""
    a = one_per_seq(attempts)
    valid = F.col("phone").isNotNull() & (F.col("phone") != "")
    a = a.select(
        "seq", "ts_ms", "password_ok", "bot_score", valid.alias("valid"),
        F.when(valid, canonical_phone(F.col("phone"))).alias("phone"),
    )
    known = account_by_phone(users)
    return a.join(known, "phone", "left").withColumn(
        "is_bot", F.col("bot_score").isNull() | (F.col("bot_score") < BOT_BELOW)
    ).withColumn("good", F.col("user_id").isNotNull() & F.col("password_ok"))


def classify(attempts: DataFrame, users: DataFrame, block_ms: int = BLOCK_MS) -> DataFrame:
    """Verdict per attempt with phone, ts_ms, user_id and flag; invalid attempts are ``invalid``."""
    s = materialize(scored_attempts(attempts, users), "scored_attempts")
    scored = s.filter(F.col("valid") & ~F.col("is_bot"))
    block = F.floor(F.col("ts_ms") / RESET_MS).cast("bigint")
    order = [F.col("ts_ms"), F.col("seq")]
    prev = block_running(scored, ["phone"], order, block, F.col("ts_ms"), "max", "prev_ts")
    starts = F.when(F.col("prev_ts").isNull() | (F.col("ts_ms") - F.col("prev_ts") > RESET_MS), 1).otherwise(0)
    sess = block_running(prev, ["phone"], order, block, starts, "sum", "session", include_current=True)
    part = F.floor(F.col("ts_ms") / block_ms).cast("bigint").alias("block")
    sess = materialize(sess.select("phone", F.col("session").cast("bigint").alias("session"), part, "ts_ms", "seq", "good"), "login_sessions")
    long = sess.groupBy("phone", "session").agg(F.min("block").alias("lo"), F.max("block").alias("hi")).filter("lo < hi")
    effects = (
        sess.join(long.select("phone", "session"), ["phone", "session"], "left_semi")
        .repartition(*_PART).sortWithinPartitions(*_PART, "ts_ms", "seq").mapInPandas(block_effects(), _EFFECTS)
    )
    states = effects.repartition("phone", "session").sortWithinPartitions(*_PART).mapInPandas(
        first_states(), "phone string, session long, block long, count int, last long"
    )
    folded = (
        sess.join(materialize(states, "login_states"), _PART, "left").fillna(0, ["count", "last"])
        .repartition(*_PART).sortWithinPartitions(*_PART, "ts_ms", "seq")
        .mapInPandas(session_fold(), FOLD_SCHEMA)
    )
    verdict = F.when(~F.col("valid"), "invalid").when(F.col("is_bot"), "bot").otherwise(F.col("f_verdict"))
    labelled = s.join(folded.withColumnRenamed("verdict", "f_verdict"), "seq", "left").withColumn("verdict", verdict)
    flagged = F.col("verdict").isin("locked", "failed", "ok") & F.coalesce(F.col("bot_score") < FLAG_BELOW, F.lit(False))
    return labelled.select("seq", "phone", "verdict", flagged.alias("flagged"), "ts_ms", "user_id")


def classify_logins(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Every login attempt (one per seq) labelled bot, locked, failed, ok or invalid, with its flag."""
    return classify(attempts, users).select("seq", "phone", "verdict", "flagged")


def lockout_summary_by_phone(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Per canonical phone: verdict counts, flags, first and last attempt time, and the reached customer."""
    c = classify(attempts, users).filter(F.col("verdict") != "invalid")
    return c.groupBy("phone").agg(
        F.first("user_id", ignorenulls=True).alias("user_id"),
        F.count(F.lit(1)).alias("attempts"),
        *[F.count_if(F.col("verdict") == v).cast("bigint").alias(v) for v in ("bot", "locked", "failed", "ok")],
        F.sum(F.col("flagged").cast("int")).cast("bigint").alias("flagged"),
        F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"),
    )
