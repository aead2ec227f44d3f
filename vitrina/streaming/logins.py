"""Login lockout as a stream, with a lockout state per canonical phone.

Rows may arrive out of time order, up to 15 minutes behind the latest attempt
seen (the watermark).  Each phone has a committed (count, last failure) and a
buffer of scored attempts not yet behind the watermark.  Attempts behind it can
no longer be preceded by a new arrival, so they are folded into the committed
state and emitted as final; the buffered ones are folded on top and emitted as
provisional, to be revised.  The result is read as the latest revision per seq,
which equals the batch labelling once the stream has been read.
Bot and invalid attempts never touch state and are emitted at once.  Idle state
expires once 15 minutes have passed since the last failure.

Most phones have a few attempts only, so one state entry holds the phones of a
bucket: a call of Python for every single phone would take longer than the work.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from vitrina import schemas
from vitrina.functions.phones import canonical_phone
from vitrina.operators.customers import account_by_phone
from vitrina.operators.logins import BOT_BELOW, FLAG_BELOW, LOCK_AFTER, RESET_MS
from vitrina.session import new_run_dir
from vitrina.sources.tables import Shop
from vitrina.streaming.common import rows_without_result, run_available, stream_table, streamed_table

OUTPUT = "seq long, phone string, verdict string, flagged boolean, final boolean, rev long"
STATE = "rev long, phones string, buffer string"
#: State entries that the phones are dealt into.
BUCKETS = 2048
#: Attempts up to this far behind the latest one seen are still ordered correctly.
LATENESS = "15 minutes"


def lockout_state_function(lock_after: int = LOCK_AFTER, reset_ms: int = RESET_MS, flag_below: float = FLAG_BELOW):
    """The state function of a bucket of phones; built by a factory so it ships to executors by value."""

    def step(good, ts, count, last):
        if count and ts - last > reset_ms:
            count = 0
        if count >= lock_after:
            return "locked", count, last
        if not good:
            return "failed", count + 1, ts
        return "ok", 0, 0

    def fn(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        wm = state.getCurrentWatermarkMs()
        rev, phones, buf = state.get if state.exists else (0, "{}", "[]")
        phones, buf = json.loads(phones), json.loads(buf)
        rows = []
        seen, news = {b[1] for b in buf}, set()
        for pdf in pdfs:
            columns = ("seq", "ts_ms", "phone", "valid", "is_bot", "good", "bot_score")
            for seq, ts, phone, valid, is_bot, good, score in zip(*[pdf[c].tolist() for c in columns]):
                if not valid:
                    rows.append((seq, None, "invalid", False, True))
                elif is_bot:
                    rows.append((seq, phone, "bot", False, True))
                elif seq not in seen:
                    seen.add(seq)
                    news.add(phone)
                    buf.append([ts, seq, phone, good, score])
        buf.sort()
        ready = [b for b in buf if b[0] < wm]
        pending = [b for b in buf if b[0] >= wm]
        for ts, seq, phone, good, score in ready:
            verdict, *phones[phone] = step(good, ts, *phones.get(phone, (0, 0)))
            rows.append((seq, phone, verdict, score < flag_below, True))
        ahead = {}
        for ts, seq, phone, good, score in pending:
            if phone in news:  # the others' verdicts stand
                verdict, *ahead[phone] = step(good, ts, *(ahead.get(phone) or phones.get(phone, (0, 0))))
                rows.append((seq, phone, verdict, score < flag_below, False))
        phones = {p: (count, last) for p, (count, last) in phones.items() if count and last + reset_ms >= wm}
        rev += 1
        if pending or phones:
            state.update((rev, json.dumps(phones), json.dumps(pending)))
            due = pending[0][0] if pending else min(last for _, last in phones.values()) + reset_ms
            state.setTimeoutTimestamp(max(wm, due) + 1)
        elif state.exists:
            state.remove()
        if rows:
            out = pd.DataFrame(rows, columns=["seq", "phone", "verdict", "flagged", "final"])
            out["rev"] = rev
            yield out

    return fn


def lockout_stream(attempts: DataFrame, users: DataFrame, bot_below: float = BOT_BELOW) -> DataFrame:
    """Streaming verdict revisions for a stream of login attempts (users static).

    Repeated deliveries are told by the buffered attempts; later ones are behind the watermark.
    """
    valid = F.col("phone").isNotNull() & (F.col("phone") != "")
    a = (
        attempts.withColumn("event_time", F.timestamp_millis("ts_ms"))
        .withWatermark("event_time", LATENESS)
        .select("seq", "ts_ms", "event_time", "password_ok", "bot_score", valid.alias("valid"),
                F.when(valid, canonical_phone(F.col("phone"))).alias("phone"))
    )
    known = account_by_phone(users)
    scored = a.join(known, "phone", "left").select(
        "seq", "ts_ms", "event_time", "phone", "valid",
        (F.col("bot_score").isNull() | (F.col("bot_score") < bot_below)).alias("is_bot"),
        (F.col("user_id").isNotNull() & F.col("password_ok")).alias("good"),
        F.coalesce(F.col("bot_score"), F.lit(0.0)).alias("bot_score"),
        F.pmod(F.xxhash64(F.coalesce("phone", F.col("seq").cast("string"))), F.lit(BUCKETS)).alias("bucket"),
    )
    return scored.groupBy("bucket").applyInPandasWithState(
        lockout_state_function(), OUTPUT, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def latest_verdicts(revisions: DataFrame) -> DataFrame:
    """The latest revision of every attempt's verdict."""
    best = revisions.groupBy("seq").agg(F.max_by(F.struct("phone", "verdict", "flagged"), "rev").alias("v"))
    return best.select("seq", "v.phone", "v.verdict", "v.flagged")


def run_lockout_stream(spark: SparkSession, source: str, users: DataFrame, out: str, files_per_batch: int | None = None):
    """Run the lockout stream over ``source`` into ``out``; returns the finished query."""
    attempts = stream_table(spark, source, "login_attempts", schemas.LOGIN_ATTEMPTS, files_per_batch)
    writer = lockout_stream(attempts, users).writeStream.format("parquet").option("path", f"{out}/revisions")
    q = run_available(writer, f"{out}/checkpoint")
    late = rows_without_result(streamed_table(spark, source, "login_attempts", schemas.LOGIN_ATTEMPTS), spark.read.parquet(f"{out}/revisions"))
    spark.createDataFrame([(late,)], "dropped_late_rows long").write.mode("append").parquet(f"{out}/metrics")
    return q


def login_lockout_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Label login attempts continuously; the result read after the stream equals the batch labelling."""
    out = out or new_run_dir(spark, "login_lockout_stream")
    run_lockout_stream(spark, base, Shop(spark, base).users, out)
    return latest_verdicts(spark.read.parquet(f"{out}/revisions"))


#: The lockout as a stream over login attempts (users static).
classify_logins_stream = lockout_stream


def _reference_sql() -> str:
    from vitrina.plans.customers import CLASSIFY_LOGINS_SQL

    return CLASSIFY_LOGINS_SQL


#: After the whole log has streamed, the verdicts equal the batch labelling.
LOGIN_LOCKOUT_STREAM_SQL = _reference_sql()
