"""Sign-ups as a stream, with the set of taken canonical phones as state.

State per canonical phone holds the lowest valid seq seen so far (the winner).
A later-arriving sign-up with a lower seq takes the phone over: the previous
winner is re-emitted as ``phone_taken``.  Results are read as the latest revision
per seq, so the earlier seq wins whatever batch it arrives in.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from vitrina import schemas
from vitrina.functions.phones import canonical_phone
from vitrina.operators.quality import signup_checks
from vitrina.session import new_run_dir
from vitrina.sources.tables import Shop
from vitrina.streaming.common import run_available, stream_table

OUTPUT = "seq long, accepted boolean, reason string, phone string, rev long"
STATE = "winner long, rev long"


def phone_state_function():
    """The per-phone state function; built by a factory so it ships to executors by value."""

    def fn(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        phone = key[0]
        winner, rev = state.get if state.exists else (None, 0)
        rows = []
        candidates = set()
        for pdf in pdfs:
            for seq, reason, taken in zip(pdf["seq"], pdf["reason"], pdf["taken"]):
                seq = int(seq)
                if reason is not None:
                    rows.append((seq, False, reason, phone))
                elif taken:
                    rows.append((seq, False, "phone_taken", phone))
                else:
                    candidates.add(seq)
        if candidates:
            best = min(candidates)
            if winner is None or best < winner:
                if winner is not None:
                    rows.append((winner, False, "phone_taken", phone))
                winner = best
            for seq in candidates:
                rows.append((seq, seq == winner, None if seq == winner else "phone_taken", phone))
        rev += 1
        if winner is not None:
            state.update((winner, rev))
        if rows:
            out = pd.DataFrame(rows, columns=["seq", "accepted", "reason", "phone"])
            out["rev"] = rev
            yield out

    return fn


def signup_decision_stream(signups: DataFrame, users: DataFrame) -> DataFrame:
    """Streaming decision revisions for a stream of sign-ups (users static)."""
    c = signup_checks(signups, dedupe=False).withColumn(
        "phone", F.when(F.col("phone_ok").isNotNull(), canonical_phone(F.col("phone_ok")))
    )
    existing = users.select(canonical_phone(F.col("phone")).alias("phone")).distinct().withColumn("taken", F.lit(True))
    marked = c.join(existing, "phone", "left").select(
        "seq", "phone", "reason", F.coalesce(F.col("taken"), F.lit(False)).alias("taken")
    )
    return marked.groupBy("phone").applyInPandasWithState(
        phone_state_function(), OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout
    )


def latest_decisions(revisions: DataFrame) -> DataFrame:
    best = revisions.groupBy("seq").agg(F.max_by(F.struct("accepted", "reason", "phone"), "rev").alias("v"))
    return best.select("seq", "v.accepted", "v.reason", "v.phone")


def run_signup_stream(spark: SparkSession, source: str, users: DataFrame, out: str, files_per_batch: int | None = None):
    signups = stream_table(spark, source, "signups", schemas.SIGNUPS, files_per_batch)
    writer = signup_decision_stream(signups, users).writeStream.format("parquet").option("path", f"{out}/revisions")
    return run_available(writer, f"{out}/checkpoint")


def signup_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Register sign-ups continuously; the decision of every distinct seq."""
    out = out or new_run_dir(spark, "signup_stream")
    run_signup_stream(spark, base, Shop(spark, base).users, out)
    return latest_decisions(spark.read.parquet(f"{out}/revisions"))


def _reference_sql() -> str:
    from vitrina.plans.customers import REGISTER_CUSTOMERS_SQL

    return REGISTER_CUSTOMERS_SQL


#: After the whole log has streamed, the decisions equal the batch registration.
SIGNUP_STREAM_SQL = _reference_sql()
