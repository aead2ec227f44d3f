"""The lockout of one busy phone, worked out in blocks of time, equals one fold over all its attempts."""

import random

import numpy as np
import pytest

from vitrina.operators import logins


def _fold(rows, state=(0, 0)):
    """Verdicts and last state of (ts, good) attempts in order."""
    (count, last), verdicts = state, []
    for ts, good in rows:
        if count and ts - last > logins.RESET_MS:
            count, last = 0, 0
        if count >= logins.LOCK_AFTER:
            verdicts.append("locked")
        elif good:
            verdicts.append("ok")
            count, last = 0, 0
        else:
            verdicts.append("failed")
            count, last = count + 1, ts
    return verdicts, (count, last)


def _attempts(seed, n):
    """Failures a few seconds to minutes apart, seldom a success or a long pause (made up for the test)."""
    rng = random.Random(seed)
    ts, rows = 10**12, []
    for _ in range(n):
        ts += rng.choice((0, 1_000, 5_000, 60_000, 200_000, logins.RESET_MS, logins.RESET_MS + 1) if rng.random() < 0.3 else (2_000, 20_000))
        rows.append((ts, rng.random() < 0.02))
    return rows


@pytest.mark.parametrize("seed", range(30))
def test_last_state_for_every_first_state(seed):
    rows = _attempts(seed, 1 + seed * 4)
    ts, good = np.array([t for t, _ in rows]), np.array([g for _, g in rows])
    kept, fresh = logins.exits(ts, good)
    for count in range(logins.LOCK_AFTER):
        assert kept[count] == _fold(rows, (count, rows[0][0] - 5 if count else 0))[1]
    assert fresh == [_fold(rows[i:])[1] for i in range(len(rows) + 1)]


@pytest.mark.parametrize("block_ms", [logins.BLOCK_MS, 600_000, 7_000])
def test_one_phone_in_blocks_of_any_length(spark, block_ms):
    rows = _attempts(77, 3_000)
    attempts = spark.createDataFrame([(i, ts, "+79000000001", good, 0.9) for i, (ts, good) in enumerate(rows)],
                                     "seq long, ts_ms long, phone string, password_ok boolean, bot_score double")
    users = spark.createDataFrame([(1, "+79000000001")], "id long, phone string")
    got = [r.verdict for r in logins.classify(attempts.repartition(5), users, block_ms).orderBy("seq").collect()]
    assert got == _fold(rows)[0]
    assert {"locked", "failed", "ok"} <= set(got)
