"""Streams over shuffled, repeated deliveries, stopped and resumed, end equal to the batch jobs."""

import os
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import shop_rows
from tests.helpers import data_dir
from vitrina.plans import carts, customers, jobs
from vitrina.sources.tables import Shop
from vitrina.streaming import carts as cart_stream
from vitrina.streaming import logins as login_stream
from vitrina.streaming import orders as status_stream
from vitrina.streaming import signups as signup_stream


def _time_ordered(rows, parts, rng, slack_ms=600_000):
    """Chunks in time order, shuffled inside; each chunk's last ``slack_ms`` arrive with the next chunk."""
    rows = sorted(rows, key=lambda r: (r["ts_ms"], r["seq"]))
    size = -(-len(rows) // parts)
    chunks = [rows[i:i + size] for i in range(0, len(rows), size)]
    for i in range(len(chunks) - 1):
        edge = chunks[i][-1]["ts_ms"] - slack_ms
        held = [r for r in chunks[i] if r["ts_ms"] > edge]
        chunks[i] = [r for r in chunks[i] if r["ts_ms"] <= edge]
        chunks[i + 1] = held + chunks[i + 1]
    for c in chunks:
        rng.shuffle(c)
    return chunks


def _deliveries(spark, base, name, parts=6, seed=7, in_time_order=False):
    """Split a table into ``parts`` files with rows out of order and some rows delivered twice.

    Without ``in_time_order`` the rows are shuffled freely; with it, disorder stays
    within the lateness a stream promises to tolerate.
    """
    folder = tempfile.mkdtemp(prefix=f"deliveries-{name}-")
    df = spark.read.parquet(f"{base}/{name}.parquet")
    rows = df.collect()
    rng = random.Random(seed)
    if in_time_order:
        chunks = _time_ordered(rows, parts, rng)
        chunks[1] = chunks[1] + chunks[1][:5]
    else:
        rng.shuffle(rows)
        chunks = [rows[i::parts] for i in range(parts)]
        chunks[-1] = chunks[-1] + chunks[0][:5]
    stage = os.path.join(folder, name)
    files = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, "parts", f"p{i}")
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path)
        files.append(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")))
    os.makedirs(stage)
    return folder, stage, files


def _deliver(stage, files):
    for i, f in enumerate(files):
        os.link(f, os.path.join(stage, f"delivery-{os.path.basename(os.path.dirname(f))}-{i}.parquet"))


def _run_twice(spark, base, name, run, in_time_order=False):
    """Deliver half the files, run, stop; deliver the rest, resume from the checkpoint."""
    folder, stage, files = _deliveries(spark, base, name, in_time_order=in_time_order)
    out = tempfile.mkdtemp(prefix=f"stream-{name}-")
    half = len(files) // 2
    _deliver(stage, files[:half])
    run(folder, out)
    _deliver(stage, files[half:])
    run(folder, out)
    return out


SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_login_stream_equals_batch(spark, scale):
    base = data_dir(scale)
    users = Shop(spark, base).users
    out = _run_twice(spark, base, "login_attempts",
                     lambda src, o: login_stream.run_lockout_stream(spark, src, users, o, files_per_batch=1),
                     in_time_order=True)
    got = {tuple(r) for r in login_stream.latest_verdicts(spark.read.parquet(f"{out}/revisions")).collect()}
    want = {tuple(r) for r in customers.classify_logins(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_cart_stream_equals_batch(spark, scale):
    base = data_dir(scale)
    s = Shop(spark, base)
    out = _run_twice(spark, base, "cart_events",
                     lambda src, o: cart_stream.run_cart_stream(spark, src, s.products, s.user_carts, o, files_per_batch=2))
    got = {tuple(r) for r in cart_stream.current_carts(spark.read.parquet(f"{out}/changes"), s.user_carts).collect()}
    want = {tuple(r) for r in carts.process_cart_log(spark, base).collect()}
    assert got == want
    answers = spark.read.parquet(f"{out}/answers")
    orders = cart_stream.latest_answers(answers)
    batch = carts.orders_from_cart_log(spark, base)
    assert {tuple(r) for r in orders.collect()} == {tuple(r) for r in batch.collect()}
    lines = cart_stream.placed_lines(answers, spark.read.parquet(f"{out}/order_lines"))
    assert lines.agg(F.sum(F.col("price") * F.col("quantity"))).first()[0] == batch.agg(F.sum("total_price")).first()[0]


def test_cart_stream_runs_until_stopped(spark):
    base = data_dir("sf0.001")
    s = Shop(spark, base)
    out = tempfile.mkdtemp(prefix="stream-carts-")
    query = cart_stream.run_cart_stream(spark, base, s.products, s.user_carts, out, until_stopped=True)
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    orders = cart_stream.latest_answers(spark.read.parquet(f"{out}/answers"))
    assert orders.exceptAll(carts.orders_from_cart_log(spark, base)).count() == 0 < orders.count()


@pytest.mark.parametrize("scale", SCALES)
def test_status_stream_equals_batch(spark, scale):
    base = data_dir(scale)
    orders = Shop(spark, base).order_headers
    out = _run_twice(spark, base, "api_requests",
                     lambda src, o: status_stream.run_status_stream(spark, src, orders, o, files_per_batch=1))
    got = {(r.order_id, r.status, r.updated_at) for r in status_stream.current_statuses(spark.read.parquet(f"{out}/updates")).collect()}
    final = jobs.apply_status_changes(spark, base).filter("final").select("order_id", "status", "seq")
    ts = Shop(spark, base).api_requests.select("seq", F.col("ts").alias("updated_at"))
    want = {(r.order_id, r.status, r.updated_at) for r in final.join(ts, "seq").collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_signup_stream_equals_batch(spark, scale):
    base = data_dir(scale)
    users = Shop(spark, base).users
    out = _run_twice(spark, base, "signups",
                     lambda src, o: signup_stream.run_signup_stream(spark, src, users, o, files_per_batch=1))
    got = {tuple(r) for r in signup_stream.latest_decisions(spark.read.parquet(f"{out}/revisions")).collect()}
    want = {tuple(r) for r in customers.register_customers(spark, base).collect()}
    assert got == want


def test_one_state_holds_many_phones():
    """Attempts are made up for the test."""
    class State:
        exists, get = False, None

        def getCurrentWatermarkMs(self):
            return 0

        def update(self, value):
            self.get = value

        def setTimeoutTimestamp(self, at):
            pass

    attempts = pd.DataFrame(
        [(2 * n + i, n, phone, True, False, False, 0.9) for n in range(17) for i, phone in enumerate("ab") if phone == "a" or n < 3],
        columns=["seq", "ts_ms", "phone", "valid", "is_bot", "good", "bot_score"],
    )
    out = pd.concat(login_stream.lockout_state_function()((1,), iter([attempts]), State()))
    assert out.groupby(["phone", "verdict"]).size().to_dict() == {("a", "failed"): 15, ("a", "locked"): 2, ("b", "failed"): 3}


def test_new_commands_are_replayed_without_a_look_up_of_their_users(spark, tmp_path, monkeypatch):
    plans = []
    checked = cart_stream.ops.commands_of
    monkeypatch.setattr(cart_stream.ops, "commands_of", lambda df, kinds: plans.append(df._jdf.queryExecution().executedPlan().toString()) or checked(df, kinds))
    replay = cart_stream._batch_replay(shop_rows.products(spark), shop_rows.table(spark, "user_carts", []), str(tmp_path))
    replay(shop_rows.table(spark, "cart_events", [shop_rows.cart_event(2, "add", product=1, quantity="2")]), 0)
    replay(shop_rows.table(spark, "cart_events", [shop_rows.cart_event(1, "add", product=1), shop_rows.cart_event(3, "checkout")]), 1)
    assert all(-1 < plan.find("Union") < plan.find("Join") for plan in plans)
    answers = cart_stream.latest_answers(spark.read.parquet(f"{tmp_path}/answers")).collect()
    assert [(r.seq, r.accepted, r.total_quantity) for r in answers] == [(3, True, 3)]


def test_the_log_of_commands_is_kept_compressed(spark, tmp_path):
    replay = cart_stream._batch_replay(shop_rows.products(spark), shop_rows.table(spark, "user_carts", []), str(tmp_path))
    replay(shop_rows.table(spark, "cart_events", [shop_rows.cart_event(1, "add", product=1)]), 0)
    assert all(f.endswith(".zstd.parquet") for f in spark.read.parquet(f"{tmp_path}/log").inputFiles())


def test_checkouts_are_answered_without_the_verdicts_of_other_commands(spark, tmp_path, monkeypatch):
    read = []
    answers = cart_stream.ops.checkout_answers
    monkeypatch.setattr(cart_stream.ops, "checkout_answers", lambda verdicts, orders: read.extend(verdicts.inputFiles()) or answers(verdicts, orders))
    replay = cart_stream._batch_replay(shop_rows.products(spark), shop_rows.table(spark, "user_carts", []), str(tmp_path))
    replay(shop_rows.table(spark, "cart_events", [shop_rows.cart_event(1, "add", product=1), shop_rows.cart_event(2, "checkout"), shop_rows.cart_event(3, "checkout")]), 0)
    assert read and all("/cart_ends-" in file for file in read)
    given = cart_stream.latest_answers(spark.read.parquet(f"{tmp_path}/answers")).collect()
    assert {(r.seq, r.accepted, r.reason) for r in given} == {(2, True, None), (3, False, "empty_cart")}
