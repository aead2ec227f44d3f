"""The cart engine against a one-command-at-a-time model, on the shared tables and the odd copy."""

import pytest
from pyspark.sql import functions as F

from tests import shop_rows
from tests.cart_model import replay
from vitrina.plans import carts as plans
from vitrina.sources.tables import Shop


def _inputs(spark, base):
    s = Shop(spark, base)
    events = [r.asDict(recursive=True) for r in s.cart_events.collect()]
    stored = {(r.user_id, r.product_id): r.quantity for r in s.user_carts.dropDuplicates(["user_id", "product_id"]).collect()}
    products = {r.id: r.stock_quantity for r in s.products.collect()}
    return events, stored, products


CASES = [
    ("add_to_carts", ("add",), "carts"),
    ("set_cart_quantities", ("set",), "verdicts"),
    ("remove_cart_lines", ("remove",), "verdicts"),
    ("merge_guest_carts", ("sync",), "carts"),
    ("replay_cart_log", ("add", "set", "remove", "clear", "checkout"), "verdicts"),
    ("process_cart_log", ("add", "set", "remove", "clear", "checkout", "sync"), "carts"),
]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("name,ops,kind", CASES)
def test_engine_matches_model(spark, request, scale, name, ops, kind):
    base = request.getfixturevalue(scale)
    events, stored, products = _inputs(spark, base)
    final, verdicts = replay(events, stored, products, ops)
    got = getattr(plans, name)(spark, base)
    if kind == "carts":
        assert {(r.user_id, r.product_id): r.quantity for r in got.collect()} == final
        assert got.count() == len(final)
    else:
        want = {seq: (v[0], v[1], v[2]) for seq, v in verdicts.items()}
        rows = got.collect()
        assert len(rows) == len(want)
        assert {r.seq: (r.user_id, r.product_id, r.reason) for r in rows} == want
        assert all(r.accepted == (r.reason is None) for r in rows)


def test_verdict_summary_counts_every_command(spark, sf001):
    events, stored, products = _inputs(spark, sf001)
    _, verdicts = replay(events, stored, products, ("add", "set", "remove", "clear", "checkout", "sync"))
    got = {(r.op, r.reason): r.commands for r in plans.cart_verdict_summary(spark, sf001).collect()}
    ops = {e["seq"]: e["op"] for e in events}
    want = {}
    for seq, (_, _, reason) in verdicts.items():
        want[(ops[seq], reason)] = want.get((ops[seq], reason), 0) + 1
    assert got == want


@pytest.mark.parametrize("line_block", [1, 10**9])
def test_line_counts_agree_with_model_in_blocks_of_any_size(spark, sf001, line_block):
    from vitrina.operators import carts as engine

    events, stored, products = _inputs(spark, sf001)
    ops = ("add", "set", "remove", "clear", "checkout", "sync")
    final, verdicts = replay(events, stored, products, ops)
    s = Shop(spark, sf001)
    nxt, got = engine.apply_commands(s.user_carts, s.products, engine.commands_of(s.cart_events, ops), line_block)
    assert {(r.user_id, r.product_id): r.quantity for r in nxt.collect()} == final
    assert {r.seq: r.reason for r in got.collect()} == {k: v[2] for k, v in verdicts.items()}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_orders_equal_one_command_at_a_time(spark, request, scale, tmp_path):
    base = request.getfixturevalue(scale)
    events, stored, products = _inputs(spark, base)
    ordered = {}
    final, verdicts = replay(events, stored, products, ("add", "set", "remove", "clear", "checkout", "sync"), ordered)
    price = {r.id: r.price for r in Shop(spark, base).products.collect()}
    times = {e["seq"]: e["ts"] for e in events if e["op"] == "checkout"}
    out = str(tmp_path / "run")
    got = {r.seq: tuple(r)[1:] for r in plans.orders_from_cart_log(spark, base, out).collect()}
    want = {}
    for seq, ts in times.items():
        user, taken = ordered.get(seq, (verdicts[seq][0], None))
        total = taken and (sum(price[p] * q for p, q in taken.items()), len(taken), sum(taken.values()), ts)
        want[seq] = (user, bool(taken), None if taken else "empty_cart", *(total or (None,) * 4))
    assert got == want
    written = {name: spark.read.parquet(f"{out}/{name}") for name in ("order_headers", "order_items", "user_carts")}
    before = Shop(spark, base)
    new = written["order_headers"].join(before.order_headers, "id", "left_anti")
    assert new.count() == len(ordered) and written["order_headers"].count() == before.order_headers.count() + len(ordered)
    items = written["order_items"].join(before.order_items, "id", "left_anti")
    assert items.count() == sum(len(t) for _, t in ordered.values()) == items.join(new.select(F.col("id").alias("order_id")), "order_id").count()
    assert {(r.user_id, r.product_id): r.quantity for r in written["user_carts"].collect()} == final


def test_lines_without_a_user_count_up_to_the_first_clear(spark):
    from vitrina.operators import carts as engine

    log = [shop_rows.cart_event(1, "add", 0, 1), shop_rows.cart_event(2, "clear", 0), shop_rows.cart_event(3, "add", 0, 3)]
    log += [shop_rows.cart_event(4, "checkout", 0), shop_rows.cart_event(5, "add", 2, 3)]
    events = shop_rows.table(spark, "cart_events", log).withColumn("user_id", F.when(F.col("user_id") > 0, F.col("user_id")))
    final, verdicts = engine.replay_cart_log(shop_rows.table(spark, "user_carts", []), shop_rows.products(spark), events)
    assert {(r.user_id, r.product_id, r.quantity) for r in final.collect()} == {(None, 1, 1), (2, 3, 1)}
    assert {r.seq: r.reason for r in verdicts.collect()} == {1: None, 2: None, 3: None, 4: "empty_cart", 5: None}
