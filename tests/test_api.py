"""The DataFrame-level operators give the same results as the named jobs built on them."""

import tempfile

from tests.helpers import data_dir
from vitrina import sources
from vitrina.functions.numbers import positive_id
from vitrina.operators import carts, quality
from vitrina.plans import carts as cart_jobs
from vitrina.plans import jobs
from vitrina.sources.tables import Shop


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.select(*a.columns).collect()), key=repr)


def test_cart_operators(spark):
    base = data_dir("sf0.001")
    s = Shop(spark, base)
    nxt, _ = carts.add_to_carts(s.user_carts, s.products, s.cart_events)
    _same(nxt.select("user_id", "product_id", "quantity"), cart_jobs.add_to_carts(spark, base))
    _, verdicts = carts.remove_cart_lines(s.user_carts, s.cart_events)
    _same(verdicts.select("seq", "user_id", "product_id", "accepted", "reason"), cart_jobs.remove_cart_lines(spark, base))
    _same(carts.clear_carts(s.user_carts, s.cart_events).select("user_id", "product_id", "quantity"),
          cart_jobs.clear_carts(spark, base))
    out = carts.checkout(s.user_carts, s.products, s.cart_events)
    _same(out["lines"].select("seq", "user_id", "product_id", "price", "quantity"), cart_jobs.checkout(spark, base))


def test_table_round_trip_and_kinds(spark):
    base = data_dir("sf0.001")
    tables = sources.read_tables(spark, base, ["products", "users"])
    target = tempfile.mkdtemp(prefix="tables-")
    sources.write_tables(tables, target)
    back = {n: spark.read.schema(tables[n].schema).parquet(f"{target}/{n}") for n in tables}
    for n in tables:
        _same(back[n], tables[n])
    s = Shop(spark, base)
    assert quality.clean_commands(s.cart_events, "cart").count() == s.cart_events.dropDuplicates(["seq"]).count()
    assert quality.clean_customer_records(s.login_attempts, "login").count() == s.login_attempts.dropDuplicates(["seq"]).count()
