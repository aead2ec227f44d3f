"""Property tests: random cart logs against the sequential model, and laws of pages and facets."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.cart_model import replay
from tests.shop_rows import T0, products, table
from vitrina.operators import carts, catalog, orders

# Quantities as a client might send them, including malformed ones (made up for the tests).
QTY = st.sampled_from(["1", "2", " 3 ", "0", "5", "9", "99", "100", "-1", "1.5", "abc", "", None, "1e1"])
PRODUCT = st.sampled_from([1, 2, 3, 4, 5, 99, 0, None])
ITEM = st.fixed_dictionaries({"product_id": PRODUCT, "quantity": QTY})
COMMAND = st.fixed_dictionaries({
    "user_id": st.integers(1, 3),
    "op": st.sampled_from(["add", "add", "set", "remove", "clear", "checkout", "sync"]),
    "product_id": PRODUCT,
    "quantity": QTY,
    "items": st.lists(ITEM, max_size=4),
})
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(log=st.lists(COMMAND, min_size=1, max_size=40), stored=st.dictionaries(
    st.tuples(st.integers(1, 3), st.sampled_from([1, 2, 3, 4, 99])), st.integers(1, 120), max_size=6))
def test_random_logs_match_sequential_model(spark, log, stored):
    events = []
    for i, c in enumerate(log):
        e = dict(c, seq=1000 - 7 * i, ts=T0 + dt.timedelta(seconds=i))
        if e["op"] != "sync":
            e["items"] = None
        if e["op"] in ("clear", "checkout", "sync"):
            e["product_id"] = None
        events.append(e)
    events.append(dict(events[0]))
    p = products(spark)
    stock = {r.id: r.stock_quantity for r in p.collect()}
    ops = ("add", "set", "remove", "clear", "checkout", "sync")
    want_lines, want_verdicts = replay(events, stored, stock, ops)
    cart = table(spark, "user_carts", [
        {"user_id": u, "product_id": q, "quantity": n, "created_at": T0, "updated_at": T0} for (u, q), n in stored.items()
    ])
    nxt, verdicts = carts.apply_commands(cart, p, carts.commands_of(table(spark, "cart_events", events), ops))
    assert {(r.user_id, r.product_id): r.quantity for r in nxt.collect()} == want_lines
    assert {r.seq: r.reason for r in verdicts.collect()} == {s: v[2] for s, v in want_verdicts.items()}


def test_pages_partition_the_listing(spark):
    p = products(spark)
    listing = [r.id for r in catalog.filter_products(p).orderBy(F.col("id").desc()).collect()]
    images = table(spark, "product_images", [])
    for per_page in (1, 2, 3):
        pages = []
        for page in range(1, len(listing) // per_page + 3):
            pages += [r.id for r in catalog.catalog_page(p, images, page, per_page).orderBy("position").collect()]
        assert pages == listing


def test_order_pages_partition_all_orders(spark, sf001):
    from vitrina.sources.tables import Shop

    o = Shop(spark, sf001).order_headers
    total = o.count()
    seen = []
    for page in range(1, total // 50 + 2):
        seen += [r.order_id for r in orders.orders_page(o, page, 50).collect()]
    assert len(seen) == total and len(set(seen)) == total


def test_facet_summary_sums_to_in_stock_count(spark, sf001):
    from vitrina.sources.tables import Shop

    p = Shop(spark, sf001).products
    summed = catalog.facet_summary(p).agg(F.sum("product_count")).first()[0]
    assert summed == p.filter("stock_quantity > 0").count()


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from vitrina.sources.tables import Shop

    s = Shop(spark, sf001)
    one = carts.apply_commands(s.user_carts.coalesce(1), s.products.coalesce(1),
                               carts.commands_of(s.cart_events.coalesce(1), ("add", "set", "remove", "clear")))[0]
    many = carts.apply_commands(s.user_carts.repartition(7), s.products.repartition(5),
                                carts.commands_of(s.cart_events.repartition(13), ("add", "set", "remove", "clear")))[0]
    assert sorted(map(tuple, one.select("user_id", "product_id", "quantity").collect())) == sorted(
        map(tuple, many.select("user_id", "product_id", "quantity").collect()))
