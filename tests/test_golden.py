"""Hand-derived cases for each rule, on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.shop_rows import T0, cart_event, products, request, table
from vitrina.operators import carts, catalog, customers, logins, orders, quality, search


def _ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def test_filters_ignore_any_sentinels(spark):
    assert _ids(catalog.filter_products(products(spark), brand="all")) == [1, 2, 3, 5]
    assert _ids(catalog.filter_products(products(spark), brand=" acme ", category="PHONES")) == [1]


def test_gallery_primary_first_then_order_with_whole_urls(spark):
    imgs = table(spark, "product_images", [
        {"product_id": 1, "image_url": "a", "sort_order": 0, "is_primary": False},
        {"product_id": 1, "image_url": "b", "sort_order": 2, "is_primary": True},
        {"product_id": 1, "image_url": "c,d", "sort_order": 1, "is_primary": False},
    ])
    g = catalog.product_galleries(imgs).first()
    assert [i.url for i in g.images] == ["b", "a", "c,d"]


def test_page_two_of_three_and_page_info(spark):
    p = products(spark)
    imgs = table(spark, "product_images", [])
    page = catalog.catalog_page(p, imgs, 2, 3)
    assert [(r.position, r.id, list(r.images)) for r in page.collect()] == [(1, 1, [])]
    info = catalog.page_info(p, 2, 3).first()
    assert (info.total, info.pages, info.has_next, info.has_prev) == (4, 2, False, True)


def test_facet_options_without_filter(spark):
    o = catalog.facet_options(spark, products(spark)).first()
    assert o.memory == ["1TB", "64GB", "128GB"]
    assert o.colors == ["Black", "White"]


def test_facets_are_leave_one_out(spark):
    o = catalog.facet_options(spark, products(spark), category="Phones", brand="Acme").first()
    assert o.category == ["Phones", "Tablets"]
    assert o.brand == ["Acme", "Зенит"]
    assert o.model == ["Nova X"]


def test_facet_counts_agree_with_listing_totals(spark):
    p = products(spark)
    for row in catalog.facet_counts(spark, p, brand="acme").collect():
        col = "color" if row.facet == "colors" else row.facet
        total = catalog.filter_products(p, **({"brand": "acme"} | {col: row.value})).count()
        assert row.product_count == total


def test_out_of_stock_product_is_not_found(spark):
    ids = spark.createDataFrame([(4,), (1,), (1,)], "id long")
    rows = {r.id: r.found for r in catalog.product_details(ids, products(spark), table(spark, "product_images", [])).collect()}
    assert rows == {4: False, 1: True}


def _search(spark, q):
    return [(r.product_id, r.tier) for r in search.search_products(spark, products(spark), q).orderBy("rank").collect()]


def test_search_tiers_and_wildcards(spark):
    assert _search(spark, "nova") == [(1, 1), (2, 2), (3, 4)]
    assert _search(spark, "acme pad") == [(3, 3)]
    assert sorted(p for p, _ in _search(spark, "%")) == [1, 2, 3, 5]
    assert _search(spark, "  ") == []
    assert _search(spark, "n\\ova") == _search(spark, "nova")


@pytest.mark.parametrize("broadcast_limit", [0, 2000])
def test_search_many_matches_single_search(spark, broadcast_limit):
    qs = ["nova", "acme pad", "%", " ", "луч", "a_m", "100%", "x\\y", "fits the", "ova%x", None, "a", "ac", "_", "e%s", "zzz", "\\%", "a\\"]
    queries = spark.createDataFrame(list(enumerate(qs)), "seq long, q string")
    many = search.search_many(queries, products(spark), broadcast_limit=broadcast_limit).collect()
    for i, q in enumerate(qs):
        got = sorted((r.rank, r.product_id, r.tier) for r in many if r.seq == i)
        want = [] if q is None else sorted(
            (r.rank, r.product_id, r.tier) for r in search.search_products(spark, products(spark), q).collect()
        )
        assert got == want, q


def test_featured_slots_keep_dangling_and_repeats(spark):
    offers = table(spark, "best_offers", [{"position": i + 1, "product_id": p} for i, p in enumerate([1, 4, 99, 1])])
    rows = catalog.featured_slots(offers, products(spark), table(spark, "product_images", [])).orderBy("position").collect()
    assert [(r.product_id, r.found) for r in rows] == [(1, True), (4, True), (99, False), (1, True)]
    assert rows[2].image_urls is None and rows[0].image_urls == []


def test_assign_slots_needs_four(spark):
    offers = table(spark, "best_offers", [{"position": i, "product_id": i} for i in range(1, 5)])
    short = catalog.assign_slots(offers, F.array(*[F.lit(x).cast("bigint") for x in (7, 8)]))
    assert _ids(short, "product_id") == [1, 2, 3, 4]
    full = catalog.assign_slots(offers, F.array(*[F.lit(x).cast("bigint") for x in (7, 7, 9, 99, 5)]))
    assert [r.product_id for r in full.orderBy("position").collect()] == [7, 7, 9, 99]


def _apply(spark, events, stored, ops):
    cart = table(spark, "user_carts", [
        {"user_id": 1, "product_id": p, "quantity": q, "created_at": T0, "updated_at": T0} for p, q in stored.items()
    ])
    cmds = carts.commands_of(table(spark, "cart_events", events), ops)
    nxt, verdicts = carts.apply_commands(cart, products(spark), cmds)
    return ({r.product_id: r.quantity for r in nxt.collect()},
            {r.seq: r.reason for r in verdicts.collect()})


def test_add_checks_only_the_increment(spark):
    ev = [cart_event(1, "add", product=1, quantity="4"), cart_event(2, "add", product=1, quantity="4"),
          cart_event(3, "add", product=1, quantity="6")]
    lines, verdicts = _apply(spark, ev, {}, ("add",))
    assert lines == {1: 8} and verdicts == {1: None, 2: None, 3: "insufficient_stock"}


def test_set_needs_an_existing_line(spark):
    ev = [cart_event(1, "set", product=1, quantity="2"), cart_event(2, "set", product=1, quantity="6")]
    _, verdicts = _apply(spark, ev, {}, ("set",))
    assert verdicts == {1: "not_in_cart", 2: "insufficient_stock"}


def test_guest_merge_caps_at_stock_and_last_duplicate_wins(spark):
    items = [{"product_id": p, "quantity": q} for p, q in [(1, "1"), (3, "5"), (3, "2"), (4, "1"), (99, "1")]]
    lines, _ = _apply(spark, [cart_event(1, "sync", items=items)], {1: 8, 3: 1, 4: 2}, ("sync",))
    assert lines == {1: 5, 3: 3, 4: 2}


def test_replay_segments(spark):
    ev = [cart_event(1, "add", product=3, quantity="2"), cart_event(2, "remove", product=3),
          cart_event(3, "set", product=3, quantity="4"), cart_event(4, "add", product=3, quantity="1"),
          cart_event(5, "set", product=3, quantity="3"), cart_event(6, "add", product=3, quantity="2")]
    lines, verdicts = _apply(spark, ev, {}, ("add", "set", "remove", "clear", "checkout"))
    assert lines == {3: 5}
    assert verdicts[3] == "not_in_cart" and sum(v is None for v in verdicts.values()) == 5


def test_add_quantity_parsing(spark):
    ev = [cart_event(i + 1, "add", product=3, quantity=q) for i, q in enumerate(["0", "abc", "1.5", "100", " 2 ", None])]
    rows = {r.seq: (r.quantity, r.reason) for r in quality.clean_cart_commands(table(spark, "cart_events", ev)).collect()}
    assert rows == {1: (1, None), 2: (1, None), 3: (None, "invalid_quantity"), 4: (None, "invalid_quantity"),
                    5: (2, None), 6: (1, None)}


def test_checkout_freezes_prices_and_empties_cart(spark):
    stored = table(spark, "user_carts", [
        {"user_id": u, "product_id": p, "quantity": q, "created_at": T0, "updated_at": T0}
        for u, p, q in [(1, 1, 3), (1, 4, 1), (1, 99, 1), (2, 99, 1)]
    ])
    ev = table(spark, "cart_events", [cart_event(1, "checkout", user=1), cart_event(2, "checkout", user=2),
                                      cart_event(3, "checkout", user=1)])
    lines, accepted, rejected = carts.checkout_requests(ev, stored, products(spark))
    got = lines.groupBy("seq").agg(F.sum(F.col("price") * F.col("quantity")).alias("t"), F.count("*").alias("n")).collect()
    assert [(r.seq, r.t, r.n) for r in got] == [(1, Decimal("380.30"), 2)]
    assert sorted((r.seq, r.reason) for r in rejected.collect()) == [(2, "empty_cart"), (3, "empty_cart")]


def _orders(spark):
    o = table(spark, "order_headers", [
        {"id": 10, "user_id": 77, "total_price": Decimal("5.00"), "status": "Оплачен", "created_at": T0},
        {"id": 11, "user_id": 1, "total_price": Decimal("15.00"), "status": "Оплачен", "created_at": T0},
    ])
    users = table(spark, "users", [{"id": 1, "phone": "+70000000001", "name": "Анна", "is_admin": False, "created_at": T0}])
    items = table(spark, "order_items", [{"id": 1, "order_id": 11, "product_id": 99, "price": Decimal("7.50"), "quantity": 2}])
    return o, users, items


def test_order_without_lines_or_user(spark):
    o, users, items = _orders(spark)
    r = {x.order_id: x for x in orders.order_summaries(o, users, items).collect()}
    assert (r[10].items_count, r[10].total_quantity, r[10].user_name, r[10].user_phone) == (0, 0, None, None)


def test_line_of_missing_product(spark):
    o, users, items = _orders(spark)
    ids = spark.createDataFrame([(11,), (12,)], "order_id long")
    docs = {d.order_id: d for d in orders.order_documents(ids, o, users, items, products(spark),
                                                          table(spark, "product_images", [])).collect()}
    line = docs[11].lines[0]
    assert (line.name, line.subtotal, line.is_available) == ("", Decimal("15.00"), False)
    assert docs[12].found is False and docs[12].lines is None


def test_status_changes_last_valid_wins(spark):
    o, _, _ = _orders(spark)
    reqs = table(spark, "api_requests", [
        request(1, "PUT /orders/:id/status", target_id="10", status="Отменён"),
        request(2, "PUT /orders/:id/status", target_id="10", status=" Оплачен "),
        request(3, "PUT /orders/:id/status", target_id="10", status="Отменен"),
        request(4, "PUT /orders/:id/status", target_id="abc", status="Оплачен"),
        request(5, "PUT /orders/:id/status", target_id="12x", status="Оплачен"),
    ])
    d = {r.seq: r for r in orders.status_change_decisions(quality.clean_status_changes(reqs), o).collect()}
    assert [d[i].reason for i in range(1, 6)] == [None, None, "invalid_status", "invalid_id", "order_not_found"]
    assert d[2].final and d[2].status == "Оплачен" and not d[1].final
    nxt = orders.apply_status(o, orders.status_change_decisions(quality.clean_status_changes(reqs), o))
    assert {r.id: r.status for r in nxt.collect()}[10] == "Оплачен"


def _feed(spark, **raw):
    row = {"seq": 1, "ts": T0, "brand": "Acme", "model": "M", "category": "C", "price": "10", "stock_quantity": "1"}
    return quality.clean_product_feed(table(spark, "product_feed", [row | raw])).first()


def test_feed_number_parsing_and_markup(spark):
    r = _feed(spark, price="12.5abc", stock_quantity="3.9")
    assert (r.accepted, r.price, r.stock_quantity) == (True, Decimal("12.50"), 3)
    assert _feed(spark, brand="<script>x</script>").reason == "brand_required"
    assert _feed(spark, model="iPhone = 15").model == "iPh 15"
    assert _feed(spark, price="0.004").reason == "invalid_price"
    assert _feed(spark, price="1e3").price == Decimal("1000.00")


def test_feed_images(spark):
    r = _feed(spark, images=["ftp://a.example/x", " https://a.example/y "])
    assert r.image_urls == ["https://a.example/y"]
    assert _feed(spark, images=["ftp://a.example/x"]).reason == "no_valid_images"
    assert _feed(spark, images=[f"https://a.example/{i}" for i in range(21)]).reason == "too_many_images"
    assert _feed(spark).image_urls == []


def test_browse_arguments(spark):
    reqs = table(spark, "api_requests", [
        request(1, "GET /catalog", page="0", per_page="999", brand="Все бренды", color=" black "),
        request(2, "GET /catalog", page="2x", per_page="abc"),
        request(3, "GET /user/orders"),
        request(4, "GET /catalog/:id", target_id="12abc"),
        request(5, "GET /catalog/:id", target_id="0"),
    ])
    r = {x.seq: x for x in quality.clean_browse_requests(reqs).collect()}
    assert (r[1].page, r[1].per_page, r[1].brand, r[1].color) == (1, 50, None, "black")
    assert (r[2].page, r[2].per_page) == (2, 20)
    assert (r[3].page, r[3].per_page) == (1, 10)
    assert (r[4].target_id, r[4].id_valid, r[5].target_id, r[5].id_valid) == (12, True, None, False)


def test_signup_rules_and_canonical_phones(spark):
    users = table(spark, "users", [{"id": 1, "phone": "+70000000001", "name": "Admin", "is_admin": True, "created_at": T0}])
    s = table(spark, "signups", [
        {"seq": 1, "ts": T0, "phone": "8 (000) 123-45-67", "name": "Анна-Мария", "password_length": 8},
        {"seq": 2, "ts": T0, "phone": "+70001234567", "name": "Ivan", "password_length": 8},
        {"seq": 3, "ts": T0, "phone": "+70001234568", "name": "A", "password_length": 8},
        {"seq": 4, "ts": T0, "phone": "+70001234569", "name": "José", "password_length": 8},
        {"seq": 5, "ts": T0, "phone": "80000000001", "name": "Petr", "password_length": 8},
        {"seq": 6, "ts": T0, "phone": "123", "name": "Petr", "password_length": 8},
        {"seq": 7, "ts": T0, "phone": "+70001234570", "name": "Petr", "password_length": 5},
    ])
    r = {x.seq: (x.accepted, x.reason, x.phone) for x in customers.register_customers(s, users).collect()}
    assert r[1] == (True, None, "+70001234567")
    assert r[2] == (False, "phone_taken", "+70001234567")
    assert r[3][1] == "invalid_name" and r[4][1] == "invalid_name"
    assert r[5] == (False, "phone_taken", "+70000000001")
    assert r[6] == (False, "invalid_phone", None)
    assert r[7][1] == "invalid_password"


def test_access_rules(spark):
    users = table(spark, "users", [{"id": 1, "phone": "1", "name": "Ann", "is_admin": False, "created_at": T0}])
    reqs = table(spark, "api_requests", [
        {"seq": 1, "ts": T0 + dt.timedelta(hours=1), "route": "GET /orders", "user_id": 1, "issued_at": T0, "admin_only": True},
        {"seq": 2, "ts": T0 + dt.timedelta(hours=3), "route": "GET /orders", "user_id": 1, "issued_at": T0, "admin_only": True},
        {"seq": 3, "ts": T0 + dt.timedelta(hours=2), "route": "GET /cart", "user_id": 1, "issued_at": T0, "admin_only": False},
        {"seq": 4, "ts": T0, "route": "GET /cart", "user_id": 2, "issued_at": T0, "admin_only": False},
        {"seq": 5, "ts": T0, "route": "GET /cart", "user_id": None, "issued_at": None, "admin_only": False},
        {"seq": 6, "ts": T0, "route": "GET /cart", "user_id": 1, "issued_at": T0, "admin_only": False},
    ])
    labels = {r.seq: r.label for r in customers.audit_access(reqs, users).collect()}
    assert labels == {1: "forbidden", 2: "expired", 3: "expired", 4: "unknown_user", 5: "no_session", 6: "allowed"}


def _attempts(spark, rows):
    users = table(spark, "users", [{"id": 1, "phone": "+79000000001", "name": "Ann", "is_admin": False, "created_at": T0}])
    a = table(spark, "login_attempts", [
        {"seq": i + 1, "ts_ms": ts, "phone": "8 900 000-00-01", "password_ok": ok, "bot_score": score}
        for i, (ts, ok, score) in enumerate(rows)
    ])
    return [(r.verdict, r.flagged) for r in logins.classify_logins(a, users).orderBy("seq").collect()]


def test_lockout_boundary(spark):
    t = 1_000_000_000
    rows = [(t - 14_000 + 1000 * i, False, 0.9) for i in range(15)] + [(t + 900_000, True, 0.9), (t + 900_001, True, 0.9)]
    got = _attempts(spark, rows)
    assert [v for v, _ in got] == ["failed"] * 15 + ["locked", "ok"]


def test_bot_scores(spark):
    got = _attempts(spark, [(1000, True, 0.49), (2000, True, 0.5), (3000, True, 0.7), (4000, True, None)])
    assert got == [("bot", False), ("ok", True), ("ok", False), ("bot", False)]


def test_page_meta_per_group_and_overall(spark):
    p = catalog.filter_products(products(spark))
    overall = catalog.page_meta(p, 2, 3).first()
    info = catalog.page_info(products(spark), 2, 3).first()
    assert (overall.total, overall.pages, overall.has_next, overall.has_prev) == (
        info.total, info.pages, info.has_next, info.has_prev)
    per_brand = {r.brand: (r.total, r.pages, r.has_next) for r in catalog.page_meta(p, 1, 2, ["brand"]).collect()}
    assert per_brand == {"Acme": (2, 1, False), "Nova": (1, 1, False), "Зенит": (1, 1, False)}


def test_order_ids_pass_the_range_of_an_int(spark):
    from vitrina.plans.carts import place_orders

    orders = table(spark, "order_headers", [{"id": 2**31 - 1, "user_id": 1, "total_price": Decimal(1), "status": "new", "created_at": T0}])
    items = table(spark, "order_items", [{"id": 7, "order_id": 2**31 - 1, "product_id": 1, "price": Decimal(1), "quantity": 1}])
    heads = spark.createDataFrame(
        [(s, 1, Decimal(1), 2**30, T0) for s in range(1, 5)], "seq long, user_id long, total_price decimal(18,2), line_count long, created_at timestamp_ntz"
    )
    lines = heads.selectExpr("seq", "5L as product_id", "cast(1 as decimal(12,2)) as price", "1 as quantity")
    next_orders, next_items = place_orders(orders, items, heads, lines)
    assert _ids(next_orders) == [2**31 - 1 + n for n in range(5)]
    assert _ids(next_items) == [7, *[8 + n * 2**30 for n in range(4)]]
    later, _ = place_orders(orders, items, heads, lines, above=2**31 + 5)
    assert _ids(later) == [2**31 - 1, *[2**31 + 6 + n for n in range(4)]]
    edge, _ = place_orders(orders, items, heads, lines, above=2**31 - 3)
    assert max(_ids(edge)) == 2**31 + 1
