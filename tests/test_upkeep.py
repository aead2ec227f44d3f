"""Jobs over the whole shop: table states add up, saved answers equal fresh ones, merged accounts stay merged."""

from functools import reduce
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests import shop_rows
from vitrina import schemas
from vitrina.functions.text import FACETS
from vitrina.operators import catalog, customers, sales, spellings, visits
from vitrina.plans import jobs, upkeep
from vitrina.sources.tables import Shop


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_next_state_adds_up_and_keeps_what_pointed_nowhere(spark, base, tmp_path):
    rows = {r.table_name: r for r in upkeep.next_shop_state(spark, base, f"{tmp_path}/run").collect()}
    assert set(rows) == set(schemas.STATE_TABLES)
    before, after = Shop(spark, base), Shop(spark, f"{tmp_path}/run/next")
    for name, r in rows.items():
        assert r.rows_after == r.rows_before + r.rows_added - r.rows_removed
        assert (r.rows_before, r.rows_after) == (before.table(name).count(), after.table(name).count())
    assert rows["products"].rows_added and rows["users"].rows_added and rows["order_headers"].rows_changed
    new = after.products.join(before.products, "id", "left_anti").select(F.col("id").alias("product_id"))
    for name in ("user_carts", "order_items", "best_offers"):
        assert after.table(name).join(new, "product_id").count() == 0


def test_free_ids_take_one_look_at_each_table(spark, base, monkeypatch):
    files = []
    monkeypatch.setattr(upkeep, "reduce", lambda f, dfs: files.extend(x for df in dfs for x in df.inputFiles()) or reduce(f, dfs))
    assert min(upkeep._last_mentioned(Shop(spark, base)).values()) > 0
    assert files and len(files) == len(set(files))


def test_free_ids_follow_every_mention_but_typing_errors(spark):
    beyond = upkeep.LARGEST_ID
    rows = {
        "cart_events": [shop_rows.cart_event(1, "sync", 7, items=[(beyond, "1"), (40, "1"), (None, "1")]), shop_rows.cart_event(2, "add", 8, beyond)],
        "api_requests": [
            shop_rows.request(1, "PUT /orders/:id/status", 9, target_id="31"), shop_rows.request(2, "GET /orders/:id", target_id="99"),
            shop_rows.request(3, "PUT /api/best-offers", slot_ids=[None, 12]), shop_rows.request(4, "PUT /orders/:id/status", target_id=str(beyond)),
        ],
    }
    names = [*schemas.STATE_TABLES, "product_feed", "cart_events", "api_requests"]
    shop = SimpleNamespace(**{name: shop_rows.table(spark, name, rows.get(name, [])) for name in names})
    assert upkeep._last_mentioned(shop) == {"products": 40, "users": 9, "order_headers": 31}


def test_changed_rows_by_key(spark):
    def frame(rows):
        return spark.createDataFrame([(i, u, "s", None, None) for i, u in rows], "id long, user_id long, status string, created_at timestamp, updated_at timestamp")

    got = upkeep.changed_rows("order_headers", frame([(1, 1), (2, 2), (3, None)]), frame([(2, 5), (3, None), (4, 4), (5, 5)])).first()
    assert tuple(got) == ("order_headers", 3, 2, 1, 1, 4)


def test_saved_facet_answers_equal_fresh_counts(spark, base, tmp_path):
    out = f"{tmp_path}/run"
    got = upkeep.refresh_facet_answers(spark, base, out)
    products = spark.read.parquet(f"{out}/feed/products")
    fresh = catalog.facet_summary(products)
    summary = spark.read.parquet(f"{out}/facet_summary")
    assert summary.exceptAll(fresh).count() == 0 == fresh.exceptAll(summary).count()
    names = [f"filter_{f}" for f in FACETS]
    rows = got.collect()
    sets = sorted({tuple(r[n] for n in names) for r in rows}, key=repr)
    for chosen in [(None,) * 5, *sets[:: max(1, len(sets) // 3)]]:
        want = catalog.facet_counts(spark, products, **dict(zip(FACETS, chosen))).collect()
        mine = {(r.facet, r.value, r.product_count, r["rank"]) for r in rows if tuple(r[n] for n in names) == chosen}
        assert mine == {(r.facet, r.value.lower(), r.product_count, r["rank"]) for r in want}


def test_a_second_merge_removes_nobody(spark, base, tmp_path):
    removed = upkeep.merge_duplicate_accounts(spark, base, f"{tmp_path}/run")
    users = spark.read.parquet(f"{tmp_path}/run/users")
    gone = removed.select("user_id")
    assert 0 < gone.count() == Shop(spark, base).users.count() - users.count()
    assert customers.duplicate_accounts(users).count() == 0
    for name in ("order_headers", "user_carts"):
        assert spark.read.parquet(f"{tmp_path}/run/{name}").join(gone, "user_id").count() == 0


def test_merged_cart_equals_moving_lines_one_by_one(spark):
    lines = [(1, 1, 9), (2, 1, 3), (5, 1, 4), (2, 2, 30), (5, 3, 1), (2, 4, 2), (7, 1, 8)]
    stock = {1: 10, 2: 20, 3: 0}
    carts = spark.createDataFrame([(*r, None, None) for r in lines], "user_id long, product_id long, quantity int, created_at timestamp, updated_at timestamp")
    products = spark.createDataFrame(list(stock.items()), "id long, stock_quantity int")
    double = spark.createDataFrame([(2, 1), (5, 1)], "user_id long, kept_user_id long")
    want = {(u, p): q for u, p, q in lines if u not in (2, 5)}
    for u, p, q in sorted(lines):
        if u in (2, 5) and min(want.get((1, p), 0) + q, stock.get(p, 0)) > 0:
            want[1, p] = min(want.get((1, p), 0) + q, stock[p])
    after, moved = customers.merge_carts(carts, products, double)
    assert {(r.user_id, r.product_id): r.quantity for r in after.collect()} == want
    assert sorted(map(tuple, moved.collect())) == [(2, False), (2, True), (2, True), (5, False), (5, True)]


def test_related_products_do_not_depend_on_tiles(spark, sf001):
    s = Shop(spark, sf001)
    whole, tiled = (sorted(map(tuple, sales.related_products(s.order_items, s.products, tile).collect())) for tile in (1000, 2))
    assert whole == tiled


def test_unified_spellings_stay(spark, base, tmp_path):
    upkeep.unify_facet_spellings(spark, base, f"{tmp_path}/run")
    before, after = Shop(spark, base).products, spark.read.parquet(f"{tmp_path}/run/products")
    assert spellings.respelled_values(after).count() == 0
    others = [c for c in before.columns if c not in FACETS]
    assert after.schema.names == before.schema.names and after.count() == before.count()
    assert after.select(others).exceptAll(before.select(others)).count() == 0


def test_alike_values_take_the_most_common_spelling(spark):
    colors = ["Чёрный", "черный ", "черный", "ЧЕРНЫЙ", "Space\u00a0Gray", "space gray", "\t", None, "Café", "Cafe"]
    rows = [(i, "c", "b", "m", color, None) for i, color in enumerate(colors)]
    products = spark.createDataFrame(rows, "id long, category string, brand string, model string, color string, memory string")
    changed = spellings.respelled_values(products)
    got = {(r.value, r.new_value, r.product_count) for r in changed.collect()}
    assert got == {("Чёрный", "черный", 1), ("черный ", "черный", 1), ("ЧЕРНЫЙ", "черный", 1), ("space gray", "Space\u00a0Gray", 1)}
    want = ["черный"] * 4 + ["Space\u00a0Gray"] * 2 + colors[6:]
    assert [r.color for r in spellings.respell(products, changed).orderBy("id").collect()] == want


def test_a_visit_ends_after_two_quiet_hours(spark):
    # Made-up actions of one user; the command at 13:30 is delivered twice.
    requests = spark.createDataFrame([(1, 7, "10:59:00", "GET /catalog/:id"), (2, 7, "12:58:59", "GET /cart"), (3, None, "12:00:00", "GET /cart")], "seq long, user_id long, t string, route string")
    commands = spark.createDataFrame([(9, 7, "13:30:00", "add"), (9, 7, "13:30:00", "add"), (10, 7, "15:30:00", "checkout")], "seq long, user_id long, t string, op string")
    requests, commands = (df.withColumn("ts", F.concat(F.lit("2026-01-01 "), "t").cast("timestamp_ntz")).drop("t") for df in (requests, commands))
    rows = visits.customer_visits(requests, commands).orderBy("started_at").collect()
    assert [(r.started_at.hour, r.ended_at.hour, r.actions, r.product_views, r.cart_adds, r.checkouts) for r in rows] == [(10, 13, 3, 1, 1, 0), (15, 15, 1, 0, 0, 1)]


def test_history_follows_the_feed_and_ends_in_the_next_catalog(spark, base, tmp_path):
    rows = upkeep.product_history(spark, base, f"{tmp_path}/history").collect()
    accepted = jobs.import_product_feed(spark, base, f"{tmp_path}/feed").filter("outcome <> 'rejected'").collect()
    times = {r.seq: r.ts for r in Shop(spark, base).product_feed.select("seq", "ts").collect()}
    states = {r.id: [None] for r in Shop(spark, base).products.collect()}
    for r in sorted(accepted, key=lambda r: r.seq):
        states.setdefault(r.product_id, []).append(r.seq)
    want = {(p, v, seq, times.get(seq), times.get(after)) for p, seqs in states.items() for v, (seq, after) in enumerate(zip(seqs, [*seqs[1:], None]), 1)}
    assert {(r.product_id, r.version, r.feed_seq, r.valid_from, r.valid_to) for r in rows} == want and len(rows) == len(want)
    columns = ["price", "stock_quantity", "brand", "model", "category", "color", "memory", "description"]
    last = {p: len(seqs) for p, seqs in states.items()}
    catalog_after = {(r.id, *[r[c] for c in columns]) for r in spark.read.parquet(f"{tmp_path}/feed/products").collect()}
    assert {(r.product_id, *[r[c] for c in columns]) for r in rows if r.version == last[r.product_id]} == catalog_after
