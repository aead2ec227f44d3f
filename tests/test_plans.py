"""Plan shape: pruned scans, no cross products, Python only in the lockout fold."""

from pyspark.sql import functions as F

from tests import shop_rows
from vitrina.functions.positions import pages_of
from vitrina.operators import carts, logins, search
from vitrina.operators import catalog as catalog_ops
from vitrina.plans import customers, serving
from vitrina.sources.tables import Shop


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_request_logs_never_form_cross_products(spark, sf001):
    for job in (serving.serve_catalog_pages, serving.serve_facet_options, serving.serve_orders_page,
                serving.serve_order_histories, serving.serve_search):
        plan = _plan(job(spark, sf001))
        assert "CartesianProduct" not in plan, job.__name__


def test_python_only_in_the_lockout_fold(spark, sf001):
    shop = Shop(spark, sf001)
    assert "MapInPandas" in _plan(logins.classify(shop.login_attempts, shop.users))
    for job in (serving.serve_catalog_pages, serving.serve_search, customers.register_customers):
        plan = _plan(job(spark, sf001))
        assert "Pandas" not in plan and "BatchEvalPython" not in plan, job.__name__


def test_places_on_pages_are_never_broadcast(spark):
    asked = spark.range(3).withColumn("n", F.lit(50))
    listing = spark.range(100).select(F.col("id").cast("int").alias("place"))
    plan = _plan(pages_of(asked, F.lit(1), F.col("n")).join(listing, "place"))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_facet_values_become_rows_after_the_last_shuffle(spark):
    asked = spark.createDataFrame([(1, "acme", None, None, None, None)], "seq long, brand string, category string, model string, color string, memory string")
    plan = _plan(catalog_ops.facet_counts_for(asked, shop_rows.products(spark)))
    assert plan.index("explode(list") < plan.index("SortMergeJoin") < plan.index("Exchange")


def test_only_busy_users_are_counted_in_blocks(spark, monkeypatch):
    counted = []
    blocks = carts.block_running
    monkeypatch.setattr(carts, "block_running", lambda df, *a, **b: counted.append({r.user_id for r in df.collect()}) or blocks(df, *a, **b))
    events = [shop_rows.cart_event(seq, "clear", user=1) for seq in range(1, 7)] + [shop_rows.cart_event(9, "add", user=2, product=1)]
    cmds = carts.commands_of(shop_rows.table(spark, "cart_events", events), carts.ALL_OPS)
    next_carts, _ = carts.apply_commands(shop_rows.table(spark, "user_carts", []), shop_rows.products(spark), cmds, line_block=3)
    assert [(r.user_id, r.quantity) for r in next_carts.collect()] == [(2, 1)]
    # Clears close the busy user's epochs; no line of theirs is busy.
    assert counted == [{1}]


def test_alerts_are_compared_in_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(search, "FINDS_PER_TASK", 10)
    searches = spark.createDataFrame([(user, "Nova") for user in range(20)], "user_id long, q string")
    alerts = search.search_alerts(searches, shop_rows.products(spark).withColumn("feed_seq", F.col("id")))
    assert "hashpartitioning(user_id" in _plan(alerts) and ", 101), REPARTITION_BY_NUM" in _plan(alerts)
    assert alerts.count() == 20 * 3


def test_cart_events_hold_nothing_that_follows_from_other_columns(spark):
    cmds = carts.commands_of(shop_rows.table(spark, "cart_events", [shop_rows.cart_event(1, "add", product=1)]), carts.ALL_OPS)
    assert carts.line_events(cmds, shop_rows.products(spark)).columns == [
        "user_id", "product_id", "seq", "ts", "kind", "qty", "cap", "known", "reason"
    ]


def test_replayed_commands_are_kept_compressed(spark, monkeypatch):
    kept = []
    write = carts.materialize
    monkeypatch.setattr(carts, "materialize", lambda *a: kept.append(write(*a)) or kept[-1])
    events = shop_rows.table(spark, "cart_events", [shop_rows.cart_event(1, "add", product=1)])
    carts.replay_cart_log(shop_rows.table(spark, "user_carts", []), shop_rows.products(spark), events)
    files = [f for df in kept for f in df.inputFiles()]
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_carts_and_orders_follow_from_kept_lines_without_another_join(spark):
    events = [shop_rows.cart_event(1, "add", product=1), shop_rows.cart_event(2, "checkout"), shop_rows.cart_event(3, "add", product=3)]
    cmds = carts.commands_of(shop_rows.table(spark, "cart_events", events), carts.ALL_OPS)
    done = carts.replay(shop_rows.table(spark, "user_carts", []), shop_rows.products(spark), cmds)
    assert [(r.seq, r.product_id) for r in done.order_lines.collect()] == [(2, 1)]
    assert [(r.user_id, r.product_id) for r in done.carts.collect()] == [(1, 3)]
    for df in (done.order_lines, done.carts):
        assert "Join" not in _plan(df) and "Exchange" not in _plan(df)


def test_busy_users_commands_are_picked_out_once(spark, monkeypatch):
    read = []
    events = carts.line_events
    monkeypatch.setattr(carts, "line_events", lambda cmds, *a: read.append(_plan(cmds)) or events(cmds, *a))
    log = [shop_rows.cart_event(seq, "clear", user=1) for seq in range(1, 7)] + [shop_rows.cart_event(9, "add", user=2, product=1)]
    cmds = carts.commands_of(shop_rows.table(spark, "cart_events", log), carts.ALL_OPS)
    carts.replay(shop_rows.table(spark, "user_carts", []), shop_rows.products(spark), cmds, line_block=3)
    assert ["Join" in plan for plan in read] == [True, False]
