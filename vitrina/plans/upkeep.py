"""Jobs that bring the whole shop up to date: all logs at once, saved facet answers, merged accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.functions.numbers import positive_id
from vitrina.functions.text import FACETS
from vitrina.operators import catalog, customers, feed, spellings
from vitrina.operators.quality import STATUS_ROUTE, clean_browse_requests
from vitrina.plans import carts, jobs, sql_fragments
from vitrina.session import materialize, new_run_dir
from vitrina.sources.tables import Shop
from vitrina.sources.writes import write_new, write_outputs

#: Raw references beyond this are typing errors that no counted id will ever reach.
LARGEST_ID = 2**53


def next_shop_state(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply all logs of the shop and write the next state of its seven tables; how many rows of each changed.

    The product feed, the sign-ups, the cart log with its orders, status changes and featured
    slots are applied in this order, each to the tables that the others left.  The state is
    written to ``out/next/<table>.parquet``, from where the next run can start; each job keeps
    its verdicts and rejected rows in ``out/<job>``.  New rows get ids that no table or log
    mentions yet, so what pointed nowhere before still does.
    """
    before = Shop(spark, base)
    out = out or new_run_dir(spark, "next_shop_state")
    free = _last_mentioned(before)
    jobs.import_product_feed(spark, before, f"{out}/feed", free["products"])
    shop = before.after(f"{out}/feed", "products", "product_images")
    jobs.register_signups(spark, shop, f"{out}/signups", free["users"])
    shop = shop.after(f"{out}/signups", "users")
    carts.orders_from_cart_log(spark, shop, f"{out}/carts", free["order_headers"])
    shop = shop.after(f"{out}/carts", "user_carts", "order_headers", "order_items")
    jobs.apply_order_status_log(spark, shop, f"{out}/statuses")
    shop = shop.after(f"{out}/statuses", "order_headers")
    jobs.refresh_featured_slots(spark, shop, f"{out}/slots")
    shop = shop.after(f"{out}/slots", "best_offers")
    for name in schemas.STATE_TABLES:
        write_new(shop.table(name), f"{out}/next/{name}.parquet")
    after = Shop(spark, f"{out}/next")
    return reduce(DataFrame.union, [changed_rows(name, before.table(name), after.table(name)) for name in schemas.STATE_TABLES])


def _last_mentioned(s: Shop) -> dict[str, int]:
    """The largest product, user and order id that any table or log mentions; each is read once for all ids in it."""
    product, user, target = F.col("product_id"), F.col("user_id"), positive_id(F.col("target_id"))
    items, slots = (F.array_max(F.filter(ids, lambda i: i < LARGEST_ID)) for ids in ("items.product_id", "slot_ids"))
    mentions = [
        (s.products, [("products", F.col("id"))]),
        (s.product_images, [("products", product)]),
        (s.best_offers, [("products", product)]),
        (s.product_feed, [("products", target)]),
        (s.users, [("users", F.col("id"))]),
        (s.user_carts, [("products", product), ("users", user)]),
        (s.cart_events, [("products", product), ("products", items), ("users", user)]),
        (s.order_headers, [("order_headers", F.col("id")), ("users", user)]),
        (s.order_items, [("order_headers", F.col("order_id")), ("products", product)]),
        (s.api_requests, [("products", slots), ("users", user), ("order_headers", F.when(F.col("route") == STATUS_ROUTE, target))]),
    ]
    largest = [
        table.agg(F.array(*[F.struct(F.lit(name).alias("name"), F.max(F.when(i < LARGEST_ID, i)).cast("bigint").alias("id")) for name, i in ids]).alias("ids"))
        for table, ids in mentions
    ]
    found = reduce(DataFrame.union, largest).select(F.inline("ids")).groupBy("name").agg(F.max("id").alias("id")).collect()
    return {r["name"]: r["id"] or 0 for r in found}


def changed_rows(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of a table before and after, and how many keys came, went, or kept their place with other values.

    When a row was created or updated does not count as a value.
    """
    key = list(schemas.STATE_TABLES[name][0])
    values = [c for c in before.columns if c not in (*key, "created_at", "updated_at")]
    old, new = (df.select(*key, F.struct(F.lit(1).alias("there"), *values).alias(side)) for df, side in ((before, "old"), (after, "new")))
    both = old.join(new, key, "full_outer")
    count = {
        "rows_before": F.col("old").isNotNull(),
        "rows_added": F.col("old").isNull(),
        "rows_removed": F.col("new").isNull(),
        "rows_changed": F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")),
        "rows_after": F.col("new").isNotNull(),
    }
    return both.agg(*[F.count_if(c).alias(n) for n, c in count.items()]).select(F.lit(name).alias("table_name"), *count)


def refresh_facet_answers(spark: SparkSession, base: str, out: str | None = None, saved: str | None = None) -> DataFrame:
    """After a feed import, save a new facet summary and answer every filter set that customers asked for from it.

    The summary is written to ``out/facet_summary``.  It follows from that of the catalog before the import, which
    ``saved`` names if an earlier run left one, by counting only the products that the feed changed.
    """
    s = Shop(spark, base)
    out = out or new_run_dir(spark, "facet_answers")
    outcomes = jobs.import_product_feed(spark, s, f"{out}/feed").filter("outcome <> 'rejected'")
    touched = materialize(outcomes.select(F.col("product_id").alias("id")).distinct(), "changed_products")
    before = spark.read.parquet(saved) if saved else catalog.facet_summary(s.products)
    then, now = (shop.products.join(touched, "id", "left_semi") for shop in (s, s.after(f"{out}/feed", "products")))
    summary = write_outputs(out, {"facet_summary": catalog.changed_summary(before, then, now)})["facet_summary"]
    return answer_filter_sets(s.api_requests, summary)


def answer_filter_sets(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """The facet values left under every filter set among logged filter requests, from a saved facet summary."""
    asked = clean_browse_requests(requests.filter("route = 'GET /catalog/filters'"))
    names = {f: f"filter_{f}" for f in FACETS}
    sets = asked.groupBy(*[F.lower(f).alias(n) for f, n in names.items()]).agg(F.min(F.struct("seq", *FACETS)).alias("first"))
    sets = materialize(sets.select(*names.values(), "first.*"), "filter_sets")
    counts = catalog.facet_counts_from(sets.select("seq", *FACETS), summary)
    return sets.select("seq", *names.values()).join(counts, "seq").drop("seq")


def merge_duplicate_accounts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fold accounts that share a phone number into the lowest of them, which a login reaches, with orders and carts.

    One row per removed account: what became of its orders and cart lines.  Writes the next
    users, orders and carts.
    """
    s = Shop(spark, base)
    double = materialize(customers.duplicate_accounts(s.users), "duplicate_accounts")
    next_carts, moved = customers.merge_carts(s.user_carts, s.products, double)
    orders = s.order_headers.join(double, "user_id", "left")
    owner = F.coalesce("kept_user_id", "user_id").alias("user_id")
    write_outputs(out or new_run_dir(spark, "merged_accounts"), {
        "users": s.users.join(double.select(F.col("user_id").alias("id")), "id", "left_anti").select(*s.users.columns),
        "order_headers": orders.select(*[owner if c == "user_id" else F.col(c) for c in s.order_headers.columns]),
        "user_carts": next_carts,
    })
    ordered = s.order_headers.join(double, "user_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("orders_moved"))
    lines = moved.groupBy("user_id").agg(F.count_if("counts").alias("cart_lines_moved"), F.count_if(~F.col("counts")).alias("cart_lines_dropped"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("orders_moved", "cart_lines_moved", "cart_lines_dropped")]
    return double.join(ordered, "user_id", "left").join(lines, "user_id", "left").select("user_id", "kept_user_id", *counts)


MERGE_DUPLICATE_ACCOUNTS_SQL = r"""
WITH k AS (SELECT id, regexp_replace(phone, '[^0-9+]', '', 'g') AS p FROM users),
c AS (SELECT id, CASE WHEN length(p) = 11 AND p[1] IN ('7', '8') THEN '+7' || p[2:] ELSE p END AS phone FROM k),
d AS (SELECT * FROM (SELECT id AS user_id, min(id) OVER (PARTITION BY phone) AS kept_user_id FROM c WHERE regexp_matches(phone, '[0-9]'))
      WHERE user_id <> kept_user_id),
l AS (SELECT u.user_id, count(*) FILTER (WHERE p.stock_quantity > 0) AS moved, count(*) AS n
      FROM user_carts u LEFT JOIN products p ON p.id = u.product_id GROUP BY u.user_id)
SELECT d.user_id, d.kept_user_id, (SELECT count(*) FROM order_headers o WHERE o.user_id = d.user_id) AS orders_moved,
       COALESCE(l.moved, 0) AS cart_lines_moved, COALESCE(l.n - l.moved, 0) AS cart_lines_dropped
FROM d LEFT JOIN l ON l.user_id = d.user_id
"""


def unify_facet_spellings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Give facet values that differ only in spelling one form; the values that change. Writes the next products."""
    products = Shop(spark, base).products
    changed = materialize(spellings.respelled_values(products), "respelled_values")
    write_outputs(out or new_run_dir(spark, "unified_spellings"), {"products": spellings.respell(products, changed)})
    return changed


UNIFY_FACET_SPELLINGS_SQL = f"""
WITH v AS (UNPIVOT (SELECT category, brand, model, color, memory FROM products) ON category, brand, model, color, memory INTO NAME facet VALUE value),
t AS (SELECT facet, value, {sql_fragments.trim('value')} AS spelling FROM v),
k AS (SELECT *, replace(regexp_replace(lower(spelling), '{sql_fragments.BLANK}', '', 'g'), 'ё', 'е') AS alike FROM t WHERE spelling <> ''),
n AS (SELECT facet, alike, spelling, row_number() OVER (PARTITION BY facet, alike ORDER BY count(*) DESC, spelling) AS place FROM k GROUP BY facet, alike, spelling)
SELECT k.facet, k.value, n.spelling AS new_value, count(*) AS product_count
FROM k JOIN n ON n.facet = k.facet AND n.alike = k.alike AND n.place = 1 WHERE k.value <> n.spelling GROUP BY ALL
"""


def product_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every state that each product has had in the catalog and the feed, with its period of validity; written as a table."""
    s = Shop(spark, base)
    outcomes = materialize(feed.feed_outcomes(s.product_feed, s.products), "feed_outcomes")
    history = feed.product_history(s.products, outcomes)
    return write_outputs(out or new_run_dir(spark, "product_history"), {"product_history": history})["product_history"]
