"""Answer whole request logs: every logged request of a route is answered in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions import numbers as num
from vitrina.functions.positions import pages_of
from vitrina.operators import catalog as cat
from vitrina.operators import customers as cust
from vitrina.operators import orders as ords
from vitrina.operators.carts import cart_lines
from vitrina.plans import sql_fragments as q
from vitrina.plans.searches import answered_searches
from vitrina.sources.tables import Shop

ORDER_DOC_FIELDS = ("status", "total_price", "lines", "total_items", "total_quantity")


def _route(s: Shop, route: str) -> DataFrame:
    return s.api_requests.filter(F.col("route") == route)


def _allowed(s: Shop, route: str) -> DataFrame:
    return cust.allowed_requests(s.api_requests, s.users, route)


def serve_catalog_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every logged catalog page request with its page of in-stock products, galleries and totals."""
    s = Shop(spark, base)
    reqs = _route(s, "GET /catalog").select(
        "seq", *cat.FACETS, num.page(F.col("page")).alias("pg"), num.per_page(F.col("per_page")).alias("n")
    )
    req, places = cat.listing_places(reqs, s.products)
    totals = places.groupBy("fs_key").agg(F.count(F.lit(1)).alias("total"))
    wanted = pages_of(req.select("seq", "fs_key", "pg", "n"), (F.col("pg") - 1) * F.col("n") + 1, F.col("n"))
    rows = wanted.join(places, ["fs_key", "place"]).join(totals, "fs_key")
    rows = cat.with_galleries(rows.withColumnRenamed("id", "product_id"), s.product_images, "product_id")
    return rows.select(
        "seq", F.col("position").cast("int"), "product_id", "price", "images", F.col("total").cast("bigint"),
        F.ceil(F.col("total") / F.col("n")).cast("int").alias("pages"),
    )


def serve_facet_options(spark: SparkSession, base: str) -> DataFrame:
    """Every logged filter-options request with the facet values left under its other filters."""
    s = Shop(spark, base)
    reqs = _route(s, "GET /catalog/filters").select("seq", *cat.FACETS)
    return cat.facet_counts_for(reqs, s.products)


def serve_product_details(spark: SparkSession, base: str) -> DataFrame:
    """Every logged product-detail request with the in-stock product and gallery, or a reason."""
    s = Shop(spark, base)
    reqs = _route(s, "GET /catalog/:id").select("seq", num.positive_id(F.col("target_id")).alias("product_id"))
    ids = reqs.select(F.col("product_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    found = cat.product_details(ids, s.products, s.product_images).filter("found")
    j = reqs.join(found.withColumnRenamed("id", "product_id"), "product_id", "left")
    reason = F.when(F.col("product_id").isNull(), "invalid_id").when(F.col("found").isNull(), "not_found")
    return j.select(
        "seq", "product_id", F.coalesce("found", F.lit(False)).alias("found"), reason.alias("reason"),
        "price", "stock_quantity", "brand", "model", "images",
    )


def serve_search(spark: SparkSession, base: str) -> DataFrame:
    """Every logged search query with its top 50 ranked in-stock products and galleries."""
    return answered_searches(Shop(spark, base))


def _documents(s: Shop, reqs: DataFrame) -> DataFrame:
    docs = ords.documents_for(
        reqs.select("order_id"), s.order_headers, s.users, s.order_items, s.products, s.product_images
    )
    return reqs.join(docs.withColumnRenamed("found", "exists"), "order_id", "left")


def _detail_answers(s: Shop, route: str, owned: bool, allowed: bool = True) -> DataFrame:
    base_reqs = _allowed(s, route) if allowed else _route(s, route).filter(F.col("user_id").isNotNull())
    reqs = base_reqs.select("seq", F.col("user_id").alias("req_user"), num.positive_id(F.col("target_id")).alias("order_id"))
    j = _documents(s, reqs)
    mine = F.col("exists") & (~F.lit(owned) | (F.col("user_id") == F.col("req_user")))
    reason = F.when(F.col("order_id").isNull(), "invalid_id").when(~F.coalesce(mine, F.lit(False)), "order_not_found")
    return j.withColumn("reason", reason).withColumn("found", F.col("reason").isNull())


def _when_found(*cols: str) -> list:
    return [F.when(F.col("found"), F.col(c)).alias(c) for c in cols]


def serve_order_details(spark: SparkSession, base: str) -> DataFrame:
    """Every allowed admin order-detail request with the full order document including the buyer's name."""
    j = _detail_answers(Shop(spark, base), "GET /orders/:id", owned=False)
    return j.select("seq", "order_id", "found", "reason", *_when_found("user_name", "user_phone", *ORDER_DOC_FIELDS))


def serve_admin_order_details(spark: SparkSession, base: str) -> DataFrame:
    """Every allowed admin order-detail request with the document showing the buyer's phone only."""
    j = _detail_answers(Shop(spark, base), "GET /admin/orders/:id/details", owned=False)
    return j.select(
        "seq", "order_id", "found", "reason",
        *_when_found("user_phone", "status", "total_price", "total_items", "total_quantity"),
    )


def serve_owned_order_details(spark: SparkSession, base: str) -> DataFrame:
    """Every allowed customer order-detail request with the owned order's totals, or a reason."""
    j = _detail_answers(Shop(spark, base), "GET /user/orders/:id", owned=True)
    return j.select("seq", "order_id", "found", "reason", *_when_found("status", "total_price", "total_items", "total_quantity"))


def owned_order_documents(spark: SparkSession, base: str) -> DataFrame:
    """Order documents for customers' own detail requests (sessions not checked); others' orders are not found."""
    j = _detail_answers(Shop(spark, base), "GET /user/orders/:id", owned=True, allowed=False)
    return j.select(
        "seq", "order_id", "found", "reason",
        *_when_found("status", "total_price", "created_at", "lines", "total_items", "total_quantity"),
    )


def serve_user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Every allowed profile request with the session user's current profile."""
    s = Shop(spark, base)
    reqs = _allowed(s, "GET /auth/me").select("seq", "user_id")
    profiles = s.users.select(F.col("id").alias("user_id"), "phone", "name", "is_admin", "created_at")
    return reqs.join(profiles, "user_id").select("seq", "user_id", "phone", "name", "is_admin", "created_at")


def serve_cart_views(spark: SparkSession, base: str) -> DataFrame:
    """Every allowed cart view with the user's current cart lines, newest first."""
    s = Shop(spark, base)
    reqs = _allowed(s, "GET /cart").select("seq", "user_id")
    carts = s.user_carts.join(reqs.select("user_id").distinct(), "user_id", "left_semi")
    lines = cart_lines(carts, s.products, s.product_images)
    return reqs.join(lines, "user_id").select(
        "seq", "position", "product_id", "quantity", "price", "stock_quantity", "image"
    )


def _paged_requests(s: Shop, route: str, default_size: int) -> DataFrame:
    return _allowed(s, route).select(
        "seq", "user_id", num.page(F.col("page")).alias("pg"), num.per_page(F.col("per_page"), default_size).alias("n")
    )


def _pages(reqs: DataFrame) -> DataFrame:
    return pages_of(reqs, (F.col("pg") - 1) * F.col("n") + 1, F.col("n"))


def serve_order_histories(spark: SparkSession, base: str) -> DataFrame:
    """Every allowed order-history request with the user's page of orders, newest first."""
    s = Shop(spark, base)
    reqs = _paged_requests(s, "GET /user/orders", 10)
    mine = s.order_headers.join(reqs.select("user_id").distinct(), "user_id", "left_semi")
    ranked = ords.ranked_orders(mine, ["user_id"])
    totals = mine.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    rows = _pages(reqs).join(ranked, ["user_id", "place"]).join(totals, "user_id")
    return rows.select(
        "seq", F.col("position").cast("int"), F.col("id").alias("order_id"), "total_price", "status", "created_at",
        "total", F.ceil(F.col("total") / F.col("n")).cast("int").alias("pages"),
    )


def serve_orders_page(spark: SparkSession, base: str) -> DataFrame:
    """Every allowed request for the plain order list, newest first, paged."""
    s = Shop(spark, base)
    reqs = _paged_requests(s, "GET /orders", 20).drop("user_id")
    ranked = ords.ranked_orders(s.order_headers)
    total = F.lit(s.order_headers.count()).cast("bigint")
    rows = _pages(reqs).join(ranked, "place")
    return rows.select(
        "seq", F.col("position").cast("int"), F.col("id").alias("order_id"), "user_id", "total_price", "status",
        "created_at", "updated_at", total.alias("total"), F.ceil(total / F.col("n")).cast("int").alias("pages"),
    )


def serve_admin_order_list(spark: SparkSession, base: str) -> DataFrame:
    """Every allowed admin order-list request with a page of orders, buyers and line totals."""
    s = Shop(spark, base)
    reqs = _paged_requests(s, "GET /admin/orders/all", 20).drop("user_id")
    ranked = ords.ranked_orders(s.order_headers)
    rows = _pages(reqs).join(ranked.select("place", "id"), "place")
    page_orders = s.order_headers.join(rows.select("id").distinct(), "id", "left_semi")
    summaries = ords.order_summaries(
        page_orders, s.users, s.order_items.join(rows.select(F.col("id").alias("order_id")).distinct(), "order_id", "left_semi")
    )
    return rows.join(summaries, rows.id == summaries.order_id).select(
        "seq", F.col("position").cast("int"), "order_id", "status", "total_price", "user_name", "user_phone",
        "items_count", "total_quantity",
    )


# Reference SQL (DuckDB) stating what each serving job returns.

_FILTERED = ", ".join(f"{q.norm_filter(f)} AS f_{f}" for f in cat.FACETS)
_MATCH = " AND ".join(f"(r.f_{f} IS NULL OR lower(p.{f}) = lower(r.f_{f}))" for f in cat.FACETS)

SERVE_CATALOG_PAGES_SQL = f"""
WITH r AS (SELECT seq, {_FILTERED}, {q.page('page')} AS pg, {q.per_page('per_page', 20)} AS n
           FROM api_requests WHERE route = 'GET /catalog'),
l AS (SELECT r.seq, r.pg, r.n, p.id, p.price,
             row_number() OVER (PARTITION BY r.seq ORDER BY p.id DESC) AS place,
             count(*) OVER (PARTITION BY r.seq) AS total
      FROM r JOIN products p ON p.stock_quantity > 0 AND {_MATCH}),
{q.GALLERY_CTE}
SELECT l.seq, CAST(l.place - (l.pg - 1) * l.n AS INTEGER) AS position, l.id AS product_id, l.price,
       COALESCE(g.images, []) AS images, CAST(l.total AS BIGINT) AS total, CAST(ceil(l.total / l.n) AS INTEGER) AS pages
FROM l LEFT JOIN g ON g.product_id = l.id
WHERE l.place BETWEEN (l.pg - 1) * l.n + 1 AND l.pg * l.n
"""


def _loo(facet: str, label: str) -> str:
    others = " AND ".join(f"(r.f_{f} IS NULL OR lower(p.{f}) = lower(r.f_{f}))" for f in cat.FACETS if f != facet)
    return f"SELECT r.seq, '{label}' AS facet, p.{facet} AS value FROM r JOIN p ON {others}"


SERVE_FACET_OPTIONS_SQL = f"""
WITH r AS (SELECT seq, {_FILTERED} FROM api_requests WHERE route = 'GET /catalog/filters'),
p AS (SELECT * FROM products WHERE stock_quantity > 0),
v AS ({" UNION ALL ".join(_loo(f, cat.FACET_LABELS[f]) for f in cat.FACETS)}),
c AS (SELECT seq, facet, min(value) AS value, count(*) AS product_count, lower(value) AS lc
      FROM v WHERE value IS NOT NULL AND value <> '' GROUP BY seq, facet, lower(value))
SELECT seq, facet, value, product_count,
       CAST(row_number() OVER (PARTITION BY seq, facet ORDER BY
            CASE WHEN facet = 'memory'
                 THEN COALESCE(TRY_CAST(regexp_extract(value, '^[\\t\\n\\x0B\\f\\r ]*([+-]?[0-9]+)', 1) AS BIGINT), 0)
                 ELSE 0 END, lc) AS INTEGER) AS rank
FROM c
"""

SERVE_PRODUCT_DETAILS_SQL = f"""
WITH r AS (SELECT seq, {q.pos_id('target_id')} AS product_id FROM api_requests WHERE route = 'GET /catalog/:id'),
p AS (SELECT * FROM products WHERE stock_quantity > 0),
{q.GALLERY_CTE}
SELECT r.seq, r.product_id, p.id IS NOT NULL AS found,
       CASE WHEN r.product_id IS NULL THEN 'invalid_id' WHEN p.id IS NULL THEN 'not_found' END AS reason,
       p.price, p.stock_quantity, p.brand, p.model,
       CASE WHEN p.id IS NOT NULL THEN COALESCE(g.images, []) END AS images
FROM r LEFT JOIN p ON p.id = r.product_id LEFT JOIN g ON g.product_id = p.id
"""

_LIKE = "like_escape({x}, pattern, '\\')"
SERVE_SEARCH_SQL = f"""
WITH r AS (SELECT seq, {q.trim('q')} AS tq FROM api_requests WHERE route = 'GET /api/search'),
pat AS (SELECT seq, lower(regexp_replace('%' || tq || '%', '(?s)(\\\\[%_\\\\])|\\\\(.)', '\\1\\2', 'g')) AS pattern
        FROM r WHERE tq IS NOT NULL AND tq <> ''),
p AS (SELECT id, lower(model) AS m, lower(brand) AS b, lower(brand || ' ' || model) AS bm, lower(category) AS c,
             lower(description) AS d FROM products WHERE stock_quantity > 0),
hits AS (SELECT pat.seq, p.id,
                CASE WHEN {_LIKE.format(x='m')} THEN 1 WHEN {_LIKE.format(x='b')} THEN 2
                     WHEN {_LIKE.format(x='bm')} THEN 3 ELSE 4 END AS tier
         FROM pat JOIN p ON {_LIKE.format(x='m')} OR {_LIKE.format(x='b')} OR {_LIKE.format(x='bm')}
                            OR {_LIKE.format(x='c')} OR COALESCE({_LIKE.format(x='d')}, false)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY tier, id) AS rank FROM hits),
{q.GALLERY_CTE}
SELECT ranked.seq, CAST(ranked.rank AS INTEGER) AS rank, ranked.id AS product_id, CAST(ranked.tier AS INTEGER) AS tier,
       COALESCE(g.images, []) AS images
FROM ranked LEFT JOIN g ON g.product_id = ranked.id WHERE ranked.rank <= 50
"""


def _answered(route: str, owned: bool, checked: bool = True) -> str:
    gate = "JOIN labels l ON l.seq = a.seq AND l.label = 'allowed'" if checked else ""
    cond = "a.user_id IS NOT NULL" if not checked else "true"
    mine = "d.order_id IS NOT NULL" + (" AND d.user_id = r.req_user" if owned else "")
    return f"""{q.ACCESS_CTE},
{q.DOCUMENTS_CTE},
r AS (SELECT a.seq, a.user_id AS req_user, {q.pos_id('a.target_id')} AS order_id FROM api_requests a {gate}
      WHERE a.route = '{route}' AND {cond}),
x AS (SELECT r.seq, r.order_id, d.*, COALESCE({mine}, false) AS ok FROM r LEFT JOIN docs d ON d.order_id = r.order_id)"""


def _found_cols(*cols: str) -> str:
    return ", ".join(f"CASE WHEN ok THEN x.{c} END AS {c}" for c in cols)


_REASON = "CASE WHEN r_order_id IS NULL THEN 'invalid_id' WHEN NOT ok THEN 'order_not_found' END AS reason"


def _detail_sql(route: str, owned: bool, cols: tuple[str, ...], checked: bool = True) -> str:
    return f"""
WITH {_answered(route, owned, checked)}
SELECT x.seq, x.r_order_id AS order_id, x.ok AS found, {_REASON}, {_found_cols(*cols)}
FROM (SELECT x.*, r.order_id AS r_order_id FROM x JOIN r ON r.seq = x.seq) x
"""


SERVE_ORDER_DETAILS_SQL = _detail_sql(
    "GET /orders/:id", False, ("user_name", "user_phone", "status", "total_price", "lines", "total_items", "total_quantity")
)
SERVE_ADMIN_ORDER_DETAILS_SQL = _detail_sql(
    "GET /admin/orders/:id/details", False, ("user_phone", "status", "total_price", "total_items", "total_quantity")
)
SERVE_OWNED_ORDER_DETAILS_SQL = _detail_sql(
    "GET /user/orders/:id", True, ("status", "total_price", "total_items", "total_quantity")
)
OWNED_ORDER_DOCUMENTS_SQL = _detail_sql(
    "GET /user/orders/:id", True, ("status", "total_price", "created_at", "lines", "total_items", "total_quantity"),
    checked=False,
)

SERVE_USER_PROFILES_SQL = f"""
WITH {q.ACCESS_CTE}
SELECT a.seq, a.user_id, u.phone, u.name, u.is_admin, u.created_at
FROM api_requests a JOIN labels l ON l.seq = a.seq AND l.label = 'allowed' JOIN users u ON u.id = a.user_id
WHERE a.route = 'GET /auth/me'
"""

SERVE_CART_VIEWS_SQL = f"""
WITH {q.ACCESS_CTE}, {q.PRIMARY_IMAGE_CTE},
r AS (SELECT a.seq, a.user_id FROM api_requests a JOIN labels l ON l.seq = a.seq AND l.label = 'allowed'
      WHERE a.route = 'GET /cart'),
c AS (SELECT c.user_id, c.product_id, c.quantity, p.price, p.stock_quantity, img.image,
             row_number() OVER (PARTITION BY c.user_id ORDER BY c.created_at DESC, c.product_id DESC) AS position
      FROM user_carts c JOIN products p ON p.id = c.product_id LEFT JOIN img ON img.product_id = c.product_id)
SELECT r.seq, CAST(c.position AS INTEGER) AS position, c.product_id, c.quantity, c.price, c.stock_quantity, c.image
FROM r JOIN c ON c.user_id = r.user_id
"""


def _paged(route: str, default: int) -> str:
    return f"""{q.ACCESS_CTE},
r AS (SELECT a.seq, a.user_id, {q.page('a.page')} AS pg, {q.per_page('a.per_page', default)} AS n
      FROM api_requests a JOIN labels l ON l.seq = a.seq AND l.label = 'allowed' WHERE a.route = '{route}')"""


SERVE_ORDER_HISTORIES_SQL = f"""
WITH {_paged('GET /user/orders', 10)},
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS place,
             count(*) OVER (PARTITION BY user_id) AS total FROM order_headers)
SELECT r.seq, CAST(o.place - (r.pg - 1) * r.n AS INTEGER) AS position, o.id AS order_id, o.total_price, o.status,
       o.created_at, CAST(o.total AS BIGINT) AS total, CAST(ceil(o.total / r.n) AS INTEGER) AS pages
FROM r JOIN o ON o.user_id = r.user_id AND o.place BETWEEN (r.pg - 1) * r.n + 1 AND r.pg * r.n
"""

SERVE_ORDERS_PAGE_SQL = f"""
WITH {_paged('GET /orders', 20)},
o AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS place, count(*) OVER () AS total
      FROM order_headers)
SELECT r.seq, CAST(o.place - (r.pg - 1) * r.n AS INTEGER) AS position, o.id AS order_id, o.user_id, o.total_price,
       o.status, o.created_at, o.updated_at, CAST(o.total AS BIGINT) AS total, CAST(ceil(o.total / r.n) AS INTEGER) AS pages
FROM r JOIN o ON o.place BETWEEN (r.pg - 1) * r.n + 1 AND r.pg * r.n
"""

SERVE_ADMIN_ORDER_LIST_SQL = f"""
WITH {_paged('GET /admin/orders/all', 20)},
o AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS place FROM order_headers),
s AS (SELECT order_id, count(*) AS items_count, sum(quantity) AS total_quantity FROM order_items GROUP BY order_id)
SELECT r.seq, CAST(o.place - (r.pg - 1) * r.n AS INTEGER) AS position, o.id AS order_id, o.status, o.total_price,
       u.name AS user_name, u.phone AS user_phone, CAST(COALESCE(s.items_count, 0) AS BIGINT) AS items_count,
       CAST(COALESCE(s.total_quantity, 0) AS BIGINT) AS total_quantity
FROM r JOIN o ON o.place BETWEEN (r.pg - 1) * r.n + 1 AND r.pg * r.n
     LEFT JOIN users u ON u.id = o.user_id LEFT JOIN s ON s.order_id = o.id
"""
