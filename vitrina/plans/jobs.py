"""Jobs that compute next table states from logs and write them to new folders.

Each job writes below ``out`` (a fresh folder under the shared checkpoint folder
when not given) and returns its result read back from what it wrote, so the
returned DataFrame has a short lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.operators import audits
from vitrina.operators import catalog as cat
from vitrina.operators import customers as cust
from vitrina.operators import feed as fd
from vitrina.operators import orders as ords
from vitrina.operators import quality as qual
from vitrina.plans import sql_fragments as q
from vitrina.plans.customers import FEED_CHECKS_SQL, REGISTER_SIGNUPS_SQL
from vitrina.session import materialize, new_run_dir
from vitrina.sources.tables import Shop, read_table
from vitrina.sources.writes import export_documents, write_new, write_outputs


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return out or new_run_dir(spark, label)


def export_order_documents(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build every order's nested document and write them as JSON documents (nulls kept)."""
    s = Shop(spark, base)
    docs = ords.order_document_rows(s.order_headers, s.users, s.order_items, s.products, s.product_images).select(
        "order_id", "status", "total_price", "created_at", "updated_at", "user_name", "user_phone", "lines",
        "total_items", "total_quantity",
    )
    out = _out(spark, out, "order_documents")
    write_new(docs, f"{out}/parquet")
    export_documents(spark.read.parquet(f"{out}/parquet"), f"{out}/json")
    return spark.read.parquet(f"{out}/parquet")


EXPORT_ORDER_DOCUMENTS_SQL = f"""
WITH {q.DOCUMENTS_CTE}
SELECT order_id, status, total_price, created_at, updated_at, user_name, user_phone, lines, total_items, total_quantity
FROM docs
"""


def refresh_featured_slots(spark: SparkSession, base: str | Shop, out: str | None = None) -> DataFrame:
    """Apply allowed admin slot assignments (the last applicable wins) and return the resulting slots."""
    s = Shop.of(spark, base)
    reqs = materialize(s.api_requests.filter(F.col("route") == "PUT /api/best-offers"), "slot_requests")
    labels = cust.audit_access(reqs, s.users)
    log = reqs.join(labels, "seq").select(
        "seq", "ts", "slot_ids",
        F.when(F.col("label") != "allowed", F.col("label"))
        .when(F.coalesce(F.size("slot_ids"), F.lit(0)) < 4, F.lit("too_few_ids")).alias("reason"),
    ).withColumn("applied", F.col("reason").isNull())
    out = _out(spark, out, "featured_slots")
    log = write_outputs(out, {"assignments": log})["assignments"]
    # One assignment (an array of ids) survives: the allowed one with the highest seq.
    chosen = log.filter("applied").agg(F.max_by(F.slice("slot_ids", 1, 4), "seq").alias("ids")).first()["ids"]
    ids = F.array(*[F.lit(i).cast("bigint") for i in chosen]) if chosen is not None else F.lit(None).cast("array<bigint>")
    next_offers = cat.assign_slots(s.best_offers, ids)
    write_new(next_offers, f"{out}/best_offers")
    written = spark.read.schema(schemas.BEST_OFFERS).parquet(f"{out}/best_offers")
    return cat.featured_slots(written, s.products, s.product_images)


REFRESH_FEATURED_SLOTS_SQL = f"""
WITH {q.ACCESS_CTE},
pick AS (SELECT arg_max(a.slot_ids, a.seq) AS ids
         FROM api_requests a JOIN labels l ON l.seq = a.seq AND l.label = 'allowed'
         WHERE a.route = 'PUT /api/best-offers' AND len(a.slot_ids) >= 4),
b AS (SELECT o.position,
             CASE WHEN pick.ids IS NOT NULL AND o.position BETWEEN 1 AND 4 THEN pick.ids[o.position] ELSE o.product_id END
             AS product_id
      FROM best_offers o LEFT JOIN pick ON true),
urls AS (SELECT product_id, list(image_url ORDER BY is_primary DESC, sort_order, image_url) AS urls
         FROM product_images GROUP BY product_id)
SELECT b.position, b.product_id, p.id IS NOT NULL AS found, p.price, p.model, p.brand, p.color, p.memory,
       CASE WHEN p.id IS NULL THEN NULL ELSE COALESCE(urls.urls, []) END AS image_urls
FROM b LEFT JOIN products p ON p.id = b.product_id LEFT JOIN urls ON urls.product_id = p.id
"""


def _status_decisions(s: Shop, requests: DataFrame) -> DataFrame:
    return ords.status_change_decisions(qual.clean_status_changes(requests), s.order_headers)


def apply_status_changes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Check every logged status change (sessions not checked) and mark the final one per order."""
    s = Shop(spark, base)
    d = _status_decisions(s, s.api_requests)
    out = _out(spark, out, "status_changes")
    write_new(ords.apply_status(s.order_headers, d), f"{out}/order_headers")
    write_new(d.select("seq", "order_id", "accepted", "reason", "status", "final", "ts"), f"{out}/changes")
    return spark.read.parquet(f"{out}/changes").select(
        "seq", "order_id", "accepted", "reason", F.when(F.col("accepted"), F.col("status")).alias("status"), "final"
    )


_STATUS_SQL = f"""
r AS (SELECT seq, ts, {q.pos_id('target_id')} AS order_id, {q.trim('status')} AS st
      FROM api_requests WHERE route = 'PUT /orders/:id/status' __GATE__),
v AS (SELECT r.*, CASE WHEN r.order_id IS NULL THEN 'invalid_id'
                       WHEN r.st IS NULL OR r.st NOT IN ('Ожидает оплаты', 'Оплачен', 'Отправлен', 'Доставлен', 'Отменён')
                       THEN 'invalid_status'
                       WHEN r.order_id NOT IN (SELECT id FROM order_headers) THEN 'order_not_found' END AS reason
      FROM r),
f AS (SELECT order_id, max(seq) AS last_seq FROM v WHERE reason IS NULL GROUP BY order_id)"""

APPLY_STATUS_CHANGES_SQL = f"""
WITH {_STATUS_SQL.replace('__GATE__', '')}
SELECT v.seq, v.order_id, v.reason IS NULL AS accepted, v.reason, CASE WHEN v.reason IS NULL THEN v.st END AS status,
       COALESCE(v.reason IS NULL AND v.seq = f.last_seq, false) AS final
FROM v LEFT JOIN f ON f.order_id = v.order_id
"""


def apply_order_status_log(spark: SparkSession, base: str | Shop, out: str | None = None) -> DataFrame:
    """Apply allowed admin status changes and write the next order table."""
    s = Shop.of(spark, base)
    requests = materialize(s.api_requests.filter(F.col("route") == qual.STATUS_ROUTE), "status_requests")
    allowed = cust.allowed_requests(requests, s.users, qual.STATUS_ROUTE)
    d = materialize(_status_decisions(s, allowed), "status_decisions")
    out = _out(spark, out, "order_status_log")
    write_new(ords.apply_status(s.order_headers, d), f"{out}/order_headers")
    write_new(d.filter(~F.col("accepted")).select("seq", "order_id", "reason", "ts"), f"{out}/rejected")
    return spark.read.schema(schemas.ORDER_HEADERS).parquet(f"{out}/order_headers").select(
        F.col("id").alias("order_id"), "status", "updated_at"
    )


APPLY_ORDER_STATUS_LOG_SQL = f"""
WITH {q.ACCESS_CTE},
{_STATUS_SQL.replace('__GATE__', "AND seq IN (SELECT seq FROM labels WHERE label = 'allowed')")},
fin AS (SELECT v.order_id, v.st, v.ts FROM v JOIN f ON f.order_id = v.order_id AND f.last_seq = v.seq)
SELECT o.id AS order_id, COALESCE(fin.st, o.status) AS status,
       CASE WHEN fin.order_id IS NOT NULL THEN fin.ts ELSE o.updated_at END AS updated_at
FROM order_headers o LEFT JOIN fin ON fin.order_id = o.id
"""


def register_signups(spark: SparkSession, base: str | Shop, out: str | None = None, above: int | None = None) -> DataFrame:
    """Register valid sign-ups with new canonical phones; write the next users table and the rejects.

    New ids follow the largest existing one, or ``above``.
    """
    s = Shop.of(spark, base)
    d = materialize(cust.signup_decisions(s.signups, s.users), "signup_decisions")
    out = _out(spark, out, "signups")
    accepted = write_outputs(out, {"accepted": cust.new_customers(d, s.users, above)})["accepted"]
    write_new(s.users.unionByName(accepted.drop("seq")), f"{out}/users")
    write_new(d.filter(F.col("reason").isNotNull()).select("seq", "ts", "reason", "phone"), f"{out}/rejected")
    return accepted.select("seq", "phone", "name", "is_admin", "created_at")


def insert_products(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Append new products from accepted feed rows without a target; write products and galleries."""
    s = Shop(spark, base)
    o = fd.feed_outcomes(s.product_feed.filter(F.col("target_id").isNull()), s.products)
    created = o.filter(F.col("outcome") == "created")
    out = _out(spark, out, "insert_products")
    nxt_products, nxt_images = fd.next_catalog(s.products, s.product_images, created)
    write_new(nxt_products, f"{out}/products")
    write_new(nxt_images, f"{out}/product_images")
    write_new(created, f"{out}/created")
    return spark.read.parquet(f"{out}/created").select("seq", *[c for c in qual.FEED_FIELDS])


def replace_products(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replace every field and the whole gallery of existing products from targeted feed rows."""
    s = Shop(spark, base)
    o = fd.feed_outcomes(s.product_feed.filter(F.col("target_id").isNotNull()), s.products)
    out = _out(spark, out, "replace_products")
    nxt_products, nxt_images = fd.next_catalog(s.products, s.product_images, o)
    write_new(nxt_products, f"{out}/products")
    write_new(nxt_images, f"{out}/product_images")
    write_new(o.filter(F.col("outcome") == "rejected").select("seq", "ts", "reason"), f"{out}/rejected")
    write_new(o.filter(F.col("final") & (F.col("outcome") == "replaced")), f"{out}/replaced")
    return spark.read.parquet(f"{out}/replaced").select("product_id", *qual.FEED_FIELDS)


def import_product_feed(spark: SparkSession, base: str | Shop, out: str | None = None, above: int | None = None) -> DataFrame:
    """Validate the whole feed, create and replace products, write the next catalog; outcome per seq.

    New ids follow the largest existing one, or ``above``.
    """
    s = Shop.of(spark, base)
    o = materialize(fd.feed_outcomes(s.product_feed, s.products, above), "feed_outcomes")
    out = _out(spark, out, "import_product_feed")
    nxt_products, nxt_images = fd.next_catalog(s.products, s.product_images, o)
    write_new(o.select("seq", "ts", "outcome", "reason", "product_id", "final"), f"{out}/outcomes")
    write_new(o.filter(F.col("outcome") == "rejected").select("seq", "ts", "reason"), f"{out}/quarantine")
    write_new(nxt_products, f"{out}/products")
    write_new(nxt_images, f"{out}/product_images")
    return spark.read.parquet(f"{out}/outcomes").select("seq", "outcome", "reason", "product_id")


def load_shop_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Read the seven shop tables with declared schemas, quarantine bad rows, write clean copies."""
    out = _out(spark, out, "shop_tables")
    counts = []
    for name in schemas.STATE_TABLES:
        df = read_table(spark, base, name)
        clean, rejected = audits.quarantine_split(name, df)
        write_new(clean, f"{out}/clean/{name}")
        write_new(rejected, f"{out}/quarantine/{name}")
        counts.append((name, f"{out}/clean/{name}", f"{out}/quarantine/{name}"))
    parts = [
        read_table(spark, base, name).agg(F.count(F.lit(1)).alias("rows_read"))
        .select(F.lit(name).alias("table_name"), "rows_read")
        .join(spark.read.parquet(c).agg(F.count(F.lit(1)).alias("rows_written")).withColumn("table_name", F.lit(name)), "table_name")
        .join(spark.read.parquet(r).agg(F.count(F.lit(1)).alias("rows_rejected")).withColumn("table_name", F.lit(name)), "table_name")
        for name, c, r in counts
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _load_sql() -> str:
    parts = []
    for name, (key, required) in schemas.STATE_TABLES.items():
        k = ", ".join(key)
        miss = " OR ".join(f"{c} IS NULL" for c in required)
        parts.append(f"""SELECT '{name}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT ({miss}) AND n = 1) AS rows_written,
       count(*) FILTER (WHERE ({miss}) OR n > 1) AS rows_rejected
FROM (SELECT *, count(*) OVER (PARTITION BY {k}) AS n FROM {name}) t""")
    return "\nUNION ALL\n".join(parts)


LOAD_SHOP_TABLES_SQL = _load_sql()


def write_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the products table to a new folder and read it back with its declared types."""
    out = _out(spark, out, "products_copy")
    write_new(Shop(spark, base).products, out)
    return spark.read.schema(schemas.PRODUCTS).parquet(out)


WRITE_TABLES_SQL = "SELECT id, price, stock_quantity, model, color, memory, category, description, brand FROM products"


def dangling_product_references(spark: SparkSession, base: str) -> DataFrame:
    """References to products that do not exist, counted per referencing table."""
    s = Shop(spark, base)
    return audits.dangling_product_references(
        s.products, s.product_images, s.best_offers, s.user_carts, s.order_items, s.cart_events
    )


DANGLING_PRODUCT_REFERENCES_SQL = """
WITH refs AS (
  SELECT 'product_images' AS source, product_id FROM product_images
  UNION ALL SELECT 'best_offers', product_id FROM best_offers
  UNION ALL SELECT 'user_carts', product_id FROM user_carts
  UNION ALL SELECT 'order_items', product_id FROM order_items
  UNION ALL SELECT 'cart_events', product_id FROM (SELECT DISTINCT seq, product_id FROM cart_events))
SELECT source, count(*) AS rows, count(*) FILTER (WHERE p.id IS NULL) AS dangling_rows,
       count(DISTINCT CASE WHEN p.id IS NULL THEN r.product_id END) AS dangling_products
FROM refs r LEFT JOIN products p ON p.id = r.product_id WHERE r.product_id IS NOT NULL GROUP BY source
"""



_FEED_DECISIONS_SQL = f"""{FEED_CHECKS_SQL},
top AS (SELECT COALESCE(max(id), 0) AS m FROM products),
d AS (SELECT v.*, {q.pos_id('v.target_id')} AS target,
             CASE WHEN v.target_id IS NOT NULL AND {q.pos_id('v.target_id')} IS NULL THEN 'invalid_id'
                  WHEN v.reason IS NOT NULL THEN v.reason
                  WHEN v.target_id IS NOT NULL AND {q.pos_id('v.target_id')} NOT IN (SELECT id FROM products)
                  THEN 'product_not_found' END AS why
      FROM v)"""

IMPORT_PRODUCT_FEED_SQL = f"""
WITH {_FEED_DECISIONS_SQL}
SELECT seq, CASE WHEN why IS NOT NULL THEN 'rejected' WHEN target_id IS NOT NULL THEN 'replaced' ELSE 'created' END AS outcome,
       why AS reason,
       CASE WHEN why IS NOT NULL THEN NULL WHEN target_id IS NOT NULL THEN target 
            ELSE (SELECT m FROM top) + row_number() OVER (PARTITION BY why IS NULL AND target_id IS NULL ORDER BY seq) END AS product_id
FROM d
"""

_FEED_FIELDS_SQL = """brand, model, category, NULLIF(color, '') AS color, NULLIF(memory, '') AS memory,
       NULLIF(description, '') AS description, CAST(p AS DECIMAL(12,2)) AS price, CAST(st AS INTEGER) AS stock_quantity,
       urls AS image_urls"""

INSERT_PRODUCTS_SQL = f"""
WITH {_FEED_DECISIONS_SQL}
SELECT seq, {_FEED_FIELDS_SQL} FROM d WHERE target_id IS NULL AND why IS NULL
"""

REPLACE_PRODUCTS_SQL = f"""
WITH {_FEED_DECISIONS_SQL},
ok AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY seq DESC) AS k
       FROM d WHERE target_id IS NOT NULL AND why IS NULL)
SELECT target AS product_id, {_FEED_FIELDS_SQL} FROM ok WHERE k = 1
"""


def slot_assignment_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every logged featured-slot assignment: whether it applied and, if not, why."""
    out = _out(spark, out, "featured_slots")
    refresh_featured_slots(spark, base, out=out)
    return spark.read.parquet(f"{out}/assignments").select("seq", "applied", "reason", "slot_ids")


SLOT_ASSIGNMENT_LOG_SQL = f"""
WITH {q.ACCESS_CTE}
SELECT a.seq, l.label = 'allowed' AND COALESCE(len(a.slot_ids), 0) >= 4 AS applied,
       CASE WHEN l.label <> 'allowed' THEN l.label WHEN COALESCE(len(a.slot_ids), 0) < 4 THEN 'too_few_ids' END AS reason,
       a.slot_ids
FROM api_requests a JOIN labels l ON l.seq = a.seq WHERE a.route = 'PUT /api/best-offers'
"""
