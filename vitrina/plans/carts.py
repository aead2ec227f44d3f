"""Cart queries and jobs over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.functions.positions import dense_rank
from vitrina.operators import carts as ops
from vitrina.session import materialize, new_run_dir
from vitrina.sources.tables import Shop
from vitrina.sources.writes import write_outputs


def cart_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every stored cart line with product name, current price, stock and primary image."""
    s = Shop(spark, base)
    return ops.cart_lines(s.user_carts, s.products, s.product_images)


CART_LINES_SQL = """
WITH img AS (SELECT product_id, arg_min(image_url, sort_order) AS image FROM product_images WHERE is_primary GROUP BY product_id)
SELECT c.user_id,
       CAST(row_number() OVER (PARTITION BY c.user_id ORDER BY c.created_at DESC, c.product_id DESC) AS INTEGER) AS position,
       c.product_id, c.quantity, p.brand || ' ' || p.model AS name, p.brand, p.model, p.price, p.stock_quantity,
       p.category, p.color, p.memory, c.created_at AS added_at, img.image
FROM user_carts c JOIN products p ON p.id = c.product_id LEFT JOIN img ON img.product_id = c.product_id
"""


def cart_value_preview(spark: SparkSession, base: str) -> DataFrame:
    """What each stored cart would cost at checkout now."""
    s = Shop(spark, base)
    return ops.cart_value_preview(s.user_carts, s.products)


CART_VALUE_PREVIEW_SQL = """
SELECT c.user_id,
       count(*) FILTER (WHERE c.quantity > 0 AND p.id IS NOT NULL) AS line_count,
       CAST(COALESCE(sum(c.quantity) FILTER (WHERE c.quantity > 0 AND p.id IS NOT NULL), 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(sum(p.price * c.quantity) FILTER (WHERE c.quantity > 0 AND p.id IS NOT NULL), 0) AS DECIMAL(18,2)) AS total_value,
       count(*) FILTER (WHERE p.id IS NULL) AS missing_lines
FROM user_carts c LEFT JOIN products p ON p.id = c.product_id GROUP BY c.user_id
"""


def _apply(s: Shop, ops_kept: tuple[str, ...]):
    cmds = ops.commands_of(s.cart_events, ops_kept)
    return ops.apply_commands(s.user_carts, s.products, cmds)


def _apply_and_write(spark: SparkSession, base: str, kinds: tuple[str, ...], out: str | None) -> dict[str, DataFrame]:
    """Apply commands of ``kinds``; write the next ``user_carts`` and a verdict per command below ``out``."""
    carts, verdicts = _apply(Shop(spark, base), kinds)
    tables = {"user_carts": carts.select(*schemas.USER_CARTS.fieldNames()), "verdicts": verdicts}
    return write_outputs(out or new_run_dir(spark, "carts"), tables)


def add_to_carts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """All add commands applied at once as stock-checked additive upserts; the next cart table, written with the verdicts."""
    return _apply_and_write(spark, base, ("add",), out)["user_carts"].select("user_id", "product_id", "quantity")


def set_cart_quantities(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Verdict of every set-quantity command applied in seq order to existing lines; also writes the next carts."""
    return _apply_and_write(spark, base, ("set",), out)["verdicts"].select("seq", "user_id", "product_id", "accepted", "reason")


def remove_cart_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Verdict of every remove command, absent lines being rejected; also writes the next carts."""
    return _apply_and_write(spark, base, ("remove",), out)["verdicts"].select("seq", "user_id", "product_id", "accepted", "reason")


def clear_carts(spark: SparkSession, base: str) -> DataFrame:
    """Stored lines of users who sent no clear command."""
    s = Shop(spark, base)
    clearing = s.cart_events.filter(F.col("op") == "clear").select("user_id")
    return s.user_carts.join(clearing, "user_id", "left_anti").select("user_id", "product_id", "quantity")


CLEAR_CARTS_SQL = """
SELECT user_id, product_id, quantity FROM user_carts
WHERE user_id NOT IN (SELECT user_id FROM cart_events WHERE op = 'clear')
"""


def merge_guest_carts(spark: SparkSession, base: str) -> DataFrame:
    """Guest carts merged into stored carts, capped at stock; the next cart table."""
    carts, _ = _apply(Shop(spark, base), ("sync",))
    return carts.select("user_id", "product_id", "quantity")


def replay_cart_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Verdict of every add, set, remove, clear and checkout command replayed per user in seq order; also writes the final carts."""
    written = _apply_and_write(spark, base, ("add", "set", "remove", "clear", "checkout"), out)
    return written["verdicts"].select("seq", "user_id", "product_id", "accepted", "reason")


def process_cart_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Deduplicate, validate and replay the whole cart log; write the next carts and verdicts.

    Returns the final cart lines read back from the written table.
    """
    written = _apply_and_write(spark, base, ops.ALL_OPS, out)
    return written["user_carts"].select("user_id", "product_id", "quantity")


def checkout(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Order lines at current prices for every checkout request against the stored carts.

    Also writes the order headers, the rejected requests and the emptied carts.
    """
    s = Shop(spark, base)
    written = write_outputs(out or new_run_dir(spark, "checkout"), ops.checkout(s.user_carts, s.products, s.cart_events))
    return written["lines"].select("seq", "user_id", "product_id", "price", "quantity")


CHECKOUT_SQL = """
WITH reqs AS (SELECT DISTINCT seq, user_id FROM cart_events WHERE op = 'checkout'),
lines AS (SELECT c.user_id, c.product_id, p.price, c.quantity FROM user_carts c JOIN products p ON p.id = c.product_id
          WHERE c.quantity > 0),
firsts AS (SELECT user_id, min(seq) AS seq FROM reqs WHERE user_id IN (SELECT user_id FROM lines) GROUP BY user_id)
SELECT f.seq, f.user_id, l.product_id, l.price, l.quantity FROM firsts f JOIN lines l ON l.user_id = f.user_id
"""


def run_checkout(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Turn every checkout request into an order; write orders, lines, emptied carts and rejects."""
    s = Shop(spark, base)
    lines, accepted, rejected = ops.checkout_requests(s.cart_events, s.user_carts, s.products)
    lines = materialize(lines, "checkout_lines")
    headers = materialize(ops.order_totals(lines), "checkout_headers")
    orders, items = place_orders(s.order_headers, s.order_items, headers, lines)
    written = write_outputs(out or new_run_dir(spark, "run_checkout"), {
        "order_headers": orders, "order_items": items,
        "user_carts": s.user_carts.join(accepted.select("user_id"), "user_id", "left_anti"),
        "rejected": rejected.select("seq", "user_id", "ts", "reason"), "accepted": headers,
    })
    return written["accepted"].select("seq", "user_id", "total_price", "line_count", "total_quantity", "created_at")


def place_orders(order_headers: DataFrame, order_items: DataFrame, headers: DataFrame, lines: DataFrame,
                 above: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Both order tables with the new orders appended.

    ``headers`` holds one row per accepted checkout and ``lines`` what it takes, both with
    its ``seq``.  New ids lie above every existing one, and those of orders above ``above``, if given: checkouts are ranked by seq in range
    blocks, not in a single task, and a checkout's lines are numbered by product.
    """
    # Ids pass the range of an int long before the orders do: each order leaves room for as many lines as the longest one has.
    ranked = dense_rank(headers, "seq", "rank").withColumn("rank", F.col("rank").cast("bigint"))
    bounds = order_headers.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] if above is None else above
    line_bound = order_items.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    width = headers.agg(F.max("line_count")).first()[0] or 1
    new_orders = ranked.select(
        (F.lit(bounds) + F.col("rank")).alias("id"), "user_id", "total_price",
        F.lit(schemas.INITIAL_STATUS).alias("status"), "created_at", F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    n = F.row_number().over(Window.partitionBy("seq").orderBy("product_id"))
    new_items = lines.join(ranked.select("seq", "rank"), "seq").select(
        (F.lit(line_bound) + (F.col("rank") - 1) * F.lit(width) + n).alias("id"),
        (F.lit(bounds) + F.col("rank")).alias("order_id"), "product_id", "price", "quantity",
    )
    return order_headers.unionByName(new_orders), order_items.unionByName(new_items)


def orders_from_cart_log(spark: SparkSession, base: str | Shop, out: str | None = None, above: int | None = None) -> DataFrame:
    """Replay the whole cart log and place an order at every checkout, from the cart as it stands then.

    One row per checkout: accepted with the order's totals, or rejected because the cart held
    no existing product.  Also writes both order tables with the new orders, the final carts
    and a verdict per command.  New order ids follow the largest existing one, or ``above``.
    """
    s = Shop.of(spark, base)
    done = ops.replay(s.user_carts, s.products, ops.commands_of(s.cart_events, ops.ALL_OPS))
    lines = materialize(ops.priced(done.order_lines, s.products), "log_order_lines")
    headers = materialize(ops.order_totals(lines), "log_order_headers")
    orders, items = place_orders(s.order_headers, s.order_items, headers, lines, above)
    written = write_outputs(out or new_run_dir(spark, "cart_log_orders"), {
        "order_headers": orders, "order_items": items, "user_carts": done.carts.select(*schemas.USER_CARTS.fieldNames()),
        "verdicts": done.verdicts,
    })
    return ops.checkout_answers(written["verdicts"], headers)


RUN_CHECKOUT_SQL = """
WITH reqs AS (SELECT DISTINCT seq, user_id, ts FROM cart_events WHERE op = 'checkout'),
lines AS (SELECT c.user_id, c.product_id, p.price, c.quantity FROM user_carts c JOIN products p ON p.id = c.product_id
          WHERE c.quantity > 0),
firsts AS (SELECT user_id, min(seq) AS seq FROM reqs WHERE user_id IN (SELECT user_id FROM lines) GROUP BY user_id)
SELECT f.seq, f.user_id, CAST(sum(l.price * l.quantity) AS DECIMAL(18,2)) AS total_price, count(*) AS line_count,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity, min(r.ts) AS created_at
FROM firsts f JOIN lines l ON l.user_id = f.user_id JOIN reqs r ON r.seq = f.seq
GROUP BY f.seq, f.user_id
"""


def cart_verdict_summary(spark: SparkSession, base: str) -> DataFrame:
    """How the whole cart log fared: commands per kind and verdict reason (null reason = accepted).

    Watches client-side errors (invalid ids and quantities) and stock shortages.
    """
    _, verdicts = _apply(Shop(spark, base), ops.ALL_OPS)
    return verdicts.groupBy("op", "reason").agg(F.count(F.lit(1)).alias("commands"))
