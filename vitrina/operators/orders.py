"""Order reports: summaries, pages, per-user histories and nested order documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.positions import block_positions, block_width, pages_of
from vitrina.functions.text import trim_blanks

def newest_first() -> list[Column]:
    """Orders are listed newest first; equal times fall back to the higher id."""
    return [F.col("created_at").desc(), F.col("id").desc()]


def hour_block(col: str = "created_at") -> Column:
    """Ranking block for time-ordered listings: one hour.  Equal times always share a block."""
    return F.floor(F.unix_micros(F.col(col).cast("timestamp")) / F.lit(3_600_000_000)).cast("bigint")


def line_stats(items: DataFrame) -> DataFrame:
    """Per order: number of lines and units (map-side partial aggregation before the shuffle)."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items_count"), F.sum("quantity").cast("bigint").alias("total_quantity")
    )


def _buyers(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"), F.col("phone").alias("user_phone"))


def order_summaries(orders: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Every order with buyer name and phone (null when the user is gone), line count and unit count."""
    return (
        orders.join(line_stats(items), orders.id == F.col("order_id"), "left")
        .drop("order_id")
        .join(_buyers(users), "user_id", "left")
        .select(
            F.col("id").alias("order_id"), "user_id", "status", "total_price", "created_at", "user_name", "user_phone",
            F.coalesce("items_count", F.lit(0)).cast("bigint").alias("items_count"),
            F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity"),
        )
    )


def recent_order_summaries(orders: DataFrame, users: DataFrame, items: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` newest orders with buyer and line totals.

    The top-k runs first (a bounded ``TakeOrderedAndProject``), so only those
    orders' lines are aggregated and only their buyers joined.
    """
    top = orders.orderBy(*newest_first()).limit(limit)
    top = top.withColumn("position", F.row_number().over(Window.orderBy(*newest_first())))
    top_items = items.join(F.broadcast(top.select(F.col("id").alias("order_id"))), "order_id", "left_semi")
    return order_summaries(top, users, top_items).join(
        top.select(F.col("id").alias("order_id"), "position"), "order_id"
    ).select(
        F.col("position").cast("int"), "order_id", "user_id", "total_price", "status", "created_at",
        "user_name", "user_phone", "items_count", "total_quantity",
    )


def orders_page(orders: DataFrame, page: int, per_page: int) -> DataFrame:
    """One page of all orders, newest first (``page`` and ``per_page`` already clamped)."""
    offset = (page - 1) * per_page
    rows = orders.orderBy(*newest_first()).offset(offset).limit(per_page)
    return rows.select(
        F.row_number().over(Window.orderBy(*newest_first())).cast("int").alias("position"),
        F.col("id").alias("order_id"), "user_id", "total_price", "status", "created_at", "updated_at",
    )


def ranked_orders(orders: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Orders with ``place``: 1-based, newest first, within ``by`` (all orders when empty).

    Ranked in time blocks, so neither one busy buyer nor the global listing is
    sorted in a single task: hour blocks within a buyer, and for the global listing
    blocks sized from the data's time span (about four thousand of them).
    """
    if by:
        return block_positions(orders, by, newest_first(), hour_block(), descending=True, name="place")
    micros = F.unix_micros(F.col("created_at").cast("timestamp"))
    width = block_width(orders.select(micros.alias("micros")), "micros")
    block = F.floor(micros / F.lit(width)).cast("bigint")
    return block_positions(orders, [], newest_first(), block, descending=True, name="place")


def order_histories(orders: DataFrame, page: int, per_page: int) -> DataFrame:
    """For every user, the requested page of their orders with their order count and page count."""
    ranked = ranked_orders(orders, ["user_id"])
    lo, hi = (page - 1) * per_page + 1, page * per_page
    totals = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    return (
        ranked.filter(F.col("place").between(lo, hi))
        .join(totals, "user_id")
        .select(
            "user_id", (F.col("place") - lo + 1).cast("int").alias("position"), F.col("id").alias("order_id"),
            "total_price", "status", "created_at", "total",
            F.ceil(F.col("total") / per_page).cast("int").alias("pages"),
        )
    )


def primary_images(images: DataFrame) -> DataFrame:
    """Per product: the URL of its primary image with the lowest sort_order."""
    return (
        images.filter(F.col("is_primary"))
        .groupBy("product_id")
        .agg(F.min_by("image_url", F.struct("sort_order", "image_url")).alias("image"))
    )


def product_name(brand: Column, model: Column) -> Column:
    """Brand and model joined by one space, trimmed, skipping nulls."""
    return trim_blanks(F.concat_ws(" ", brand, model))


LINE_FIELDS = (
    "item_id", "product_id", "name", "price_at_order", "quantity", "subtotal", "image", "current_stock", "is_available",
)


def order_lines(items: DataFrame, products: DataFrame, images: DataFrame) -> DataFrame:
    """Per order: its lines in item id order with product name, image and availability, plus totals."""
    prods = products.select(
        F.col("id").alias("product_id"), F.col("brand").alias("p_brand"), F.col("model").alias("p_model"),
        F.col("stock_quantity").alias("current_stock"), F.lit(True).alias("p_exists"),
    )
    priced = items.join(prods, "product_id", "left").join(primary_images(images), "product_id", "left")
    exists = F.coalesce(F.col("p_exists"), F.lit(False))
    line = F.struct(
        F.col("id").alias("item_id"),
        F.col("product_id"),
        F.when(exists, product_name(F.col("p_brand"), F.col("p_model"))).otherwise(F.lit("")).alias("name"),
        F.col("price").alias("price_at_order"),
        F.col("quantity"),
        (F.col("price") * F.col("quantity")).alias("subtotal"),
        F.when(exists, F.col("image")).alias("image"),
        F.col("current_stock"),
        F.coalesce(F.col("current_stock") > 0, F.lit(False)).alias("is_available"),
    )
    return priced.groupBy("order_id").agg(
        F.array_sort(F.collect_list(line)).alias("lines"),
        F.count(F.lit(1)).alias("total_items"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )


def order_document_rows(
    orders: DataFrame, users: DataFrame, items: DataFrame, products: DataFrame, images: DataFrame
) -> DataFrame:
    """Every given order with buyer, nested lines and totals (zero totals and no lines when it has none)."""
    docs = order_lines(items, products, images)
    return (
        orders.join(docs, orders.id == docs.order_id, "left")
        .drop("order_id")
        .join(_buyers(users), "user_id", "left")
        .select(
            F.col("id").alias("order_id"), "user_id", "status", "total_price", "created_at", "updated_at",
            "user_name", "user_phone",
            F.coalesce("lines", F.array().cast(docs.schema["lines"].dataType)).alias("lines"),
            F.coalesce("total_items", F.lit(0)).cast("bigint").alias("total_items"),
            F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity"),
            F.lit(True).alias("found"),
        )
    )


def documents_for(
    ids: DataFrame, orders: DataFrame, users: DataFrame, items: DataFrame, products: DataFrame, images: DataFrame
) -> DataFrame:
    """Documents for the orders named in ``ids`` (column ``order_id``), with ``found``.

    Orders and lines are semi-joined to the requested ids before any product or
    image join, so the cost follows the request set, not the order history.
    """
    wanted = ids.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    sel_orders = orders.join(wanted.withColumnRenamed("order_id", "id"), "id", "left_semi")
    sel_items = items.join(wanted, "order_id", "left_semi")
    docs = order_document_rows(sel_orders, users, sel_items, products, images)
    return wanted.join(docs, "order_id", "left").withColumn("found", F.coalesce("found", F.lit(False)))


def order_documents(ids, orders, users, items, products, images) -> DataFrame:
    d = documents_for(ids, orders, users, items, products, images)
    return d.select(
        "order_id", "found", "status", "total_price", "created_at", "user_name", "user_phone", "lines",
        "total_items", "total_quantity",
    )


def buyer_order_documents(ids, orders, users, items, products, images) -> DataFrame:
    """As ``order_documents`` but the buyer appears only as user_id and phone, never by name."""
    d = documents_for(ids, orders, users, items, products, images)
    return d.select(
        "order_id", "found", "user_id", "user_phone", "status", "total_price", "lines", "total_items", "total_quantity",
    )


def order_total_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Stored order total against the exact sum of its frozen lines."""
    sums = items.groupBy("order_id").agg(
        F.sum(F.col("price") * F.col("quantity")).alias("lines_total"), F.count(F.lit(1)).alias("line_count")
    )
    return orders.join(sums, orders.id == sums.order_id, "left").select(
        F.col("id").alias("order_id"),
        F.col("total_price").alias("stored_total"),
        F.coalesce("lines_total", F.lit(0)).cast("decimal(28,2)").alias("lines_total"),
        (F.col("total_price") - F.coalesce("lines_total", F.lit(0))).cast("decimal(28,2)").alias("difference"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
    )


def status_change_decisions(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Checked status changes (``clean_status_changes`` rows plus ``ts``) against existing orders.

    Adds ``accepted``, the final ``reason`` and ``final``: the accepted change with
    the highest seq of its order, which sets the order's status.
    """
    known = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("known"))
    d = changes.join(known, "order_id", "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("known").isNull(), F.lit("order_not_found")))
    d = d.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    last = d.filter("accepted").groupBy("order_id").agg(F.max("seq").alias("last_seq"))
    return d.join(last, "order_id", "left").withColumn(
        "final", F.col("accepted") & (F.col("seq") == F.coalesce(F.col("last_seq"), F.lit(-1)))
    ).drop("last_seq", "known")


def apply_status(orders: DataFrame, decisions: DataFrame) -> DataFrame:
    """Next order table: each order with a final change takes its status and ``updated_at = ts``."""
    final = decisions.filter("final").select(
        F.col("order_id").alias("id"), F.col("status").alias("new_status"), F.col("ts").alias("new_ts")
    )
    return orders.join(final, "id", "left").select(
        "id", "user_id", "total_price", F.coalesce("new_status", "status").alias("status"), "created_at",
        F.when(F.col("new_ts").isNotNull(), F.col("new_ts")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def owned_order_documents(requests: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                          images: DataFrame) -> DataFrame:
    """Documents for customers' own order requests (``seq``, ``user_id``, ``order_id``).

    An order that is missing or belongs to another user is ``order_not_found``;
    a null order id is ``invalid_id``.  No buyer fields appear.
    """
    users = orders.sparkSession.createDataFrame([], "id long, phone string, name string")
    docs = documents_for(requests.select("order_id"), orders, users, items, products, images)
    j = requests.select("seq", F.col("user_id").alias("req_user"), "order_id").join(
        docs.withColumnRenamed("found", "exists"), "order_id", "left"
    )
    mine = F.coalesce(F.col("exists") & (F.col("user_id") == F.col("req_user")), F.lit(False))
    reason = F.when(F.col("order_id").isNull(), "invalid_id").when(~mine, "order_not_found")
    j = j.withColumn("reason", reason).withColumn("found", F.col("reason").isNull())
    return j.select(
        "seq", "order_id", "found", "reason",
        *[F.when(F.col("found"), F.col(c)).alias(c) for c in
          ("status", "total_price", "created_at", "lines", "total_items", "total_quantity")],
    )


def apply_status_changes(orders: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Status change requests (api_requests rows) against orders: (next orders, decision per change)."""
    from vitrina.operators.quality import clean_status_changes

    decisions = status_change_decisions(clean_status_changes(changes), orders)
    return apply_status(orders, decisions), decisions
