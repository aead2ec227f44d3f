"""Validation jobs: split raw logs into cleaned rows and rejected rows with the first failing rule.

Each rule list is an ordered ``when`` chain, so the reported reason is the first
rule that fails, exactly as a request validator would throw it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.functions import numbers as num
from vitrina.functions.phones import canonical_phone, signup_phone
from vitrina.functions.text import BLANK, FACETS, clean_text, filter_value, trim_blanks, utf16_length, valid_image_url

#: Most images one product submission may carry (counted before URL filtering).
MAX_IMAGES = 20
#: Most items one guest cart may carry.
MAX_GUEST_ITEMS = 50
#: Letters allowed in a customer name: Latin and Russian in both cases, blanks and hyphens.
NAME_PATTERN = rf"^([a-zA-Zа-яА-ЯёЁ-]|{BLANK})+\z"


def first_failure(*rules: tuple[Column, str]) -> Column:
    """The reason of the first rule whose condition holds, else null."""
    chain = None
    for cond, reason in rules:
        cond = F.coalesce(cond, F.lit(False))
        chain = F.when(cond, F.lit(reason)) if chain is None else chain.when(cond, F.lit(reason))
    return chain


def one_per_seq(df: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows sharing ``seq`` are copies of one command.

    Grouped by seq with any value per column (the copies are identical), which
    aggregates map-side like a plain deduplication.
    """
    others = [c for c in df.columns if c != "seq"]
    return df.groupBy("seq").agg(*[F.any_value(c).alias(c) for c in others]).select(*df.columns)


def _nullable_text(c: Column) -> Column:
    return F.when(c != "", c)


def cleaned_feed(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Product feed rows (one per seq unless ``dedupe`` is off) with cleaned fields and ``reason``.

    Text is cleaned twice, as the submission is validated once on arrival and
    again when stored.
    """
    f = one_per_seq(feed) if dedupe else feed
    texts = ("brand", "model", "category", "color", "memory", "description")
    images = F.coalesce(F.col("images"), F.array().cast("array<string>"))
    f = f.select(
        "seq", "ts", "target_id", *[clean_text(F.col(c)).alias(f"__{c}") for c in texts],
        num.leading_decimal_price(F.col("price")).alias("price"), num.leading_int(F.col("stock_quantity")).alias("__stock"),
        images.alias("__images"),
    )
    f = f.select(
        "seq", "ts", "target_id", *[clean_text(F.col(f"__{c}")).alias(c) for c in texts], "price", "__stock", "__images",
        F.transform(F.filter(F.col("__images"), valid_image_url), trim_blanks).alias("image_urls"),
    )
    stock = F.col("__stock")
    reason = first_failure(
        (F.coalesce(F.col("brand"), F.lit("")) == "", "brand_required"),
        (F.coalesce(F.col("model"), F.lit("")) == "", "model_required"),
        (F.coalesce(F.col("category"), F.lit("")) == "", "category_required"),
        (F.col("price").isNull() | (F.col("price") <= 0), "invalid_price"),
        (stock.isNull() | (stock < 0) | stock.try_cast("int").isNull(), "invalid_stock"),
        (F.size("__images") > MAX_IMAGES, "too_many_images"),
        ((F.size("__images") > 0) & (F.size("image_urls") == 0), "no_valid_images"),
    )
    return f.select(
        "seq", "ts", "target_id", reason.alias("reason"), "brand", "model", "category",
        _nullable_text(F.col("color")).alias("color"), _nullable_text(F.col("memory")).alias("memory"),
        _nullable_text(F.col("description")).alias("description"),
        "price", stock.try_cast("int").alias("stock_quantity"), "image_urls",
    )


FEED_FIELDS = ("brand", "model", "category", "color", "memory", "description", "price", "stock_quantity", "image_urls")


def clean_product_feed(feed: DataFrame) -> DataFrame:
    """One row per seq: accepted, reason and the cleaned fields (null when rejected)."""
    c = cleaned_feed(feed)
    ok = F.col("reason").isNull()
    return c.select("seq", ok.alias("accepted"), "reason", *[F.when(ok, F.col(x)).alias(x) for x in FEED_FIELDS])


#: Routes whose requests carry catalog filters, pages, and a path id.
FILTER_ROUTES = ("GET /catalog", "GET /catalog/filters")
PAGED_ROUTES = ("GET /catalog", "GET /orders", "GET /admin/orders/all", "GET /user/orders")
HISTORY_ROUTE = "GET /user/orders"


def clean_browse_requests(requests: DataFrame) -> DataFrame:
    """Normalised filters, page arguments and path id of every logged request."""
    route = F.col("route")
    filtered = route.isin(*FILTER_ROUTES)
    paged = route.isin(*PAGED_ROUTES)
    has_id = route.contains(":id")
    size = F.when(route == HISTORY_ROUTE, num.per_page(F.col("per_page"), 10)).otherwise(num.per_page(F.col("per_page")))
    target = num.positive_id(F.col("target_id"))
    return requests.select(
        "seq",
        *[F.when(filtered, filter_value(F.col(f))).alias(f) for f in FACETS],
        F.when(paged, num.page(F.col("page"))).alias("page"),
        F.when(paged, size).alias("per_page"),
        F.when(has_id, target).alias("target_id"),
        F.when(has_id, target.isNotNull()).alias("id_valid"),
    )


def kept_item(item: Column) -> Column:
    """A guest-cart item survives when its product id is at least 1 and its quantity a whole 1..99."""
    return F.coalesce(item["product_id"] >= 1, F.lit(False)) & num.whole_in_range(num.form_number(item["quantity"]), 1, 99)


def cart_command_checks(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """Cart commands (one per seq unless ``dedupe`` is off) with parsed ``qty``, ``items_kept``, ``valid``, ``reason``.

    Each text is parsed once in its own projection and the rules then read plain
    columns, so no regular expression is evaluated twice for a row.
    """
    e = one_per_seq(events) if dedupe else events
    empty_items = F.array().cast(schemas.CART_EVENTS["items"].dataType)
    e = e.select("*", trim_blanks(F.col("quantity")).alias("__qt"), F.coalesce(F.col("items"), empty_items).alias("__items"))
    e = e.select(
        "*",
        F.when(F.col("__qt") == "", F.lit(0.0)).when(F.col("__qt").rlike(num.NUMBER_PATTERN), F.col("__qt").try_cast("double"))
        .alias("__num"),
        F.size(F.filter(F.col("__items"), kept_item)).alias("__kept"),
    )
    e = e.select("*", F.when(F.col("__num").isNull() | (F.col("__num") == 0), F.lit(1.0)).otherwise(F.col("__num")).alias("__addq"))
    op = F.col("op")
    bad_product = F.col("product_id").isNull() | (F.col("product_id") < 1)
    reason = (
        F.when((op == "add") & bad_product, "invalid_product_id")
        .when((op == "add") & ~num.whole_in_range(F.col("__addq"), 1, 99), "invalid_quantity")
        .when((op == "set") & bad_product, "invalid_product_id")
        .when((op == "set") & ~num.whole_in_range(F.col("__num"), 0, 99), "invalid_quantity")
        .when((op == "remove") & bad_product, "invalid_product_id")
        .when((op == "sync") & (F.size("__items") > MAX_GUEST_ITEMS), "too_many_items")
        .when(~op.isin("add", "set", "remove", "clear", "checkout", "sync"), "unknown_op")
    )
    e = e.select("*", reason.alias("reason_"))
    ok = F.col("reason_").isNull()
    qty = F.when(ok & (op == "add"), F.col("__addq")).when(ok & (op == "set"), F.col("__num")).cast("int")
    return e.select(
        "seq", "ts", "user_id", "op", "product_id", "items", qty.alias("qty"),
        F.when(op == "sync", F.col("__kept")).cast("int").alias("items_kept"),
        ok.alias("valid"), F.col("reason_").alias("reason"),
    )


def clean_cart_commands(events: DataFrame) -> DataFrame:
    """Range, size and presence checks on every cart command, with parsed quantities."""
    return cart_command_checks(events).select(
        "seq", "user_id", "op", "product_id", F.col("qty").alias("quantity"), "items_kept", "valid", "reason"
    )


STATUS_ROUTE = "PUT /orders/:id/status"


def clean_status_changes(requests: DataFrame) -> DataFrame:
    """Order id and status checks of every logged status change."""
    r = requests.filter(F.col("route") == STATUS_ROUTE)
    order_id = num.positive_id(F.col("target_id"))
    status = trim_blanks(F.col("status"))
    reason = first_failure(
        (order_id.isNull(), "invalid_id"),
        (F.col("status").isNull() | ~status.isin(*schemas.ORDER_STATUSES), "invalid_status"),
    )
    ok = reason.isNull()
    return r.select(
        "seq", "ts", order_id.alias("order_id"), F.when(ok, status).alias("status"), ok.alias("valid"),
        reason.alias("reason"),
    )


def signup_checks(signups: DataFrame, dedupe: bool = True) -> DataFrame:
    """Sign-ups (one per seq unless ``dedupe`` is off) with separator-free ``phone_ok``, trimmed ``name_ok``, ``reason``."""
    s = one_per_seq(signups) if dedupe else signups
    s = s.select("seq", "ts", "password_length", signup_phone(F.col("phone")).alias("phone_ok"),
                 trim_blanks(F.col("name")).alias("name_ok"), F.col("name").isNull().alias("__no_name"))
    name = F.col("name_ok")
    s = s.select("*", utf16_length(name).alias("__len"), name.rlike(NAME_PATTERN).alias("__letters"))
    name_bad = (
        F.col("__no_name") | (F.col("__len") < 2) | (F.col("__len") > 50) | name.contains("<") | name.contains(">")
        | ~F.col("__letters")
    )
    pw = F.col("password_length")
    reason = first_failure(
        (F.col("phone_ok").isNull(), "invalid_phone"),
        (name_bad, "invalid_name"),
        (pw.isNull() | (pw < 6) | (pw > 128), "invalid_password"),
    )
    return s.select("seq", "ts", "phone_ok", "name_ok", reason.alias("reason"))


def clean_signups(signups: DataFrame) -> DataFrame:
    """Phone, name and password-length rules of every sign-up."""
    c = signup_checks(signups)
    ok = F.col("reason").isNull()
    return c.select(
        "seq", F.when(ok, F.col("phone_ok")).alias("phone"), F.when(ok, F.col("name_ok")).alias("name"),
        ok.alias("valid"), "reason",
    )


def clean_login_records(attempts: DataFrame) -> DataFrame:
    """Presence check and canonical phone of every login attempt."""
    a = one_per_seq(attempts)
    ok = F.col("phone").isNotNull() & (F.col("phone") != "")
    return a.select(
        "seq", F.when(ok, canonical_phone(F.col("phone"))).alias("phone"), ok.alias("valid"),
        F.when(~ok, F.lit("phone_required")).alias("reason"),
    )


def clean_commands(commands: DataFrame, kind: str) -> DataFrame:
    """Checks of a command log: ``kind`` 'cart' for cart_events rows, 'status' for status-change requests."""
    if kind == "cart":
        return clean_cart_commands(commands)
    if kind == "status":
        return clean_status_changes(commands)
    raise ValueError(f"unknown command kind {kind!r}")


def clean_customer_records(records: DataFrame, kind: str) -> DataFrame:
    """Checks of customer records: ``kind`` 'signup' for sign-ups, 'login' for login attempts."""
    if kind == "signup":
        return clean_signups(records)
    if kind == "login":
        return clean_login_records(records)
    raise ValueError(f"unknown record kind {kind!r}")
