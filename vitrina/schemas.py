"""Declared schemas of the shop tables and logs."""

from pyspark.sql import types as T

_L, _I, _S, _B, _D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DoubleType()
_TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(18, 2)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


PRODUCTS = _struct(
    ("id", _L, False), ("price", MONEY, False), ("stock_quantity", _I, False), ("model", _S, False),
    ("color", _S, True), ("memory", _S, True), ("category", _S, False), ("description", _S, True),
    ("brand", _S, False),
)
PRODUCT_IMAGES = _struct(
    ("product_id", _L, False), ("image_url", _S, False), ("sort_order", _I, False), ("is_primary", _B, False),
)
BEST_OFFERS = _struct(("position", _I, False), ("product_id", _L, True))
USERS = _struct(
    ("id", _L, False), ("phone", _S, False), ("name", _S, False), ("is_admin", _B, False), ("created_at", _TS, False),
)
USER_CARTS = _struct(
    ("user_id", _L, False), ("product_id", _L, False), ("quantity", _I, False),
    ("created_at", _TS, False), ("updated_at", _TS, False),
)
ORDER_HEADERS = _struct(
    ("id", _L, False), ("user_id", _L, False), ("total_price", TOTAL, False), ("status", _S, False),
    ("created_at", _TS, False), ("updated_at", _TS, True),
)
ORDER_ITEMS = _struct(
    ("id", _L, False), ("order_id", _L, False), ("product_id", _L, False), ("price", MONEY, False),
    ("quantity", _I, False),
)
GUEST_ITEM = _struct(("product_id", _L, True), ("quantity", _S, True))
CART_EVENTS = _struct(
    ("seq", _L, False), ("ts", _TS, False), ("user_id", _L, False), ("op", _S, False),
    ("product_id", _L, True), ("quantity", _S, True), ("items", T.ArrayType(GUEST_ITEM, True), True),
)
LOGIN_ATTEMPTS = _struct(
    ("seq", _L, False), ("ts_ms", _L, False), ("phone", _S, False), ("password_ok", _B, False),
    ("bot_score", _D, True),
)
PRODUCT_FEED = _struct(
    ("seq", _L, False), ("ts", _TS, False), ("target_id", _S, True), ("brand", _S, True), ("model", _S, True),
    ("category", _S, True), ("color", _S, True), ("memory", _S, True), ("price", _S, True),
    ("stock_quantity", _S, True), ("description", _S, True), ("images", T.ArrayType(_S, True), True),
)
SIGNUPS = _struct(
    ("seq", _L, False), ("ts", _TS, False), ("phone", _S, True), ("name", _S, True), ("password_length", _I, True),
)
API_REQUESTS = _struct(
    ("seq", _L, False), ("ts", _TS, False), ("route", _S, False), ("user_id", _L, True), ("issued_at", _TS, True),
    ("admin_only", _B, False), ("category", _S, True), ("brand", _S, True), ("model", _S, True),
    ("color", _S, True), ("memory", _S, True), ("page", _S, True), ("per_page", _S, True), ("q", _S, True),
    ("target_id", _S, True), ("status", _S, True), ("slot_ids", T.ArrayType(_L, True), True),
)

#: Every table of the shop with its declared schema.
TABLES = {
    "products": PRODUCTS,
    "product_images": PRODUCT_IMAGES,
    "best_offers": BEST_OFFERS,
    "users": USERS,
    "user_carts": USER_CARTS,
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "cart_events": CART_EVENTS,
    "login_attempts": LOGIN_ATTEMPTS,
    "product_feed": PRODUCT_FEED,
    "signups": SIGNUPS,
    "api_requests": API_REQUESTS,
}

#: The seven state tables, their keys and the columns that must be present.
STATE_TABLES = {
    "products": (("id",), ("id", "price", "stock_quantity", "model", "category", "brand")),
    "product_images": (("product_id", "sort_order"), ("product_id", "image_url", "sort_order", "is_primary")),
    "best_offers": (("position",), ("position",)),
    "users": (("id",), ("id", "phone", "name", "is_admin", "created_at")),
    "user_carts": (("user_id", "product_id"), ("user_id", "product_id", "quantity", "created_at", "updated_at")),
    "order_headers": (("id",), ("id", "user_id", "total_price", "status", "created_at")),
    "order_items": (("id",), ("id", "order_id", "product_id", "price", "quantity")),
}

#: Order statuses, exactly as stored: awaiting payment, paid, shipped, delivered, cancelled.
ORDER_STATUSES = ("Ожидает оплаты", "Оплачен", "Отправлен", "Доставлен", "Отменён")
#: The status a new order starts in (awaiting payment).
INITIAL_STATUS = ORDER_STATUSES[0]
