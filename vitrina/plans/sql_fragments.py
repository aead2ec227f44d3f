"""Building blocks of the DuckDB reference SQL that states what each query returns.

These mirror the column rules in ``vitrina.functions`` in plain SQL so that the
reference queries are written independently of the Spark code they check.
"""

BLANK = r"[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]"
ANY = "('all', 'Все категории', 'Все бренды', 'Любой', 'Любая')"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{BLANK}+|{BLANK}+$', '', 'g')"


def utf16_len(x: str) -> str:
    return f"(length({x}) + length(regexp_replace({x}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def canon(x: str) -> str:
    d = f"regexp_replace(COALESCE({x}, ''), '[^0-9+]', '', 'g')"
    return f"(CASE WHEN length({d}) = 11 AND {d} SIMILAR TO '[78].*' THEN '+7' || substr({d}, 2) ELSE {d} END)"


def norm_filter(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN {t} IS NULL OR {t} = '' OR {utf16_len(t)} > 100 OR {t} IN {ANY} THEN NULL ELSE {t} END)"


def lead_digits(x: str) -> str:
    return f"regexp_extract(COALESCE({x}, ''), '^{BLANK}*([+-]?[0-9]+)', 1)"


def page(x: str) -> str:
    d = lead_digits(x)
    return f"(CASE WHEN {d} = '' THEN 1 ELSE CAST(greatest(1, least(10000, CAST({d} AS DOUBLE))) AS INTEGER) END)"


def per_page(x: str, default: int) -> str:
    d = lead_digits(x)
    return f"(CASE WHEN {d} = '' THEN {default} ELSE CAST(greatest(1, least(50, CAST({d} AS DOUBLE))) AS INTEGER) END)"


def pos_id(x: str) -> str:
    v = f"TRY_CAST({lead_digits(x)} AS BIGINT)"
    return f"(CASE WHEN {v} >= 1 THEN {v} END)"


#: Access label of every request (no_session, expired, unknown_user, forbidden, allowed).
ACCESS_CTE = """labels AS (
  SELECT r.seq, CASE WHEN r.user_id IS NULL OR r.issued_at IS NULL THEN 'no_session'
                     WHEN r.ts >= r.issued_at + INTERVAL 2 HOUR THEN 'expired'
                     WHEN u.id IS NULL THEN 'unknown_user'
                     WHEN r.admin_only AND NOT u.is_admin THEN 'forbidden' ELSE 'allowed' END AS label
  FROM api_requests r LEFT JOIN users u ON u.id = r.user_id)"""

GALLERY_CTE = """g AS (
  SELECT product_id, list(struct_pack(url := image_url, is_primary := is_primary, sort_order := sort_order)
                          ORDER BY is_primary DESC, sort_order, image_url) AS images
  FROM product_images GROUP BY product_id)"""

PRIMARY_IMAGE_CTE = """img AS (
  SELECT product_id, arg_min(image_url, sort_order) AS image FROM product_images WHERE is_primary GROUP BY product_id)"""

#: Nested documents of all orders: lines in item id order, buyer, totals.
DOCUMENTS_CTE = PRIMARY_IMAGE_CTE + f""",
lines AS (
  SELECT i.order_id,
         list(struct_pack(item_id := i.id, product_id := i.product_id,
                          name := CASE WHEN p.id IS NULL THEN '' ELSE {trim("concat_ws(' ', p.brand, p.model)")} END,
                          price_at_order := i.price, quantity := i.quantity, subtotal := i.price * i.quantity,
                          image := CASE WHEN p.id IS NOT NULL THEN img.image END, current_stock := p.stock_quantity,
                          is_available := COALESCE(p.stock_quantity > 0, false)) ORDER BY i.id) AS lines,
         count(*) AS total_items, sum(i.quantity) AS total_quantity
  FROM order_items i LEFT JOIN products p ON p.id = i.product_id LEFT JOIN img ON img.product_id = i.product_id
  GROUP BY i.order_id),
docs AS (
  SELECT o.id AS order_id, o.user_id, o.status, o.total_price, o.created_at, o.updated_at,
         u.name AS user_name, u.phone AS user_phone, COALESCE(lines.lines, []) AS lines,
         CAST(COALESCE(lines.total_items, 0) AS BIGINT) AS total_items,
         CAST(COALESCE(lines.total_quantity, 0) AS BIGINT) AS total_quantity
  FROM order_headers o LEFT JOIN users u ON u.id = o.user_id LEFT JOIN lines ON lines.order_id = o.id)"""
