"""Sales and demand reports over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import sales, visits
from vitrina.sources.tables import Shop


def monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Orders, units and revenue per month, category and brand."""
    s = Shop(spark, base)
    return sales.monthly_sales(s.order_headers, s.order_items, s.products)


MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, lower(p.category) AS category, lower(p.brand) AS brand,
       count(DISTINCT o.id) AS orders, CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(i.price * i.quantity) AS DECIMAL(28,2)) AS revenue
FROM order_items i JOIN order_headers o ON o.id = i.order_id LEFT JOIN products p ON p.id = i.product_id
WHERE o.status IN ('Оплачен', 'Отправлен', 'Доставлен') GROUP BY ALL
"""


def low_stock_demand(spark: SparkSession, base: str) -> DataFrame:
    """In-stock products that stored carts ask for in larger quantity than the stock holds."""
    s = Shop(spark, base)
    return sales.low_stock_demand(s.user_carts, s.products)


LOW_STOCK_DEMAND_SQL = """
SELECT p.id AS product_id, p.brand, p.model, p.stock_quantity, count(*) AS cart_count, CAST(sum(c.quantity) AS BIGINT) AS demand,
       CAST(sum(c.quantity) - p.stock_quantity AS BIGINT) AS shortage
FROM products p JOIN user_carts c ON c.product_id = p.id AND c.quantity > 0
WHERE p.stock_quantity > 0 GROUP BY p.id, p.brand, p.model, p.stock_quantity HAVING sum(c.quantity) > p.stock_quantity
"""


def related_products(spark: SparkSession, base: str) -> DataFrame:
    """For every product on sale, the others on sale that were bought in the same orders, most frequent first."""
    s = Shop(spark, base)
    return sales.related_products(s.order_items, s.products)


RELATED_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IN (SELECT id FROM products WHERE stock_quantity > 0)),
n AS (SELECT x.product_id, y.product_id AS related_id, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, related_id) AS INTEGER) AS rank FROM n
"""


def customer_visits(spark: SparkSession, base: str) -> DataFrame:
    """Every visit of every customer: when it was and how many products it viewed, put in the cart and checked out."""
    s = Shop(spark, base)
    return visits.customer_visits(s.api_requests, s.cart_events)


CUSTOMER_VISITS_SQL = """
WITH a AS (SELECT user_id, ts, route, NULL AS op FROM api_requests WHERE user_id IS NOT NULL
           UNION ALL SELECT user_id, ts, NULL, op FROM (SELECT DISTINCT seq, user_id, ts, op FROM cart_events)),
g AS (SELECT *, CAST(COALESCE(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 2 HOUR, true) AS INTEGER) AS opens FROM a),
v AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM g)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS actions, count(*) FILTER (WHERE route = 'GET /catalog/:id') AS product_views,
       count(*) FILTER (WHERE op = 'add') AS cart_adds, count(*) FILTER (WHERE op = 'checkout') AS checkouts
FROM v GROUP BY user_id, visit
"""
