"""Sales and demand: what was sold when, what sells together, and what carts ask for beyond the stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.positions import block_positions
from vitrina.schemas import ORDER_STATUSES
from vitrina.session import materialize

#: Statuses of orders that count as sales: paid, shipped, delivered.
SOLD = ORDER_STATUSES[1:4]
#: About how many products of one order a task pairs with as many others.
ORDER_TILE = 1_000
#: Related products of equal frequency are ranked in blocks of this many ids.
ID_BLOCK = 4_096


def monthly_sales(order_headers: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue at frozen prices per month, category and brand of today; both null for missing products."""
    sold = order_headers.filter(F.col("status").isin(*SOLD)).select(
        F.col("id").alias("order_id"), F.trunc("created_at", "month").alias("month")
    )
    kinds = products.select(F.col("id").alias("product_id"), F.lower("category").alias("category"), F.lower("brand").alias("brand"))
    lines = order_items.join(sold, "order_id").join(kinds, "product_id", "left")
    # Summed per order first, so that orders are counted without a distinct count over all lines.
    group = ["month", "category", "brand"]
    amount = (F.col("price") * F.col("quantity")).cast("decimal(28,2)")
    per_order = lines.groupBy(*group, "order_id").agg(F.sum("quantity").alias("units"), F.sum(amount).alias("revenue"))
    return per_order.groupBy(*group).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")
    )


def low_stock_demand(carts: DataFrame, products: DataFrame) -> DataFrame:
    """In-stock products that stored carts ask for beyond their stock, with the shortage."""
    asked = carts.filter("quantity > 0").groupBy("product_id").agg(F.count(F.lit(1)).alias("cart_count"), F.sum("quantity").alias("demand"))
    short = products.filter("stock_quantity > 0").withColumnRenamed("id", "product_id").join(asked, "product_id").filter("demand > stock_quantity")
    return short.select(
        "product_id", "brand", "model", "stock_quantity", "cart_count", "demand", (F.col("demand") - F.col("stock_quantity")).alias("shortage")
    )


def related_products(order_items: DataFrame, products: DataFrame, tile: int = ORDER_TILE) -> DataFrame:
    """For every product on sale, the others on sale that were bought in the same orders, most frequent first.

    Pairs are made within an order, tile by tile, so a very large order is spread over
    tasks, and each pair once, for both directions.  A popular product's list is ranked in blocks.
    """
    on_sale = products.filter("stock_quantity > 0").select(F.col("id").alias("product_id"))
    bought = materialize(order_items.join(on_sale, "product_id").select("order_id", "product_id").distinct(), "bought_products")
    tiles = bought.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    dealt = bought.join(tiles.select("order_id", F.ceil(F.col("n") / tile).cast("int").alias("tiles")), "order_id")
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64("product_id"), F.col("tiles")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    left = dealt.select("order_id", F.col("product_id").alias("a"), F.col("tile").alias("i"), every.alias("j"))
    right = dealt.select("order_id", F.col("product_id").alias("b"), F.col("tile").alias("j"), every.alias("i"))
    pairs = left.join(right, ["order_id", "i", "j"]).filter("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
    both = F.explode(F.array(*[F.struct(F.col(x).alias("product_id"), F.col(y).alias("related_id")) for x, y in ("ab", "ba")]))
    related = materialize(pairs.select("orders_together", both.alias("pair")).select("pair.*", "orders_together"), "related_pairs")
    often = F.col("orders_together")
    return block_positions(
        related, ["product_id"], [often.desc(), F.col("related_id")], [-often, F.floor(F.col("related_id") / ID_BLOCK)], descending=False, name="rank"
    ).select("product_id", "related_id", "orders_together", "rank")
