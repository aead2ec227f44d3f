"""Data audits over the shop tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.operators.quality import one_per_seq


def dangling_product_references(
    products: DataFrame, images: DataFrame, offers: DataFrame, carts: DataFrame, items: DataFrame, events: DataFrame
) -> DataFrame:
    """Per referencing table: rows with a product id, those naming a missing product, and distinct such ids."""
    refs = [
        images.select(F.lit("product_images").alias("source"), "product_id"),
        offers.select(F.lit("best_offers").alias("source"), "product_id"),
        carts.select(F.lit("user_carts").alias("source"), "product_id"),
        items.select(F.lit("order_items").alias("source"), "product_id"),
        one_per_seq(events.select("seq", "product_id")).select(F.lit("cart_events").alias("source"), "product_id"),
    ]
    all_refs = reduce(DataFrame.unionByName, refs).filter(F.col("product_id").isNotNull())
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("known"))
    j = all_refs.join(known, "product_id", "left")
    missing = F.col("known").isNull()
    return j.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).cast("bigint").alias("dangling_rows"),
        F.count_distinct(F.when(missing, F.col("product_id"))).alias("dangling_products"),
    )


def quarantine_split(name: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split one state table into (clean rows, rejected rows as table_name, reason, row JSON).

    A row is rejected when a required column is null (reason ``missing_<column>``)
    or when its key occurs in more than one row (``duplicate_key``; every such row).
    """
    key, required = schemas.STATE_TABLES[name]
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1).drop("__n")
    flagged = df.join(dup.withColumn("__dup", F.lit(True)), list(key), "left")
    reason = None
    for c in required:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"missing_{c}")) if reason is None else reason.when(cond, F.lit(f"missing_{c}"))
    reason = reason.when(F.col("__dup").isNotNull(), F.lit("duplicate_key"))
    tagged = flagged.withColumn("__reason", reason)
    clean = tagged.filter(F.col("__reason").isNull()).select(*df.columns)
    rejected = tagged.filter(F.col("__reason").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col("__reason").alias("reason"), F.to_json(F.struct(*df.columns)).alias("row")
    )
    return clean, rejected
