"""Jobs around product search that follow a feed import: the stored index, its answers, and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import catalog, search
from vitrina.plans import jobs
from vitrina.session import materialize, new_run_dir
from vitrina.sources.tables import Shop
from vitrina.sources.writes import write_outputs

SEARCH_ROUTE = "GET /api/search"


def refresh_search_answers(spark: SparkSession, base: str, out: str | None = None, saved: str | None = None) -> DataFrame:
    """After a feed import, save the next search index and answer every logged search from it.

    The index is written to ``out/search_index``.  Where ``saved`` names that of the catalog
    before the import, only the blocks of products that the feed changed are listed anew.
    """
    s = Shop(spark, base)
    out = out or new_run_dir(spark, "search_answers")
    changed = jobs.import_product_feed(spark, s, f"{out}/feed").filter("outcome <> 'rejected'")
    after = s.after(f"{out}/feed", "products", "product_images")
    if saved:
        index = search.updated_index(spark.read.parquet(saved), after.products, changed.select(F.col("product_id").alias("id")))
    else:
        index = search.search_index(after.products)
    index = write_outputs(out, {"search_index": index})["search_index"]
    return answered_searches(after, index)


def answered_searches(s: Shop, index: DataFrame | None = None) -> DataFrame:
    """Every logged search with its top 50 ranked in-stock products and galleries, through a stored index if there is one."""
    hits = search.search_many(s.api_requests.filter(F.col("route") == SEARCH_ROUTE).select("seq", "q"), s.products, index)
    return catalog.with_galleries(hits, s.product_images, "product_id").select("seq", "rank", "product_id", "tier", "images")


def search_alerts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """After a feed import, the products newly on sale that match what each customer once searched for, latest first."""
    s = Shop(spark, base)
    out = out or new_run_dir(spark, "search_alerts")
    outcomes = jobs.import_product_feed(spark, s, f"{out}/feed").filter("outcome <> 'rejected'")
    brought = outcomes.groupBy(F.col("product_id").alias("id")).agg(F.max("seq").alias("feed_seq"))
    on_sale = F.col("stock_quantity") > 0
    arrived = s.after(f"{out}/feed", "products").products.filter(on_sale).join(brought, "id")
    arrived = materialize(arrived.join(s.products.filter(on_sale).select("id"), "id", "left_anti"), "newly_on_sale")
    searches = s.api_requests.filter(F.col("route") == SEARCH_ROUTE).select("user_id", "q")
    known = s.users.select(F.col("id").alias("user_id")).distinct()
    return search.search_alerts(searches.join(known, "user_id", "left_semi"), arrived)
