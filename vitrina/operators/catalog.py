"""Catalog: facet filters, galleries, pages, facet counts, product lookups and featured slots.

Request-table forms answer many requests in one job.  Requests are reduced to
their distinct filter sets first; each filter set is matched to products with one
equi-join per combination of active facets (only the combinations that occur),
so no join is a cross join and every product is matched at most once per
combination.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.positions import block_positions
from vitrina.functions.text import FACETS, filter_value
from vitrina.session import materialize

IMAGE = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("is_primary", T.BooleanType()),
    T.StructField("sort_order", T.IntegerType()),
])
GALLERY = T.ArrayType(IMAGE)
PRODUCT_COLUMNS = ("id", "price", "stock_quantity", "model", "color", "memory", "category", "description", "brand")
#: Output name of each facet list.
FACET_LABELS = {"category": "category", "brand": "brand", "model": "model", "color": "colors", "memory": "memory"}
#: Ranking block of catalog listings: ids are unique, so a block holds at most this many products.
ID_BLOCK = 4096
#: Up to this many filter sets are sent to the products; more of them are shuffled together with these.
BROADCAST_SETS = 500_000
#: Facet values that are kept in one row while they are dealt out to requests.
VALUE_BLOCK = 1000
#: About how many requests one copy of a filter set's facet values answers, so that common sets keep several tasks busy.
ASKED_PER_COPY = 500
#: Key of the filter set without any active facet.
NO_FILTER_KEY = "{}"
#: Memory sizes sort by their leading integer (0 when there is none), like a numeric cast of the text.
_MEMORY_NUMBER = r"^[\t\n\x{0B}\f\r ]*([+-]?[0-9]+)"


def lower_key(name: str) -> str:
    return f"lc_{name}"


def in_stock(products: DataFrame) -> DataFrame:
    return products.filter(F.col("stock_quantity") > 0)


def normalize_filters(requests: DataFrame) -> DataFrame:
    """Replace the five raw facet columns by their normalised filters (null = no filter)."""
    return requests.select(
        *[c for c in requests.columns if c not in FACETS], *[filter_value(F.col(f)).alias(f) for f in FACETS]
    )


def _filter_set_columns(df: DataFrame) -> DataFrame:
    """Add lower-cased filters, a non-null key for the filter set and its mask of active facets."""
    df = df.select("*", *[F.lower(F.col(f)).alias(lower_key(f)) for f in FACETS])
    key = _set_key()
    mask = reduce(lambda a, b: a + b, [F.when(F.col(lower_key(f)).isNotNull(), 1 << i).otherwise(0) for i, f in enumerate(FACETS)])
    return df.withColumn("fs_key", key).withColumn("fs_mask", mask)


def _facet_keys(products: DataFrame) -> DataFrame:
    return products.select("*", *[F.lower(F.col(f)).alias(lower_key(f)) for f in FACETS])


def _set_key(active: set[str] | None = None) -> Column:
    """JSON key of a filter set from ``lc_*`` columns; facets outside ``active`` are left out."""
    return F.to_json(F.struct(*[
        (F.col(lower_key(f)) if active is None or f in active else F.lit(None).cast("string")).alias(f) for f in FACETS
    ]))


def match_filter_sets(sets: DataFrame, items: DataFrame, payload: list[str]) -> DataFrame:
    """Pair each distinct filter set (``fs_key``, ``fs_mask``, ``lc_*``) with every item it selects.

    ``items`` carries ``lc_*`` facet columns.  Each item is projected once per
    combination of active facets that occurs among the sets, onto the key a set
    of that combination would have, and matched in a single equi-join on
    (mask, key); beyond ``BROADCAST_SETS`` hot keys are left to adaptive skew-join splitting.  The set
    without any active facet (one key) reaches every item through a one-row
    broadcast instead of a shuffle on that single key.
    """
    counts = {r["fs_mask"]: r["count"] for r in sets.groupBy("fs_mask").count().collect()}
    masks = sorted(counts)
    keep = [c for c in payload if c in sets.columns]
    parts = []
    active_masks = [m for m in masks if m]
    if active_masks:
        proj = []
        for m in active_masks:
            active = {f for i, f in enumerate(FACETS) if m & (1 << i)}
            complete = reduce(and_, [F.col(lower_key(f)).isNotNull() for f in active])
            proj.append(F.struct(F.lit(m).alias("fs_mask"), _set_key(active).alias("fs_key"), complete.alias("ok")))
        projected = (
            items.select("*", F.explode(F.array(*proj)).alias("pj"))
            .filter(F.col("pj.ok"))
            .select(*items.columns, F.col("pj.fs_mask").alias("fs_mask"), F.col("pj.fs_key").alias("fs_key"))
        )
        right = sets.filter(F.col("fs_mask") != 0).select("fs_mask", "fs_key", *keep)
        # Items are projected many times over, so they are better not shuffled before most projections have gone.
        right = F.broadcast(right) if sum(counts.values()) <= BROADCAST_SETS else right
        parts.append(projected.join(right, ["fs_mask", "fs_key"]).drop("fs_mask"))
    if 0 in masks:
        # Only the empty filter set has mask 0, so this side holds one key (per payload value).
        empty = sets.filter(F.col("fs_mask") == 0).select("fs_key", *keep)
        parts.append(items.withColumn("fs_key", F.lit(NO_FILTER_KEY)).join(F.broadcast(empty), "fs_key"))
    if not parts:
        return items.limit(0).select("*", F.lit(None).cast("string").alias("fs_key"), *[F.lit(None).alias(c) for c in keep])
    cols = parts[0].columns
    return reduce(lambda a, b: a.unionByName(b.select(*cols)), parts)


def filter_products(products: DataFrame, **filters: str | None) -> DataFrame:
    """In-stock products equal to every active filter, case-insensitively (accents stay distinct)."""
    cond = [F.col("stock_quantity") > 0]
    for f in FACETS:
        if filters.get(f) is not None:
            # Constant-folded by the optimizer: an ignored filter becomes ``true``.
            value = filter_value(F.lit(filters[f]))
            cond.append(value.isNull() | (F.lower(F.col(f)) == F.lower(value)))
    return products.filter(reduce(and_, cond)).select(*PRODUCT_COLUMNS)


def product_galleries(images: DataFrame) -> DataFrame:
    """Per product id in the image table: all its images, primary first, then sort_order, then URL."""
    keyed = F.struct(
        (~F.col("is_primary")).alias("k1"), F.col("sort_order").alias("k2"), F.col("image_url").alias("k3"),
        F.col("is_primary").alias("p"),
    )
    return images.groupBy("product_id").agg(
        F.transform(
            F.array_sort(F.collect_list(keyed)),
            lambda x: F.struct(x["k3"].alias("url"), x["p"].alias("is_primary"), x["k2"].alias("sort_order")),
        ).alias("images")
    )


def with_galleries(rows: DataFrame, images: DataFrame, id_col: str = "id") -> DataFrame:
    """Attach ``images`` (empty when none) to rows, aggregating only the galleries those rows need."""
    wanted = rows.select(F.col(id_col).alias("product_id")).distinct()
    g = product_galleries(images.join(wanted, "product_id", "left_semi"))
    out = rows.join(g, rows[id_col] == g.product_id, "left").drop(g.product_id)
    return out.withColumn("images", F.coalesce(F.col("images"), F.array().cast(GALLERY)))


def catalog_page(products: DataFrame, images: DataFrame, page: int, per_page: int, **filters) -> DataFrame:
    """One page of the filtered listing by id descending; each product with its gallery."""
    rows = filter_products(products, **filters).orderBy(F.col("id").desc()).offset((page - 1) * per_page).limit(per_page)
    rows = rows.withColumn("position", F.row_number().over(Window.orderBy(F.col("id").desc())).cast("int"))
    return with_galleries(rows, images).select("position", *PRODUCT_COLUMNS, "images")


def page_info(products: DataFrame, page: int, per_page: int, **filters) -> DataFrame:
    """Clamped page arguments, listing size, page count and navigation flags."""
    total = filter_products(products, **filters).agg(F.count(F.lit(1)).alias("total"))
    pages = F.when(F.col("total") == 0, F.lit(0)).otherwise(F.ceil(F.col("total") / per_page)).cast("int")
    return total.select(
        F.lit(page).alias("page"), F.lit(per_page).alias("per_page"), F.col("total").cast("bigint"),
        pages.alias("pages"), (F.lit(page) < pages).alias("has_next"), F.lit(page > 1).alias("has_prev"),
    )


def facet_summary(products: DataFrame) -> DataFrame:
    """In-stock product counts per combination of the five lower-cased facet values."""
    return in_stock(products).groupBy(*[F.lower(F.col(f)).alias(f) for f in FACETS]).agg(
        F.count(F.lit(1)).alias("product_count")
    )


def _summary_with_display(products: DataFrame) -> DataFrame:
    """Facet summary keyed by lower-cased values, keeping each facet's smallest original spelling."""
    return (
        _facet_keys(in_stock(products))
        .groupBy(*[lower_key(f) for f in FACETS])
        .agg(F.count(F.lit(1)).alias("n"), *[F.min(f).alias(f"min_{f}") for f in FACETS])
    )


#: Characters of a value that form its ranking block (a prefix keeps the sort order).
RANK_PREFIX = 2


def _facet_rank(df: DataFrame, by: list[str]) -> DataFrame:
    """Rank values within (filter set, facet): memory by leading number, then lower-cased value.

    Ranked in blocks of (number, value prefix), so a facet with very many values
    (models under no filter) is not sorted in one task.
    """
    memory_number = F.coalesce(F.regexp_extract(F.col("value"), _MEMORY_NUMBER, 1).try_cast("bigint"), F.lit(0))
    df = df.withColumn("__k", F.when(F.col("facet") == "memory", memory_number).otherwise(F.lit(0)))
    blocks = [F.col("__k"), F.substring("lc_value", 1, RANK_PREFIX)]
    ranked = block_positions(df, [*by, "facet"], [F.col("__k"), F.col("lc_value")], blocks, descending=False, name="rank")
    return ranked.drop("__k")


def changed_summary(summary: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """A saved ``facet_summary`` after some products changed: ``before`` holds them as they were, ``after`` as they are.

    Only these products are counted; new ones appear in ``after`` alone.
    """
    gone = facet_summary(before).withColumn("product_count", -F.col("product_count"))
    every = summary.unionByName(gone).unionByName(facet_summary(after))
    return every.groupBy(*FACETS).agg(F.sum("product_count").alias("product_count")).filter("product_count > 0")


def facet_counts_from(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """``facet_counts_for`` from a saved ``facet_summary``, without the products; values are in lower case."""
    columns = [F.col(f).alias(lower_key(f)) for f in FACETS] + [F.col(f).alias(f"min_{f}") for f in FACETS]
    return _facet_counts(requests, summary.select(*columns, F.col("product_count").alias("n")))


def facet_counts_for(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Facet values and counts left under every other active filter, for every request (``seq``)."""
    return _facet_counts(requests, _summary_with_display(products))


def _facet_counts(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """Facet values and counts for every request, from product counts per combination of facet values.

    Each filter set's five leave-one-out sets are deduplicated and matched against
    the facet summary (one row per distinct facet combination), not the products.
    """
    req = _filter_set_columns(normalize_filters(requests))
    loo = req.select(
        "seq",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("facet"), *[
                (F.lit(None).cast("string") if g == f else F.col(lower_key(g))).alias(g) for g in FACETS
            ]) for f in FACETS
        ])).alias("l"),
    ).select("seq", "l.*")
    loo = materialize(_filter_set_columns(loo).drop(*FACETS), "facet_leave_one_out")
    loo_sets = loo.select("fs_key", "fs_mask", "facet", *[lower_key(f) for f in FACETS]).distinct()
    matched = match_filter_sets(loo_sets, summary, ["facet"])
    value_lc = F.coalesce(*[F.when(F.col("facet") == f, F.col(lower_key(f))) for f in FACETS])
    value_min = F.coalesce(*[F.when(F.col("facet") == f, F.col(f"min_{f}")) for f in FACETS])
    counted = (
        matched.select("fs_key", "facet", value_lc.alias("lc_value"), value_min.alias("value"), "n")
        .filter(F.col("lc_value").isNotNull() & (F.col("lc_value") != ""))
        .groupBy("fs_key", "facet", "lc_value")
        .agg(F.sum("n").alias("product_count"), F.min("value").alias("value"))
    )
    # Written once: ranking reads the counts in two branches that prune columns differently.
    ranked = _facet_rank(materialize(counted, "facet_value_counts"), ["fs_key"])
    # A request has thousands of values, so they travel as lists and become rows in its own task.
    listed = ranked.groupBy("fs_key", "facet", F.floor(F.col("rank") / VALUE_BLOCK).alias("part")).agg(
        F.collect_list(F.struct("value", "product_count", "rank")).alias("list")
    )
    often = loo.groupBy("fs_key", "facet").agg(F.floor(F.count(F.lit(1)) / ASKED_PER_COPY).cast("int").alias("more")).filter("more > 0")
    often = F.broadcast(materialize(often, "facet_common_sets"))
    more = F.coalesce("more", F.lit(0))
    listed = listed.join(often, ["fs_key", "facet"], "left").withColumn("copy", F.explode(F.sequence(F.lit(0), more))).drop("more")
    asked = loo.join(often, ["fs_key", "facet"], "left").select(
        "seq", "fs_key", "facet", F.pmod(F.xxhash64("seq"), more + 1).cast("int").alias("copy")
    )
    # Few bytes become many rows: a stated number of tasks keeps Spark from joining them into a few.
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    answers = asked.repartition(tasks, "fs_key", "facet", "copy").join(listed.hint("merge"), ["fs_key", "facet", "copy"])
    labels = F.create_map(*[x for f in FACETS for x in (F.lit(f), F.lit(FACET_LABELS[f]))])
    return answers.select("seq", labels[F.col("facet")].alias("facet"), F.explode("list").alias("v")).select(
        "seq", "facet", "v.value", F.col("v.product_count").cast("bigint").alias("product_count"), "v.rank"
    )


def single_request(spark, **params) -> DataFrame:
    """A one-row request table (``seq`` 1) holding raw filter and page arguments."""
    cols = (*FACETS, "page", "per_page")
    schema = T.StructType([T.StructField("seq", T.LongType())] + [T.StructField(c, T.StringType()) for c in cols])
    return spark.createDataFrame([(1, *[params.get(c) for c in cols])], schema)


def facet_counts(spark, products: DataFrame, **filters) -> DataFrame:
    """For one filter set: facet values left under the other filters, with counts and display rank."""
    return facet_counts_for(single_request(spark, **filters), products).drop("seq")


def facet_options(spark, products: DataFrame, **filters) -> DataFrame:
    """For one filter set: the five option lists in rank order, empty when a facet has no values."""
    counts = facet_counts(spark, products, **filters)
    lists = counts.groupBy("facet").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "value"))), lambda x: x["value"]).alias("vals")
    )
    one = lists.agg(F.map_from_entries(F.collect_list(F.struct("facet", "vals"))).alias("m"))
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return one.select(*[F.coalesce(F.col("m")[lab], empty).alias(lab) for lab in FACET_LABELS.values()])


def listing_places(requests: DataFrame, products: DataFrame) -> DataFrame:
    """For each distinct filter set of the requests: its in-stock products with ``place`` by id descending."""
    req = materialize(_filter_set_columns(normalize_filters(requests)), "catalog_requests")
    sets = req.select("fs_key", "fs_mask", *[lower_key(f) for f in FACETS]).distinct()
    items = _facet_keys(in_stock(products)).select("id", "price", *[lower_key(f) for f in FACETS])
    matched = match_filter_sets(sets, items, []).select("fs_key", "id", "price")
    block = F.floor(F.col("id") / ID_BLOCK).cast("bigint")
    return req, block_positions(matched, ["fs_key"], [F.col("id").desc()], block, descending=True, name="place")


def product_details(ids: DataFrame, products: DataFrame, images: DataFrame) -> DataFrame:
    """One row per requested id (column ``id``): the in-stock product with gallery, or ``found`` false."""
    wanted = ids.select("id").filter(F.col("id").isNotNull()).distinct()
    hit = in_stock(products).join(wanted, "id", "left_semi").withColumn("found", F.lit(True))
    hit = with_galleries(hit, images)
    out = wanted.join(hit, "id", "left").withColumn("found", F.coalesce("found", F.lit(False)))
    return out.select(*PRODUCT_COLUMNS, "found", "images")


def featured_slots(offers: DataFrame, products: DataFrame, images: DataFrame) -> DataFrame:
    """Slots by position with product fields and image URLs; dangling and empty slots are kept."""
    slots = F.broadcast(offers)
    prods = products.join(slots.select(F.col("product_id").alias("id")), "id", "left_semi")
    prods = with_galleries(prods, images).select(
        F.col("id").alias("product_id"), "price", "model", "brand", "color", "memory",
        F.transform("images", lambda x: x["url"]).alias("image_urls"), F.lit(True).alias("found"),
    )
    return slots.join(prods, "product_id", "left").select(
        "position", "product_id", F.coalesce("found", F.lit(False)).alias("found"), "price", "model", "brand", "color",
        "memory", "image_urls",
    )


def assign_slots(offers: DataFrame, product_ids: Column) -> DataFrame:
    """Overwrite slots 1..4 from an array column of ids; fewer than four entries leave the slots unchanged."""
    chosen = F.when(F.size(product_ids) >= 4, product_ids)
    return offers.select(
        "position",
        F.when(chosen.isNotNull() & F.col("position").between(1, 4), chosen[F.col("position") - 1])
        .otherwise(F.col("product_id"))
        .cast("bigint")
        .alias("product_id"),
    )


def page_meta(listing: DataFrame, page: int, per_page: int, by: list[str] | None = None) -> DataFrame:
    """Page metadata of any listing, per group of ``by`` (one row overall when empty).

    ``page`` and ``per_page`` are already clamped.  total is the group's row count
    (counted map-side); pages = ceil(total / per_page), 0 for an empty listing;
    has_next = page < pages; has_prev = page > 1, even past the end.
    """
    by = by or []
    totals = listing.groupBy(*by).agg(F.count(F.lit(1)).alias("total"))
    pages = F.when(F.col("total") == 0, F.lit(0)).otherwise(F.ceil(F.col("total") / per_page)).cast("int")
    return totals.select(
        *by, F.lit(page).alias("page"), F.lit(per_page).alias("per_page"), F.col("total").cast("bigint"),
        pages.alias("pages"), (F.lit(page) < pages).alias("has_next"), F.lit(page > 1).alias("has_prev"),
    )
