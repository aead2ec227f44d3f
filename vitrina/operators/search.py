"""Ranked substring search over in-stock products, for one query or for many through a stored index.

The index lists for every run of up to three characters the products whose texts hold it.
It covers products in and out of stock, so only new texts change it, and it is kept in
blocks of neighbouring ids, of which an update renews those that hold a changed product.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.text import trim_blanks
from vitrina.session import materialize

#: Results kept per query.
TOP_K = 50
#: The columns that ``search_texts`` gives.
TEXTS = ("s_model", "s_brand", "s_brand_model", "s_category", "s_description")
#: Longest run of characters that the index lists.
GRAM = 3
#: The index keeps 2 to this power neighbouring product ids in one block.
BLOCK_BITS = 10
#: About how many finds of customers' searches one task compares.
FINDS_PER_TASK = 1_000_000
#: Without a stored index, up to this many distinct patterns are broadcast and checked against every product.
BROADCAST_PATTERNS = 2000


def like_pattern(q: Column) -> Column:
    """``%q%`` for a trimmed query: ``%`` and ``_`` stay wildcards and a backslash quotes the next character.

    A backslash before an ordinary character is dropped (it already means that
    character), so the pattern is always valid for LIKE.
    """
    wrapped = F.concat(F.lit("%"), trim_blanks(q), F.lit("%"))
    return F.regexp_replace(wrapped, r"(?s)(\\[%_\\])|\\(.)", "$1$2")


def search_fields(products: DataFrame) -> DataFrame:
    """In-stock products with the five lower-cased texts a query is matched against."""
    return search_texts(products.filter(F.col("stock_quantity") > 0))


def search_texts(products: DataFrame) -> DataFrame:
    return products.select(
        "id",
        F.lower("model").alias("s_model"),
        F.lower("brand").alias("s_brand"),
        F.lower(F.concat("brand", F.lit(" "), "model")).alias("s_brand_model"),
        F.lower("category").alias("s_category"),
        F.lower("description").alias("s_description"),
    )


def tier_of(pattern: Column) -> tuple[Column, Column]:
    """(matches, tier) of a product row against a lower-cased LIKE pattern."""
    hit = {f: F.coalesce(F.like(F.col(f), pattern), F.lit(False)) for f in TEXTS}
    matches = reduce(or_, hit.values())
    tier = (
        F.when(hit["s_model"], 1).when(hit["s_brand"], 2).when(hit["s_brand_model"], 3).otherwise(4).cast("int")
    )
    return matches, tier


def search_products(spark, products: DataFrame, q: str | None) -> DataFrame:
    """Top 50 in-stock products for one query: rank, product id and match tier."""
    if q is None:
        return spark.createDataFrame([], "rank int, product_id bigint, tier int")
    pattern = F.lower(like_pattern(F.lit(q)))
    blank = trim_blanks(F.lit(q)) == ""
    matches, tier = tier_of(pattern)
    hits = search_fields(products).filter(~blank & matches).select(F.col("id").alias("product_id"), tier.alias("tier"))
    top = hits.orderBy("tier", "product_id").limit(TOP_K)
    return top.select(
        F.row_number().over(Window.orderBy("tier", "product_id")).cast("int").alias("rank"), "product_id", "tier"
    )


def _block(product_id: str) -> Column:
    return F.shiftright(F.col(product_id), BLOCK_BITS).alias("block")


def search_index(products: DataFrame) -> DataFrame:
    """``(block, gram, ids)``: the products of a block whose texts hold a run of at most three characters.

    The empty run is listed, too, for all products.  A block's texts meet in one task, so
    texts are shuffled and not their many runs.
    """
    text = F.concat_ws("\u0001", *TEXTS)
    # Texts are small beside their runs: a stated number of tasks keeps Spark from joining them into a few.
    tasks = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chars = search_texts(products).select(_block("id"), "id", F.split(text, "").alias("chars")).repartition(tasks, "block")

    def runs(first: Column, at: Column) -> Column:
        second, third = (F.coalesce(F.get("chars", at + i), F.lit("")) for i in (1, 2))
        return F.array(first, F.concat(first, second), F.concat(first, second, third))

    grams = F.array_distinct(F.concat(F.array(F.lit("")), F.flatten(F.transform("chars", runs))))
    listed = chars.select("block", "id", F.explode(grams).alias("gram"))
    return listed.groupBy("block", "gram").agg(F.collect_set("id").alias("ids"))


def updated_index(index: DataFrame, products: DataFrame, changed: DataFrame) -> DataFrame:
    """``index`` after the products with an ``id`` in ``changed`` came, went or got other texts.

    Only blocks with such a product are read from ``products`` and listed anew.
    """
    touched = changed.select(_block("id")).distinct()
    renewed = products.withColumn("block", _block("id")).join(touched, "block", "left_semi").drop("block")
    return index.join(touched, "block", "left_anti").unionByName(search_index(renewed))


def longest_literal(pattern: Column) -> Column:
    """The longest run of literal characters in a LIKE pattern (escapes resolved)."""
    runs = F.regexp_extract_all(pattern, F.lit(r"(?s)((?:[^%_\\]++|\\.)++)"), 1)
    runs = F.transform(runs, lambda r: F.regexp_replace(r, r"(?s)\\(.)", "$1"))
    return F.aggregate(runs, F.lit(""), lambda acc, r: F.when(F.length(r) > F.length(acc), r).otherwise(acc))


def asked_patterns(queries: DataFrame, who: str) -> DataFrame:
    """``(who, pattern)`` of every query that is not blank, from its raw text ``q``."""
    asked = queries.filter(trim_blanks(F.col("q")) != "")
    return asked.select(who, F.lower(like_pattern(F.col("q"))).alias("pattern"))


def pattern_matches(patterns: DataFrame, products: DataFrame, index: DataFrame) -> DataFrame:
    """``(pattern, id, tier)``: the in-stock products that each distinct ``pattern`` matches.

    A pattern is checked against the products listed under the rarest run of its longest
    literal part; one of wildcards alone takes the empty run.
    """
    needle = patterns.select("pattern", longest_literal(F.col("pattern")).alias("needle"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("needle") - (GRAM - 1), F.lit(1)))
    grams = needle.select("pattern", F.explode(F.transform(starts, lambda i: F.substring("needle", i, GRAM))).alias("gram"))
    often = index.join(grams.select("gram").distinct(), "gram", "left_semi").groupBy("gram").agg(F.sum(F.size("ids")).alias("often"))
    # A run that no product has leaves its pattern without candidates.
    order = F.struct(F.coalesce("often", F.lit(0)), "gram")
    rarest = grams.join(often, "gram", "left").groupBy("pattern").agg(F.min_by("gram", order).alias("gram"))
    candidates = rarest.join(index, "gram").select("pattern", F.explode("ids").alias("id"))
    matches, tier = tier_of(F.col("pattern"))
    return candidates.join(search_fields(products), "id").filter(matches).select("pattern", "id", tier.alias("tier"))


def search_many(queries: DataFrame, products: DataFrame, index: DataFrame | None = None, k: int = TOP_K,
                broadcast_limit: int = BROADCAST_PATTERNS) -> DataFrame:
    """Top ``k`` in-stock products for every query row (``seq``, raw ``q``): seq, rank, product_id, tier.

    ``index`` is the stored ``search_index`` of the products.  Without one, a few distinct
    patterns (counted first) are checked against every product, which costs less than
    listing all texts; for more of them the index is made on the spot.  Each distinct
    pattern is searched once and keeps its top ``k`` by (tier, id).
    """
    asked = asked_patterns(queries, "seq")
    patterns = asked.select("pattern").distinct()
    if index is None and patterns.count() <= broadcast_limit:
        matches, tier = tier_of(F.col("pattern"))
        hits = search_fields(products).join(F.broadcast(patterns), matches).select("pattern", "id", tier.alias("tier"))
    else:
        hits = pattern_matches(patterns, products, search_index(products) if index is None else index)
    best = Window.partitionBy("pattern").orderBy("tier", "id")
    top = hits.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k)
    return asked.join(top, "pattern").select("seq", "rank", F.col("id").alias("product_id"), "tier")


def search_alerts(searches: DataFrame, arrived: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` latest of the ``arrived`` products that match any search of a user.

    ``searches`` has ``user_id`` and the raw ``q``; ``arrived`` are products with the
    ``feed_seq`` that brought each.  A user's latest are among the latest of each pattern,
    so a common search passes on ``k`` rows per user at most.  They are compared in as many
    tasks as these rows need, since the few searches behind them look like work for one.
    """
    asked = materialize(asked_patterns(searches, "user_id").distinct(), "asked_searches")
    tasks = max(int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions")), asked.count() * k // FINDS_PER_TASK + 1)
    hits = pattern_matches(asked.select("pattern").distinct(), arrived, search_index(arrived))
    hits = hits.join(arrived.select("id", "feed_seq"), "id").select("pattern", "id", "feed_seq")
    latest = F.row_number().over(Window.partitionBy("pattern").orderBy(F.desc("feed_seq")))
    hits = hits.withColumn("place", latest).filter(F.col("place") <= k)
    latest = hits.groupBy("pattern").agg(F.collect_list(F.struct("id", "feed_seq")).alias("latest"))
    found = asked.join(latest, "pattern").select("user_id", "latest").repartition(tasks, "user_id")
    found = found.select("user_id", F.inline("latest")).distinct()
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("feed_seq"))).cast("int")
    found = found.withColumn("rank", rank).filter(F.col("rank") <= k)
    return found.join(arrived.select("id", "brand", "model"), "id").select(
        "user_id", "rank", "feed_seq", F.col("id").alias("product_id"), "brand", "model"
    )
