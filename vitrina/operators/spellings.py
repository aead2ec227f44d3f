"""One spelling for facet values that differ only in case, white space or the dots of ё."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.text import BLANK, FACETS, trim_blanks


def respelled_values(products: DataFrame) -> DataFrame:
    """``(facet, value, new_value, product_count)`` for every stored facet value that changes.

    Alike values take the trimmed spelling that most products have, the lowest in code-point
    order among equals.  Null and blank values stay.  Products are counted per stored value
    first; all that follows sees distinct values only.
    """
    stored = products.unpivot([], list(FACETS), "facet", "value").groupBy("facet", "value").agg(F.count(F.lit(1)).alias("product_count"))
    spelling = trim_blanks(F.col("value"))
    alike = F.translate(F.regexp_replace(F.lower(spelling), BLANK, ""), "ё", "е")
    stored = stored.withColumn("spelling", spelling).withColumn("alike", alike).filter("spelling <> ''")
    spellings = stored.groupBy("facet", "alike", "spelling").agg(F.sum("product_count").alias("n"))
    common = spellings.groupBy("facet", "alike").agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("new_value"))
    changed = stored.join(common, ["facet", "alike"]).filter("value <> new_value")
    return changed.select("facet", "value", "new_value", "product_count")


def respell(products: DataFrame, changed: DataFrame) -> DataFrame:
    """``products`` with the values that ``respelled_values`` names replaced and all else as it was."""
    columns = products.columns
    for facet in FACETS:
        new = changed.filter(F.col("facet") == facet).select(F.col("value").alias(facet), F.col("new_value").alias("__new"))
        products = products.join(new, facet, "left").withColumn(facet, F.coalesce("__new", facet)).drop("__new")
    return products.select(*columns)
