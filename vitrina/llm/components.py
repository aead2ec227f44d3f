"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import materialize


def connected_components(links: DataFrame, label: str = "components") -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; ``root`` is the smallest node reachable.

    Each pass hangs all larger neighbours of a node on its smallest neighbour, then
    all smaller neighbours likewise, until the table holds only stars around the
    roots.  Minima are pre-aggregated, so a node with millions of links costs one
    row per task.  Every pass is written to the shared folder, which keeps the
    lineage short and survives lost executors.  Nodes without links do not appear.
    """
    edges = (
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("u is not null and v is not null and u <> v")
        .distinct()
    )
    edges = materialize(edges, label)
    state = _fingerprint(edges)
    while state[0]:
        both = edges.select("u", "v").union(edges.select(F.col("v"), F.col("u")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.union(lowest.select("u", F.col("m").alias("v"))).distinct(), label)
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    """Row count and an order-free checksum; equal ones mean that a pass changed nothing."""
    row = edges.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.lit(0))).first()
    return int(row[0]), int(row[1])
