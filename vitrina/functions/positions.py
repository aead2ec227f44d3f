"""Skew-safe positions and running aggregates.

A plain ``row_number().over(Window.partitionBy(g))`` sorts a whole group in one
task, so one hot user, phone or filter set stalls the stage.  These helpers cut
each group into blocks of a numeric ordering key.  Per-block counts (or sums,
maxima) are tiny, so the prefix over earlier blocks is a window over a small
table; the per-row work is a window over ``(group, block)``, which is bounded by
the block width however large the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLK = "__blk"


def _names(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def block_positions(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    block: Column | Sequence[Column],
    descending: bool,
    name: str = "position",
) -> DataFrame:
    """Add a 1-based ``name`` column: the row's place within its ``by`` group under ``order``.

    ``block`` (one column, or several compared in turn) must never decrease
    (``descending=False``) or never increase (``descending=True``) along ``order``;
    rows of a group that share a block are ranked together.  A numeric bucket of the
    first sort key or a prefix of a sorted string both qualify.  ``by`` columns must
    be non-null.
    """
    by = list(by)
    blocks = [block] if isinstance(block, Column) else list(block)
    names = [f"{_BLK}{i}" for i in range(len(blocks))]
    b = df.select("*", *[c.alias(n) for c, n in zip(blocks, names)])
    counts = b.groupBy(*by, *names).agg(F.count(F.lit(1)).alias("__n"))
    blk_order = [F.col(n).desc() if descending else F.col(n).asc() for n in names]
    earlier = Window.partitionBy(*by).orderBy(*blk_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, *names, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    local = F.row_number().over(Window.partitionBy(*by, *names).orderBy(*order))
    return (
        b.withColumn("__rn", local)
        .join(offsets, [*by, *names])
        .withColumn(name, (F.col("__before") + F.col("__rn")).cast("int"))
        .drop(*names, "__rn", "__before")
    )


def running_value(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], value: Column, how: str, name: str, include_current: bool = False
) -> DataFrame:
    """``block_running`` for groups that fit one task each: a plain window, which needs no join."""
    rows = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    run = {"sum": F.sum, "max": F.max}[how](value).over(rows)
    return df.withColumn(name, F.coalesce(run, F.lit(0)) if how == "sum" else run)


def block_running(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    block: Column,
    value: Column,
    how: str,
    name: str,
    include_current: bool = False,
) -> DataFrame:
    """Add ``name``: the ``how`` ('sum' or 'max') of ``value`` over earlier rows of the ``by`` group.

    Rows are ordered by ``order`` (a total order within a group), and ``block`` is a
    long that never decreases along it.  With ``include_current`` the row itself
    counts too.  Sums of no rows are 0; maxima of no rows are null.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    by = list(by)
    b = df.withColumn(_BLK, block).withColumn("__v", value)
    per_block = b.groupBy(*by, _BLK).agg(agg("__v").alias("__bv"))
    earlier = Window.partitionBy(*by).orderBy(F.col(_BLK)).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select(*by, _BLK, agg("__bv").over(earlier).alias("__prev"))
    upto = 0 if include_current else -1
    within = Window.partitionBy(*by, _BLK).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    out = b.withColumn("__in", agg("__v").over(within)).join(prefix, [*by, _BLK])
    if how == "sum":
        combined = F.coalesce(F.col("__prev"), F.lit(0)) + F.coalesce(F.col("__in"), F.lit(0))
    else:
        combined = F.greatest(F.col("__prev"), F.col("__in"))
    return out.withColumn(name, combined).drop(_BLK, "__v", "__prev", "__in")


def pages_of(df: DataFrame, start: Column, size: Column, name: str = "position") -> DataFrame:
    """One row per place on a requested page: ``name`` runs 1..size, ``place`` is the listing place.

    Spark takes these rows for as few as the requests and would send them all to every task
    that looks up their places, through the memory of the driver.  So the next join is a merge.
    """
    places = df.withColumn(name, F.explode(F.sequence(F.lit(1), size)))
    return places.withColumn("place", (start + F.col(name) - 1).cast("int")).hint("merge")


def block_width(df: DataFrame, col: str, blocks: int = 4096) -> int:
    """A block width that cuts the observed range of ``col`` into about ``blocks`` blocks.

    One small aggregate decides it, so the per-group block tables stay a few
    thousand rows long whatever the key's units or spread.
    """
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return 1
    return max(1, (int(hi) - int(lo)) // blocks + 1)


def dense_rank(df: DataFrame, col: str, name: str) -> DataFrame:
    """Add ``name``: 1-based rank of the unique long ``col`` over the whole DataFrame, without a single-task sort."""
    width = block_width(df, col)
    block = F.floor(F.col(col) / F.lit(width)).cast("bigint")
    return block_positions(df, [], [F.col(col).asc()], block, descending=False, name=name)
