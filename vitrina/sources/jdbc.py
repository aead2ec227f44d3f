"""Parallel range reads from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    key: str = "id",
    partitions: int = 16,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of the integer ``key`` and cast it to ``schema``.

    The bounds come from one ``min``/``max`` query pushed to the database.  Spark's
    range split sends every row to exactly one partition (the first and last
    ranges are open-ended and nulls go to the first), so rows are read once, with
    no gaps or overlaps.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props).first()
    lo, hi = bounds["lo"] or 0, bounds["hi"] or 0
    df = spark.read.jdbc(
        url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=max(1, partitions), properties=props,
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, partitions: int | None = None) -> None:
    """Append new rows (for example newly created orders) to a database table over JDBC.

    Each partition writes over its own connection; ``partitions`` caps the number
    of concurrent connections the database sees.
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
