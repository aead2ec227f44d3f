"""Logs delivered as JSON lines: cart commands, product feed submissions, any declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina import schemas

CORRUPT = "corrupt_record"
COMMAND_COLUMNS = ("seq", "ts", "user_id", "op", "product_id", "quantity")


def read_json_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a declared schema, keeping corrupt lines apart.

    A line that is not a JSON object of the schema keeps its raw text in
    ``corrupt_record`` and has every other column null; other lines have a null
    ``corrupt_record``.  Repeated lines stay repeated.  Lines are parsed from text,
    so a job may select the corrupt lines alone.
    """
    full = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    parsed = spark.read.text(path).select("value", F.from_json("value", full, options).alias("r"))
    bad = F.col(f"r.{CORRUPT}").isNotNull() | F.col("r").isNull()
    return parsed.select(
        *[F.when(~bad, F.col(f"r.{f.name}")).alias(f.name) for f in schema.fields],
        F.when(bad, F.col("value")).alias(CORRUPT),
    )


def read_command_json(spark: SparkSession, path: str) -> DataFrame:
    """Cart commands from JSON lines: seq, ts, user_id, op, product_id, quantity, corrupt_record."""
    return read_json_log(spark, path, schemas.CART_EVENTS).select(*COMMAND_COLUMNS, CORRUPT)


def read_feed_json(spark: SparkSession, path: str) -> DataFrame:
    """Product feed submissions from JSON lines, with the raw text of corrupt lines."""
    return read_json_log(spark, path, schemas.PRODUCT_FEED)


def command_json_lines(events: DataFrame) -> DataFrame:
    """Cart commands as JSON text lines (column ``value``), one object per command, with every field."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return events.select(F.to_json(F.struct(*events.columns), options).alias("value"))


def read_commands(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """JSON-lines logs by kind: 'cart' commands or 'feed' submissions, corrupt lines kept apart."""
    if kind == "cart":
        return read_command_json(spark, path)
    if kind == "feed":
        return read_feed_json(spark, path)
    raise ValueError(f"unknown log kind {kind!r}")
