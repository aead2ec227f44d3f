"""Scans of the shop tables with their declared schemas, and the table sink."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vitrina import schemas


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one Parquet table below ``base`` with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


class Shop:
    """Lazy handles on every shop table stored as ``<base>/<name>.parquet``.

    Nothing is read until a DataFrame is used; Catalyst then prunes columns and
    pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, base: str, moved: dict[str, str] | None = None):
        self.spark = spark
        self.base = base
        self.moved = moved or {}

    @classmethod
    def of(cls, spark: SparkSession, base: str | Shop) -> Shop:
        """The shop in a folder; a shop is returned as it is."""
        return base if isinstance(base, Shop) else cls(spark, base)

    def after(self, out: str, *names: str) -> Shop:
        """This shop with the named tables as a job left them in ``out/<name>``."""
        return Shop(self.spark, self.base, self.moved | {name: f"{out}/{name}" for name in names})

    def table(self, name: str) -> DataFrame:
        if name in self.moved:
            return self.spark.read.schema(schemas.TABLES[name]).parquet(self.moved[name])
        return read_table(self.spark, self.base, name)

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def product_images(self) -> DataFrame:
        return self.table("product_images")

    @cached_property
    def best_offers(self) -> DataFrame:
        return self.table("best_offers")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def user_carts(self) -> DataFrame:
        return self.table("user_carts")

    @cached_property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def cart_events(self) -> DataFrame:
        return self.table("cart_events")

    @cached_property
    def login_attempts(self) -> DataFrame:
        return self.table("login_attempts")

    @cached_property
    def product_feed(self) -> DataFrame:
        return self.table("product_feed")

    @cached_property
    def signups(self) -> DataFrame:
        return self.table("signups")

    @cached_property
    def api_requests(self) -> DataFrame:
        return self.table("api_requests")


def read_tables(spark: SparkSession, source: str, names=None) -> dict[str, DataFrame]:
    """Declared-schema scans of the shop tables below ``source`` (all of them unless ``names`` is given)."""
    return {n: read_table(spark, source, n) for n in (names or schemas.TABLES)}


def write_tables(tables: dict[str, DataFrame], target: str) -> dict[str, str]:
    """Write each table to ``target/<name>``; every folder must be new or empty."""
    from vitrina.sources.writes import write_new

    return {name: write_new(df, f"{target.rstrip('/')}/{name}") for name, df in tables.items()}
