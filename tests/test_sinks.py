"""Table sinks write only to new or empty folders and read back the same rows and types."""

import os
import tempfile

import pytest

from tests.helpers import data_dir
from vitrina import schemas
from vitrina.plans import jobs
from vitrina.sources.writes import export_documents, write_new


def test_write_refuses_a_filled_folder(spark):
    df = spark.read.schema(schemas.PRODUCTS).parquet(os.path.join(data_dir("sf0.001"), "products.parquet"))
    target = os.path.join(tempfile.mkdtemp(prefix="sink-"), "products")
    write_new(df, target)
    with pytest.raises(FileExistsError):
        write_new(df, target)
    back = spark.read.schema(schemas.PRODUCTS).parquet(target)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_write_accepts_an_existing_empty_folder(spark):
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    target = tempfile.mkdtemp(prefix="empty-sink-")
    write_new(df, target)
    assert spark.read.parquet(target).count() == 1


def test_write_tables_round_trip_keeps_types_and_nulls(spark):
    base = data_dir("odd")
    out = os.path.join(tempfile.mkdtemp(prefix="copy-"), "products")
    back = jobs.write_tables(spark, base, out=out)
    src = spark.read.parquet(os.path.join(base, "products.parquet"))
    assert back.schema["price"].dataType.simpleString() == "decimal(12,2)"
    assert back.exceptAll(src.select(*back.columns)).count() == 0
    assert src.select(*back.columns).exceptAll(back).count() == 0


def test_documents_keep_null_fields(spark):
    df = spark.createDataFrame([(1, None)], "order_id long, user_name string")
    out = os.path.join(tempfile.mkdtemp(prefix="docs-"), "json")
    export_documents(df, out)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".json"))
    assert '"user_name":null' in text


def test_feed_json_round_trip_keeps_corrupt_lines_apart(spark):
    from pyspark.sql import functions as F

    from vitrina.sources.commands import read_commands

    feed = spark.read.schema(schemas.PRODUCT_FEED).parquet(os.path.join(data_dir("odd"), "product_feed.parquet"))
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    lines = feed.select(F.to_json(F.struct(*feed.columns), options).alias("value"))
    # A truncated line, made up for the test.
    broken = spark.createDataFrame([('{"seq": 1, "brand": "Ac',)], "value string")
    folder = os.path.join(tempfile.mkdtemp(prefix="feed-json-"), "lines")
    lines.unionByName(broken).write.text(folder)
    back = read_commands(spark, folder, "feed")
    good = back.filter("corrupt_record is null").drop("corrupt_record")
    assert good.exceptAll(feed).count() == 0 and feed.exceptAll(good).count() == 0
    assert back.filter("corrupt_record is not null").count() == 1
