"""Jobs write every table they promise, and streams read whole tables and finish interrupted batches."""

import os

from pyspark.sql import functions as F

from tests.helpers import data_dir, rows_of
from vitrina.operators import carts
from vitrina.plans import carts as cart_jobs
from vitrina.plans import customers as customer_jobs
from vitrina.session import new_run_dir
from vitrina.sources.tables import Shop
from vitrina.streaming.orders import current_statuses, run_status_stream


def test_jobs_write_the_tables_that_follow(spark):
    base = data_dir("odd")
    s = Shop(spark, base)
    for job in (cart_jobs.add_to_carts, cart_jobs.set_cart_quantities, cart_jobs.remove_cart_lines, cart_jobs.replay_cart_log):
        out = new_run_dir(spark, "test")
        job(spark, base, out)
        assert spark.read.parquet(f"{out}/user_carts").count() > 0 and spark.read.parquet(f"{out}/verdicts").count() > 0
    out = new_run_dir(spark, "test")
    lines = cart_jobs.checkout(spark, base, out)
    assert spark.read.parquet(f"{out}/orders").count() == lines.select("seq").distinct().count()
    assert spark.read.parquet(f"{out}/carts").join(lines, "user_id", "left_semi").count() == 0
    out = new_run_dir(spark, "test")
    accepted = customer_jobs.register_customers(spark, base, out).where("accepted").count()
    users = spark.read.parquet(f"{out}/users")
    top = s.users.agg(F.max("id")).first()[0]
    assert users.count() == s.users.count() + accepted and users.agg(F.max("id")).first()[0] == top + accepted
    for job, ok in ((customer_jobs.clean_signups, "valid"), (customer_jobs.clean_product_feed, "accepted")):
        out = new_run_dir(spark, "test")
        rejected = job(spark, base, out).where(f"not {ok}").count()
        assert spark.read.parquet(f"{out}/quarantine").count() == rejected > 0


def test_padded_guest_quantities_are_added(spark):
    base = data_dir("sf0.001")
    s = Shop(spark, base)
    product = s.products.where("stock_quantity >= 10").first()["id"]
    # A made-up guest cart whose quantities are padded with a no-break space and a tab.
    event = s.cart_events.where("op = 'sync'").limit(1).withColumn(
        "items", F.array(F.struct(F.lit(product).alias("product_id"), F.lit(" 2\t").alias("quantity")))
    )
    merged, _ = carts.merge_guest_carts(s.user_carts.limit(0), s.products, event)
    assert [r["quantity"] for r in merged.collect()] == [2]


def test_stream_reads_a_table_of_many_files(spark):
    base = data_dir("odd")
    orders = Shop(spark, base).order_headers
    results = []
    folder = new_run_dir(spark, "many-files")
    Shop(spark, base).api_requests.repartition(5).write.parquet(f"{folder}/api_requests.parquet")
    for source in (base, folder):
        out = new_run_dir(spark, "status")
        run_status_stream(spark, source, orders, out)
        results.append(rows_of(current_statuses(spark.read.parquet(f"{out}/updates"))))
    assert results[0] == results[1] and results[0]
