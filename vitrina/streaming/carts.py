"""Carts and orders as a stream: cart commands are applied as they arrive, and every checkout is answered.

Commands may arrive in any order and more than once, and still count once and in seq order.
So the stream keeps every command in a log table, dealt by user, and a micro-batch replays the
history of the users that it names, with the same code as the batch jobs: the busiest user is
spread over tasks like everyone else.  What changed is written for each micro-batch:

* ``changes``: cart lines with their new quantity, 0 for a line that is gone;
* ``answers``: new and corrected answers to checkouts;
* ``order_lines``: what the orders of these answers take, at the prices of that moment.

The last change of a line and the last answer to a checkout count.  A micro-batch that was
interrupted is done again from its log, and writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina import schemas
from vitrina.operators import carts as ops
from vitrina.session import materialize, new_run_dir
from vitrina.sources.tables import Shop
from vitrina.sources.writes import is_complete, is_empty_target
from vitrina.streaming.common import run_available, stream_table

#: Folders that the log is dealt into by user; a micro-batch reads those of its own users.
PARTS = 16
CHANGES = "user_id long, product_id long, quantity int, batch long"
ANSWERS = (
    "seq long, user_id long, accepted boolean, reason string, total_price decimal(18,2), line_count long, total_quantity long, "
    "created_at timestamp_ntz, batch long"
)
ORDER_LINES = "seq long, user_id long, product_id long, price decimal(12,2), quantity int, ts timestamp_ntz, batch long"
_ANSWER = ["seq", "user_id", "accepted", "reason", "total_price", "line_count", "total_quantity", "created_at"]


def run_cart_stream(spark: SparkSession, source: str, products: DataFrame, carts: DataFrame, out: str,
                    files_per_batch: int | None = None, until_stopped: bool = False):
    """Apply the commands of ``source`` into ``out``, resuming where an earlier run ended.

    The run ends once all present input is processed.  With ``until_stopped`` it keeps taking
    up new input and returns the running query at once; stop it with its ``stop()``.
    """
    events = stream_table(spark, source, "cart_events", schemas.CART_EVENTS, files_per_batch)
    writer = events.writeStream.foreachBatch(_batch_replay(products, carts, out))
    if until_stopped:
        return writer.option("checkpointLocation", f"{out}/checkpoint").start()
    return run_available(writer, f"{out}/checkpoint")


def _batch_replay(products: DataFrame, carts: DataFrame, out: str):
    def write(name: str, df: DataFrame, batch_id: int, *parts: str) -> None:
        path = f"{out}/{name}/batch={batch_id}"
        if not is_complete(df.sparkSession, path):
            df.write.mode("append").partitionBy(*parts).parquet(path, compression="zstd")

    def replay(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write("log", batch.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(PARTS))), batch_id, "part")
        log = spark.read.schema(_log_schema()).parquet(f"{out}/log").filter(F.col("batch") <= batch_id)
        arrived, earlier = log.filter(F.col("batch") == batch_id), log.filter(F.col("batch") < batch_id)
        users = materialize(arrived.select("part", "user_id").distinct(), "stream_users")
        # The new commands name these users themselves, so only earlier ones are looked up.
        history = arrived.unionByName(earlier.join(users, ["part", "user_id"], "left_semi")).drop("part", "batch")
        stored = carts.join(users, "user_id", "left_semi")
        done = ops.replay(stored, products, ops.commands_of(history, ops.ALL_OPS))

        changes = _read(spark, out, "changes", CHANGES, batch_id).join(users, "user_id", "left_semi")
        before = current_carts(changes, stored).withColumnRenamed("quantity", "was")
        both = before.join(done.carts.select("user_id", "product_id", "quantity"), ["user_id", "product_id"], "full_outer")
        both = both.select("user_id", "product_id", F.coalesce("quantity", F.lit(0)).alias("quantity"), "was")
        write("changes", both.filter(~F.col("quantity").eqNullSafe(F.col("was"))).drop("was"), batch_id)

        lines = materialize(ops.priced(done.order_lines, products), "stream_order_lines")
        answers = ops.checkout_answers(done.endings, ops.order_totals(lines)).select(*_ANSWER)
        given = latest_answers(_read(spark, out, "answers", ANSWERS, batch_id).join(users, "user_id", "left_semi"))
        known = given.select("seq", F.struct(*_ANSWER).alias("given"))
        news = answers.join(known, "seq", "left").filter(~F.struct(*_ANSWER).eqNullSafe(F.col("given"))).drop("given")
        news = materialize(news, "stream_answers")
        write("order_lines", lines.join(news, "seq", "left_semi"), batch_id)
        write("answers", news, batch_id)

    return replay


def _log_schema():
    return T.StructType([*schemas.CART_EVENTS.fields]).add("batch", "long").add("part", "long")


def _read(spark: SparkSession, out: str, name: str, schema: str, before: int | None = None) -> DataFrame:
    """What the stream has written as ``name``, if wanted only by micro-batches before ``before``."""
    if is_empty_target(spark, f"{out}/{name}"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(f"{out}/{name}")
    return rows if before is None else rows.filter(F.col("batch") < before)


def current_carts(changes: DataFrame, carts: DataFrame) -> DataFrame:
    """Cart lines after the stream: the last change of each line, and stored lines that never changed."""
    latest = changes.groupBy("user_id", "product_id").agg(F.max_by("quantity", "batch").alias("quantity"))
    untouched = carts.select("user_id", "product_id", "quantity").join(latest, ["user_id", "product_id"], "left_anti")
    return latest.unionByName(untouched).filter("quantity > 0")


def latest_answers(answers: DataFrame) -> DataFrame:
    """The last answer to every checkout."""
    last = answers.groupBy("seq").agg(F.max_by(F.struct(*_ANSWER), "batch").alias("answer"))
    return last.select("answer.*")


def placed_lines(answers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """The frozen lines of every order that the last answers stand for."""
    last = answers.groupBy("seq").agg(F.max("batch").alias("batch"))
    return order_lines.join(last, ["seq", "batch"]).select("seq", "user_id", "product_id", "price", "quantity").distinct()


def cart_state_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Maintain every cart from the command stream; the cart lines after the whole stream."""
    s = Shop(spark, base)
    out = out or new_run_dir(spark, "cart_state_stream")
    run_cart_stream(spark, base, s.products, s.user_carts, out)
    return current_carts(_read(spark, out, "changes", CHANGES), s.user_carts)


def order_intake_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Place an order at every checkout of the command stream; the last answer to each after the whole stream."""
    s = Shop(spark, base)
    out = out or new_run_dir(spark, "order_intake_stream")
    run_cart_stream(spark, base, s.products, s.user_carts, out)
    return latest_answers(_read(spark, out, "answers", ANSWERS))
