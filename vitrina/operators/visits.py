"""Visits: what a customer did without a long break."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.quality import one_per_seq

#: Seconds without any action after which the next one begins a new visit: the life of a session.
BREAK = 7_200
COUNTED = ("actions", "product_views", "cart_adds", "checkouts")


def customer_visits(api_requests: DataFrame, cart_events: DataFrame) -> DataFrame:
    """One row per visit with its first and last action and how many it had of each kind.

    Actions are requests with a user and cart commands, accepted or not; a command delivered
    twice counts once.  All actions of one clock hour belong to one visit, so they are summed
    first and a busy user leaves at most one row per hour to be put in order.
    """
    requests = api_requests.filter("user_id is not null").select("user_id", "ts", "route", F.lit(None).cast("string").alias("op"))
    commands = one_per_seq(cart_events).select("user_id", "ts", F.lit(None).cast("string").alias("route"), "op")
    kinds = [F.lit(True), F.col("route") == "GET /catalog/:id", F.col("op") == "add", F.col("op") == "checkout"]
    hours = requests.union(commands).groupBy("user_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), *[F.count_if(k).alias(n) for k, n in zip(kinds, COUNTED)]
    )
    order = Window.partitionBy("user_id").orderBy("hour")
    pause = F.col("first") - F.lag("last").over(order)
    opens = F.coalesce(pause >= F.make_dt_interval(secs=F.lit(BREAK)), F.lit(True)).cast("long")
    visits = hours.withColumn("opens", opens).withColumn("visit", F.sum("opens").over(order)).groupBy("user_id", "visit")
    found = visits.agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), *[F.sum(n).alias(n) for n in COUNTED])
    return found.drop("visit")
