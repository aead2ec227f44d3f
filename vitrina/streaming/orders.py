"""Order status changes as a stream: the latest accepted change per order, updated as changes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.operators.quality import clean_status_changes
from vitrina.session import new_run_dir
from vitrina.sources.tables import Shop
from vitrina.streaming.common import batch_writer, run_available, stream_table


def latest_status_stream(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order, the accepted change with the highest seq (streaming aggregation, update mode)."""
    changes = clean_status_changes(requests).filter("valid")
    known = changes.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    return known.groupBy("order_id").agg(
        F.max_by(F.struct("seq", "status", F.col("ts").alias("updated_at")), "seq").alias("v")
    ).select("order_id", "v.seq", "v.status", "v.updated_at")


def run_status_stream(spark: SparkSession, source: str, orders: DataFrame, out: str, files_per_batch: int | None = None):
    reqs = stream_table(spark, source, "api_requests", schemas.API_REQUESTS, files_per_batch)
    writer = latest_status_stream(reqs, orders).writeStream.outputMode("update").foreachBatch(
        batch_writer(out, lambda df: {"updates": df})
    )
    return run_available(writer, f"{out}/checkpoint")


def current_statuses(updates: DataFrame) -> DataFrame:
    """Collapse written updates to the latest per order."""
    return updates.groupBy("order_id").agg(F.max_by(F.struct("status", "updated_at"), "seq").alias("v")).select(
        "order_id", "v.status", "v.updated_at"
    )


def order_status_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply order status changes continuously; the latest accepted status per order."""
    out = out or new_run_dir(spark, "order_status_stream")
    run_status_stream(spark, base, Shop(spark, base).order_headers, out)
    return current_statuses(spark.read.parquet(f"{out}/updates"))


def _reference_sql() -> str:
    from vitrina.plans import sql_fragments as q

    return f"""
WITH r AS (SELECT seq, ts, {q.pos_id('target_id')} AS order_id, {q.trim('status')} AS st
           FROM api_requests WHERE route = 'PUT /orders/:id/status'),
ok AS (SELECT * FROM r WHERE order_id IN (SELECT id FROM order_headers)
       AND st IN ('Ожидает оплаты', 'Оплачен', 'Отправлен', 'Доставлен', 'Отменён'))
SELECT order_id, arg_max(st, seq) AS status, arg_max(ts, seq) AS updated_at FROM ok GROUP BY order_id
"""


#: After the whole log has streamed, each changed order has its last accepted status.
ORDER_STATUS_STREAM_SQL = _reference_sql()
