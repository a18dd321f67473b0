"""Order submissions landed continuously, each submission_id once.

Redelivered submissions are dropped by streaming deduplication on submission_id (no watermark:
a copy arriving days later must still be recognised, and late submissions are never dropped).
Each micro-batch is decided and landed with the batch operators; new keys continue from the
tables' largest keys plus the rows landed by earlier batches, recorded per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.batches import land_submissions, submission_outcomes
from emporia.operators.keys import max_key
from emporia.streaming.common import batch_path, latest_published, read_batches, run_until_caught_up, write_batch

OUTCOME_SCHEMA = "submission_id long, accepted boolean, reason string, line_count int, total decimal(12,2)"
# Rows landed by all batches so far.
LEDGER_SCHEMA = "orders long, items long, payments long"


def run_submissions_stream(
    spark: SparkSession,
    submissions: DataFrame,
    users: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    payments: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Run until caught up; returns every submission outcome so far.

    Writes per batch: outcomes, landed orders, lines and payments, and quarantined submissions.
    """
    first = (max_key(orders, "order_id") + 1, max_key(order_items, "item_id") + 1, max_key(payments, "payment_id") + 1)

    def sink(batch: DataFrame, batch_id: int) -> None:
        ledger = latest_published(spark, out_dir, "ledger", before=batch_id)
        offsets = (0, 0, 0) if ledger is None else ledger.first()
        write_batch(submission_outcomes(batch, users, products), out_dir, "decided", batch_id)
        decided = spark.read.parquet(batch_path(out_dir, "decided", batch_id))
        new_orders, new_items, new_payments = land_submissions(
            decided, first[0] + offsets[0], first[1] + offsets[1], first[2] + offsets[2]
        )
        write_batch(new_orders.select(*orders.columns), out_dir, "orders_added", batch_id)
        write_batch(new_items.select(*order_items.columns), out_dir, "items_added", batch_id)
        write_batch(new_payments.select(*payments.columns), out_dir, "payments_added", batch_id)
        write_batch(
            decided.filter(~F.col("accepted")).select(
                "submission_id", "user_id", "submitted_at", "arrived_at", "lines", "reason"
            ),
            out_dir,
            "quarantine",
            batch_id,
        )
        n_orders, n_items = decided.filter("accepted").agg(F.count(F.lit(1)), F.coalesce(F.sum("line_count"), F.lit(0))).first()
        landed = offsets[0] + n_orders, offsets[1] + n_items, offsets[2] + n_orders
        write_batch(spark.createDataFrame([landed], LEDGER_SCHEMA), out_dir, "ledger", batch_id)

    writer = (
        submissions.dropDuplicates(["submission_id"])
        .writeStream.outputMode("append")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/submissions")
        .foreachBatch(sink)
    )
    run_until_caught_up(writer)
    return read_batches(spark, out_dir, "decided", OUTCOME_SCHEMA).select(
        "submission_id", "accepted", "reason", "line_count", "total"
    )
