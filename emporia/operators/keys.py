"""Dense surrogate keys for new rows, computed without a single-task global window.

Rows are globally sorted (a range-partitioned shuffle), tagged with Spark's partition-local ids and
pinned with a reliable checkpoint so that every later pass sees the same partitioning. The number
of rows per partition then gives each partition an offset; the offsets table has one row per
partition, so broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "position",
    start: int = 1,
    weight: str | None = None,
    weight_before: str = "weight_before",
) -> DataFrame:
    """Add ``name`` = ``start``, ``start + 1``, ... following ``order_by`` with no gaps or repeats.

    ``order_by`` should end in a unique column so the numbering is fully determined. With
    ``weight`` (a non-negative integer column) the same pass also adds ``weight_before``, the total
    weight of all earlier rows: the 0-based offset of a row's block of ``weight`` consecutive keys.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    tagged = (
        rows.orderBy(*order_by)
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    tagged = tagged.withColumn("_part", F.shiftright("_row_tag", _LOCAL_BITS)).withColumn(
        "_local", F.col("_row_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    sums = [F.count(F.lit(1)).alias("_n")]
    if weight is not None:
        # Within one range partition (bounded by the partition size): weight of earlier rows.
        in_part = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
        tagged = tagged.withColumn("_w", F.col(weight).cast("bigint")).withColumn(
            "_w_local", F.coalesce(F.sum("_w").over(in_part), F.lit(0))
        )
        sums.append(F.sum("_w").alias("_wn"))
    counts = tagged.groupBy("_part").agg(*sums)
    # One row per partition: a window over it is small by construction.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *([F.coalesce(F.sum("_wn").over(before), F.lit(0)).alias("_w_offset")] if weight is not None else []),
    )
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("bigint")
    )
    if weight is not None:
        out = out.withColumn(weight_before, (F.col("_w_offset") + F.col("_w_local")).cast("bigint"))
    return out.drop("_row_tag", "_part", "_local", "_offset", "_w", "_w_local", "_w_offset")


def max_key(target: DataFrame, key: str) -> int:
    """The largest non-NULL key of ``target``, 0 when there is none (one scalar to the driver)."""
    value = target.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(
    rows: DataFrame, target: DataFrame, key: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Give ``rows`` consecutive keys in column ``key`` after ``target``'s current largest key."""
    return number_rows(rows, order_by, name=key, start=max_key(target, key) + 1)
