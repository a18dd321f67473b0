"""Exclusive prefix sums within groups that stay balanced when one group holds most rows.

A window partitioned by the group alone would put a hot group in one task. Instead rows are also
bucketed by ranges of a numeric order key: running sums are taken within (group, bucket), whose
size is bounded by the bucket width, and bucket totals are summed over earlier buckets of the same
group on the much smaller table of one row per (group, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def prefix_sums(
    df: DataFrame,
    group: str,
    order: str,
    values: dict[str, Column],
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add, per output name, the sum of its value over rows of the same group with smaller ``order``.

    ``order`` must be an integral column, unique within each group for the result to be exact
    (ties would see each other in an arbitrary order). Sums of no rows are 0.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_width)).cast("bigint")
    tagged = df.withColumn("_bucket", bucket)
    for name, value in values.items():
        tagged = tagged.withColumn(f"_v_{name}", value)
    local_w = Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # Rows that arrive partitioned by the group alone would satisfy the window and stay in one task.
    local = tagged.repartition(group, "_bucket")
    for name in values:
        local = local.withColumn(f"_l_{name}", F.coalesce(F.sum(f"_v_{name}").over(local_w), F.lit(0)))
    totals = tagged.groupBy(group, "_bucket").agg(
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in values]
    )
    bucket_w = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        group,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{name}").over(bucket_w), F.lit(0)).alias(f"_p_{name}") for name in values],
    )
    same_bucket = local[group].eqNullSafe(totals[group]) & (local["_bucket"] == totals["_bucket"])
    joined = local.join(totals, same_bucket)
    joined = joined.drop(totals[group]).drop(totals["_bucket"])
    out = joined
    for name in values:
        out = out.withColumn(name, F.col(f"_p_{name}") + F.col(f"_l_{name}"))
    drop = ["_bucket"] + [f"_{k}_{name}" for name in values for k in ("v", "l", "p")]
    return out.drop(*drop)
