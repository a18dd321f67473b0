"""What differs between two versions of the shop tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.schema import SPECS


def table_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """``(table_name, row_key, change, column_name, old_value, new_value)`` for every difference of a table.

    Rows are matched by the table's key. One that is in a single version gives one row, ``deleted`` or
    ``added``, for column ``*``; otherwise every column that differs gives one, ``updated``, with both
    values as text. Two NULLs are equal.
    """
    spec = SPECS[name]
    version = lambda rows, sign: rows.select(*spec.names, F.lit(sign).alias("_sign"))
    # Equal rows of both versions cancel, repeated ones too, so only rows that differ are matched.
    counted = version(before, -1).unionByName(version(after, 1)).groupBy(*spec.names).agg(F.sum("_sign").alias("_sign"))
    row = F.struct(*(F.col(c).cast("string").alias(c) for c in spec.names))
    pairs = counted.where("_sign <> 0").groupBy(F.col(spec.key).alias("row_key")).agg(
        F.max(F.when(F.col("_sign") < 0, row)).alias("old"), F.max(F.when(F.col("_sign") > 0, row)).alias("new")
    )
    cell = lambda column, old, new: F.struct(
        F.lit(column).alias("column_name"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value")
    )
    cells = F.array(*(cell(c, F.col("old")[c], F.col("new")[c]) for c in spec.names if c != spec.key))
    differing = F.filter(cells, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    whole = F.array(cell("*", F.lit(None), F.lit(None)))
    change = F.when(F.col("new").isNull(), "deleted").when(F.col("old").isNull(), "added").otherwise("updated")
    rows = pairs.select("row_key", change.alias("change"), F.explode(F.when(change == "updated", differing).otherwise(whole)).alias("cell"))
    return rows.select(F.lit(name).alias("table_name"), "row_key", "change", "cell.*")


def shop_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """The differences of all tables in ``after`` from those of the same name in ``before``."""
    return reduce(DataFrame.unionByName, (table_changes(name, before[name], rows) for name, rows in after.items()))
