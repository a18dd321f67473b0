"""Headerless tab-delimited text in the bulk-load format.

Fields are separated by tabs with no quoting; ``\\N`` is NULL and an empty field is an empty
string. Text columns are sanitized before writing (tab and line feed become a space, backslashes
are dropped), so a line never holds a stray separator. Reading splits each line with the
trailing empty fields kept and casts fields to the declared types, flagging lines that do not fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.functions.columns import sanitize_text
from emporia.schema import AMOUNT_LIMIT, EMAIL_PATTERN, LOAD_COLUMNS, SPECS

NULL_TOKEN = "\\N"
ROWS_PER_FILE = 200_000

_DATE = r"^\d{4}-\d{2}-\d{2}"
_TIME = r"( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?"


def _field_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        text = sanitize_text(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_TOKEN))


def format_tsv_lines(df: DataFrame, columns: tuple[str, ...] | list[str]) -> Column:
    """The bulk-load line for each row: ``columns`` joined by tabs, NULL as ``\\N``.

    Booleans print as true/false, timestamps as ``yyyy-MM-dd HH:mm:ss`` plus up to six fraction
    digits without trailing zeros, decimals in plain notation with their scale.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws("\t", *[_field_text(F.col(c), types[c]) for c in columns])


def write_tsv(lines: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a one-column frame of lines as text files holding at most ``rows_per_file`` lines."""
    lines.write.option("maxRecordsPerFile", rows_per_file).option("lineSep", "\n").text(path)


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines split only at line feeds (a carriage return stays part of the line)."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def _typed(field: Column, dtype: T.DataType, times: bool) -> tuple[Column, Column]:
    """(typed value, cast failed) for one text field that is not the NULL token."""
    if isinstance(dtype, T.StringType):
        return field, F.lit(False)
    if isinstance(dtype, T.TimestampNTZType):
        value = F.when(field.rlike(_DATE + _TIME * times + r"\z"), field.try_cast("timestamp_ntz"))
    elif isinstance(dtype, T.BooleanType):
        value = F.when(field.isin("true", "false"), field.try_cast("boolean"))
    else:
        value = field.try_cast(dtype)
    return value, field.isNotNull() & value.isNull()


def typed_fields(lines: DataFrame, target: str, columns: Sequence[str], times: bool) -> tuple[DataFrame, list[Column]]:
    """``lines`` with their fields as typed ``columns`` of ``target``, and why a line does not fit them.

    Each reason is NULL for lines that it does not concern: a wrong number of fields (``field_count``),
    or a field unfit for its type (``type:<column>``).
    """
    parts = F.split(F.col("line"), "\t", -1)
    n_ok = F.size(parts) == len(columns)
    faults = [F.when(~n_ok, F.lit("field_count"))]
    typed = []
    for i, name in enumerate(columns):
        raw = F.when(n_ok, F.element_at(F.col("_parts"), i + 1))
        value, failed = _typed(F.when(raw != F.lit(NULL_TOKEN), raw), SPECS[target].struct[name].dataType, times)
        typed.append(value.alias(name))
        faults.append(F.when(failed, F.lit(f"type:{name}")))
    return lines.withColumn("_parts", parts).select("*", *typed), faults


def parse_load_lines(lines: DataFrame, target: str, times: bool = False) -> DataFrame:
    """Split bulk-load lines of ``target`` into its load columns, typed, plus ``bad_reason``.

    Dates are ``yyyy-MM-dd``, followed by a time of day only with ``times``, as in exported text;
    booleans are true or false. A line is bad when its field count differs, a field does not cast to its type, a required
    column is NULL, a string is longer than its limit, a CHECK rule fails, or its subtotal is too large
    to store (``type:subtotal``). Foreign keys and unique keys involve other lines and are checked by
    the loader.
    """
    spec = SPECS[target]
    columns = LOAD_COLUMNS[target]
    out, failures = typed_fields(lines, target, columns, times)
    n_ok = F.size("_parts") == len(columns)
    col_spec = {c.name: c for c in spec.columns}
    for name in columns:
        c = col_spec[name]
        if c.required:
            failures.append(F.when(n_ok & F.col(name).isNull(), F.lit(f"not_null:{name}")))
        if c.max_len is not None:
            failures.append(F.when(F.char_length(F.col(name)) > c.max_len, F.lit(f"too_long:{name}")))
    for rule, (col, fn) in spec.checks.items():
        if col in columns:
            failures.append(F.when(~F.coalesce(fn(F.col(col)), F.lit(True)), F.lit(rule)))
    if target == "order_items":
        too_large = F.abs(F.col("quantity") * F.col("unit_price")) >= AMOUNT_LIMIT
        failures.append(F.when(too_large, F.lit("type:subtotal")))
    return out.withColumn("bad_reason", F.coalesce(*failures)).drop("_parts")


class BadLoadLine(ValueError):
    """A staged line does not fit its table; the whole load is refused."""


def refuse_bad_lines(parsed: DataFrame, target: str) -> None:
    """Raise :class:`BadLoadLine` with the first reason found if any line has a ``bad_reason``."""
    # An aggregate parses each line once, where a filter would repeat the work for every rule.
    bad = parsed.agg(F.min(F.when(F.col("bad_reason").isNotNull(), F.struct("bad_reason", "line"))).alias("bad")).first()["bad"]
    if bad:
        raise BadLoadLine(f"{target}: {bad['bad_reason']} in line {bad['line']!r}")


def load_tsv(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load headerless tab-delimited files of ``target`` into its load columns, typed.

    The load is all or nothing: if any line is bad (field count, type, NOT NULL, length or CHECK),
    :class:`BadLoadLine` is raised with the first reason found. Columns outside the load columns
    are left to the caller (defaults and keys).
    """
    parsed = parse_load_lines(read_tsv(spark, path), target, times=True)
    refuse_bad_lines(parsed, target)
    return parsed.select(*LOAD_COLUMNS[target])


def restore_tsv(spark: SparkSession, path: str, target: str, columns: Sequence[str]) -> DataFrame:
    """Rows of ``target`` from text files that hold ``columns``, keys included, as they were written.

    Unlike :func:`load_tsv` this restores any stored rows: only the number of fields and their types
    count, and a line that does not fit them raises :class:`BadLoadLine`.
    """
    rows, faults = typed_fields(read_tsv(spark, path), target, columns, times=True)
    refuse_bad_lines(rows.withColumn("bad_reason", F.coalesce(*faults)), target)
    return rows.select(*columns)


__all__ = [
    "EMAIL_PATTERN", "BadLoadLine", "format_tsv_lines", "load_tsv", "parse_load_lines", "read_tsv", "restore_tsv", "write_tsv",
]
