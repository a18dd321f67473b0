"""Column expressions used across operators. All are built-in Spark expressions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The clock every job runs against unless told otherwise.
DEFAULT_AS_OF = "2027-01-01 00:00:00"


def ts_ntz(value: str) -> Column:
    """A timestamp literal without zone, so it compares with stored zone-less timestamps."""
    return F.lit(value).cast("timestamp_ntz")


def years_before(ts: Column, years: int) -> Column:
    """``ts`` minus whole calendar years; 29 February steps back to 28 February."""
    return ts - F.make_ym_interval(F.lit(years), F.lit(0))


def sanitize_text(col: Column) -> Column:
    """Make a string safe for tab-delimited text: tab and line feed become a space, backslashes go.

    Carriage returns and all other characters are kept.
    """
    return F.translate(col, "\t\n\\", "  ")


def weekday_name(ts: Column) -> Column:
    """English day name padded with spaces to nine characters ('Sunday   ', 'Wednesday')."""
    return F.rpad(F.date_format(ts, "EEEE"), 9, " ")


def weekday_number(ts: Column) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(ts) - 1


def domain_regex(domains: Iterable[str]) -> str:
    """Java regex matching an email whose whole domain is one of ``domains``, ignoring case."""
    alternatives = "|".join(f"\\Q{d}\\E" for d in domains)
    return f"(?i)@(?:{alternatives})\\z"


def draw(seed: int, label: str, *keys: Column) -> Column:
    """A portable pseudo-random bigint in [0, 2**60) from a seed, a label and row keys.

    It depends only on its inputs, never on partitioning or task order, so every rerun and every
    engine that can compute md5 gives the same value.
    """
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(label), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def draw_between(seed: int, label: str, low: int, high: int, *keys: Column) -> Column:
    """A portable draw uniform over the integers ``low..high`` inclusive."""
    return F.lit(low) + F.pmod(draw(seed, label, *keys), F.lit(high - low + 1))


def draw_unit(seed: int, label: str, *keys: Column) -> Column:
    """A portable draw in [0, 1)."""
    return draw(seed, label, *keys).cast("double") / F.lit(float(1 << 60))
