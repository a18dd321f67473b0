"""Shop tables without personal data, for development and tests.

Names, emails, password hashes and transaction ids are replaced by invented values. Each follows from the
old one and a secret by HMAC, so equal values stay equal, while nobody without the secret can work out
the stand-in of a known value. Faults stay as they are: invalid emails, values that are too long, emails
that differ only in case or in white space around them.
"""

from __future__ import annotations

import hmac
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.schema import EMAIL_PATTERN

PERSONAL = {"users": ("name", "email", "password_hash"), "payments": ("external_txn_id",)}
BLANKS = " \t\r\n"
VALID_EMAIL = re.compile(EMAIL_PATTERN.removesuffix(r"\z"), re.ASCII)
# Letters of an invented value; 24 of them hold 112 bits.
LETTERS = 24


def letters(secret: str, kind: str, value: str) -> str:
    number = int.from_bytes(hmac.digest(secret.encode(), f"{kind}:{value}".encode(), "sha256"))
    return "".join(chr(97 + number // 26**i % 26) for i in range(LETTERS))


def invented_value(secret: str, kind: str, value: str) -> str:
    """Letters, at least as many as ``value`` has characters between the white space around it."""
    return letters(secret, kind, value).ljust(len(value), "x")


def invented_email(secret: str, kind: str, value: str) -> str:
    """An address that is valid only if ``value`` is, in capitals of its own if ``value`` has any."""
    plain = value.lower()
    name = letters(secret, kind, plain)
    if value != plain:
        other = letters(secret, f"{kind} capitals", value)
        name = name[0].upper() + "".join(a.upper() if b < "n" else a for a, b in zip(name[1:], other))
    domain = "@correo.invalid" if VALID_EMAIL.fullmatch(value) else "@correo" if "@" in value else ""
    return name + "x" * (len(value) - len(name + domain)) + domain


def stand_in(secret: str, kind: str) -> Callable:
    """A column function from personal values to invented ones; white space around them stays."""
    invent = invented_email if kind == "email" else invented_value

    def replaced(value: str | None) -> str | None:
        if value is None:
            return None
        core = value.strip(BLANKS)
        start = len(value) - len(value.lstrip(BLANKS)) if core else 0
        return value[:start] + invent(secret, kind, core) + value[start + len(core) :]

    # The secret travels inside the function, so that no query plan or event log shows it.
    @F.pandas_udf("string")
    def column(values: pd.Series) -> pd.Series:
        return pd.Series([replaced(v) for v in values], dtype=object)

    return column


def anonymous_tables(tables: dict[str, DataFrame], secret: str) -> dict[str, DataFrame]:
    """The tables with every personal value replaced; NULLs and all other values stay."""
    return {
        name: rows.select(*[stand_in(secret, c)(c).alias(c) if c in PERSONAL.get(name, ()) else c for c in rows.columns])
        for name, rows in tables.items()
    }
