"""Strict parsing of raw text columns.

Spark 4 runs in ANSI mode, where a bad cast or date aborts the job; every
parser here uses the ``try_`` forms and a layout check so that bad values
become NULL and can be routed to rejects instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of the two transaction types, compared after lower-casing
# but with white space kept (so ' credit' is not accepted).
CREDIT_SPELLINGS = ("credit", "cr")
DEBIT_SPELLINGS = ("debit", "dr")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_strict(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Date from text in exactly ``fmt`` (digits in the same places); NULL otherwise.

    Impossible dates such as 2024-02-30 or 20241345 give NULL, as do empty
    text and other layouts (2024/01/05 against yyyy-MM-dd).
    """
    c = _col(c)
    pattern = "^" + "".join(r"\d" if ch in "yMdHms" else _escape(ch) for ch in fmt) + "$"
    return F.when(c.rlike(pattern), F.try_to_date(c, fmt))


def parse_timestamp_strict(c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Timestamp (no time zone) from text in exactly ``fmt``; NULL otherwise."""
    c = _col(c)
    pattern = "^" + "".join(r"\d" if ch in "yMdHms" else _escape(ch) for ch in fmt) + "$"
    # Only times that exist are read, as they stand: in a session's own time zone an
    # hour may be skipped, midnight too.
    real = c.rlike(pattern) & F.try_to_timestamp(c, F.lit(fmt)).isNotNull()
    return F.when(real, F.to_timestamp_ntz(c, F.lit(fmt)))


def _escape(ch: str) -> str:
    return "\\" + ch if ch in r".^$*+?()[]{}|\/" else ch


def normalize_txn_type(c) -> Column:
    """``credit`` / ``debit`` for the accepted spellings, NULL for anything else."""
    low = F.lower(_col(c))
    return (F.when(low.isin(*CREDIT_SPELLINGS), F.lit("credit"))
             .when(low.isin(*DEBIT_SPELLINGS), F.lit("debit")))


def signed_amount(amount, txn_type) -> Column:
    """``+amount`` for credits, ``-amount`` for every other type."""
    return F.when(_col(txn_type) == "credit", _col(amount)).otherwise(-_col(amount))


def split_two(c, delimiter: str = ",") -> tuple[Column, Column]:
    """First and second parts of a regex split; the second is NULL when absent.

    ``get`` returns NULL past the end, where plain indexing would fail under ANSI.
    """
    parts = F.split(_col(c), delimiter)
    return F.get(parts, 0), F.get(parts, 1)
