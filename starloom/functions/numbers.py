"""Lenient number parsing and exact money arithmetic.

Feed numbers arrive as text (``' 1990 '``, ``'1987.0'``, ``'3.1e+01'``, ``'69.5kg'``,
``'1,77'``, ``'?'``). A value counts only when, after dropping leading and trailing
ASCII white space, it is a plain signed decimal with an optional exponent; anything
else is NULL rather than an error, whatever the session's ANSI setting. Integers are
truncated toward zero (``'69.5'`` gives 69).

Money is stored as double. Summing doubles depends on the order of the additions, so
a report would change with the partitioning. Sums and means go through a wide
decimal instead, which makes them exact and the same on every run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space around a number is ignored: space, tab, LF, VT, FF, CR.
_ASCII_SPACE = " \t\n\x0b\f\r"
# A plain decimal: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Exact type for money arithmetic: 29 integer digits, 9 fractional.
MONEY_DECIMAL = "decimal(38,9)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c: Column | str) -> Column:
    """The text with surrounding ASCII white space removed, or NULL if it is not a number."""
    trimmed = F.btrim(_col(c), F.lit(_ASCII_SPACE))
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed)


def lenient_double(c: Column | str) -> Column:
    """The number as a double, or NULL."""
    return number_text(c).try_cast("double")


def lenient_float(c: Column | str) -> Column:
    """The number as a 32-bit float, or NULL."""
    return number_text(c).try_cast("double").try_cast("float")


def lenient_int(c: Column | str) -> Column:
    """Truncated toward zero; NULL when unreadable or out of the 32-bit range."""
    return number_text(c).try_cast("double").try_cast("int")


def lenient_long(c: Column | str) -> Column:
    """Truncated toward zero; NULL when unreadable or out of the 64-bit range. Read as a
    decimal, because a double changes integers above 2^53."""
    return number_text(c).try_cast("decimal(38,18)").try_cast("bigint")


def money(c: Column | str) -> Column:
    """A double amount as an exact decimal (its shortest decimal form)."""
    return _col(c).try_cast(MONEY_DECIMAL)


def money_sum(c: Column | str) -> Column:
    """Order-independent sum of a double amount; NULL when every value is NULL."""
    return F.sum(money(c)).cast("double")


def money_avg(c: Column | str) -> Column:
    """Order-independent mean of the non-NULL values of a double amount."""
    return F.try_divide(F.sum(money(c)).cast("double"), F.count(_col(c)))
