"""Visit time parsing and gap arithmetic.

A visit's time text (``2025-03-04 09:05:00``, ``2025-3-4 9:05:00``,
``2025-03-04T09:05:00Z``, ``2025-03-04 01:05:00+02:00``, ``2025-03-04``, ``N/A``)
gives two values:

- the visit day, read from the year-month-day written at the start of the text, as
  the visitor wrote it (no time-zone shift), NULL unless it is a real calendar date;
- the visit instant, the whole text as a timestamp, UTC unless the text carries
  ``Z`` or an offset; a date alone means midnight.

The fact table's ``year``, ``month`` and ``day`` partition values are taken from the
parsed day, never sliced out of the text, so they can't disagree with it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day at the start of the text, followed by its end, a space or 'T'.
DATE_PREFIX_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:\z|[ T])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def visit_date(text: Column | str) -> Column:
    """The calendar date written at the start of the text, or NULL."""
    t = _col(text)
    ok = t.rlike(DATE_PREFIX_PATTERN)
    y = F.regexp_extract(t, DATE_PREFIX_PATTERN, 1)
    m = F.lpad(F.regexp_extract(t, DATE_PREFIX_PATTERN, 2), 2, "0")
    d = F.lpad(F.regexp_extract(t, DATE_PREFIX_PATTERN, 3), 2, "0")
    return F.when(ok, F.concat_ws("-", y, m, d).try_cast("date"))


def visit_instant(text: Column | str) -> Column:
    """The whole text as an instant (the session time zone must be UTC). A text that does
    not begin with a date gives NULL; a cast alone would read a bare time as today's."""
    t = _col(text)
    return F.when(t.rlike(DATE_PREFIX_PATTERN), t.try_cast("timestamp"))


def date_parts(day: Column | str) -> dict[str, Column]:
    """``year``, ``month`` and ``day`` integers of a date column."""
    d = _col(day)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def slice_parts_mismatch(text: Column | str, day: Column | str) -> Column:
    """True when fixed-offset slices of the text (characters 1-4, 6-7, 9-10, each read
    as an integer) do not all equal the parsed day's parts; NULL text gives NULL."""
    t, d = _col(text), _col(day)
    sliced = [
        F.substring(t, 1, 4).try_cast("int"),
        F.substring(t, 6, 2).try_cast("int"),
        F.substring(t, 9, 2).try_cast("int"),
    ]
    parsed = [F.year(d), F.month(d), F.dayofmonth(d)]
    all_equal = F.coalesce(
        (sliced[0] == parsed[0]) & (sliced[1] == parsed[1]) & (sliced[2] == parsed[2]),
        F.lit(False),
    )
    return F.when(t.isNotNull(), ~all_equal)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds, cut toward the past (01.9 s gives 1)."""
    return F.unix_seconds(_col(ts).cast("timestamp"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in hours, each cut to whole seconds first; 01.9 s to 03.1 s is
    2 seconds, not the 1.2 a plain difference gives nor the 1 of ``timestampdiff``."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(3600.0)
