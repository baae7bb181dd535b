"""Column expressions shared by every job. All are built-in Spark expressions, so
they stay inside whole-stage code generation; none is a Python UDF."""

from starloom.functions.numbers import (
    lenient_double,
    lenient_float,
    lenient_int,
    lenient_long,
    money,
    money_avg,
    money_sum,
)
from starloom.functions.temporal import (
    date_parts,
    epoch_seconds,
    hours_between,
    slice_parts_mismatch,
    visit_date,
    visit_instant,
)
from starloom.functions.text import (
    CATEGORY_SPACE_CHARS,
    UNKNOWN,
    default_unknown,
    is_known_tag,
    normalize_category,
    normalize_tag,
)

__all__ = [
    "CATEGORY_SPACE_CHARS",
    "UNKNOWN",
    "date_parts",
    "default_unknown",
    "epoch_seconds",
    "hours_between",
    "is_known_tag",
    "lenient_double",
    "lenient_float",
    "lenient_int",
    "lenient_long",
    "money",
    "money_avg",
    "money_sum",
    "normalize_category",
    "normalize_tag",
    "slice_parts_mismatch",
    "visit_date",
    "visit_instant",
]
