"""Text normalisers for tags and profile categories.

Two rules exist on purpose, because stored data was written with both:

- tags (bridge values): every ``-`` becomes ``_``, then lower case; spaces are kept
  and nothing is trimmed, so ``Fast-Food`` and ``FAST_FOOD`` meet at ``fast_food``
  while ``fast food`` stays apart;
- categories (dimension values): every ``?`` becomes ``unknown``, every ASCII
  white-space character or ``-`` becomes ``_``, then lower case; nothing is trimmed
  and other characters (such as the no-break space) are kept.

NULL stays NULL in both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The literal that stands for a missing answer or a missing list.
UNKNOWN = "unknown"

# Characters a category turns into "_": space, tab, LF, VT, FF, CR and hyphen.
CATEGORY_SPACE_CHARS = " \t\n\x0b\f\r-"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_tag(c: Column | str) -> Column:
    """``Fast-Food`` -> ``fast_food``; ``Valet Parking`` -> ``valet parking``."""
    return F.lower(F.translate(_col(c), "-", "_"))


def normalize_category(c: Column | str) -> Column:
    """``?`` -> ``unknown``; ``Social Drinker`` -> ``social_drinker``."""
    marked = F.replace(_col(c), F.lit("?"), F.lit(UNKNOWN))
    return F.lower(F.translate(marked, CATEGORY_SPACE_CHARS, "_" * len(CATEGORY_SPACE_CHARS)))


def default_unknown(list_col: Column | str) -> Column:
    """A NULL list becomes ``['unknown']``; an empty list stays empty (and so yields no
    bridge row when exploded), and NULL elements stay NULL."""
    return F.coalesce(_col(list_col), F.array(F.lit(UNKNOWN)))


def is_known_tag(c: Column | str) -> Column:
    """True for a tag that is neither NULL nor ``unknown``."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(UNKNOWN))
