"""Bridge rows: one (key, tag) row per element of a tag list.

The rules, which differ from the obvious ``explode_outer``:

- a NULL list gives one ``unknown`` row;
- an empty list gives no row at all (so a later replace-by-key leaves that key's
  stored tags alone);
- a NULL element gives a NULL tag;
- repeated elements and repeated records give repeated rows, unless ``distinct`` is set.

``explode_outer`` followed by ``coalesce`` would turn all three of NULL list, empty
list and NULL element into ``unknown``; coalescing the *list* before a plain
``explode`` keeps them apart. Everything happens in one projection over one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import default_unknown, normalize_tag


def build_bridge(
    df: DataFrame,
    key: Column,
    key_name: str,
    list_col: str,
    tag_name: str,
    *extra: Column | str,
    distinct: bool = False,
) -> DataFrame:
    """Explode ``list_col`` into ``(key_name, tag_name, *extra)`` rows.

    ``key`` is the key expression (for instance a lenient cast of a text key); the
    ``extra`` columns (such as delivery provenance) are carried along unchanged.
    With ``distinct``, rows equal in all these columns are kept once.
    """
    exploded = df.select(
        key.alias(key_name),
        F.explode(default_unknown(list_col)).alias("_raw_tag"),
        *extra,
    )
    tail = [c for c in exploded.columns if c not in (key_name, "_raw_tag")]
    rows = exploded.select(key_name, normalize_tag("_raw_tag").alias(tag_name), *tail)
    return rows.distinct() if distinct else rows
