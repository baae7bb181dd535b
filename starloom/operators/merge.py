"""Merges for plain Parquet tables: deduplication, replace-by-key, type-1 upsert and
insert-if-absent.

Keys are always compared NULL-safely (``<=>``): with plain ``=`` a row with a NULL
key never matches and is added again by every rerun, so reruns would not be
idempotent. Spark plans ``<=>`` keys as ordinary equi-join keys.

Skew: a key may hold a large share of the rows (a NULL key, a flagship place). The
"keep one row per key" steps are written as ``min``/``max`` over a struct, which is an
aggregate with map-side partial aggregation: a hot key is reduced to one row per
input partition before anything is shuffled. The merges themselves join a table with
the *distinct keys* of the other side, so the hot key appears once on that side and
adaptive execution can split the large side's partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_safe_match(left: str, right: str, keys: Sequence[str]) -> Column:
    return reduce(
        lambda a, b: a & b,
        [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys],
    )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct key tuples of ``df``."""
    return df.select(*keys).distinct()


def without_keys_of(stored: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``stored`` whose key (NULL equal to NULL) does not occur in ``other``.

    The key is compared as one struct, in which NULLs are equal: the keys then stay where
    ``distinct`` has put them, instead of being shuffled again for the join.
    """
    key = lambda df: F.struct(*[df[k] for k in keys])
    there = other.select(key(other).alias("_key")).distinct()
    return stored.join(there, key(stored) == there["_key"], "left_anti")


def replace_by_key(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], delivered: DataFrame | None = None
) -> DataFrame:
    """Every stored row whose key the batch does not carry, plus every batch row.

    A key present in the batch loses *all* its stored rows; keys absent from the batch
    keep theirs. Repeated rows stay repeated. Applying the same batch twice gives the
    same result.

    ``delivered`` holds the keys to replace, if they are more than those of the batch rows: a
    key delivered with an empty list has no row, and is cleared only if it is named here.
    """
    replaced = batch.select(*keys)
    if delivered is not None:
        replaced = replaced.unionByName(delivered.select(*keys))
    kept = without_keys_of(stored, replaced, keys)
    return kept.unionByName(batch.select(*stored.columns))


def insert_if_absent(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key (NULL equal to NULL) is not stored yet."""
    return without_keys_of(batch, stored, keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], payload: Sequence[str] | None = None
) -> DataFrame:
    """One row per key (NULL keys form one group): the row with the smallest ``order``.

    ``order`` is compared left to right, ascending, NULLs first; callers express
    "NULL last" by putting ``c.isNull()`` before ``c`` and "descending" by negating. A
    column given by its name is shuffled once, as an expression it is beside its own result.
    Columns not listed in ``order`` break remaining ties, so the result is
    deterministic. Written as ``min(struct(...))``: an aggregate with map-side partial
    aggregation, safe for hot keys.
    """
    payload = [c for c in (payload or df.columns) if c not in keys]
    ranked = F.struct(
        *[F.col(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(c) for c in payload if c not in [o for o in order if isinstance(o, str)]],
    )
    best = df.groupBy(*keys).agg(F.min(ranked).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*df.columns)


def latest_rows_per_key(
    df: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """All rows of each key that carry its greatest ``recency`` value (compared left to
    right); rows tied on it are all kept.

    The greatest value per key is an aggregate (partial aggregation absorbs hot keys);
    the rows are then picked out with a NULL-safe join on key and recency.
    """
    latest = df.groupBy(*keys).agg(F.max(F.struct(*recency)).alias("_latest"))
    latest = latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in recency])
    return df.alias("_r").join(
        latest.alias("_l"), _null_safe_match("_r", "_l", [*keys, *recency]), "left_semi"
    )


def agreed(c: str) -> Column:
    """An aggregate: the one value that all rows with a value agree on, else NULL."""
    return F.when(F.min(c) == F.max(c), F.min(c))
