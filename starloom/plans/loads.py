"""Loading many feed deliveries at once.

Deliveries must take effect in order (landing time, then file name): the latest
delivery of a key wins for the dimension and the bridges, the earliest for facts.
Applying them one by one would cost one full merge and rewrite per delivery (and a
day of two-hourly deliveries is a dozen of them). The loads here fold any number of
deliveries in one pass instead, with the same result as applying them in order:

- bridges: a key's final tags are the rows of the latest delivery that produced
  any row for it (an empty list produces none and so leaves older tags in force);
  keys no delivery touched keep their stored rows;
- users: a user's final rows are those of the latest delivery carrying the user;
- facts: a key's fact comes from the earliest delivery carrying it (within that
  delivery the earliest visit), stamped with that delivery's landing time, and is
  appended only when the store does not hold the key yet.

Each table is staged before it replaces the stored one, so reruns are safe and a
rerun of the same deliveries changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.merge import first_per_key, latest_rows_per_key, replace_by_key
from starloom.plans.cleaning import (
    earliest_visit_order,
    sql_long,
    sql_tag,
    place_bridge_rows,
    place_key,
    user_bridge_rows,
    visit_candidates,
)
from starloom.plans.merges import (
    DELIVERY_ORDER,
    append_facts_in_store,
    labelled_bridges,
    latest_profiles,
)
from starloom.sources.recovery import stored_table
from starloom.sources.schemas import (
    FACT_KEY,
    PLACE_BRIDGES,
    TABLE_SCHEMAS,
    USER_BRIDGES,
    USERS_COLUMNS,
)
from starloom.sources.tables import conform, read_table, staged_overwrite, table_path

log = logging.getLogger(__name__)


def latest_bridge_rows(rows: DataFrame, key: str) -> DataFrame:
    """Bridge rows of each key from the latest delivery that produced rows for it."""
    return latest_rows_per_key(rows, [key], DELIVERY_ORDER).drop(*DELIVERY_ORDER)


def fold_place_bridges(stored: dict[str, DataFrame], place_feed: DataFrame) -> dict[str, DataFrame]:
    """The three place bridges after all deliveries of ``place_feed``."""
    out = {}
    for list_col, (table, _) in PLACE_BRIDGES.items():
        rows = place_bridge_rows(place_feed, list_col, *DELIVERY_ORDER)
        out[table] = replace_by_key(stored[table], latest_bridge_rows(rows, "placeId"), ["placeId"])
    return out


def fold_user_bridges(stored: dict[str, DataFrame], user_feed: DataFrame) -> dict[str, DataFrame]:
    """Both user bridges after all deliveries of ``user_feed``."""
    out = {}
    for list_col, (table, _) in USER_BRIDGES.items():
        rows = user_bridge_rows(user_feed, list_col, *DELIVERY_ORDER)
        out[table] = replace_by_key(stored[table], latest_bridge_rows(rows, "userId"), ["userId"])
    return out


def fold_users(stored: DataFrame, user_feed: DataFrame) -> DataFrame:
    """The user dimension after all deliveries: each user's latest delivered rows."""
    batch = latest_profiles(user_feed).select(*USERS_COLUMNS)
    return replace_by_key(stored.select(*USERS_COLUMNS), batch, ["userId"])


def first_delivered_facts(user_feed: DataFrame, stamp: Column | None = None) -> DataFrame:
    """One fact per key from the earliest delivery carrying it, stamped with that
    delivery's landing time (or ``stamp``)."""
    stamp = stamp if stamp is not None else F.col("landed_at")
    cands = visit_candidates(user_feed.withColumn("_stamp", stamp), F.col("_stamp"), *DELIVERY_ORDER)
    order = [*DELIVERY_ORDER, *earliest_visit_order()]
    return first_per_key(cands, FACT_KEY, order).drop(*DELIVERY_ORDER)


def null_key_records(feed: DataFrame, key: Column) -> int:
    """How many records carry no usable key (logged by the loads)."""
    return feed.where(key.isNull()).count()


def _write(spark: SparkSession, store: str, table: str, df: DataFrame) -> DataFrame:
    return staged_overwrite(spark, conform(df, TABLE_SCHEMAS[table]), table_path(store, table))


def load_places(spark: SparkSession, store: str, place_feed: DataFrame) -> DataFrame:
    """Fold place deliveries into the three bridges of ``store``; returns the final
    rows as ``bridge, placeId, tag``."""
    missing = null_key_records(place_feed, place_key("placeId"))
    log.info("place feed: %d records without a usable placeId", missing)
    stored = {t: stored_table(spark, store, t) for t, _ in PLACE_BRIDGES.values()}
    written = {
        table: _write(spark, store, table, df)
        for table, df in fold_place_bridges(stored, place_feed).items()
    }
    return labelled_bridges(written, "placeId")


def load_users(
    spark: SparkSession, store: str, user_feed: DataFrame, stamp: Column | None = None
) -> DataFrame:
    """Fold user deliveries into users, both user bridges and the facts of ``store``.

    Returns ``table_name, rows, new_rows`` (final count, and final minus stored)."""
    missing = null_key_records(user_feed, F.col("userId"))
    log.info("user feed: %d records without a userId", missing)
    names = ["users", *[t for t, _ in USER_BRIDGES.values()], "fct_user_place_interaction"]
    before = {t: stored_table(spark, store, t).count() for t in names}

    stored_users = read_table(spark, store, "users")
    _write(spark, store, "users", fold_users(stored_users, user_feed))
    stored_bridges = {t: read_table(spark, store, t) for t, _ in USER_BRIDGES.values()}
    for table, df in fold_user_bridges(stored_bridges, user_feed).items():
        _write(spark, store, table, df)
    append_facts_in_store(spark, store, first_delivered_facts(user_feed, stamp))

    after = [(t, read_table(spark, store, t).count()) for t in names]
    rows = [(t, n, n - before[t]) for t, n in after]
    return spark.createDataFrame(rows, "table_name string, rows bigint, new_rows bigint")



# Reference SQL (DuckDB dialect) for the place load in closed form: per key, the rows of
# the latest delivery that produced any row replace the stored rows. The tests also
# replay the deliveries one by one.


def _place_bridge_sql(list_col: str, table: str, tag: str) -> str:
    rows = f"""
select {sql_long('placeId')} as placeId, {sql_tag('t')} as tag, landed_at, source_file
from (select placeId, unnest(coalesce({list_col}, ['unknown'])) as t, landed_at, source_file
      from place_details)"""
    latest = f"""
select placeId, tag from (
  select *, rank() over (partition by placeId order by landed_at desc, source_file desc) as rk
  from ({rows})
) where rk = 1"""
    return f"""
select '{table}' as bridge, placeId, {tag} as tag from {table} s
where not exists (select 1 from ({latest}) b where b.placeId is not distinct from s.placeId)
union all select '{table}', placeId, tag from ({latest})"""


LOAD_PLACES_SQL = " union all ".join(
    _place_bridge_sql(list_col, table, tag) for list_col, (table, tag) in PLACE_BRIDGES.items()
)
