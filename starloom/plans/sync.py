"""Bridges that say exactly what each key's latest record says."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.operators.bridge import build_bridge
from starloom.operators.merge import latest_rows_per_key, replace_by_key
from starloom.plans.cleaning import place_key, sql_long, sql_tag
from starloom.plans.merges import DELIVERY_ORDER, labelled_bridges
from starloom.sources.recovery import stored_table
from starloom.sources.schemas import PLACE_BRIDGES, TABLE_SCHEMAS, USER_BRIDGES
from starloom.sources.tables import conform, staged_overwrite, table_path


def _sync(spark: SparkSession, store: str, feed: DataFrame, key: Column, name: str, lists: dict) -> DataFrame:
    """Rewrite the bridges in ``lists`` from the latest records of each key in ``feed``."""
    records = feed.select(key.alias(name), *lists, *DELIVERY_ORDER)
    latest = session.written(latest_rows_per_key(records, [name], DELIVERY_ORDER).select(name, *lists).distinct(), "latest")
    written = {}
    for list_col, (table, tag) in lists.items():
        rows = build_bridge(latest, F.col(name), name, list_col, tag, distinct=True)
        merged = replace_by_key(stored_table(spark, store, table), rows, [name], delivered=latest).distinct()
        written[table] = staged_overwrite(spark, conform(merged, TABLE_SCHEMAS[table]), table_path(store, table))
    return labelled_bridges(written, name).select("bridge", F.col(name).cast("string").alias("key_text"), "tag")


def sync_bridges(spark: SparkSession, store: str, place_feed: DataFrame, user_feed: DataFrame) -> DataFrame:
    """Rewrite all five bridges of ``store``; returns their rows as ``bridge, key_text, tag``.

    The ordinary loads leave a key's tags alone when its list arrives empty, and keep repeats.
    Here the latest record of a delivered key has the last word, so an empty list clears its
    tags; records that tie add up. No row stands twice, also among keys that were not
    delivered. A second run changes nothing.
    """
    places = _sync(spark, store, place_feed, place_key("placeId"), "placeId", PLACE_BRIDGES)
    return places.unionByName(_sync(spark, store, user_feed, F.col("userId"), "userId", USER_BRIDGES))


# Reference SQL (DuckDB dialect, tables as views under their names).


def _bridge_sql(feed: str, key: str, raw_key: str, list_col: str, table: str, tag: str) -> str:
    return f"""
select '{table}' as bridge, k::varchar as key_text, tag from (
  with latest as (
    select * from (
      select {raw_key} as k, {list_col} as tags,
        rank() over (partition by {raw_key} order by landed_at desc, source_file desc) as place
      from {feed}
    ) where place = 1
  )
  select {key} as k, {tag} as tag from {table} s
  where not exists (select 1 from latest where k is not distinct from s.{key})
  union
  select k, {sql_tag('t')} from (select k, unnest(coalesce(tags, ['unknown'])) as t from latest)
)"""


SYNC_BRIDGES_SQL = " union all ".join(
    [_bridge_sql("place_details", "placeId", sql_long("placeId"), c, *names) for c, names in PLACE_BRIDGES.items()]
    + [_bridge_sql("user_details", "userId", "userId", c, *names) for c, names in USER_BRIDGES.items()]
)
