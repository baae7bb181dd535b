"""Merging feed batches into the stored tables.

Pure DataFrame forms (stored + batch -> result) for each load rule:

- ``replace_place_bridge`` / ``replace_user_bridges``: every key the batch carries
  loses all its stored tags and gets the batch's; other keys keep theirs. A key whose
  lists were all empty carries no row, so it keeps its stored tags.
- ``upsert_users``: type-1 upsert; the latest delivered record of a user replaces
  every stored row of that user, NULLs included. Nothing is deleted.
- ``new_facts``: insert-if-absent at the grain user x place x day; stored facts are
  never changed, and a late fact goes to its own (old) day.
- ``dedupe_facts``: repair a fact table that already holds repeated keys.
- ``latest_place_records``: the last delivered record of each place as given.
- ``user_profile_history``: the type-2 history that the type-1 dimension forgets.

Store forms (``*_in_store``) apply the same rules to a store folder: the result is
staged and then replaces the stored table, and new facts are appended into their
day partitions. All of them are idempotent: running them again with the same batch
leaves every table as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import session
from starloom.operators.merge import (
    first_per_key,
    insert_if_absent,
    latest_rows_per_key,
    replace_by_key,
)
from starloom.plans.cleaning import (
    clean_profiles,
    flatten_facts,
    place_bridge_rows,
    user_bridge_rows,
)
from starloom.plans.storage import append_to_store, facts_of_days
from starloom.sources.recovery import stored_table
from starloom.sources.schemas import (
    FACT_COLUMNS,
    FACT_KEY,
    PARTITION_COLUMNS,
    PLACE_BRIDGES,
    PROFILE_COLUMNS,
    TABLE_SCHEMAS,
    USER_BRIDGES,
    USERS_COLUMNS,
)
from starloom.sources.tables import (
    conform,
    read_table,
    staged_overwrite,
    table_path,
)

# A delivery is ordered by its landing time, then its file name.
DELIVERY_ORDER = ("landed_at", "source_file")


def replace_place_bridge(stored: DataFrame, place_feed: DataFrame, list_col: str) -> DataFrame:
    """The bridge of ``list_col`` after replacing the tags of every place in the batch."""
    return replace_by_key(stored, place_bridge_rows(place_feed, list_col), ["placeId"])


def replace_user_bridge(stored: DataFrame, user_feed: DataFrame, list_col: str) -> DataFrame:
    """A user bridge after replacing the tags of every user in the batch."""
    return replace_by_key(stored, user_bridge_rows(user_feed, list_col), ["userId"])


def latest_profiles(user_feed: DataFrame) -> DataFrame:
    """Cleaned profiles, keeping per user only the rows of the latest delivery (all
    rows tied on it, so an exact repeat stays twice)."""
    return latest_rows_per_key(clean_profiles(user_feed), ["userId"], DELIVERY_ORDER)


def upsert_users(stored: DataFrame, user_feed: DataFrame) -> DataFrame:
    """The user dimension after a type-1 upsert of the batch's latest profiles."""
    batch = latest_profiles(user_feed).select(*USERS_COLUMNS)
    return replace_by_key(stored.select(*USERS_COLUMNS), batch, ["userId"])


def stored_facts_for_days(stored: DataFrame, days: Sequence[dt.date | None]) -> DataFrame:
    """Stored facts that can share a key with a batch covering ``days``.

    The visit date itself decides, not the partition values: a fact that an earlier load
    put into the wrong partition is stored all the same.
    """
    real = [d for d in days if d is not None]
    cond = F.col("visitDate").isin(real) if real else F.lit(False)
    if len(real) < len(days):
        cond = cond | F.col("visitDate").isNull()
    return stored.where(cond)


def batch_days(batch: DataFrame) -> list[dt.date | None]:
    """The distinct visit days of a batch (bounded by the calendar, not by the data)."""
    return [r[0] for r in batch.select("visitDate").distinct().collect()]


def new_facts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch facts whose (userId, placeID, visitDate) is not stored yet, comparing only
    against the stored facts of the batch's days."""
    relevant = stored_facts_for_days(stored, batch_days(batch))
    return insert_if_absent(batch, relevant, FACT_KEY)


def dedupe_facts(facts: DataFrame) -> DataFrame:
    """One fact per (userId, placeID, visitDate): the earliest visit, then the earliest
    load, then the smallest amount and ratings (NULL first); remaining ties fall to
    the partition values, so the choice is deterministic."""
    order = [
        F.col("visitDateTime").isNull(),
        F.col("visitDateTime"),
        F.col("insertedDateTime"),
        F.col("salesAmount"),
        F.col("foodRating"),
        F.col("restRating"),
        F.col("serviceRating"),
        F.col("year"),
        F.col("month"),
        F.col("day"),
    ]
    return first_per_key(facts.select(*FACT_COLUMNS), FACT_KEY, order)


def user_profile_history(user_feed: DataFrame) -> DataFrame:
    """Versioned (type-2) history of each user's cleaned profile across deliveries.

    A delivery's state for a user is the set of distinct cleaned profiles it carries
    for that user; a new version starts whenever the state differs from the user's
    previous delivery. One row per (version, profile in it): the user, the profile,
    ``valid_from`` (the delivery's landing time), ``valid_to`` (the next version's,
    NULL for the current one) and the delivering file. Users without a key are left
    out. States are collected per (user, delivery), which holds a handful of records.
    """
    cleaned = clean_profiles(user_feed).where(F.col("userId").isNotNull())
    profile = F.struct(*[F.col(c) for c in PROFILE_COLUMNS])
    states = cleaned.groupBy("userId", *DELIVERY_ORDER).agg(
        F.array_sort(F.collect_set(profile)).alias("_state")
    )
    w = Window.partitionBy("userId").orderBy(*DELIVERY_ORDER)
    prev = F.lag("_state").over(w)
    versions = states.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("_state"))
    )
    wv = Window.partitionBy("userId").orderBy(*DELIVERY_ORDER)
    versions = versions.select(
        "userId", "_state", F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(wv).alias("valid_to"), "source_file",
    )
    rows = versions.select(
        "userId", F.explode("_state").alias("_p"), "valid_from", "valid_to", "source_file"
    )
    return rows.select(
        "userId", *[F.col(f"_p.{c}").alias(c) for c in PROFILE_COLUMNS],
        "valid_from", "valid_to", "source_file",
    )


def latest_place_records(place_feed: DataFrame) -> DataFrame:
    """The records of each place key (text as given, NULL one group) from its latest
    delivery; identical records count once."""
    cols = ["placeId", *PLACE_BRIDGES, "source_file", "landed_at"]
    latest = latest_rows_per_key(place_feed.select(*cols), ["placeId"], DELIVERY_ORDER)
    return latest.distinct()


def replace_user_bridges(
    user_feed: DataFrame, user_cuisines: DataFrame, user_payment_methods: DataFrame
) -> dict[str, DataFrame]:
    """Both user bridges after replacing the tags of every user in the batch."""
    stored = {"user_cuisines": user_cuisines, "user_payment_methods": user_payment_methods}
    return {
        table: replace_user_bridge(stored[table], user_feed, list_col)
        for list_col, (table, _) in USER_BRIDGES.items()
    }


def labelled_bridges(bridges: dict[str, DataFrame], key: str) -> DataFrame:
    """Stack bridges as ``bridge, <key>, tag`` rows."""
    parts = [
        df.select(F.lit(name).alias("bridge"), F.col(key), F.col(df.columns[1]).alias("tag"))
        for name, df in bridges.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# Store forms: apply a batch to the tables of a store folder.


def replace_bridge_in_store(
    spark: SparkSession, store: str, table: str, batch_rows: DataFrame, key: str
) -> DataFrame:
    """Replace-by-key merge of bridge rows into a stored bridge, staged."""
    stored = stored_table(spark, store, table)
    merged = conform(replace_by_key(stored, batch_rows.select(*stored.columns), [key]),
                     TABLE_SCHEMAS[table])
    return staged_overwrite(spark, merged, table_path(store, table))


def upsert_users_in_store(spark: SparkSession, store: str, user_feed: DataFrame) -> DataFrame:
    """Upsert the batch into the store's user dimension (staged) and return it."""
    merged = conform(upsert_users(stored_table(spark, store, "users"), user_feed),
                     TABLE_SCHEMAS["users"])
    return staged_overwrite(spark, merged, table_path(store, "users"))


def append_facts_in_store(
    spark: SparkSession, store: str, batch: DataFrame
) -> DataFrame:
    """Append the batch facts that are not stored yet into their day partitions and
    return exactly the appended rows.

    The batch is written down first, so that it is computed once. Only the partitions of
    its days are compared; the new facts are staged before the append, so appending to the
    table cannot change which rows count as new while they are written.
    """
    schema = TABLE_SCHEMAS["fct_user_place_interaction"]
    batch = session.written(conform(batch, schema), "batch-facts")
    stored = facts_of_days(spark, store, batch_days(batch))
    appended = session.written(insert_if_absent(batch, stored, FACT_KEY), "new-facts")
    append_to_store(spark, store, appended)
    return appended


def flatten_and_append_in_store(
    spark: SparkSession, store: str, user_feed: DataFrame, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Flatten the feed's visits and append the new facts to the store."""
    return append_facts_in_store(spark, store, flatten_facts(user_feed, loaded_at))


# Jobs over a store folder: (spark, root) -> DataFrame, computed without writing.


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    session.prepare(spark)
    return [read_table(spark, root, n) for n in names]


def dedupe_facts_job(spark: SparkSession, root: str) -> DataFrame:
    (facts,) = _tables(spark, root, "fct_user_place_interaction")
    return dedupe_facts(facts)


def user_profile_history_job(spark: SparkSession, root: str) -> DataFrame:
    (feed,) = _tables(spark, root, "user_details")
    return user_profile_history(feed)


def latest_place_records_job(spark: SparkSession, root: str) -> DataFrame:
    (feed,) = _tables(spark, root, "place_details")
    return latest_place_records(feed)


# Reference SQL (DuckDB dialect, tables as views under their names) stating what each
# merge leaves in its table; the tests compare the jobs with it.


def _sql_user_bridge(list_col: str) -> str:
    return (
        f"select userId, lower(replace(t, '-', '_')) as tag from "
        f"(select userId, unnest(coalesce({list_col}, ['unknown'])) as t from user_details)"
    )


def _replaced_sql(stored: str, key: str, batch: str, cols: str) -> str:
    return f"""
select {cols} from {stored} s
where not exists (select 1 from ({batch}) b where b.{key} is not distinct from s.{key})
union all select {cols} from ({batch})"""


def _build_replace_sql() -> str:
    from starloom.plans.cleaning import BUILD_BRIDGE_SQL

    return _replaced_sql("place_cuisines", "placeId", BUILD_BRIDGE_SQL, "placeId, servedCuisines")


def _latest_profiles_sql() -> str:
    from starloom.plans.cleaning import CLEAN_PROFILES_SQL

    return f"""
select * exclude (rk) from (
  select *, rank() over (partition by userId order by landed_at desc, source_file desc) as rk
  from ({CLEAN_PROFILES_SQL})
) where rk = 1"""


def _new_facts_sql() -> str:
    from starloom.plans.cleaning import FLATTEN_FACTS_SQL

    return f"""
select * from ({FLATTEN_FACTS_SQL}) b
where not exists (
  select 1 from fct_user_place_interaction s
  where s.userId is not distinct from b.userId and s.placeID is not distinct from b.placeID
    and s.visitDate is not distinct from b.visitDate)"""


REPLACE_BY_KEY_SQL = _build_replace_sql()
UPSERT_DIMENSION_SQL = _replaced_sql(
    "users", "userId", _latest_profiles_sql(), ", ".join(USERS_COLUMNS)
)
REPLACE_USER_BRIDGES_SQL = " union all ".join(
    f"select '{table}' as bridge, userId, tag from ("
    + _replaced_sql(
        f"(select userId, {tag} as tag from {table})", "userId", _sql_user_bridge(list_col),
        "userId, tag",
    )
    + ")"
    for list_col, (table, tag) in USER_BRIDGES.items()
)
APPEND_NEW_FACTS_SQL = _new_facts_sql()

DEDUPE_FACTS_SQL = """
select * exclude (rn) from (
  select *, row_number() over (partition by userId, placeID, visitDate
    order by visitDateTime asc nulls last, insertedDateTime, salesAmount asc nulls first,
      foodRating asc nulls first, restRating asc nulls first, serviceRating asc nulls first,
      year asc nulls first, month asc nulls first, day asc nulls first) as rn
  from fct_user_place_interaction
) where rn = 1
"""

LATEST_PLACE_RECORDS_SQL = """
select distinct placeId, acceptedPayments, servedCuisines, parkingType, source_file, landed_at
from (
  select *, rank() over (partition by placeId order by landed_at desc, source_file desc) as rk
  from place_details
) where rk = 1
"""


def _profile_history_sql() -> str:
    from starloom.plans.cleaning import CLEAN_PROFILES_SQL

    fields = ", ".join(f"{c} := {c}" for c in PROFILE_COLUMNS)
    outs = ", ".join(f"p.{c} as {c}" for c in PROFILE_COLUMNS)
    return f"""
with c as (select * from ({CLEAN_PROFILES_SQL}) where userId is not null),
s as (
  select userId, landed_at, source_file, list_sort(list_distinct(list(struct_pack({fields}))))
    as st
  from c group by userId, landed_at, source_file
), l as (
  select *, lag(st) over (partition by userId order by landed_at, source_file) as prev from s
), v as (
  select userId, st, landed_at as valid_from, source_file,
    lead(landed_at) over (partition by userId order by landed_at, source_file) as valid_to
  from l where prev is null or prev is distinct from st
)
select userId, {outs}, valid_from, valid_to, source_file
from (select userId, unnest(st) as p, valid_from, valid_to, source_file from v)"""


USER_PROFILE_HISTORY_SQL = _profile_history_sql()
