"""Data-quality checks over the stored tables and the feeds.

Each check returns the offending rows or a per-group summary, so it can be written
to a side table for review before the revenue reports run:

- fact grain violations, facts with missing keys or invalid amounts, partitions whose
  values disagree with the visit date;
- referential gaps between facts and the user dimension or the cuisine bridge;
- repeated bridge rows, dimension completeness and pending profile changes;
- per-delivery statistics of both feeds and late-arriving facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.functions.numbers import money_sum
from starloom.functions.text import UNKNOWN
from starloom.operators.merge import without_keys_of
from starloom.plans.merges import latest_profiles
from starloom.sources.schemas import (
    FACT_COLUMNS,
    FACT_KEY,
    NUMBER_COLUMNS,
    PLACE_BRIDGES,
    PROFILE_COLUMNS,
    USER_BRIDGES,
)
from starloom.sources.tables import read_table


def fact_key_duplicates(facts: DataFrame) -> DataFrame:
    """(userId, placeID, visitDate) groups, NULL equal to NULL, stored more than once."""
    groups = facts.groupBy(*FACT_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("insertedDateTime").alias("first_inserted"),
        F.max("insertedDateTime").alias("last_inserted"),
    )
    return groups.where(F.col("copies") > 1)


def null_key_facts(facts: DataFrame) -> DataFrame:
    """Facts missing a user, place or day, with the missing parts named in order."""
    missing = F.concat_ws(
        ",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in FACT_KEY]
    )
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in FACT_KEY])
    return facts.where(any_null).select(*FACT_COLUMNS, missing.alias("missing"))


def invalid_amount_facts(facts: DataFrame) -> DataFrame:
    """Facts with a NULL ('missing') or negative ('negative') amount; zero is valid."""
    amount = F.col("salesAmount")
    reason = F.when(amount.isNull(), F.lit("missing")).when(amount < 0, F.lit("negative"))
    return facts.where(amount.isNull() | (amount < 0)).select(*FACT_COLUMNS, reason.alias("reason"))


def partition_day(year: str = "year", month: str = "month", day: str = "day"):
    """The calendar date named by partition values, NULL when they name none."""
    text = F.concat_ws("-", F.col(year), F.col(month), F.col(day))
    return F.try_to_date(text, "y-M-d")


def partition_date_mismatch(facts: DataFrame) -> DataFrame:
    """Per (year, month, day) partition: rows, and rows whose visit date is not the
    date those values name."""
    named = partition_day()
    bad = F.col("visitDate").isNull() | named.isNull() | (F.col("visitDate") != named)
    return facts.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(bad, 1)).alias("mismatched"),
    )


def orphan_fact_users(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Users referenced by facts but absent from the dimension (exact text)."""
    known = facts.where(F.col("userId").isNotNull())
    orphans = without_keys_of(known, users.where(F.col("userId").isNotNull()), ["userId"])
    return orphans.groupBy("userId").agg(
        F.count(F.lit(1)).alias("facts"), money_sum("salesAmount").alias("spend")
    )


def untagged_places(facts: DataFrame, cuisines: DataFrame) -> DataFrame:
    """Places with facts but no row at all in the cuisine bridge."""
    placed = facts.where(F.col("placeID").isNotNull())
    keys = cuisines.where(F.col("placeId").isNotNull()).select(F.col("placeId").alias("placeID"))
    missing = without_keys_of(placed, keys, ["placeID"])
    return missing.groupBy("placeID").agg(
        F.count(F.lit(1)).alias("facts"), money_sum("salesAmount").alias("revenue")
    )


def bridge_duplicate_rows(bridges: dict[str, DataFrame]) -> DataFrame:
    """(key, tag) rows stored more than once, per bridge; the key as text."""
    parts = []
    for name, df in bridges.items():
        key, tag = df.columns[0], df.columns[1]
        groups = df.groupBy(key, tag).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            groups.where(F.col("copies") > 1).select(
                F.lit(name).alias("bridge"),
                F.col(key).cast("string").alias("key_text"),
                F.col(tag).alias("tag"),
                "copies",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _long_attributes(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``attribute, value`` (as text) rows, one per row and attribute."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    return df.select(F.explode(cells).alias("_c")).select("_c.attribute", "_c.value")


def profile_quality_report(users: DataFrame) -> DataFrame:
    """Per attribute of the dimension: rows, NULLs, 'unknown's and distinct values.

    The table is turned into (attribute, value) cells and counted per distinct
    cell once, then summed per attribute: one shuffle with map-side combining,
    instead of one distinct-count plan per column."""
    cells = _long_attributes(users, PROFILE_COLUMNS)
    per_value = cells.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    numeric = F.col("attribute").isin(*NUMBER_COLUMNS)
    return per_value.groupBy("attribute").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(
            F.sum(F.when(~numeric & (F.col("value") == UNKNOWN), F.col("n"))), F.lit(0)
        ).alias("unknowns"),
        F.count("value").alias("distinct_values"),
    ).select(
        "attribute",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.col("unknowns").cast("bigint"),
        "distinct_values",
    )


def profile_changes(users: DataFrame, user_feed: DataFrame) -> DataFrame:
    """Per attribute: stored/incoming pairs of the same user, and how many differ."""
    incoming = latest_profiles(user_feed).where(F.col("userId").isNotNull())
    stored = users.where(F.col("userId").isNotNull())
    s = stored.select("userId", *[F.col(c).alias(f"s_{c}") for c in PROFILE_COLUMNS])
    i = incoming.select("userId", *[F.col(c).alias(f"i_{c}") for c in PROFILE_COLUMNS])
    pairs = s.join(i, "userId")
    counts = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        *[
            F.count(F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"i_{c}")), 1)).alias(c)
            for c in PROFILE_COLUMNS
        ],
    )
    rows = F.array(
        *[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("changed")) for c in PROFILE_COLUMNS]
    )
    return counts.select("pairs", F.explode(rows).alias("_r")).select(
        "_r.attribute", "pairs", "_r.changed"
    )


def feed_delivery_stats(user_feed: DataFrame, place_feed: DataFrame) -> DataFrame:
    """Per landed delivery of both feeds: records, keys, missing keys, exact repeats,
    landing time span and visits carried."""

    def stats(feed: DataFrame, name: str, key: str, visits) -> DataFrame:
        per_file = feed.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct(key).alias("keys"),
            F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            F.sum(visits).cast("bigint").alias("visits"),
        )
        distinct_rows = feed.distinct().groupBy("source_file").agg(
            F.count(F.lit(1)).alias("distinct_records")
        )
        return per_file.join(distinct_rows, "source_file").select(
            F.lit(name).alias("feed"),
            "source_file",
            "records",
            "keys",
            "null_keys",
            (F.col("records") - F.col("distinct_records")).alias("repeats"),
            "first_landed",
            "last_landed",
            "visits",
        )

    user_visits = F.coalesce(F.size("placeInteractionDetails"), F.lit(0))
    user_visits = F.when(F.col("placeInteractionDetails").isNull(), 0).otherwise(user_visits)
    return stats(user_feed, "userDetails", "userId", user_visits).unionByName(
        stats(place_feed, "placeDetails", "placeId", F.lit(0))
    )


def late_arrivals(facts: DataFrame, threshold_days: float = 7.0) -> DataFrame:
    """Per UTC visit month: facts, facts loaded more than ``threshold_days`` after the
    visit, their share, and the longest delay in days."""
    timed = facts.where(F.col("visitDateTime").isNotNull())
    delay_us = F.unix_micros("insertedDateTime") - F.unix_micros("visitDateTime")
    limit_us = int(round(threshold_days * 86400 * 1_000_000))
    return (
        timed.groupBy(
            F.year("visitDateTime").alias("year"), F.month("visitDateTime").alias("month")
        )
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.count(F.when(delay_us > limit_us, 1)).alias("late"),
            F.max(delay_us).alias("_max_us"),
        )
        .select(
            "year",
            "month",
            "facts",
            "late",
            (F.col("late") / F.col("facts")).alias("late_share"),
            (F.col("_max_us") / F.lit(86400.0 * 1_000_000)).alias("max_delay_days"),
        )
    )


def users_without_visits(users: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored users with no fact at all, with their number of dimension rows."""
    known = users.where(F.col("userId").isNotNull())
    idle = without_keys_of(known, facts.where(F.col("userId").isNotNull()), ["userId"])
    return idle.groupBy("userId").agg(F.count(F.lit(1)).alias("profile_rows"))


# Jobs over a store folder: (spark, root) -> DataFrame.


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, root, name)


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "fct_user_place_interaction")


def fact_key_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return fact_key_duplicates(_facts(spark, root))


def to_side_table(spark: SparkSession, rows: DataFrame, path: str | None, label: str) -> DataFrame:
    """Append quarantined rows to a side table (a new one under the work folder when
    no path is given) and return what was written."""
    path = path or session.scratch_path(spark, label)
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def null_key_facts_job(spark: SparkSession, root: str, side_table: str | None = None) -> DataFrame:
    return to_side_table(spark, null_key_facts(_facts(spark, root)), side_table, "null-key-facts")


def invalid_amount_facts_job(
    spark: SparkSession, root: str, side_table: str | None = None
) -> DataFrame:
    rows = invalid_amount_facts(_facts(spark, root))
    return to_side_table(spark, rows, side_table, "invalid-amount-facts")


def partition_date_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return partition_date_mismatch(_facts(spark, root))


def orphan_fact_users_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_fact_users(_facts(spark, root), _t(spark, root, "users"))


def untagged_places_job(spark: SparkSession, root: str) -> DataFrame:
    return untagged_places(_facts(spark, root), _t(spark, root, "place_cuisines"))


def bridge_duplicate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    names = [t for t, _ in PLACE_BRIDGES.values()] + [t for t, _ in USER_BRIDGES.values()]
    return bridge_duplicate_rows({n: _t(spark, root, n) for n in names})


def profile_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_quality_report(_t(spark, root, "users"))


def profile_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_changes(_t(spark, root, "users"), _t(spark, root, "user_details"))


def feed_delivery_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_delivery_stats(_t(spark, root, "user_details"), _t(spark, root, "place_details"))


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(_facts(spark, root))


def users_without_visits_job(spark: SparkSession, root: str) -> DataFrame:
    return users_without_visits(_t(spark, root, "users"), _facts(spark, root))



# Reference SQL (DuckDB dialect, tables as views under their names) stating what each
# check returns; the tests compare the jobs with it.

_MONEY = "sum(try_cast(salesAmount as decimal(38,9)))"

FACT_KEY_DUPLICATES_SQL = """
select userId, placeID, visitDate, count(*) as copies, min(insertedDateTime) as first_inserted,
  max(insertedDateTime) as last_inserted
from fct_user_place_interaction group by userId, placeID, visitDate having count(*) > 1
"""

NULL_KEY_FACTS_SQL = """
select *, concat_ws(',', case when userId is null then 'userId' end,
  case when placeID is null then 'placeID' end,
  case when visitDate is null then 'visitDate' end) as missing
from fct_user_place_interaction
where userId is null or placeID is null or visitDate is null
"""

INVALID_AMOUNT_FACTS_SQL = """
select *, case when salesAmount is null then 'missing' else 'negative' end as reason
from fct_user_place_interaction where salesAmount is null or salesAmount < 0
"""

PARTITION_DATE_MISMATCH_SQL = """
select year, month, day, count(*) as rows,
  count(*) filter (where visitDate is null or try(make_date(year, month, day)) is null
    or visitDate <> try(make_date(year, month, day))) as mismatched
from fct_user_place_interaction group by year, month, day
"""

ORPHAN_FACT_USERS_SQL = f"""
select userId, count(*) as facts, {_MONEY}::double as spend
from fct_user_place_interaction f
where userId is not null and not exists (select 1 from users u where u.userId = f.userId)
group by userId
"""

UNTAGGED_PLACES_SQL = f"""
select placeID, count(*) as facts, {_MONEY}::double as revenue
from fct_user_place_interaction f
where placeID is not null and not exists (select 1 from place_cuisines c where c.placeId = f.placeID)
group by placeID
"""

BRIDGE_DUPLICATE_ROWS_SQL = " union all ".join(
    f"""select '{table}' as bridge, cast({key} as varchar) as key_text, {tag} as tag,
      count(*) as copies from {table} group by {key}, {tag} having count(*) > 1"""
    for table, key, tag in (
        ("place_cuisines", "placeId", "servedCuisines"),
        ("place_payment_methods", "placeId", "acceptedPayments"),
        ("place_parking", "placeId", "parkingType"),
        ("user_cuisines", "userId", "favCuisine"),
        ("user_payment_methods", "userId", "userPaymentMethods"),
    )
)

PROFILE_QUALITY_REPORT_SQL = " union all ".join(
    f"""select '{c}' as attribute, count(*) as rows, count(*) - count({c}) as nulls,
      {f"count(*) filter (where {c} = 'unknown')" if c not in NUMBER_COLUMNS else "0::bigint"}
        as unknowns, count(distinct {c}) as distinct_values from users"""
    for c in PROFILE_COLUMNS
)

LATE_ARRIVALS_SQL = """
select year(visitDateTime)::int as year, month(visitDateTime)::int as month, count(*) as facts,
  count(*) filter (where epoch_us(insertedDateTime) - epoch_us(visitDateTime) > 604800000000)
    as late,
  (count(*) filter (where epoch_us(insertedDateTime) - epoch_us(visitDateTime) > 604800000000))
    ::double / count(*) as late_share,
  max(epoch_us(insertedDateTime) - epoch_us(visitDateTime)) / 86400000000.0 as max_delay_days
from fct_user_place_interaction where visitDateTime is not null group by all
"""

USERS_WITHOUT_VISITS_SQL = """
select userId, count(*) as profile_rows from users u
where userId is not null
  and not exists (select 1 from fct_user_place_interaction f where f.userId = u.userId)
group by userId
"""

FEED_DELIVERY_STATS_SQL = """
with ud as (select source_file, count(*) as d from (select distinct * from user_details) group by all),
pd as (select source_file, count(*) as d from (select distinct * from place_details) group by all)
select 'userDetails' as feed, source_file, count(*) as records, count(distinct userId) as keys,
  count(*) - count(userId) as null_keys, count(*) - any_value(ud.d) as repeats,
  min(landed_at) as first_landed, max(landed_at) as last_landed,
  sum(coalesce(len(placeInteractionDetails), 0))::bigint as visits
from user_details join ud using (source_file) group by source_file
union all
select 'placeDetails', source_file, count(*), count(distinct placeId), count(*) - count(placeId),
  count(*) - any_value(pd.d), min(landed_at), max(landed_at), 0::bigint
from place_details join pd using (source_file) group by source_file
"""


def _profile_changes_sql() -> str:
    from starloom.plans.merges import _latest_profiles_sql

    per_attribute = " union all ".join(
        f"""select '{c}' as attribute, count(*) as pairs,
          count(*) filter (where s.{c} is distinct from i.{c}) as changed
        from users s join i on s.userId = i.userId"""
        for c in PROFILE_COLUMNS
    )
    return f"with i as ({_latest_profiles_sql()}) {per_attribute}"


PROFILE_CHANGES_SQL = _profile_changes_sql()
