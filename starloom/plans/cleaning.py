"""Cleaning and typing of the raw feeds.

- ``clean_profiles``: one typed, normalised row per user feed record.
- ``place_bridge_rows`` / ``user_bridge_rows``: (key, tag) bridge rows from a feed list.
- ``visit_candidates`` / ``flatten_facts``: nested visits into typed fact rows, one per
  user, place and calendar day.
- ``parse_visit_times``, ``tag_vocabulary``, ``category_vocabulary``: review tables
  that show how each distinct raw value is read, so the rules can be audited on the
  data itself.

Everything here is a projection, a generator (``explode``/``inline``) or an
aggregate of built-in expressions; nothing leaves the JVM.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.functions.numbers import (
    lenient_double,
    lenient_float,
    lenient_int,
    lenient_long,
)
from starloom.functions.temporal import (
    date_parts,
    slice_parts_mismatch,
    visit_date,
    visit_instant,
)
from starloom.functions.text import normalize_category, normalize_tag
from starloom.operators.bridge import build_bridge
from starloom.operators.merge import first_per_key
from starloom.sources.schemas import (
    CATEGORY_COLUMNS,
    FACT_COLUMNS,
    FACT_KEY,
    FLOAT_COLUMNS,
    INT_COLUMNS,
    PLACE_BRIDGES,
    USER_BRIDGES,
)
from starloom.sources.tables import read_table

# Load time stamped on facts when the caller gives none.
DEFAULT_LOADED_AT = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

CLEAN_PROFILE_COLUMNS = (
    "userId",
    *CATEGORY_COLUMNS,
    *INT_COLUMNS,
    *FLOAT_COLUMNS,
    "source_file",
    "landed_at",
)


def clean_profiles(user_feed: DataFrame) -> DataFrame:
    """Every user feed record typed and normalised (repeats kept).

    Categories follow the category rule; ``birth_year`` and ``weight`` are lenient
    integers (truncated), ``height``, ``latitude`` and ``longitude`` lenient floats
    (``height`` stays a float: 1.77 must not become 1).
    """
    cols = [F.col("userId")]
    cols += [normalize_category(c).alias(c) for c in CATEGORY_COLUMNS]
    cols += [lenient_int(c).alias(c) for c in INT_COLUMNS]
    cols += [lenient_float(c).alias(c) for c in FLOAT_COLUMNS]
    cols += [F.col(c) for c in ("source_file", "landed_at") if c in user_feed.columns]
    return user_feed.select(*cols)


def place_key(c: Column | str = "placeId") -> Column:
    """A place key as stored: the text read as a number and truncated, else NULL."""
    return lenient_long(c)


def place_bridge_rows(place_feed: DataFrame, list_col: str, *extra: Column | str) -> DataFrame:
    """``placeId, <tag>`` rows for one list column of the place feed."""
    _, tag = PLACE_BRIDGES[list_col]
    return build_bridge(place_feed, place_key("placeId"), "placeId", list_col, tag, *extra)


def user_bridge_rows(user_feed: DataFrame, list_col: str, *extra: Column | str) -> DataFrame:
    """``userId, <tag>`` rows for one list column of the user feed; the key is the
    user text exactly as given."""
    _, tag = USER_BRIDGES[list_col]
    return build_bridge(user_feed, F.col("userId"), "userId", list_col, tag, *extra)


def visit_candidates(
    user_feed: DataFrame, loaded_at: Column | dt.datetime | None = None, *extra: str
) -> DataFrame:
    """One typed fact row per visit element (NULL or empty visit lists give none)."""
    stamp = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at or DEFAULT_LOADED_AT)
    visits = user_feed.select(
        "userId", F.inline("placeInteractionDetails"), stamp.alias("insertedDateTime"), *extra
    )
    day = visit_date("visitDate")
    typed = visits.select(
        "userId",
        lenient_long("placeID").alias("placeID"),
        lenient_int("foodRating").alias("foodRating"),
        lenient_int("restRating").alias("restRating"),
        lenient_int("serviceRating").alias("serviceRating"),
        lenient_double("salesAmount").alias("salesAmount"),
        day.alias("visitDate"),
        visit_instant("visitDate").cast("timestamp").alias("visitDateTime"),
        F.col("insertedDateTime").cast("timestamp").alias("insertedDateTime"),
        *extra,
    )
    return typed.withColumns(date_parts("visitDate")).select(*FACT_COLUMNS, *extra)


def earliest_visit_order() -> list[Column | str]:
    """Which visit of a (user, place, day) survives: the earliest time (NULL last),
    then the smallest amount and ratings (NULL first)."""
    return [
        F.col("visitDateTime").isNull(),
        "visitDateTime",
        "salesAmount",
        "foodRating",
        "restRating",
        "serviceRating",
    ]


def flatten_facts(user_feed: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Typed, stamped facts, one per (userId, placeID, visitDate), NULL equal to NULL."""
    return first_per_key(visit_candidates(user_feed, loaded_at), FACT_KEY, earliest_visit_order())


def parse_visit_times(user_feed: DataFrame) -> DataFrame:
    """One row per distinct visit time text, with how it parses and whether slicing
    fixed character offsets would have read a different day.

    Texts are counted first and parsed after, so each distinct text is parsed once.
    """
    texts = (
        user_feed.select(F.explode("placeInteractionDetails.visitDate").alias("visit_text"))
        .groupBy("visit_text")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    day = visit_date("visit_text")
    parsed = texts.select(
        "visit_text",
        day.alias("visit_date"),
        visit_instant("visit_text").cast("timestamp").alias("visit_ts"),
        "visits",
    ).withColumns(date_parts("visit_date"))
    return parsed.select(
        "visit_text",
        "visit_date",
        "visit_ts",
        "year",
        "month",
        "day",
        slice_parts_mismatch("visit_text", "visit_date").alias("slice_mismatch"),
        "visits",
    )


def tag_vocabulary(place_feed: DataFrame) -> DataFrame:
    """Every raw tag spelling per list column, its normalised tag and its count."""
    parts = [
        place_feed.select(F.lit(c).alias("list"), F.explode(c).alias("raw"))
        for c in PLACE_BRIDGES
    ]
    raw = reduce(DataFrame.unionByName, parts)
    counted = raw.groupBy("list", "raw").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.select("list", "raw", normalize_tag("raw").alias("tag"), "occurrences")


def category_vocabulary(user_feed: DataFrame) -> DataFrame:
    """Every raw value of the twelve categories, its normalised value and its count."""
    long = user_feed.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("attribute"), F.col(c).alias("raw"))
                    for c in CATEGORY_COLUMNS
                ]
            )
        ).alias("_a")
    ).select("_a.attribute", "_a.raw")
    counted = long.groupBy("attribute", "raw").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.select(
        "attribute", "raw", normalize_category("raw").alias("normalised"), "occurrences"
    )


# Jobs over a store folder: (spark, root) -> DataFrame.


def _feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, root, name)


def clean_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_profiles(_feed(spark, root, "user_details")).select(*CLEAN_PROFILE_COLUMNS)


def build_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    return place_bridge_rows(_feed(spark, root, "place_details"), "servedCuisines")


def flatten_facts_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_facts(_feed(spark, root, "user_details"))


def parse_visit_times_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_visit_times(_feed(spark, root, "user_details"))


def tag_vocabulary_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_vocabulary(_feed(spark, root, "place_details"))


def category_vocabulary_job(spark: SparkSession, root: str) -> DataFrame:
    return category_vocabulary(_feed(spark, root, "user_details"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what each
# cleaning job returns; the tests compare the jobs with it. The helpers below spell
# the same rules as the column expressions above.

_SPACE = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_NUMBER = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"
_DATE = "'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})($|[ T])'"


def sql_number_text(x: str) -> str:
    return (
        f"(case when regexp_matches(trim({x}, {_SPACE}), {_NUMBER}) "
        f"then trim({x}, {_SPACE}) end)"
    )


def sql_long(x: str) -> str:
    return f"try_cast(trunc(try_cast({sql_number_text(x)} as double)) as bigint)"


def sql_int(x: str) -> str:
    return f"try_cast(trunc(try_cast({sql_number_text(x)} as double)) as integer)"


def sql_double(x: str) -> str:
    return f"try_cast({sql_number_text(x)} as double)"


def sql_float(x: str) -> str:
    return f"try_cast({sql_double(x)} as float)"


def sql_tag(x: str) -> str:
    return f"lower(replace({x}, '-', '_'))"


def sql_category(x: str) -> str:
    return f"lower(regexp_replace(replace({x}, '?', 'unknown'), '[\\t\\n\\x0B\\f\\r -]', '_', 'g'))"


def sql_visit_date(x: str) -> str:
    parts = ", ".join(f"regexp_extract({x}, {_DATE}, {i})::int" for i in (1, 2, 3))
    return f"(case when regexp_matches({x}, {_DATE}) then try(make_date({parts})) end)"


def sql_visit_instant(x: str) -> str:
    return f"try_cast({x} as timestamptz)"


CLEAN_PROFILES_SQL = (
    "select userId, "
    + ", ".join(f"{sql_category(c)} as {c}" for c in CATEGORY_COLUMNS)
    + ", "
    + ", ".join(f"{sql_int(c)} as {c}" for c in INT_COLUMNS)
    + ", "
    + ", ".join(f"{sql_float(c)} as {c}" for c in FLOAT_COLUMNS)
    + ", source_file, landed_at from user_details"
)

BUILD_BRIDGE_SQL = f"""
select {sql_long('placeId')} as placeId, {sql_tag('t')} as servedCuisines
from (select placeId, unnest(coalesce(servedCuisines, ['unknown'])) as t from place_details)
"""

VISIT_CANDIDATES_SQL = f"""
select userId, {sql_long('v.placeID')} as placeID, {sql_int('v.foodRating')} as foodRating,
  {sql_int('v.restRating')} as restRating, {sql_int('v.serviceRating')} as serviceRating,
  {sql_double('v.salesAmount')} as salesAmount, {sql_visit_date('v.visitDate')} as visitDate,
  {sql_visit_instant('v.visitDate')} as visitDateTime,
  timestamptz '2025-07-01 00:00:00+00' as insertedDateTime
from (select userId, unnest(placeInteractionDetails) as v from user_details)
"""

FLATTEN_FACTS_SQL = f"""
select userId, placeID, foodRating, restRating, serviceRating, salesAmount, visitDate,
  visitDateTime, insertedDateTime, year(visitDate)::int as year, month(visitDate)::int as month,
  day(visitDate)::int as day
from (
  select *, row_number() over (partition by userId, placeID, visitDate
    order by visitDateTime asc nulls last, salesAmount asc nulls first,
      foodRating asc nulls first, restRating asc nulls first, serviceRating asc nulls first) as rn
  from ({VISIT_CANDIDATES_SQL})
) where rn = 1
"""

PARSE_VISIT_TIMES_SQL = f"""
with t as (
  select v.visitDate as visit_text, count(*) as visits
  from (select unnest(placeInteractionDetails) as v from user_details) group by all
), p as (
  select visit_text, {sql_visit_date('visit_text')} as visit_date,
    {sql_visit_instant('visit_text')} as visit_ts, visits from t
)
select visit_text, visit_date, visit_ts, year(visit_date)::int as year,
  month(visit_date)::int as month, day(visit_date)::int as day,
  case when visit_text is null then null else not coalesce(
    try_cast(substr(visit_text, 1, 4) as int) = year(visit_date)
    and try_cast(substr(visit_text, 6, 2) as int) = month(visit_date)
    and try_cast(substr(visit_text, 9, 2) as int) = day(visit_date), false) end as slice_mismatch,
  visits
from p
"""

TAG_VOCABULARY_SQL = " union all ".join(
    f"""select '{c}' as list, raw, {sql_tag('raw')} as tag, count(*) as occurrences
      from (select unnest({c}) as raw from place_details) group by raw"""
    for c in PLACE_BRIDGES
)

CATEGORY_VOCABULARY_SQL = " union all ".join(
    f"""select '{c}' as attribute, {c} as raw, {sql_category(c)} as normalised,
      count(*) as occurrences from user_details group by {c}"""
    for c in CATEGORY_COLUMNS
)
