"""The building blocks of the loads and reports, each run on its own over the stored
tables: table reads and writes, projections, filters, generators, joins,
aggregates, windows, sorts, unions and the column rules.

They are the operators the composite jobs are made of, exposed as jobs so that each
can be run, timed and checked on real tables in isolation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.functions.numbers import lenient_double, lenient_float, lenient_int, lenient_long
from starloom.functions.temporal import date_parts
from starloom.functions.text import default_unknown
from starloom.operators.merge import without_keys_of
from starloom.plans.cleaning import flatten_facts, place_bridge_rows
from starloom.plans.merges import new_facts
from starloom.sources.schemas import TABLE_SCHEMAS, USERS_COLUMNS
from starloom.sources.tables import (
    create_table,
    insert_into,
    parquet_export,
    read_table,
    staged_overwrite,
)

FACTS = "fct_user_place_interaction"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, root, name)


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def table_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Register the cuisine bridge as a catalog table over its files and read it."""
    name = _name("place_cuisines")
    spark.catalog.createTable(
        name, path=f"{root.rstrip('/')}/place_cuisines.parquet", source="parquet",
        schema=TABLE_SCHEMAS["place_cuisines"],
    )
    return spark.table(name)


def create_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Create an empty typed bridge table, insert the stored rows, read it back."""
    name = _name("place_cuisines")
    create_table(spark, name, TABLE_SCHEMAS["place_cuisines"], session.scratch_path(spark, name))
    insert_into(_t(spark, root, "place_cuisines"), name)
    return spark.table(name)


def create_partitioned_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Create an empty fact table partitioned by day, insert the stored facts."""
    from starloom.plans.storage import append_to_new_partitioned_table

    name = _name("facts")
    return append_to_new_partitioned_table(
        spark, _t(spark, root, FACTS), name, session.scratch_path(spark, name)
    )


def save_as_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Materialise the user dimension as a catalog table (replacing any earlier one)."""
    name = _name("users")
    users = _t(spark, root, "users")
    users.write.mode("overwrite").option("path", session.scratch_path(spark, name)).saveAsTable(name)
    return spark.table(name)


def staged_overwrite_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace a copy of the cuisine bridge with its own distinct rows, via staging."""
    target = session.scratch_path(spark, "place_cuisines") + ".parquet"
    _t(spark, root, "place_cuisines").write.parquet(target)
    stored = spark.read.schema(TABLE_SCHEMAS["place_cuisines"]).parquet(target)
    return staged_overwrite(spark, stored.distinct(), target)


def parquet_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the user dimension to a report folder and read it back."""
    path = session.scratch_path(spark, "users-export")
    parquet_export(_t(spark, root, "users"), path, "errorifexists")
    return spark.read.parquet(path)


def project_columns_job(spark: SparkSession, root: str) -> DataFrame:
    facts = _t(spark, root, FACTS)
    return facts.select("userId", F.col("placeID").alias("placeId"), "salesAmount")


def project_nested_job(spark: SparkSession, root: str) -> DataFrame:
    """Lift the fields of each nested visit to top-level columns."""
    feed = _t(spark, root, "user_details")
    visits = feed.select("userId", F.explode("placeInteractionDetails").alias("v"))
    return visits.select("userId", "v.*")


def explode_structs_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per nested visit record (``inline``)."""
    return _t(spark, root, "user_details").select("userId", F.inline("placeInteractionDetails"))


def explode_array_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per cuisine list element, as given; none for NULL or empty lists."""
    feed = _t(spark, root, "place_details")
    return feed.select("placeId", F.explode("servedCuisines").alias("servedCuisines"))


def filter_null_job(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, FACTS).where(F.col("placeID").isNull())


def filter_compare_job(spark: SparkSession, root: str) -> DataFrame:
    facts = _t(spark, root, FACTS)
    return facts.where(
        (F.col("year") == 2025) & (F.col("month") <= 3) & (F.col("salesAmount") != 0)
    )


def inner_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Every fact joined with every cuisine row of its place (many to many)."""
    facts = _t(spark, root, FACTS).select("placeID", "salesAmount")
    bridge = _t(spark, root, "place_cuisines").withColumnRenamed("placeId", "placeID")
    return bridge.join(facts, "placeID").select("servedCuisines", "placeID", "salesAmount")


def anti_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored users whose key the user feed does not carry (NULL equal to NULL)."""
    users = _t(spark, root, "users")
    return without_keys_of(users, _t(spark, root, "user_details").select("userId"), ["userId"])


def anti_join_composite_job(spark: SparkSession, root: str) -> DataFrame:
    """Flattened feed facts whose (user, place, day) is not stored yet. Only stored facts of the
    feed's days are compared."""
    batch = session.written(flatten_facts(_t(spark, root, "user_details")), "batch-facts")
    return new_facts(_t(spark, root, FACTS), batch)


def group_sum_job(spark: SparkSession, root: str) -> DataFrame:
    facts = _t(spark, root, FACTS)
    return facts.groupBy("placeID", "year").agg(
        F.sum(F.col("salesAmount").try_cast("decimal(38,9)")).cast("double").alias("totalSalesAmount")
    )


def group_count_avg_job(spark: SparkSession, root: str) -> DataFrame:
    facts = _t(spark, root, FACTS)
    return facts.groupBy("userId").agg(
        F.count(F.lit(1)).alias("visits"), F.avg("salesAmount").alias("avg_amount")
    )


def order_by_job(spark: SparkSession, root: str) -> DataFrame:
    """The user dimension in ascending key order, NULL first (a global range sort)."""
    return _t(spark, root, "users").orderBy(F.col("userId").asc_nulls_first(), *USERS_COLUMNS[1:])


def union_all_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored cuisine rows followed by the feed's bridge rows, duplicates kept."""
    stored = _t(spark, root, "place_cuisines")
    batch = place_bridge_rows(_t(spark, root, "place_details"), "servedCuisines")
    return stored.unionByName(batch)


def default_unknown_job(spark: SparkSession, root: str) -> DataFrame:
    feed = _t(spark, root, "place_details")
    return feed.select("placeId", default_unknown("servedCuisines").alias("servedCuisines"))


def cast_numeric_job(spark: SparkSession, root: str) -> DataFrame:
    """The user feed's numbers read leniently."""
    feed = _t(spark, root, "user_details")
    return feed.select(
        "userId",
        lenient_int("birth_year").alias("birth_year"),
        lenient_int("weight").alias("weight"),
        lenient_float("height").alias("height"),
        lenient_float("latitude").alias("latitude"),
        lenient_float("longitude").alias("longitude"),
        lenient_double("weight").alias("weight_exact"),
        lenient_long("birth_year").alias("birth_year_long"),
    )


def date_parts_job(spark: SparkSession, root: str) -> DataFrame:
    facts = _t(spark, root, FACTS).select("visitDate")
    parts = date_parts("visitDate")
    return facts.select(
        "visitDate", parts["year"].alias("year"), parts["month"].alias("month"),
        parts["day"].alias("day"),
    )


# Reference SQL (DuckDB dialect, tables as views under their names).

TABLE_SCAN_SQL = "select * from place_cuisines"
CREATE_TABLE_SQL = TABLE_SCAN_SQL
CREATE_PARTITIONED_TABLE_SQL = "select * from fct_user_place_interaction"
SAVE_AS_TABLE_SQL = "select * from users"
STAGED_OVERWRITE_SQL = "select distinct * from place_cuisines"
PARQUET_EXPORT_SQL = SAVE_AS_TABLE_SQL
PROJECT_COLUMNS_SQL = "select userId, placeID as placeId, salesAmount from fct_user_place_interaction"
PROJECT_NESTED_SQL = """
select userId, v.placeID, v.foodRating, v.restRating, v.serviceRating, v.salesAmount, v.visitDate
from (select userId, unnest(placeInteractionDetails) as v from user_details)
"""
EXPLODE_STRUCTS_SQL = PROJECT_NESTED_SQL
EXPLODE_ARRAY_SQL = "select placeId, unnest(servedCuisines) as servedCuisines from place_details"
FILTER_NULL_SQL = "select * from fct_user_place_interaction where placeID is null"
FILTER_COMPARE_SQL = """
select * from fct_user_place_interaction where year = 2025 and month <= 3 and salesAmount <> 0
"""
INNER_JOIN_SQL = """
select b.servedCuisines, f.placeID, f.salesAmount
from place_cuisines b join fct_user_place_interaction f on b.placeId = f.placeID
"""
ANTI_JOIN_SQL = """
select * from users u
where not exists (select 1 from user_details d where d.userId is not distinct from u.userId)
"""
GROUP_SUM_SQL = """
select placeID, year, sum(try_cast(salesAmount as decimal(38,9)))::double as totalSalesAmount
from fct_user_place_interaction group by placeID, year
"""
GROUP_COUNT_AVG_SQL = """
select userId, count(*) as visits, avg(salesAmount) as avg_amount
from fct_user_place_interaction group by userId
"""
ORDER_BY_SQL = "select * from users"
DATE_PARTS_SQL = """
select visitDate, year(visitDate)::int as year, month(visitDate)::int as month,
  day(visitDate)::int as day
from fct_user_place_interaction
"""
DEFAULT_UNKNOWN_SQL = "select placeId, coalesce(servedCuisines, ['unknown']) from place_details"


def _cast_numeric_sql() -> str:
    from starloom.plans.cleaning import sql_double, sql_float, sql_int, sql_long

    return f"""
select userId, {sql_int('birth_year')} as birth_year, {sql_int('weight')} as weight,
  {sql_float('height')} as height, {sql_float('latitude')} as latitude,
  {sql_float('longitude')} as longitude, {sql_double('weight')} as weight_exact,
  {sql_long('birth_year')} as birth_year_long
from user_details"""


def _union_all_sql() -> str:
    from starloom.plans.cleaning import BUILD_BRIDGE_SQL

    return f"select placeId, servedCuisines from place_cuisines union all ({BUILD_BRIDGE_SQL})"


CAST_NUMERIC_SQL = _cast_numeric_sql()
UNION_ALL_SQL = _union_all_sql()
