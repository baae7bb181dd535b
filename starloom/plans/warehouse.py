"""The star schema as named tables of a catalog database.

The same rules as for a store folder apply (see ``loads``), but every read and write goes by
table name, so the tables can lie anywhere and other tools find them in the catalog. A table
that is replaced is staged first, and overwritten from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.functions.numbers import money_sum
from starloom.plans.loads import first_delivered_facts, fold_place_bridges, fold_user_bridges, fold_users
from starloom.plans.merges import new_facts
from starloom.plans.reports import REPORT_FOLDERS, export_reports
from starloom.sources.schemas import PARTITION_COLUMNS, PLACE_BRIDGES, TABLE_SCHEMAS, USER_BRIDGES
from starloom.sources.tables import conform, create_table, insert_into, read_table

FACTS = "fct_user_place_interaction"
DATABASE = "starloom"


def create_warehouse(spark: SparkSession, database: str, location: str) -> None:
    """Create the seven tables of ``database`` empty, under ``location``. Tables of these names
    that are there already are dropped from the catalog; their files stay where they are."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for table, schema in TABLE_SCHEMAS.items():
        folder = f"{location}/{table}-{uuid.uuid4().hex[:12]}"
        create_table(spark, f"`{database}`.{table}", schema, folder, PARTITION_COLUMNS if table == FACTS else ())


def replace_named_table(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Overwrite a table with rows that may be read from it."""
    staged = session.written(rows, "staged")
    staged.write.insertInto(name, overwrite=True)


def load_places_by_name(spark: SparkSession, database: str, place_feed: DataFrame) -> None:
    """Fold all deliveries of places into the three place bridges of ``database``."""
    stored = {table: spark.table(f"`{database}`.{table}") for table, _ in PLACE_BRIDGES.values()}
    for table, rows in fold_place_bridges(stored, place_feed).items():
        replace_named_table(spark, f"`{database}`.{table}", conform(rows, TABLE_SCHEMAS[table]))


def load_users_by_name(spark: SparkSession, database: str, user_feed: DataFrame) -> None:
    """Fold all deliveries of users into the dimension, both user bridges and the facts of
    ``database``."""
    stored = {table: spark.table(f"`{database}`.{table}") for table, _ in USER_BRIDGES.values()}
    replaced = fold_user_bridges(stored, user_feed) | {"users": fold_users(spark.table(f"`{database}`.users"), user_feed)}
    for table, rows in replaced.items():
        replace_named_table(spark, f"`{database}`.{table}", conform(rows, TABLE_SCHEMAS[table]))
    facts = f"`{database}`.{FACTS}"
    batch = session.written(conform(first_delivered_facts(user_feed), TABLE_SCHEMAS[FACTS]), "batch-facts")
    insert_into(session.written(new_facts(spark.table(facts), batch), "new-facts"), facts, PARTITION_COLUMNS)


def _described(name: str, rows: DataFrame, amount: str | None) -> DataFrame:
    total = money_sum(amount) if amount else F.lit(None).cast("double")
    return rows.agg(
        F.lit(name).alias("name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(rows.columns[0]).alias("keys"),
        total.alias("total"),
    )


def rebuild_warehouse(
    spark: SparkSession, place_feed: DataFrame, user_feed: DataFrame, location: str, database: str = DATABASE
) -> DataFrame:
    """Set up the warehouse anew, load every delivery, and write the three reports under
    ``location``. Returns ``name, rows, keys, total`` of each table and report."""
    create_warehouse(spark, database, location)
    load_places_by_name(spark, database, place_feed)
    load_users_by_name(spark, database, user_feed)
    reports = f"{location}/reports-{uuid.uuid4().hex[:12]}"
    export_reports(spark, spark.table(f"`{database}`.{FACTS}"), spark.table(f"`{database}`.place_cuisines"), reports)
    parts = [_described(t, spark.table(f"`{database}`.{t}"), "salesAmount" if t == FACTS else None) for t in TABLE_SCHEMAS]
    for name in REPORT_FOLDERS:
        report = spark.read.parquet(f"{reports}/{name}")
        parts.append(_described(name, report, report.columns[-1]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rebuild_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    feeds = [read_table(spark, root, name) for name in ("place_details", "user_details")]
    return rebuild_warehouse(spark, *feeds, session.scratch_path(spark, "warehouse"))
