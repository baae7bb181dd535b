"""Table-level jobs: day scans, partitioned appends, previews and partition repair.

The fact table is partitioned by ``year``, ``month`` and ``day`` of the visit. A day
scan filters on those columns only, so Spark prunes to one folder
(``PartitionFilters`` in the plan) or, on a flat file, skips row groups by their
statistics (``PushedFilters``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.sources.schemas import FACT_COLUMNS, FACT_SCHEMA, PARTITION_COLUMNS
from starloom.sources.partitions import in_partitions, partition_files, partition_name, partition_names
from starloom.sources.recovery import replace_partitions, stored_table
from starloom.sources.tables import (
    FINISHED,
    create_table,
    insert_into,
    partition_scan,
    partitioned_append,
    path_exists,
    read_table,
    sorted_preview,
    table_path,
)
from starloom.functions.numbers import money_sum
from starloom.functions.temporal import date_parts

FACTS = "fct_user_place_interaction"

DEFAULT_DAY = dt.date(2025, 3, 15)
PREVIEW_ROWS = 20
#: Size of a file that needs no merging.
TARGET_BYTES = 128 << 20


def partition_scan_job(spark: SparkSession, root: str, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    session.prepare(spark)
    return partition_scan(read_table(spark, root, "fct_user_place_interaction"), day)


def sorted_preview_job(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 cuisine bridge rows in key and tag order, numbered."""
    session.prepare(spark)
    bridge = read_table(spark, root, "place_cuisines")
    out = sorted_preview(bridge, ["placeId", "servedCuisines"], PREVIEW_ROWS)
    return out.select(F.col("position").cast("int"), "placeId", "servedCuisines")


def append_to_new_partitioned_table(
    spark: SparkSession, facts: DataFrame, name: str, location: str
) -> DataFrame:
    """Create an empty fact table partitioned by day at ``location``, append
    ``facts`` in one write and return the table as read back."""
    create_table(spark, name, FACT_SCHEMA, location, PARTITION_COLUMNS)
    insert_into(facts.select(*FACT_COLUMNS), name, PARTITION_COLUMNS)
    return spark.table(name)


def partitioned_append_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    facts = read_table(spark, root, "fct_user_place_interaction")
    name = f"facts_copy_{uuid.uuid4().hex[:10]}"
    location = session.scratch_path(spark, name)
    return append_to_new_partitioned_table(spark, facts, name, location)


def with_parts_from_visit_date(facts: DataFrame) -> DataFrame:
    """Facts with ``year``, ``month`` and ``day`` recomputed from ``visitDate``."""
    return facts.withColumns(date_parts("visitDate")).select(*FACT_COLUMNS)


def disagreeing(facts: DataFrame):
    """True for facts whose partition values are not the parts of their visit date."""
    parts = date_parts("visitDate")
    agree = (
        F.col("year").eqNullSafe(parts["year"])
        & F.col("month").eqNullSafe(parts["month"])
        & F.col("day").eqNullSafe(parts["day"])
    )
    return ~agree


def repair_fact_partitions(spark: SparkSession, store: str) -> DataFrame:
    """Move every fact of ``store`` into the partition named by its ``visitDate``.

    Only partitions holding a disagreeing row are rewritten, together with those that
    its rows move into. The rewritten rows are staged first. A partition whose rows all
    move away is emptied, also one with a NULL value. Running it again finds nothing to
    do. Returns the repaired table.
    """
    session.prepare(spark)
    path = table_path(store, FACTS)
    facts = stored_table(spark, store, FACTS)
    bad = partition_names(facts.where(disagreeing(facts)))
    if bad:
        moved = with_parts_from_visit_date(facts.where(in_partitions(bad)))
        targets = partition_names(moved)
        untouched = facts.where(in_partitions([name for name in targets if name not in bad]))
        emptied = [name for name in bad if name not in targets]
        replace_partitions(spark, path, moved.unionByName(untouched), emptied)
    note_misplaced_facts(spark, store)
    return read_table(spark, store, FACTS)


def _misplaced_path(store: str) -> str:
    return f"{table_path(store, FACTS)}.misplaced"


def note_misplaced_facts(spark: SparkSession, store: str) -> DataFrame:
    """Look through all stored facts for those outside the partition of their ``visitDate``, and
    keep their ``partition, visitDate`` beside the table. Run it after another tool has written
    facts; the jobs here keep the list up to date."""
    facts = read_table(spark, store, FACTS)
    found = facts.where(disagreeing(facts)).select(partition_name().alias("partition"), "visitDate").distinct()
    found.write.mode("overwrite").parquet(_misplaced_path(store))
    return spark.read.schema(found.schema).parquet(_misplaced_path(store))


def misplaced_facts(spark: SparkSession, store: str) -> DataFrame:
    """The list of ``note_misplaced_facts``, made now if there is none yet."""
    if not path_exists(spark, f"{_misplaced_path(store)}/{FINISHED}"):
        return note_misplaced_facts(spark, store)
    return spark.read.schema("partition string, visitDate date").parquet(_misplaced_path(store))


def facts_of_days(spark: SparkSession, store: str, days: Sequence[dt.date | None]) -> DataFrame:
    """The stored facts with one of the given visit dates. Only the partitions of those days are
    opened, and those known to hold such facts although they are of another day."""
    stored = stored_table(spark, store, FACTS)
    dated = F.col("visitDate").isin([d for d in days if d is not None])
    dated = dated | F.col("visitDate").isNull() if None in days else dated
    names = {"-/-/-" if d is None else f"{d.year}/{d.month}/{d.day}" for d in days}
    names.update(r[0] for r in misplaced_facts(spark, store).where(dated).select("partition").distinct().collect())
    return stored.where(in_partitions(sorted(names)) & dated)


def append_to_store(spark: SparkSession, store: str, facts: DataFrame) -> None:
    """Append facts to their partitions, and note those that lie outside that of their day."""
    partitioned_append(facts, table_path(store, FACTS))
    strays = facts.where(disagreeing(facts)).select(partition_name().alias("partition"), "visitDate").distinct()
    if strays.isEmpty():
        return
    if path_exists(spark, f"{_misplaced_path(store)}/{FINISHED}"):
        strays.write.mode("append").parquet(_misplaced_path(store))
    else:
        note_misplaced_facts(spark, store)


def compact_facts(spark: SparkSession, store: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of each day's partition of ``store`` into files of about
    ``target_bytes``; rows stay as they are.

    Only partitions with more files than their size asks for are rewritten, and only if the new
    files have as many rows. Returns ``year, month, day, rows, files_before, files_after,
    revenue`` of every partition.
    """
    session.prepare(spark)
    path = table_path(store, FACTS)
    facts = stored_table(spark, store, FACTS)
    before = session.written(partition_files(spark, path), "files")
    wanted = F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_bytes)).cast("int")
    crowded = before.where(F.col("files") > wanted).select(partition_name().alias("name"), wanted.alias("wanted"))
    sizes = {r.name: r.wanted for r in crowded.collect()}  # one for each day at most
    if sizes:
        rows = facts.where(in_partitions(sizes))
        large = [F.when(partition_name() == name, F.lit(n)) for name, n in sizes.items() if n > 1]
        share = F.pmod(F.monotonically_increasing_id(), F.coalesce(*large, F.lit(1)))
        replace_partitions(
            spark, path, rows, spread=lambda x: x.repartition(*PARTITION_COLUMNS, share), expected=rows.count()
        )
    name = partition_name().alias("_name")
    after = partition_files(spark, path).select(name, F.col("files").alias("files_after"))
    stored = read_table(spark, store, FACTS).groupBy(*PARTITION_COLUMNS)
    counted = stored.agg(F.count(F.lit(1)).alias("rows"), money_sum("salesAmount").alias("revenue")).withColumn("_name", name)
    joined = counted.join(before.select(name, F.col("files").alias("files_before")), "_name").join(after, "_name")
    return joined.select(*PARTITION_COLUMNS, "rows", "files_before", "files_after", "revenue")


# Reference SQL (DuckDB dialect, tables as views under their names).

PARTITION_SCAN_SQL = """
select * from fct_user_place_interaction where year = 2025 and month = 3 and day = 15
"""

PARTITIONED_APPEND_SQL = "select * from fct_user_place_interaction"

SORTED_PREVIEW_SQL = """
select row_number() over (order by placeId nulls first, servedCuisines nulls first)::int
  as position, placeId, servedCuisines
from place_cuisines order by placeId nulls first, servedCuisines nulls first limit 20
"""

REPAIR_FACT_PARTITIONS_SQL = """
select * replace (year(visitDate)::int as year, month(visitDate)::int as month,
  day(visitDate)::int as day)
from fct_user_place_interaction
"""
