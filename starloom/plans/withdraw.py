"""Deliveries taken back: the tables as if wrong files had never come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.merge import insert_if_absent
from starloom.plans.loads import first_delivered_facts, fold_place_bridges, fold_user_bridges, fold_users
from starloom.sources.recovery import stored_table
from starloom.sources.schemas import FACT_KEY, PARTITION_COLUMNS, PLACE_BRIDGES, TABLE_SCHEMAS, USER_BRIDGES
from starloom.sources.tables import conform, read_table, staged_overwrite, table_path

FACTS = "fct_user_place_interaction"
BRIDGES = [t for t, _ in (*PLACE_BRIDGES.values(), *USER_BRIDGES.values())]
TABLES = ["users", *BRIDGES, FACTS]


def landed_on(first: dt.date, last: dt.date) -> Column:
    """Whether a record landed from ``first`` to ``last``, whole days in UTC."""
    return (F.col("landed_at") >= F.lit(first)) & (F.col("landed_at") < F.lit(last + dt.timedelta(days=1)))


def loaded(stored: dict[str, DataFrame], place_feed: DataFrame, user_feed: DataFrame) -> dict[str, DataFrame]:
    """All seven tables after the loads of both feeds into ``stored``."""
    facts = insert_if_absent(first_delivered_facts(user_feed), stored[FACTS], FACT_KEY)
    return {
        "users": fold_users(stored["users"], user_feed),
        **fold_place_bridges(stored, place_feed),
        **fold_user_bridges(stored, user_feed),
        FACTS: stored[FACTS].unionByName(facts.select(*stored[FACTS].columns)),
    }


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: ``rows_with`` and ``rows_without`` (those of ``before`` and ``after``), ``removed``
    and ``restored`` (rows that only one of them has). Repeats count, and NULL equals NULL.

    Rows are matched by 128 bits of hashes, which take half the shuffling of whole rows. A
    hash skips NULLs, so which columns are NULL is hashed too.
    """
    nulls = [F.col(c).isNull() for c in before.columns]
    digest = [F.xxhash64(F.lit(n), *before.columns, *nulls).alias(f"_h{n}") for n in range(2)]
    side = lambda df, n: df.select(*digest, F.lit(n).alias("_side"))
    sides = side(before, 1).unionByName(side(after, -1))
    ones = lambda side: F.count(F.when(F.col("_side") == side, F.lit(1)))
    counts = sides.groupBy("_h0", "_h1").agg(ones(1).alias("_with"), ones(-1).alias("_without"))
    more = F.col("_with") - F.col("_without")
    total = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).alias(name)
    return counts.agg(
        total(F.col("_with"), "rows_with"),
        total(F.col("_without"), "rows_without"),
        total(F.greatest(more, F.lit(0)), "removed"),
        total(F.greatest(-more, F.lit(0)), "restored"),
    )


def withdraw_deliveries(
    spark: SparkSession, store: str, base: str, place_feed: DataFrame, user_feed: DataFrame, withdrawn: Column
) -> DataFrame:
    """Bring the seven tables of ``store`` to the state without the ``withdrawn`` records.

    ``base`` is the folder of the tables as they were before any delivery of the two feeds. The
    deliveries that remain are loaded into them anew, so earlier tags and profiles return, and
    a visit that another delivery also brought stays, with the time of that one. Returns
    ``table_name`` and the ``row_changes`` of each table. Doing it again changes nothing.
    """
    kept = [feed.where(~F.coalesce(withdrawn, F.lit(False))) for feed in (place_feed, user_feed)]
    report = []
    for name, rows in loaded({t: read_table(spark, base, t) for t in TABLES}, *kept).items():
        now = conform(stored_table(spark, store, name), TABLE_SCHEMAS[name])
        staged_overwrite(
            spark, conform(rows, TABLE_SCHEMAS[name]), table_path(store, name), PARTITION_COLUMNS if name == FACTS else (),
            lambda staged: report.append((name, *row_changes(now, staged).first())),
        )
    names = ("rows_with", "rows_without", "removed", "restored")
    return spark.createDataFrame(report, ", ".join(["table_name string", *[f"{n} bigint" for n in names]]))
