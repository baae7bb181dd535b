"""Erasing users who ask for it, from the star schema and from what it is loaded from.

A user that is gone from the dimension alone returns with the next full load, so landed feed
records and raw lines are erased too. Stored ids can differ from the requested one by spaces
around them. Each table is staged before it is replaced; of the facts only the partitions with
a visit of such a user are rewritten. A second run with the same requests removes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.operators.mentions import without_mentions
from starloom.sources.partitions import in_partitions, partition_names
from starloom.sources.recovery import replace_partitions, stored_table
from starloom.sources.tables import staged_overwrite, table_path

FACTS = "fct_user_place_interaction"
USER_TABLES = ("user_details", "users", "user_cuisines", "user_payment_methods", FACTS)
LINES = "feed_lines"


def erase_users(spark: SparkSession, store: str, requests: DataFrame, user: str = "userId") -> DataFrame:
    """Remove the rows of the requested users from all tables of ``store`` that are about users,
    and every raw feed line that names one of them. Returns ``table_name, rows_before, removed,
    rows_after``. NULL and blank requests are left out, and rows without a user stay."""
    session.prepare(spark)
    asked = requests.select(F.trim(F.col(user)).alias("_asked")).where(F.col("_asked") != "").distinct()
    asked = session.written(asked, "requests")
    counts = []
    for name in (*USER_TABLES, LINES):
        path, stored = table_path(store, name), stored_table(spark, store, name)
        before = stored.count()
        theirs = F.trim(F.col(user)) == F.col("_asked")
        if name == LINES:
            staged_overwrite(spark, without_mentions(stored, "body", asked, "_asked"), path)
        elif name == FACTS:
            touched = partition_names(stored.join(asked, theirs, "left_semi"))
            if touched:
                rest = session.written(stored.where(in_partitions(touched)).join(asked, theirs, "left_anti"), "other-users")
                filled = set(partition_names(rest))
                replace_partitions(spark, path, rest, [p for p in touched if p not in filled])
        else:
            staged_overwrite(spark, stored.join(asked, theirs, "left_anti"), path)
        after = stored_table(spark, store, name).count()
        counts.append((name, before, before - after, after))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, removed bigint, rows_after bigint")
