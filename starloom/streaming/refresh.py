"""Incremental refresh: fold newly landed feed files into all seven tables.

Two file streams, one per feed, each run ``foreachBatch`` with the multi-delivery
loads of ``starloom.plans.loads``: the place stream updates the three place bridges,
the user stream the dimension, both user bridges and the facts. The loads are
idempotent, so a micro-batch replayed after a failure changes nothing, and the
streams' checkpoints make a restart read only files it has not processed. Malformed
lines are set aside per micro-batch (a replay overwrites its own quarantine folder)
and counted per file.

Run with ``trigger(availableNow=True)`` from a scheduler to process everything that
has landed and stop, or with a processing-time trigger to keep it running.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.plans import loads
from starloom.sources import feeds
from starloom.sources.tables import read_table, table_path
from starloom.streaming.sources import feed_line_stream

log = logging.getLogger(__name__)

TABLES = (
    "users",
    "user_cuisines",
    "user_payment_methods",
    "fct_user_place_interaction",
    "place_cuisines",
    "place_payment_methods",
    "place_parking",
)


def _records(batch: DataFrame, store: str, feed: str, epoch_id: int) -> DataFrame:
    """The records of a micro-batch; its malformed lines are set aside in ``store``.

    The lines are parsed once and written to the work folder, without the text of those that
    are records. Each table's load then reads only its own columns, and no micro-batch has to
    fit into memory.
    """
    text = F.when(F.col("malformed"), F.col("body")).alias("body")
    lines = session.written(batch.select(*[text if c == "body" else c for c in batch.columns]), f"{feed}-lines")
    path = f"{table_path(store, 'malformed_lines')}/feed={feed}/batch={epoch_id}"
    feeds.malformed_lines(lines, feed).write.mode("overwrite").parquet(path)
    for row in feeds.malformed_per_file(lines).where(F.col("malformed") > 0).toLocalIterator():
        log.warning("%s: %d of %d lines malformed", row.source_file, row.malformed, row.lines)
    return feeds.records(lines)


def place_batch_loader(store: str):
    """A ``foreachBatch`` function loading a micro-batch of place feed lines."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        with session.adaptive(spark):
            loads.load_places(spark, store, _records(batch, store, "placeDetails", epoch_id))

    return apply


def user_batch_loader(store: str):
    """A ``foreachBatch`` function loading a micro-batch of user feed lines."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        with session.adaptive(spark):
            loads.load_users(spark, store, _records(batch, store, "userDetails", epoch_id))

    return apply


def start_refresh(
    spark: SparkSession,
    landing_root: str,
    store: str,
    checkpoint_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start both feed streams; returns the two streaming queries."""
    queries = []
    for feed, loader in (("placeDetails", place_batch_loader), ("userDetails", user_batch_loader)):
        lines = feed_line_stream(
            spark, f"{landing_root}/landing/{feed}", feed, landing_root,
            max_files_per_trigger,
        )
        writer = (
            lines.writeStream.foreachBatch(loader(store))
            .option("checkpointLocation", f"{checkpoint_root}/{feed}")
            .queryName(f"refresh_{feed}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def refresh(
    spark: SparkSession,
    landing_root: str,
    store: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every landed file not processed yet, then return ``table_name, rows``."""
    for query in start_refresh(spark, landing_root, store, checkpoint_root, True, max_files_per_trigger):
        query.awaitTermination()
    counts = [(t, read_table(spark, store, t).count()) for t in TABLES]
    return spark.createDataFrame(counts, "table_name string, rows bigint")
