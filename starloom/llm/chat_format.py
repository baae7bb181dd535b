"""Logged chats as training texts, without the snapshots that longer logs repeat.

A chat that is logged after each turn appears as many conversations, each the beginning of
the next. Every turn gets the hash of all turns up to it (two 64-bit hashes of position,
role and text, combined by exclusive or along the conversation). A conversation whose last
hash is an earlier turn's hash elsewhere is such a beginning and goes. Of conversations with
the same turns the one with the smallest id stays. The rest are rendered.

Repeated rows count once. Turns are ordered by number, then role and text; a null role or
text counts as empty. Nothing tells which turns without a conversation id belong together, so
each is a conversation of its own. It follows the same rules: it goes if another conversation
begins with it, and of equal ones a single one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.tables import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def _hashed(turns: DataFrame) -> DataFrame:
    """``turns`` with the two hashes ``a`` and ``b`` of position, role and text."""
    return turns.withColumn("a", F.xxhash64("position", "role", "text")).withColumn("b", F.xxhash64("text", "role", "position"))


def _turns(rows: DataFrame) -> DataFrame:
    """Each turn once with its ``position`` and ``length`` (the turns of its conversation),
    and ``so_far``, the hash of the turns up to it."""
    turns = rows.repartition("conv_id").distinct()  # one shuffle for this, the windows and the grouping
    own = Window.partitionBy("conv_id")
    in_order = own.orderBy("turn", "role", "text")
    return (
        _hashed(turns.withColumn("position", F.row_number().over(in_order)))
        .select(
            "conv_id",
            "position",
            "role",
            "text",
            F.struct(
                F.bit_xor("a").over(in_order).alias("a"), F.bit_xor("b").over(in_order).alias("b"), "position"
            ).alias("so_far"),
            F.count(F.lit(1)).over(own).alias("length"),
        )
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ids of conversations that no other continues, one of each group of equals."""
    ends = turns.where("position = length").groupBy("so_far").agg(F.min("conv_id").alias("conv_id"))
    begun = turns.where("position < length").select("so_far").distinct()
    return ends.join(begun, "so_far", "left_anti").select("conv_id")


def lone_turns(rows: DataFrame, turns: DataFrame) -> DataFrame:
    """``role, text`` of the turns in ``rows``, each a conversation by itself, with which none
    of the conversations in ``turns`` begins."""
    lone = _hashed(rows.select("role", "text").distinct().withColumn("position", F.lit(1)))
    first = turns.where("position = 1").select("so_far").distinct()
    return lone.withColumn("so_far", F.struct("a", "b", "position")).join(first, "so_far", "left_anti").select("role", "text")


def format_chats(rows: DataFrame) -> DataFrame:
    """``conv_id, n_turns, text`` of each conversation that stays.

    ``rows`` has ``conv_id, turn, role, text``, one row for each turn.
    """
    rows = rows.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = _turns(rows.where("conv_id IS NOT NULL"))
    rendered = F.concat(F.lit(TURN_START), "role", F.lit("\n"), "text", F.lit(TURN_END))
    lone = lone_turns(rows.where("conv_id IS NULL"), turns).select(
        F.lit(None).cast(rows.schema["conv_id"].dataType).alias("conv_id"), F.lit(1).alias("n_turns"), rendered.alias("text")
    )
    return (
        turns.join(maximal_conversations(turns), "conv_id", "left_semi")
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("position", rendered.alias("turn")))).alias("turns"))
        .select("conv_id", F.size("turns").alias("n_turns"), F.array_join("turns.turn", "").alias("text"))
        .union(lone)
    )


def format_chats_job(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation that no other continues, as one text."""
    return format_chats(read_table(spark, root, "conversations"))


#: The conversations that stay, by comparing whole lists of turns.
MAXIMAL_CONVERSATIONS_SQL = """
WITH t AS (SELECT DISTINCT conv_id, CASE WHEN conv_id IS NOT NULL THEN turn END AS turn, coalesce(role, '') AS role,
    coalesce(text, '') AS text, CASE WHEN conv_id IS NULL THEN {'r': coalesce(role, ''), 't': coalesce(text, '')} END AS lone
    FROM conversations),
c AS (SELECT conv_id, list({'r': role, 't': text} ORDER BY turn NULLS FIRST, role, text) AS turns
    FROM t GROUP BY conv_id, lone)
SELECT conv_id, len(turns) AS n_turns,
    list_aggregate(list_transform(turns, lambda x: '<|im_start|>' || x.r || chr(10) || x.t || '<|im_end|>' || chr(10)),
        'string_agg', '') AS text
FROM c WHERE NOT EXISTS (SELECT 1 FROM c AS d WHERE d.turns[:len(c.turns)] = c.turns
    AND (len(d.turns) > len(c.turns) OR (len(d.turns) = len(c.turns)
        AND coalesce(d.conv_id < c.conv_id, d.conv_id IS NOT NULL))))
"""
