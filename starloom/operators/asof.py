"""As-of joins: what was true of a key at the time of an event.

Events and states go into one order by key and time, which is cut into slices (see
``numbering``). Within a slice the latest state so far is a running value. A key that goes on
from one slice into the next takes the last state along, from one row for each such key and
slice. A busy key is therefore shared out over many tasks, and no event ever meets all states
of its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.numbering import ROW, SLICE, in_slices


def with_latest_state(
    events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str, name: str = "state"
) -> DataFrame:
    """``events`` with ``name``, the struct of the ``states`` row with the same ``key`` and the
    latest time that is not after the event; NULL if there is none.

    A key should have one state at a time; of several, any is taken. A NULL key or time
    matches nothing. Every event stays, repeats included.
    """
    state = F.struct(*[F.col(c) for c in states.columns])
    known = states.where(F.col(key).isNotNull() & F.col(state_time).isNotNull())
    told = known.select(F.col(key).alias("_key"), F.col(state_time).alias("_time"), F.lit(0).alias("_kind"), state.alias("_state"))
    asked = events.select(
        F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.lit(1).alias("_kind"), F.struct("*").alias("_event")
    )
    rows = told.unionByName(asked, allowMissingColumns=True)
    placed = in_slices(rows, ["_key"], [F.col("_time").asc_nulls_first(), F.col("_kind")])

    so_far = Window.partitionBy("_key", SLICE).orderBy(ROW).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = placed.withColumn("_state", F.last("_state", ignorenulls=True).over(so_far)).where("_kind = 1")
    last = F.max_by("_state", F.when(F.col("_state").isNotNull(), F.col(ROW)))
    ends = placed.where("_key IS NOT NULL").groupBy("_key", SLICE).agg(last.alias("_end"))
    earlier = Window.partitionBy("_key").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_key", SLICE, F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    # Only keys that lie in more than one slice have anything to carry.
    joined = here.join(carried.where("_before IS NOT NULL"), ["_key", SLICE], "left")
    found = F.when(F.col("_time").isNotNull(), F.coalesce("_state", "_before"))
    return joined.select("_event.*", found.alias(name))
