"""Many names searched in free text at once.

Neither does each name meet each text, nor is there a pattern of all names. A text is taken
apart into runs of ASCII letters and digits, and single other characters. A name that occurs
in it has its longest run there too, so an ordinary join on that *seed* leaves few candidates,
which are then searched for exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RUN = "[A-Za-z0-9]+"


def _seed(name: Column) -> Column:
    """The longest run of letters and digits, or the first character of a name without any."""
    runs = F.transform(F.regexp_extract_all(name, F.lit(_RUN), F.lit(0)), lambda x: F.struct(F.length(x).alias("n"), x.alias("run")))
    return F.coalesce(F.array_max(runs)["run"], F.substring(name, 1, 1))


def _pattern(name: Column) -> Column:
    """Finds the name with no ASCII letter or digit directly beside it."""
    literal = F.regexp_replace(name, "([^A-Za-z0-9])", r"\\$1")
    return F.concat(F.lit("(?<![A-Za-z0-9])"), literal, F.lit("(?![A-Za-z0-9])"))


def without_mentions(texts: DataFrame, body: str, names: DataFrame, name: str) -> DataFrame:
    """The rows whose text has none of the names in it; those with a NULL text stay. Empty and
    NULL names are in no text."""
    key = F.md5(F.col(body).cast("binary"))
    asked = names.where(F.col(name) != "").select(F.col(name).alias("_name")).distinct().withColumn("_seed", _seed(F.col("_name")))
    parts = F.array_distinct(F.regexp_extract_all(F.col(body), F.lit(_RUN + "|(?s:.)"), F.lit(0)))
    seeds = texts.select(key.alias("_text"), F.explode(parts).alias("_seed"))
    candidates = seeds.join(asked, "_seed").select("_text", "_name").distinct()
    keyed = texts.withColumn("_text", key)
    found = keyed.select("_text", F.col(body).alias("_body")).join(candidates, "_text")
    found = found.where(F.rlike("_body", _pattern(F.col("_name")))).select("_text").distinct()
    return keyed.join(found, "_text", "left_anti").select(*texts.columns)
