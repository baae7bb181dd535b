"""The three standing reports and the rankings behind them.

1. ``top_places_by_tag``: the three highest-revenue places of each known cuisine.
2. ``nth_place_by_tag``: the place ranked exactly n-th in each known cuisine.
3. ``avg_visit_gap``: each user's mean hours between consecutive visits on one day.

Revenue of a place is the sum of its facts' ``salesAmount``; every bridge row of a
(place, tag) pair adds that revenue once more, so a repeated bridge row doubles the
place's weight in that tag, exactly as joining facts to the bridge would. The plan
sums per place *before* the join (one row per place meets the bridge, instead of
every fact being multiplied by its place's tags), then multiplies by the bridge row
count. Places rank by total descending, NULL totals last, ties by place key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.functions.numbers import money
from starloom.functions.text import is_known_tag
from starloom.operators.gaps import SINGLE_VISIT_SENTINEL, mean_gap_hours
from starloom.operators.numbering import numbered
from starloom.operators.ranking import nth_per_group, top_k_per_group
from starloom.sources.tables import parquet_export, partition_scan, path_exists, read_table

TAG = "servedCuisines"
DEFAULT_GAP_DAY = dt.date(2025, 3, 15)

# Reference SQL (DuckDB dialect) stating what the cuisine ranking returns; the
# report views are named after the stored tables.
RANK_PLACES_BY_TAG_SQL = """
with revenue as (
  select placeID, sum(try_cast(salesAmount as decimal(38,9))) as rev
  from fct_user_place_interaction where placeID is not null group by placeID
), pairs as (
  select servedCuisines, placeId, count(*) as copies from place_cuisines
  where placeId is not null and servedCuisines is not null and servedCuisines <> 'unknown'
  group by servedCuisines, placeId
), totals as (
  select p.servedCuisines, p.placeId, cast(r.rev * p.copies as double) as totalSalesAmount
  from pairs p join revenue r on p.placeId = r.placeID
)
select servedCuisines, placeId, totalSalesAmount,
  cast(row_number() over (partition by servedCuisines
       order by totalSalesAmount desc nulls last, placeId asc) as integer) as place_rank
from totals
"""
TOP_PLACES_BY_TAG_SQL = (
    "select servedCuisines, placeId, totalSalesAmount from ("
    + RANK_PLACES_BY_TAG_SQL
    + ") where place_rank <= 3"
)
NTH_PLACE_BY_TAG_SQL = (
    "select servedCuisines, placeId, totalSalesAmount from ("
    + RANK_PLACES_BY_TAG_SQL
    + ") where place_rank = 3"
)
REVENUE_BY_TAG_PLACE_SQL = """
with revenue as (
  select placeID, sum(try_cast(salesAmount as decimal(38,9))) as rev
  from fct_user_place_interaction where placeID is not null group by placeID
), pairs as (
  select servedCuisines, placeId, count(*) as copies from place_cuisines
  where placeId is not null group by servedCuisines, placeId
)
select p.servedCuisines, p.placeId, p.copies as bridge_rows,
  cast(r.rev * p.copies as double) as totalSalesAmount
from pairs p join revenue r on p.placeId = r.placeID
"""
AVG_VISIT_GAP_SQL = """
with day as (
  select userId, epoch(date_trunc('second', visitDateTime)) as s
  from fct_user_place_interaction where year = 2025 and month = 3 and day = 15
), g as (
  select userId, count(*) as n, count(s) as m, min(s) as lo, max(s) as hi from day group by userId
)
select userId, case when n = 1 then -9994.0 when m >= 2 then (hi - lo) / ((m - 1) * 3600.0) end
  as avg_hrs
from g order by userId nulls first
"""


def place_revenue(facts: DataFrame) -> DataFrame:
    """``placeID, revenue``: exact sum of the place's amounts (decimal; NULL if none)."""
    return (
        facts.where(F.col("placeID").isNotNull())
        .groupBy("placeID")
        .agg(F.sum(money("salesAmount")).alias("revenue"))
    )


def tag_place_totals(
    facts: DataFrame, bridge: DataFrame, tag: str = TAG, known_only: bool = True
) -> DataFrame:
    """``tag, placeId, bridge_rows, totalSalesAmount`` for every bridge pair whose
    place has facts; the place's revenue counts once per bridge row."""
    pairs = bridge.where(F.col("placeId").isNotNull())
    if known_only:
        pairs = pairs.where(is_known_tag(tag))
    pairs = pairs.groupBy(tag, "placeId").agg(F.count(F.lit(1)).alias("bridge_rows"))
    rev = place_revenue(facts).withColumnRenamed("placeID", "_rev_place")
    joined = pairs.join(rev, F.col("placeId") == F.col("_rev_place"), "inner")
    total = (F.col("revenue") * F.col("bridge_rows")).cast("double")
    return joined.select(tag, "placeId", "bridge_rows", total.alias("totalSalesAmount"))


def _revenue_order():
    return [F.col("totalSalesAmount").desc_nulls_last(), F.col("placeId").asc()]


def rank_places_by_tag(facts: DataFrame, bridge: DataFrame, tag: str = TAG) -> DataFrame:
    """Every (known cuisine, place) with its total and its revenue rank in the cuisine."""
    totals = tag_place_totals(facts, bridge, tag)
    out = numbered(totals, [tag], _revenue_order(), "place_rank")
    return out.select(tag, "placeId", "totalSalesAmount", F.col("place_rank").cast("int"))


def top_places_by_tag(facts: DataFrame, bridge: DataFrame, k: int = 3, tag: str = TAG) -> DataFrame:
    """The ``k`` highest-revenue places of each known cuisine."""
    totals = tag_place_totals(facts, bridge, tag)
    return top_k_per_group(totals, [tag], _revenue_order(), k).select(
        tag, "placeId", "totalSalesAmount"
    )


def nth_place_by_tag(facts: DataFrame, bridge: DataFrame, n: int = 3, tag: str = TAG) -> DataFrame:
    """The place ranked exactly ``n``-th by revenue in each known cuisine."""
    totals = tag_place_totals(facts, bridge, tag)
    return nth_per_group(totals, [tag], _revenue_order(), n).select(
        tag, "placeId", "totalSalesAmount"
    )


def revenue_by_tag_place(facts: DataFrame, bridge: DataFrame, tag: str = TAG) -> DataFrame:
    """Every (tag, place) pair, 'unknown' and NULL tags included."""
    return tag_place_totals(facts, bridge, tag, known_only=False)


def avg_visit_gap(
    facts: DataFrame, day: dt.date | str = DEFAULT_GAP_DAY, sentinel: float = SINGLE_VISIT_SENTINEL
) -> DataFrame:
    """Per user with a visit that day (by partition values): mean hours between
    consecutive visits, ``sentinel`` for a single visit; sorted by user, NULL first."""
    one_day = partition_scan(facts, day).select("userId", "visitDateTime")
    gaps = mean_gap_hours(one_day, "userId", "visitDateTime", sentinel)
    return gaps.orderBy(F.col("userId").asc_nulls_first())


REPORT_FOLDERS = ("question_1", "question_2", "question_3")


def reports(
    facts: DataFrame, bridge: DataFrame, n: int = 3, day: dt.date | str = DEFAULT_GAP_DAY
) -> dict[str, DataFrame]:
    """The three reports by output folder name."""
    return {
        "question_1": top_places_by_tag(facts, bridge),
        "question_2": nth_place_by_tag(facts, bridge, n),
        "question_3": avg_visit_gap(facts, day),
    }


def export_reports(
    spark: SparkSession,
    facts: DataFrame,
    bridge: DataFrame,
    out_dir: str,
    mode: str = "errorifexists",
    n: int = 3,
    day: dt.date | str = DEFAULT_GAP_DAY,
) -> DataFrame:
    """Write each report to ``<out_dir>/question_N``; return ``report, rows`` as read
    back from the written folders. With the default mode nothing is written when any
    of the three folders exists already."""
    if mode in ("error", "errorifexists"):
        taken = [n for n in REPORT_FOLDERS if path_exists(spark, f"{out_dir.rstrip('/')}/{n}")]
        if taken:
            raise FileExistsError(f"report folders already exist under {out_dir}: {taken}")
    counts = []
    for name, df in reports(facts, bridge, n, day).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        parquet_export(df, path, mode)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report string, rows bigint")


# Jobs over a store folder: (spark, root) -> DataFrame.


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    return (
        read_table(spark, root, "fct_user_place_interaction"),
        read_table(spark, root, "place_cuisines"),
    )


def _exported(
    spark: SparkSession, df: DataFrame, out: str | None, mode: str, label: str
) -> DataFrame:
    path = out or session.scratch_path(spark, label)
    parquet_export(df, path, mode)
    return spark.read.parquet(path)


def top_places_by_tag_job(
    spark: SparkSession, root: str, out: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    facts, bridge = _inputs(spark, root)
    return _exported(spark, top_places_by_tag(facts, bridge), out, mode, "top_places_by_tag")


def nth_place_by_tag_job(
    spark: SparkSession, root: str, n: int = 3, out: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    facts, bridge = _inputs(spark, root)
    return _exported(spark, nth_place_by_tag(facts, bridge, n), out, mode, "nth_place_by_tag")


def avg_visit_gap_job(
    spark: SparkSession,
    root: str,
    day: dt.date | str = DEFAULT_GAP_DAY,
    out: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    facts, _ = _inputs(spark, root)
    back = _exported(spark, avg_visit_gap(facts, day), out, mode, "avg_visit_gap")
    return back.orderBy(F.col("userId").asc_nulls_first())


def rank_places_by_tag_job(spark: SparkSession, root: str) -> DataFrame:
    return rank_places_by_tag(*_inputs(spark, root))


def revenue_by_tag_place_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_tag_place(*_inputs(spark, root))


def run_reports_job(
    spark: SparkSession, root: str, out_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    facts, bridge = _inputs(spark, root)
    out_dir = out_dir or session.scratch_path(spark, "reports")
    return export_reports(spark, facts, bridge, out_dir, mode)


RUN_REPORTS_SQL = f"""
select 'question_1' as report, count(*) as rows from ({TOP_PLACES_BY_TAG_SQL})
union all select 'question_2', count(*) from ({NTH_PLACE_BY_TAG_SQL})
union all select 'question_3', count(*) from ({AVG_VISIT_GAP_SQL})
"""
