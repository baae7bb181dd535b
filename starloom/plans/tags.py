"""Questions that go through the bridges: cuisines, payment methods and parking.

A fact belongs to every tag of its place. Facts are first reduced to one row per
place (or per place and value, hour or day), and only those aggregates meet the
bridge, so the join never multiplies raw facts by tags. Unless a question says
otherwise, bridge pairs are taken distinct and ``unknown``/NULL tags are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import session
from starloom.functions.numbers import money, money_sum
from starloom.functions.text import is_known_tag
from starloom.operators.ranking import top_k_per_group
from starloom.plans.cleaning import place_bridge_rows
from starloom.sources.tables import read_table

TAG = "servedCuisines"


def known_pairs(bridge: DataFrame, key: str, tag: str, out_tag: str | None = None) -> DataFrame:
    """Distinct (key, tag) pairs with a key and a known tag."""
    pairs = bridge.where(F.col(key).isNotNull() & is_known_tag(tag))
    return pairs.select(key, F.col(tag).alias(out_tag or tag)).distinct()


def all_pairs(bridge: DataFrame, key: str, tag: str) -> DataFrame:
    """Distinct (key, tag) pairs with a key; every tag, NULL and 'unknown' included."""
    return bridge.where(F.col(key).isNotNull()).select(key, tag).distinct()


def _place_pairs(cuisines: DataFrame, tag: str) -> DataFrame:
    """Known (placeID, tag) pairs keyed like the facts."""
    return known_pairs(cuisines, "placeId", tag).withColumnRenamed("placeId", "placeID")


def _per_place(facts: DataFrame, *extra) -> DataFrame:
    """Facts with a place, reduced to one row per place (and ``extra`` groups)."""
    f = facts.where(F.col("placeID").isNotNull())
    return f.groupBy("placeID", *extra).agg(
        F.count(F.lit(1)).alias("_visits"),
        F.sum(money("salesAmount")).alias("_spend"),
        F.count("salesAmount").alias("_amounts"),
        F.sum("serviceRating").alias("_service"),
        F.count("serviceRating").alias("_services"),
    )


def _with_tags(per_place: DataFrame, pairs: DataFrame, key: str = "placeId") -> DataFrame:
    return per_place.join(pairs.withColumnRenamed(key, "placeID"), "placeID")


def places_per_tag(cuisines: DataFrame, tag: str = TAG) -> DataFrame:
    """Per stored cuisine tag (NULL and 'unknown' included): distinct places and bridge rows."""
    return cuisines.groupBy(tag).agg(
        F.countDistinct("placeId").alias("places"), F.count(F.lit(1)).alias("bridge_rows")
    )


def cuisine_pairs(cuisines: DataFrame, tag: str = TAG) -> DataFrame:
    """Pairs of known tags served by the same place. A place has a handful of tags,
    so the self-join on the place emits a few pairs per place."""
    pairs = known_pairs(cuisines, "placeId", tag, "t")
    a, b = pairs.alias("a"), pairs.alias("b")
    joined = a.join(b, (F.col("a.placeId") == F.col("b.placeId")) & (F.col("a.t") < F.col("b.t")))
    return joined.groupBy(F.col("a.t").alias("tag_a"), F.col("b.t").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("places")
    )


def revenue_by_payment_method(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Per accepted payment method: places with facts, visits and exact revenue."""
    tagged = _with_tags(_per_place(facts), all_pairs(payments, "placeId", "acceptedPayments"))
    return tagged.groupBy("acceptedPayments").agg(
        F.count(F.lit(1)).alias("places"),
        F.sum("_visits").cast("bigint").alias("visits"),
        F.sum("_spend").cast("double").alias("revenue"),
    )


def parking_spend(facts: DataFrame, parking: DataFrame) -> DataFrame:
    """Per parking type: visits, mean spend and mean service rating."""
    tagged = _with_tags(_per_place(facts), all_pairs(parking, "placeId", "parkingType"))
    return tagged.groupBy("parkingType").agg(
        F.sum("_visits").cast("bigint").alias("visits"),
        F.try_divide(F.sum("_spend").cast("double"), F.sum("_amounts")).alias("avg_spend"),
        F.try_divide(F.sum("_service").cast("double"), F.sum("_services")).alias("avg_service"),
    )


def daily_cuisine_revenue(facts: DataFrame, cuisines: DataFrame, tag: str = TAG) -> DataFrame:
    """Per (visit day, known cuisine): visits, exact revenue and places."""
    per_day = _per_place(facts.where(F.col("visitDate").isNotNull()), "visitDate")
    tagged = _with_tags(per_day, known_pairs(cuisines, "placeId", tag))
    return tagged.groupBy("visitDate", tag).agg(
        F.sum("_visits").cast("bigint").alias("visits"),
        F.sum("_spend").cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("places"),
    )


def visit_hour_profile(facts: DataFrame, cuisines: DataFrame, tag: str = TAG) -> DataFrame:
    """Per (known cuisine, UTC hour): visits and their share of the cuisine's visits."""
    timed = facts.where(F.col("visitDateTime").isNotNull())
    per_hour = _per_place(timed, F.hour("visitDateTime").alias("hour"))
    tagged = _with_tags(per_hour, known_pairs(cuisines, "placeId", tag))
    counts = tagged.groupBy(tag, "hour").agg(F.sum("_visits").cast("bigint").alias("visits"))
    total = F.sum("visits").over(Window.partitionBy(tag))
    return counts.select(tag, F.col("hour").cast("int"), "visits", (F.col("visits") / total).alias("share"))


def median_spend_by_tag(facts: DataFrame, cuisines: DataFrame, tag: str = TAG) -> DataFrame:
    """Exact median amount per known cuisine.

    Amounts are counted per (place, amount) and then per (tag, amount); the median is
    read off running counts over the distinct amounts of each tag, so no group ever
    buffers its raw values."""
    amounts = facts.where(F.col("placeID").isNotNull() & F.col("salesAmount").isNotNull())
    per_value = amounts.groupBy("placeID", "salesAmount").agg(F.count(F.lit(1)).alias("n"))
    tagged = per_value.join(_place_pairs(cuisines, tag), "placeID")
    counts = tagged.groupBy(tag, "salesAmount").agg(F.sum("n").cast("bigint").alias("n"))
    w = Window.partitionBy(tag).orderBy("salesAmount")
    running = counts.select(
        tag,
        "salesAmount",
        F.sum("n").over(w).alias("_upto"),
        F.sum("n").over(Window.partitionBy(tag)).alias("visits"),
        "n",
    )
    lo_pos = F.floor((F.col("visits") + 1) / 2)
    hi_pos = F.floor(F.col("visits") / 2) + 1
    start = F.col("_upto") - F.col("n") + 1
    covers_lo = (start <= lo_pos) & (F.col("_upto") >= lo_pos)
    covers_hi = (start <= hi_pos) & (F.col("_upto") >= hi_pos)
    picked = running.select(
        tag,
        "visits",
        F.when(covers_lo, F.col("salesAmount")).alias("_lo"),
        F.when(covers_hi, F.col("salesAmount")).alias("_hi"),
    )
    return picked.groupBy(tag, "visits").agg(
        ((F.max("_lo") + F.max("_hi")) / 2).alias("median_spend")
    )


def approx_spend_quantiles_by_tag(
    facts: DataFrame, cuisines: DataFrame, tag: str = TAG, accuracy: int = 10000
) -> DataFrame:
    """Median, 90th and 99th percentile per known cuisine from a mergeable quantile
    sketch (rank error about 1/accuracy), computed with partial aggregation."""
    amounts = facts.where(F.col("placeID").isNotNull() & F.col("salesAmount").isNotNull())
    tagged = amounts.select("placeID", "salesAmount").join(_place_pairs(cuisines, tag), "placeID")
    q = F.percentile_approx("salesAmount", [0.5, 0.9, 0.99], accuracy)
    out = tagged.groupBy(tag).agg(F.count(F.lit(1)).alias("visits"), q.alias("_q"))
    return out.select(tag, "visits", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def top_rated_places_by_tag(
    facts: DataFrame, cuisines: DataFrame, k: int = 5, min_ratings: int = 20, tag: str = TAG
) -> DataFrame:
    """The ``k`` best food-rated places per known cuisine among places with enough ratings."""
    f = facts.where(F.col("placeID").isNotNull())
    scores = f.groupBy("placeID").agg(
        F.avg("foodRating").alias("score"), F.count("foodRating").alias("ratings")
    ).where(F.col("ratings") >= min_ratings)
    tagged = scores.join(_place_pairs(cuisines, tag), "placeID")
    order = [F.col("score").desc(), F.col("ratings").desc(), F.col("placeID").asc()]
    top = top_k_per_group(tagged, [tag], order, k, "place_rank")
    return top.select(
        tag, F.col("placeID").alias("placeId"), "score", "ratings", F.col("place_rank").cast("int")
    )


def user_cuisine_affinity(facts: DataFrame, cuisines: DataFrame, tag: str = TAG) -> DataFrame:
    """Per user: the known cuisine visited most (ties by tag), its visits, and all tagged visits.

    Users seldom return to a place, so counting visits before they are shuffled would hardly
    make them fewer, but would take memory for most rows that a task reads. Visits are
    shuffled to their users once, uncounted, and both counts are made there."""
    pairs = _place_pairs(cuisines, tag).withColumnRenamed(tag, "tag")
    tags = pairs.groupBy("placeID").agg(F.collect_list("tag").alias("tags"))
    visits = facts.where(F.col("userId").isNotNull()).select("userId", "placeID").join(tags, "placeID")
    per_tag = (
        visits.select("userId", "tags")
        .repartition("userId")
        .select("userId", F.posexplode("tags").alias("_nth", "tag"))
        .groupBy("userId", "tag")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_nth") == 0).alias("_visits"))
    )
    best = F.min(F.struct((-F.col("n")).alias("less"), "tag")).alias("_best")
    return per_tag.groupBy("userId").agg(best, F.sum("_visits").alias("tagged_visits")).select(
        "userId", F.col("_best.tag").alias("top_tag"), (-F.col("_best.less")).alias("tag_visits"), "tagged_visits"
    )


def favourite_cuisine_match(
    facts: DataFrame, user_cuisines: DataFrame, cuisines: DataFrame
) -> DataFrame:
    """Per user with favourites: visits, visits at places serving a favourite, and the share."""
    favs = known_pairs(user_cuisines, "userId", "favCuisine", "tag")
    fans = favs.select("userId").distinct()
    f = facts.where(F.col("placeID").isNotNull()).join(fans, "userId", "left_semi")
    per_pair = f.groupBy("userId", "placeID").agg(F.count(F.lit(1)).alias("n"))
    place_tags = known_pairs(cuisines, "placeId", TAG, "tag").withColumnRenamed("placeId", "placeID")
    matched_pairs = (
        per_pair.select("userId", "placeID")
        .join(place_tags, "placeID")
        .join(favs, ["userId", "tag"], "left_semi")
        .select("userId", "placeID")
        .distinct()
        .withColumn("_match", F.lit(True))
    )
    flagged = per_pair.join(matched_pairs, ["userId", "placeID"], "left")
    return flagged.groupBy("userId").agg(
        F.sum("n").cast("bigint").alias("visits"),
        F.coalesce(F.sum(F.when(F.col("_match"), F.col("n"))), F.lit(0)).cast("bigint").alias("matching"),
    ).withColumn("match_share", F.col("matching") / F.col("visits"))


def payment_mismatch(
    facts: DataFrame, user_payments: DataFrame, place_payments: DataFrame
) -> DataFrame:
    """Per place: checked facts (user and place both state known methods) and those
    whose user shares no method with the place."""
    u = known_pairs(user_payments, "userId", "userPaymentMethods", "tag")
    p = known_pairs(place_payments, "placeId", "acceptedPayments", "tag").withColumnRenamed(
        "placeId", "placeID"
    )
    f = (
        facts.where(F.col("userId").isNotNull() & F.col("placeID").isNotNull())
        .join(u.select("userId").distinct(), "userId", "left_semi")
        .join(p.select("placeID").distinct(), "placeID", "left_semi")
    )
    per_pair = f.groupBy("userId", "placeID").agg(F.count(F.lit(1)).alias("n"))
    shared = (
        per_pair.select("userId", "placeID")
        .join(u, "userId")
        .join(p, ["placeID", "tag"], "left_semi")
        .select("userId", "placeID")
        .distinct()
        .withColumn("_shared", F.lit(True))
    )
    flagged = per_pair.join(shared, ["userId", "placeID"], "left")
    return flagged.groupBy("placeID").agg(
        F.sum("n").cast("bigint").alias("checked"),
        F.coalesce(F.sum(F.when(F.col("_shared").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("mismatched"),
    ).withColumn("mismatch_share", F.col("mismatched") / F.col("checked"))


def place_tag_history(place_feed: DataFrame, list_col: str = TAG) -> DataFrame:
    """Versions of each place's tag set across deliveries, with validity intervals.

    A delivery's set for a place is the distinct normalised tags of its records of
    that place; a delivery that produced no bridge row for the place (only empty
    lists) leaves the set unchanged. A version starts whenever the set changes, and names
    the file that brought it: two deliveries can land at the same time."""
    rows = place_bridge_rows(place_feed, list_col, "landed_at", "source_file").where(
        F.col("placeId").isNotNull()
    )
    tag = rows.columns[1]
    sets = rows.groupBy("placeId", "landed_at", "source_file").agg(
        F.array_sort(F.collect_set(tag)).alias("tags")
    )
    w = Window.partitionBy("placeId").orderBy("landed_at", "source_file")
    changed = sets.withColumn("_prev", F.lag("tags").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("tags"))
    )
    versions = changed.select("placeId", "tags", F.col("landed_at").alias("valid_from"), "source_file")
    wv = Window.partitionBy("placeId").orderBy("valid_from", "source_file")
    return versions.select(
        "placeId", "tags", "valid_from", F.lead("valid_from").over(wv).alias("valid_to"), "source_file"
    )


def _delivery_tag_sets(place_feed: DataFrame, list_col: str) -> DataFrame:
    """Per (place, delivery) that produced bridge rows: the sorted distinct tags."""
    rows = place_bridge_rows(place_feed, list_col, "landed_at", "source_file").where(
        F.col("placeId").isNotNull()
    )
    tag = rows.columns[1]
    return rows.groupBy("placeId", "landed_at", "source_file").agg(
        F.array_sort(F.collect_set(tag)).alias("tags")
    )


def place_tag_churn(place_feed: DataFrame, list_col: str = TAG) -> DataFrame:
    """Per place-feed delivery: places it re-tagged, how many of them changed their
    tag set against their previous delivery, and how many tags were added and removed
    (a place's first delivery adds all its tags). Deliveries whose lists were all
    empty re-tag nothing and do not appear."""
    sets = _delivery_tag_sets(place_feed, list_col)
    w = Window.partitionBy("placeId").orderBy("landed_at", "source_file")
    prev = F.lag("tags").over(w)
    diffs = sets.select(
        "landed_at",
        "source_file",
        F.coalesce(prev != F.col("tags"), F.lit(True)).alias("_changed"),
        F.size(F.array_except("tags", F.coalesce(prev, F.array().cast("array<string>")))).alias("_added"),
        F.size(F.array_except(F.coalesce(prev, F.array().cast("array<string>")), "tags")).alias("_removed"),
    )
    return diffs.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("places"),
        F.count(F.when(F.col("_changed"), 1)).alias("changed_places"),
        F.sum("_added").cast("bigint").alias("tags_added"),
        F.sum("_removed").cast("bigint").alias("tags_removed"),
    )


# Jobs over a store folder: (spark, root) -> DataFrame.


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, root, name)


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "fct_user_place_interaction")


def places_per_tag_job(spark: SparkSession, root: str) -> DataFrame:
    return places_per_tag(_t(spark, root, "place_cuisines"))


def cuisine_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return cuisine_pairs(_t(spark, root, "place_cuisines"))


def revenue_by_payment_method_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_payment_method(_facts(spark, root), _t(spark, root, "place_payment_methods"))


def parking_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return parking_spend(_facts(spark, root), _t(spark, root, "place_parking"))


def daily_cuisine_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_cuisine_revenue(_facts(spark, root), _t(spark, root, "place_cuisines"))


def visit_hour_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return visit_hour_profile(_facts(spark, root), _t(spark, root, "place_cuisines"))


def median_spend_by_tag_job(spark: SparkSession, root: str) -> DataFrame:
    return median_spend_by_tag(_facts(spark, root), _t(spark, root, "place_cuisines"))


def approx_spend_quantiles_by_tag_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_spend_quantiles_by_tag(_facts(spark, root), _t(spark, root, "place_cuisines"))


def top_rated_places_by_tag_job(spark: SparkSession, root: str) -> DataFrame:
    return top_rated_places_by_tag(_facts(spark, root), _t(spark, root, "place_cuisines"))


def user_cuisine_affinity_job(spark: SparkSession, root: str) -> DataFrame:
    return user_cuisine_affinity(_facts(spark, root), _t(spark, root, "place_cuisines"))


def favourite_cuisine_match_job(spark: SparkSession, root: str) -> DataFrame:
    return favourite_cuisine_match(
        _facts(spark, root), _t(spark, root, "user_cuisines"), _t(spark, root, "place_cuisines")
    )


def payment_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_mismatch(
        _facts(spark, root),
        _t(spark, root, "user_payment_methods"),
        _t(spark, root, "place_payment_methods"),
    )


def place_tag_history_job(spark: SparkSession, root: str) -> DataFrame:
    return place_tag_history(_t(spark, root, "place_details"))


def place_tag_churn_job(spark: SparkSession, root: str) -> DataFrame:
    return place_tag_churn(_t(spark, root, "place_details"))



# Reference SQL (DuckDB dialect, tables as views under their names) stating what each
# question returns; the tests compare the jobs with it.

_MONEY = "sum(try_cast(salesAmount as decimal(38,9)))"
_KNOWN_CUISINES = """
pairs as (
  select distinct placeId, servedCuisines from place_cuisines
  where placeId is not null and servedCuisines is not null and servedCuisines <> 'unknown'
)
"""

PLACES_PER_TAG_SQL = """
select servedCuisines, count(distinct placeId) as places, count(*) as bridge_rows
from place_cuisines group by servedCuisines
"""

CUISINE_PAIRS_SQL = f"""
with {_KNOWN_CUISINES}
select a.servedCuisines as tag_a, b.servedCuisines as tag_b, count(*) as places
from pairs a join pairs b on a.placeId = b.placeId and a.servedCuisines < b.servedCuisines
group by all
"""

REVENUE_BY_PAYMENT_METHOD_SQL = f"""
with p as (
  select distinct placeId, acceptedPayments from place_payment_methods where placeId is not null
), f as (
  select placeID, count(*) as v, {_MONEY} as s from fct_user_place_interaction
  where placeID is not null group by placeID
)
select acceptedPayments, count(*) as places, sum(v)::bigint as visits, sum(s)::double as revenue
from p join f on p.placeId = f.placeID group by acceptedPayments
"""

PARKING_SPEND_SQL = f"""
with p as (
  select distinct placeId, parkingType from place_parking where placeId is not null
), f as (
  select placeID, count(*) as v, {_MONEY} as s, count(salesAmount) as c,
    sum(serviceRating) as sv, count(serviceRating) as cs
  from fct_user_place_interaction where placeID is not null group by placeID
)
select parkingType, sum(v)::bigint as visits,
  case when sum(c) > 0 then sum(s)::double / sum(c) end as avg_spend,
  case when sum(cs) > 0 then sum(sv)::double / sum(cs) end as avg_service
from p join f on p.placeId = f.placeID group by parkingType
"""

DAILY_CUISINE_REVENUE_SQL = f"""
with {_KNOWN_CUISINES}
select f.visitDate, p.servedCuisines, count(*) as visits, {_MONEY}::double as revenue,
  count(distinct f.placeID) as places
from fct_user_place_interaction f join pairs p on p.placeId = f.placeID
where f.visitDate is not null group by all
"""

VISIT_HOUR_PROFILE_SQL = f"""
with {_KNOWN_CUISINES}, c as (
  select p.servedCuisines, hour(f.visitDateTime)::int as hour, count(*) as visits
  from fct_user_place_interaction f join pairs p on p.placeId = f.placeID
  where f.visitDateTime is not null group by all
)
select servedCuisines, hour, visits,
  visits / sum(visits) over (partition by servedCuisines) as share from c
"""

MEDIAN_SPEND_BY_TAG_SQL = f"""
with {_KNOWN_CUISINES}
select p.servedCuisines, count(*) as visits, median(f.salesAmount) as median_spend
from fct_user_place_interaction f join pairs p on p.placeId = f.placeID
where f.salesAmount is not null group by p.servedCuisines
"""

TOP_RATED_PLACES_BY_TAG_SQL = f"""
with {_KNOWN_CUISINES}, s as (
  select placeID, avg(foodRating) as score, count(foodRating) as ratings
  from fct_user_place_interaction where placeID is not null group by placeID
  having count(foodRating) >= 20
)
select * from (
  select p.servedCuisines, p.placeId, s.score, s.ratings,
    row_number() over (partition by p.servedCuisines
      order by s.score desc, s.ratings desc, p.placeId)::int as place_rank
  from s join pairs p on p.placeId = s.placeID
) where place_rank <= 5
"""

USER_CUISINE_AFFINITY_SQL = f"""
with {_KNOWN_CUISINES}, up as (
  select userId, placeID, count(*) as n from fct_user_place_interaction
  where userId is not null and placeID is not null group by userId, placeID
), ut as (
  select up.userId, p.servedCuisines as tag, sum(up.n)::bigint as tag_visits
  from up join pairs p on p.placeId = up.placeID group by all
), top as (
  select userId, tag as top_tag, tag_visits from (
    select *, row_number() over (partition by userId order by tag_visits desc, tag) as rn from ut
  ) where rn = 1
), tv as (
  select userId, sum(n)::bigint as tagged_visits from up
  where placeID in (select placeId from pairs) group by userId
)
select top.userId, top_tag, tag_visits, tagged_visits from top join tv using (userId)
"""

FAVOURITE_CUISINE_MATCH_SQL = f"""
with {_KNOWN_CUISINES}, favs as (
  select distinct userId, favCuisine as tag from user_cuisines
  where userId is not null and favCuisine is not null and favCuisine <> 'unknown'
), up as (
  select userId, placeID, count(*) as n from fct_user_place_interaction
  where placeID is not null and userId in (select userId from favs) group by userId, placeID
), m as (
  select up.*, exists (
    select 1 from pairs p join favs v on v.tag = p.servedCuisines
    where p.placeId = up.placeID and v.userId = up.userId
  ) as hit from up
)
select userId, sum(n)::bigint as visits, sum(case when hit then n else 0 end)::bigint as matching,
  sum(case when hit then n else 0 end)::double / sum(n) as match_share
from m group by userId
"""

PAYMENT_MISMATCH_SQL = """
with u as (
  select distinct userId, userPaymentMethods as tag from user_payment_methods
  where userId is not null and userPaymentMethods is not null and userPaymentMethods <> 'unknown'
), p as (
  select distinct placeId, acceptedPayments as tag from place_payment_methods
  where placeId is not null and acceptedPayments is not null and acceptedPayments <> 'unknown'
), up as (
  select userId, placeID, count(*) as n from fct_user_place_interaction
  where userId in (select userId from u) and placeID in (select placeId from p)
  group by userId, placeID
), m as (
  select up.*, not exists (
    select 1 from u join p on u.tag = p.tag where u.userId = up.userId and p.placeId = up.placeID
  ) as miss from up
)
select placeID, sum(n)::bigint as checked, sum(case when miss then n else 0 end)::bigint as mismatched,
  sum(case when miss then n else 0 end)::double / sum(n) as mismatch_share
from m group by placeID
"""

_TAG_SETS_SQL = """
with r as (
  select try_cast(trunc(try_cast(case when regexp_matches(trim(placeId,
      chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
      '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
    then trim(placeId, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) end
    as double)) as bigint) as placeId,
    lower(replace(t, '-', '_')) as tag, landed_at, source_file
  from (select placeId, unnest(coalesce(servedCuisines, ['unknown'])) as t, landed_at, source_file
        from place_details)
), s as (
  select placeId, landed_at, source_file, list_sort(list_distinct(list(tag))) as tags
  from r where placeId is not null group by all
), c as (
  select *, lag(tags) over (partition by placeId order by landed_at, source_file) as prev from s
)
"""

PLACE_TAG_HISTORY_SQL = _TAG_SETS_SQL + """
, v as (
  select placeId, tags, landed_at as valid_from, source_file from c
  where prev is null or prev <> tags
)
select placeId, tags, valid_from,
  lead(valid_from) over (partition by placeId order by valid_from, source_file) as valid_to, source_file
from v
"""

PLACE_TAG_CHURN_SQL = _TAG_SETS_SQL + """
select source_file, landed_at, count(*) as places,
  count(*) filter (where prev is null or prev <> tags) as changed_places,
  sum(len(list_filter(tags, lambda t: not list_contains(coalesce(prev, []), t))))::bigint as tags_added,
  sum(len(list_filter(coalesce(prev, []), lambda t: not list_contains(tags, t))))::bigint as tags_removed
from c group by source_file, landed_at
"""
