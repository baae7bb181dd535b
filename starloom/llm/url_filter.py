"""Allow and block rules on host and path, applied by a sort-merge range join.

Every host is written backwards (``blog.example.com`` becomes ``com.example.blog.``), so a
rule is a prefix of the keys that it fits, and the keys with a prefix are one interval of
the sorted order. A page has one key for its host and for each host above it, each followed
by the path. Rules and keys are sorted together; going through them in order, the last rule
begun and the rules around it are the stack of intervals that may still be open, and the
innermost that is a prefix of the key is the longest rule that fits.

Distinct (host, path) pairs are judged, not pages, so a page that repeats costs nothing. A
busy host is spread: keys go to slices by their two first labels and by a hash of the key,
and each rule goes to all slices that its keys can be in.

A null url, or one without ``://``, has an empty host and path. Among rules with the same
host and path, block wins. A page that no rule fits is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.tables import read_table

#: Slices by second label, and slices of each of those by key.
LABELS, SPREAD = 16, 8

RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of a url; empty where it has no ``://``."""
    found = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, found, 1), UPPER, LOWER), F.regexp_extract(text, found, 2)


def _backwards(labels: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("."))


def _rules_with_stacks(rules: DataFrame) -> DataFrame:
    """Each rule's ``key``, its ``labels`` and its ``stack``: itself and all rules around
    it, the innermost first."""
    one = rules.groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))
    labels = F.split("rule_host", r"\.", -1)
    keyed = one.select(
        F.concat(_backwards(labels), "rule_path").alias("key"),
        labels.alias("labels"),
        F.struct(
            F.concat("rule_host", "rule_path").alias("rule"), "verdict"
        ).alias("rule"),
    )
    starts = keyed.select(
        "key", F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", F.lit(1), n))).alias("around")
    )
    around = keyed.select(F.col("key").alias("around"), "rule")
    stacks = starts.join(around, "around").groupBy("key").agg(
        F.reverse(F.array_sort(F.collect_list(F.struct(F.length("around").alias("n"), F.col("around").alias("prefix"), "rule")))).alias("stack")
    )
    return keyed.select("key", "labels").join(stacks, "key")


def _slice(labels: Column) -> Column:
    """Of the second label from the end; rules and keys without one are in every slice."""
    return F.pmod(F.hash(F.element_at(labels, -2)), F.lit(LABELS))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``rule_host``, ``rule_path`` and ``verdict`` (allow or block). A rule fits
    its host and all hosts below it where the path starts with the rule's.
    """
    host, path = host_and_path(F.col(url))
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    asked = pages.select(*[F.col(f"`{c}`") for c in own], host.alias("host"), path.alias("path"))
    rules = rules.select("rule_host", "rule_path", F.col("verdict")).na.fill("")
    stacks = _rules_with_stacks(rules)
    deepest = stacks.agg(F.max(F.size("labels"))).first()[0] or 0

    labels = F.split("host", r"\.", -1)
    levels = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(deepest, 1))))
    keys = (
        asked.select("host", "path")
        .distinct()
        .select("host", "path", labels.alias("labels"), F.explode(levels).alias("n"))
        .select(
            "host",
            "path",
            F.coalesce(F.when(F.size("labels") > 1, _slice(F.col("labels"))), F.lit(0)).alias("slice"),
            F.pmod(F.xxhash64("host", "path"), F.lit(SPREAD)).cast("int").alias("spread"),
            F.concat(_backwards(F.slice("labels", -F.col("n"), F.col("n"))), "path").alias("key"),
            F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"),
        )
    )
    everywhere = F.sequence(F.lit(0), F.lit(LABELS - 1))
    begun = (
        stacks.withColumn("slice", F.explode(F.when(F.size("labels") > 1, F.array(_slice(F.col("labels")))).otherwise(everywhere)))
        .withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        .select(F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"), "slice", "spread", "key", "stack")
    )
    in_order = Window.partitionBy("slice", "spread").orderBy("key", F.col("stack").isNull())
    swept = keys.unionByName(begun).withColumn("open", F.last("stack", ignorenulls=True).over(in_order))
    fits = F.filter("open", lambda r: F.col("key").startswith(r["prefix"]))
    judged = (
        swept.where("host IS NOT NULL")
        .select("host", "path", F.get(fits, F.lit(0)).alias("found"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.col("found.n").alias("n"), F.col("found.rule").alias("rule"))).alias("best"))
        .select("host", "path", F.col("best.rule.rule").alias("rule"), F.coalesce("best.rule.verdict", F.lit("allow")).alias("verdict"))
    )
    return asked.join(judged, ["host", "path"]).select(*[F.col(f"`{c}`") for c in own], "host", "path", "rule", "verdict")


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Rules given as (host, path, verdict)."""
    return spark.createDataFrame(list(rules), "rule_host string, rule_path string, verdict string")


def judge_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's url."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")


#: The same verdicts for the rules in RULES, by testing each rule on each page.
JUDGE_PAGES_SQL = r"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
p AS (SELECT row_number() OVER () AS n, page_id,
    translate(regexp_extract(coalesce(url, ''), '(?s)^.*?://([^/?#]*)([^?#]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '(?s)^.*?://([^/?#]*)([^?#]*)', 2) AS path FROM pages),
j AS (SELECT p.*, rule_host || rule_path AS rule, verdict,
    row_number() OVER (PARTITION BY n ORDER BY length(rule_host || rule_path) DESC) AS k
    FROM p LEFT JOIN rules ON ('.' || host) LIKE ('%.' || rule_host) AND starts_with(path, rule_path))
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM j WHERE k = 1
"""
