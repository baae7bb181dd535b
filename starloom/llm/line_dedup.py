"""Boilerplate lines, found by how many of a site's pages have them.

A menu or footer stands on many different pages of its own site, so a line is judged by the
share of its site's pages that contain it. Often only one section of a site has it, so a
small share is enough. Pages with the same lines count as one: copies of a page don't make
its text boilerplate. Each page counts a line once; counts are summed in every task before
they are shuffled. The lines of a site that exceed the share are few (at most the site's
mean number of lines a page, divided by the share), so they travel to the pages as one list
for each site.

Lines are compared without the white space around them, by a 64-bit hash within the site;
blank lines are never boilerplate. A null text stays null; all null texts of a site count as
one page without lines. Pages without a site form one site of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.sources.tables import read_table

#: Share of a site's different pages, and number of them, from which a line is boilerplate.
MOST_SHARE, LEAST_PAGES = 0.02, 5


def _key(line: Column) -> Column:
    return F.xxhash64(F.regexp_replace(line, r"^\s+|\s+$", ""))


def drop_boilerplate_lines(
    pages: DataFrame,
    site: str = "source",
    text: str = "text",
    most_share: float = MOST_SHARE,
    least_pages: int = LEAST_PAGES,
) -> DataFrame:
    """``pages`` without boilerplate lines, with ``lines_dropped`` for each page."""
    session.work_dir(pages.sparkSession)
    pages = pages.drop("lines_dropped")
    rows = pages.select(F.struct("*").alias("page"), F.col(site).alias("site"))
    lines = F.split(F.col(f"page.`{text}`"), "\n", -1)
    blank = F.xxhash64(F.lit(""))
    different = rows.select("site", F.sort_array(F.array_distinct(F.transform(lines, _key))).alias("lines")).distinct()
    counted = different.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(
        F.count(F.lit(1)).alias("having")
    )
    total = different.groupBy("site").agg(F.count(F.lit(1)).alias("total"))
    boilerplate = (
        counted.where((F.col("having") >= least_pages) & (F.col("line") != blank))
        .join(total.withColumnRenamed("site", "of"), F.col("site").eqNullSafe(F.col("of")))
        .where(F.col("having") > F.col("total") * most_share)
        .groupBy("of")
        .agg(F.collect_list("line").alias("boilerplate"))
        .checkpoint()
    )
    kept = F.filter(lines, lambda x: ~F.array_contains("boilerplate", _key(x)))
    judged = rows.join(boilerplate, F.col("site").eqNullSafe(F.col("of")), "left").select(
        "page", F.when(F.col("boilerplate").isNotNull(), kept).alias("kept"), F.size(lines).alias("n")
    )
    new = F.coalesce(F.array_join("kept", "\n"), F.col(f"page.`{text}`"))
    return judged.select(
        *[(new if c == text else F.col(f"page.`{c}`")).alias(c) for c in pages.columns],
        F.coalesce(F.col("n") - F.size("kept"), F.lit(0)).alias("lines_dropped"),
    )


def drop_boilerplate_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the boilerplate of its source."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs)


#: The same result by plain counting.
DROP_BOILERPLATE_LINES_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS n, *, list_sort(list_distinct(list_transform(string_split(text, chr(10)),
    lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')))) AS lines FROM documents),
p AS (SELECT DISTINCT source, lines FROM d),
h AS (SELECT source, unnest(lines) AS key FROM p),
l AS (SELECT n, source, regexp_replace(line, '^\s+|\s+$', '', 'g') AS key, line, k FROM (
    SELECT n, source, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS k FROM d)),
s AS (SELECT source, count(*) AS total FROM p GROUP BY 1),
b AS (SELECT h.source, key FROM h JOIN s ON h.source IS NOT DISTINCT FROM s.source
    WHERE key <> '' GROUP BY h.source, key, total HAVING count(*) >= 5 AND count(*) > 0.02 * total),
k AS (SELECT n, string_agg(line, chr(10) ORDER BY k) FILTER (b.key IS NULL) AS text,
    count(b.key) AS dropped FROM l LEFT JOIN b ON l.source IS NOT DISTINCT FROM b.source AND l.key = b.key GROUP BY n)
SELECT doc_id, source, CASE WHEN d.text IS NULL THEN NULL ELSE coalesce(k.text, '') END AS text,
    coalesce(dropped, 0) AS lines_dropped FROM d LEFT JOIN k USING (n)
"""
