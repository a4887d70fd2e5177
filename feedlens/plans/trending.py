"""Batch trending-hashtag jobs over the post feed.

Each job takes ``(spark, data_dir)``, reads ``posts`` from that folder with
its explicit schema and returns a DataFrame.  Jobs whose result is a
published table write it under the shared folder (``spark.checkpoint.dir``),
partitioned by UTC day, and return the written table.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
like the tables; the test suite compares each job with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import utc_day
from feedlens.operators import bursts, spelling, spread, trends
from feedlens.session import fresh_dir
from feedlens.sources.sinks import write_and_reload
from feedlens.sources.tables import read_table

# Keywords of the keyword-restricted trending job.
KEYWORDS = ("launch", "orbit")
TOP_K = 10


def _tags(spark: SparkSession, data_dir: str, keywords=()) -> DataFrame:
    posts = read_table(spark, data_dir, "posts")
    return trends.tag_occurrences(trends.keyword_filter(posts, keywords))


def _ranked(spark, data_dir, length, keywords=()) -> DataFrame:
    counts = trends.window_counts(_tags(spark, data_dir, keywords), length, "2 seconds", spread=True)
    return trends.top_tags(counts, TOP_K)


_COLUMNS = ["window_start", "window_end", "rnk", "tag", "n", "total"]


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hashtag table, one row per occurrence, written by UTC day of ``ts``."""
    tags = _tags(spark, data_dir).withColumn("pos", F.col("pos").cast("int"))
    return write_and_reload(spark, tags.withColumn("day", utc_day(F.col("ts"))),
                            fresh_dir(spark, "hashtags"), ["day"], drop=["day"])


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts mentioning ``launch`` or ``orbit`` as a whole word."""
    posts = read_table(spark, data_dir, "posts")
    return trends.unique_posts(trends.keyword_filter(posts, KEYWORDS))


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: top ten tags per 60 s window sliding by 2 s, by day of window end."""
    top = _ranked(spark, data_dir, "60 seconds").select(*_COLUMNS)
    top = top.withColumn("rnk", F.col("rnk").cast("int"))
    return write_and_reload(spark, top.withColumn("day", utc_day(F.col("window_end"))),
                            fresh_dir(spark, "trending"), ["day"], drop=["day"])


def trending_tags_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending job over posts mentioning ``launch`` or ``orbit``."""
    top = _ranked(spark, data_dir, "60 seconds", KEYWORDS)
    return top.select(*_COLUMNS).withColumn("rnk", F.col("rnk").cast("int"))


def window_counts_60s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag's count in every 60 s window sliding by 2 s."""
    return trends.window_counts(_tags(spark, data_dir), "60 seconds", "2 seconds", spread=True) \
        .select("window_end", "tag", "n")


def window_counts_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag's count and position in every 30 s window sliding by 2 s."""
    counts = trends.window_counts(_tags(spark, data_dir), "30 seconds", "2 seconds", spread=True)
    return trends.sort_counts(counts.drop("window_start"), spread=True).select("window_end", "pos", "tag", "n")


def sort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full ranking of every 60 s window, before the top-ten cut."""
    counts = trends.window_counts(_tags(spark, data_dir), "60 seconds", "2 seconds", spread=True)
    return trends.sort_counts(counts.drop("window_start"), spread=True).select("window_end", "pos", "tag", "n")


def top_tags_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten tags of every 30 s window sliding by 2 s, with the window total."""
    return _ranked(spark, data_dir, "30 seconds").select(
        "window_end", F.col("rnk").cast("int").alias("rnk"), "tag", "n", "total")


def distinct_tag_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tags, occurrences and contributing posts per 60 s window."""
    return trends.window_summary(_tags(spark, data_dir), "60 seconds", "2 seconds")


def digest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed report per 60 s window."""
    return trends.digest_report(_ranked(spark, data_dir, "60 seconds"), 60)


def digest_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact digest per 60 s window, count before tag."""
    return trends.digest_compact(_ranked(spark, data_dir, "60 seconds"))


def hourly_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per one-hour tumbling window and tag: occurrences, posts and users."""
    return trends.tumbling_tag_counts(_tags(spark, data_dir), "1 hour")


def approx_distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct-tag estimate per 60 s window sliding by 2 s."""
    return trends.approx_distinct_tags(_tags(spark, data_dir), "60 seconds", "2 seconds")


def heavy_tags_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags with at least 1 % of an hour's tag occurrences."""
    return trends.heavy_tags(_tags(spark, data_dir), "1 hour", 0.01)


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of hashtags that differ by one character, with how often each is used."""
    return spelling.spelling_variants(_tags(spark, data_dir).groupBy("tag").agg(F.count(F.lit(1)).alias("n")))


def tag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of hours in which a hashtag is used far more than its usual share of the feed."""
    return bursts.tag_bursts(_tags(spark, data_dir))


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hashtag the ten others that share the largest part of its posts."""
    return spread.related_tags(_tags(spark, data_dir))


def late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts arriving more than 10 s behind the newest post seen before them."""
    return trends.late_posts(read_table(spark, data_dir, "posts"), "10 seconds")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same results.

_TAGS_CTE = """
p AS (SELECT DISTINCT post_id, user_id, ts, text FROM posts{where}),
t AS (SELECT post_id, user_id, ts,
             list_filter(string_split(text, ' '), lambda x: starts_with(x, '#')) AS tags FROM p),
occ AS (SELECT post_id, user_id, ts, unnest(tags) AS tag,
               generate_subscripts(tags, 1) - 1 AS pos FROM t)"""

_KEYWORD_WHERE = (" WHERE list_has_any(regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+'),"
                  " ['launch', 'orbit'])")


def _counts_cte(length: int, where: str = "") -> str:
    return _TAGS_CTE.format(where=where) + f""",
w AS (SELECT tag, to_timestamp((epoch_us(ts) // 2000000) * 2 + 2 * k) AS window_end
      FROM occ, range(1, {length // 2 + 1}) r(k)),
c AS (SELECT window_end, tag, count(*) AS n FROM w GROUP BY ALL)"""


def _ranked_sql(length: int, where: str = "") -> str:
    return "WITH " + _counts_cte(length, where) + """,
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag) AS rnk,
             count(*) OVER (PARTITION BY window_end) AS total FROM c)"""


EXTRACT_HASHTAGS_SQL = "WITH " + _TAGS_CTE.format(where="") + """
SELECT post_id, user_id, ts, pos::INT AS pos, tag FROM occ"""

KEYWORD_FILTER_SQL = "SELECT DISTINCT post_id, user_id, ts, lang, text FROM posts" + _KEYWORD_WHERE

TRENDING_TAGS_SQL = _ranked_sql(60) + """
SELECT window_end - INTERVAL 60 SECOND AS window_start, window_end, rnk::INT AS rnk, tag, n, total
FROM r WHERE rnk <= 10"""

TRENDING_TAGS_KEYWORDS_SQL = _ranked_sql(60, _KEYWORD_WHERE) + """
SELECT window_end - INTERVAL 60 SECOND AS window_start, window_end, rnk::INT AS rnk, tag, n, total
FROM r WHERE rnk <= 10"""

WINDOW_COUNTS_60S_SQL = "WITH " + _counts_cte(60) + "\nSELECT window_end, tag, n FROM c"

WINDOW_COUNTS_30S_SQL = _ranked_sql(30) + "\nSELECT window_end, rnk::INT AS pos, tag, n FROM r"

SORT_COUNTS_SQL = _ranked_sql(60) + "\nSELECT window_end, rnk::INT AS pos, tag, n FROM r"

TOP_TAGS_30S_SQL = _ranked_sql(30) + """
SELECT window_end, rnk::INT AS rnk, tag, n, total FROM r WHERE rnk <= 10"""

DISTINCT_TAG_TOTAL_SQL = "WITH " + _TAGS_CTE.format(where="") + """,
w AS (SELECT tag, post_id, to_timestamp((epoch_us(ts) // 2000000) * 2 + 2 * k) AS window_end
      FROM occ, range(1, 31) r(k))
SELECT window_end, count(DISTINCT tag) AS total, count(*) AS occurrences,
       count(DISTINCT post_id) AS posts
FROM w GROUP BY window_end"""

DIGEST_REPORT_SQL = _ranked_sql(60) + """
SELECT window_end,
       'Popular topics in last 60 seconds (' || max(total) || ' total):' || chr(10) ||
       string_agg(tag || ' (' || n || ' tweets)', chr(10) ORDER BY rnk) AS message
FROM r WHERE rnk <= 10 GROUP BY window_end"""

DIGEST_COMPACT_SQL = _ranked_sql(60) + """
SELECT window_end, 'tags ' || chr(10) || string_agg(n || ' : ' || tag || chr(10), '' ORDER BY rnk) AS message
FROM r WHERE rnk <= 10 GROUP BY window_end"""

HOURLY_TAG_COUNTS_SQL = "WITH " + _TAGS_CTE.format(where="") + """
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start, tag,
       count(*) AS n, count(DISTINCT post_id) AS posts, count(DISTINCT user_id) AS users
FROM occ GROUP BY ALL"""

RELATED_TAGS_SQL = "WITH " + _TAGS_CTE.format(where="") + """,
d AS (SELECT DISTINCT post_id, tag FROM occ),
u AS (SELECT tag, count(*) AS n FROM d GROUP BY tag),
b AS (SELECT x.tag, y.tag AS related, count(*) AS n_both FROM d x JOIN d y USING (post_id) WHERE x.tag <> y.tag GROUP BY ALL),
s AS (SELECT b.*, n_both / (u.n + v.n - n_both) AS similarity FROM b JOIN u USING (tag) JOIN u v ON v.tag = b.related),
r AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, related) AS rnk FROM s)
SELECT tag, rnk::INT AS rnk, related, n_both, similarity FROM r WHERE rnk <= 10"""

LATE_POSTS_SQL = """
WITH o AS (SELECT post_id, ts, row_number() OVER () AS r FROM posts),
m AS (SELECT post_id, ts, r,
             max(ts) OVER (ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen,
             row_number() OVER (PARTITION BY post_id ORDER BY r) AS copy_no FROM o)
SELECT post_id, ts, max_seen, (epoch_us(max_seen) - epoch_us(ts)) / 1e6 AS lateness_s
FROM m WHERE copy_no = 1 AND ts < max_seen - INTERVAL 10 SECOND"""
