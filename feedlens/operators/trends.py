"""Hashtag trend operators over a post table.

Design for scale:

* Copies of a post (equal ``post_id``) are removed once, after the tag array
  is computed and untagged posts are dropped, so the de-duplication shuffle
  carries only ``(post_id, user_id, ts, tags)`` of tagged posts.
* Sliding windows are counted from per-slide buckets: occurrences are first
  counted per ``(bucket, tag)`` (map-side partial aggregation, then one
  shuffle), and only those compact counts are fanned out to the
  ``length / slide`` windows that cover the bucket and summed.  The raw rows
  are never multiplied by the window fan-out, and neither is what is shuffled:
  the buckets of a span of many windows meet before they are fanned out.
* Top-k per window uses ``row_number`` with a limit, which Spark executes as
  a ``WindowGroupLimit`` on both sides of the shuffle; the distinct-tag total
  is a separate aggregate over the same shuffled counts, joined back on
  ``window_end``.  So no task holds all tags of a window.
* A hot tag is spread over its windows (the grouping key is
  ``(window, tag)``), so it never lands in a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import hashtags, parse_duration, utc_day, words
from feedlens.operators.ordering import ranked


def unique_posts(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``.

    Copies of a post are identical rows, so a plain ``distinct`` (a hash
    aggregate on the row, combined map-side) removes them; unlike
    ``dropDuplicates`` on the id it never falls back to a sort-based
    aggregate for the text payload.
    """
    return posts.distinct()


def keyword_filter(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Posts mentioning any keyword as a whole word, regardless of case.

    Words are the maximal runs of letters and digits of the lower-cased text,
    so ``LAUNCH!`` and ``#launch`` match ``launch`` while ``launched`` does not.
    An empty keyword list keeps every post.  Copies are not removed here.
    """
    wanted = sorted({k.lower() for k in keywords if k})
    if not wanted:
        return posts
    return posts.filter(F.arrays_overlap(words(F.col("text")),
                                         F.array(*[F.lit(k) for k in wanted])))


def tag_occurrences(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: ``post_id, user_id, ts, pos, tag``.

    ``pos`` is the 0-based index of the tag among its post's tags.  A repeat
    inside one post counts again; a repeated ``post_id`` counts once.
    """
    tagged = (posts
              .select("post_id", "user_id", "ts", hashtags(F.col("text")).alias("tags"))
              .filter(F.size("tags") > 0)
              .distinct())
    return tagged.select("post_id", "user_id", "ts",
                         F.posexplode("tags").alias("pos", "tag"))


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def _covering_ends(bucket_us: Column, slide_us: int, fan_out: int) -> Column:
    """Ends (in microseconds) of the ``fan_out`` windows covering a bucket."""
    first = bucket_us + F.lit(slide_us)
    last = bucket_us + F.lit(slide_us * fan_out)
    return F.explode(F.sequence(first, last, F.lit(slide_us).cast("bigint"))).alias("end_us")


# Window lengths in a span of time whose buckets meet in one place, and the parts that its tags are dealt to.
SPAN, SLICES = 10, 8


def window_counts(tags: DataFrame, length: str | int = "60 seconds",
                  slide: str | int = "2 seconds", spread: bool = False) -> DataFrame:
    """Occurrences of every tag in every epoch-aligned sliding window.

    Windows cover ``[start, end)``; only windows holding a tag give rows.
    Returns ``window_start, window_end, tag, n``.  A window's rows lie in one
    partition, as ranking all of them needs; ``spread`` deals them over all
    partitions, which suits :func:`top_tags`.
    """
    length_us, slide_us = parse_duration(length), parse_duration(slide)
    if length_us % slide_us:
        grouped = (tags.groupBy(F.window("ts", f"{length_us} microseconds",
                                         f"{slide_us} microseconds").alias("w"), "tag")
                   .agg(F.count(F.lit(1)).alias("n")))
        return grouped.select(F.col("w.start").alias("window_start"),
                              F.col("w.end").alias("window_end"), "tag", "n")
    fan_out = length_us // slide_us
    buckets = (tags
               .select((F.floor(_micros(F.col("ts")) / slide_us) * slide_us).alias("b"), "tag")
               .groupBy("b", "tag").agg(F.count(F.lit(1)).alias("c")))
    if spread:
        return bucket_windows(buckets, length_us, slide_us)
    ends = buckets.select(_covering_ends(F.col("b"), slide_us, fan_out), "tag", "c")
    # Clustered by window end, a full ranking needs no further shuffle.
    # (Partial aggregation would not help here: neighbouring buckets of a tag
    # sit in different partitions.)
    clustered = ends.select(F.timestamp_micros("end_us").alias("window_end"), "tag", "c") \
                    .repartition("window_end")
    counts = clustered.groupBy("window_end", "tag").agg(F.sum("c").cast("bigint").alias("n"))
    return counts.select((F.col("window_end") - F.expr(f"make_dt_interval(0, 0, 0, {length_us / 1e6})"))
                         .alias("window_start"), "window_end", "tag", "n")


def bucket_windows(buckets: DataFrame, length_us: int, slide_us: int) -> DataFrame:
    """Window counts from counts ``c`` per bucket ``b`` and tag, fanned out only after they are summed.

    A bucket goes to the span that its windows end in, or to both if they end in two.
    There a tag's count rises with the first window that covers the bucket and falls
    after the last one.  All windows between two changes have the same count.
    """
    span_us = length_us * SPAN
    first, last = F.col("b") + slide_us, F.col("b") + length_us
    spans = F.sequence(F.floor(first / span_us), F.floor(last / span_us))
    dealt = (buckets.select(F.explode(spans).alias("span"), F.pmod(F.xxhash64("tag"), F.lit(SLICES)).alias("slice"), "b", "tag", "c")
             .repartition("span", "slice"))
    rise = F.greatest(first, F.col("span") * span_us)
    fall = F.least(last + slide_us, (F.col("span") + 1) * span_us)
    changes = dealt.select("span", "slice", "tag", F.inline(F.array(
        F.struct(rise.alias("end_us"), F.col("c").alias("change")), F.struct(fall.alias("end_us"), (-F.col("c")).alias("change")))))
    along = Window.partitionBy("span", "slice", "tag").orderBy("end_us")
    steps = changes.select("tag", "end_us", F.lead("end_us").over(along).alias("next_us"),
                           F.sum("change").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n"))
    # Of several changes at one end, only the last is followed by a later one, and its sum holds them all.
    ends = F.sequence(F.col("end_us"), F.col("next_us") - slide_us, F.lit(slide_us).cast("bigint"))
    counts = steps.filter((F.col("next_us") > F.col("end_us")) & (F.col("n") > 0)).select(F.explode(ends).alias("end_us"), "tag", "n")
    return counts.select(F.timestamp_micros(F.col("end_us") - length_us).alias("window_start"),
                         F.timestamp_micros("end_us").alias("window_end"), "tag", "n")


def tag_buckets(posts: DataFrame, slide: str | int = "2 seconds") -> DataFrame:
    """The distinct tags ``b, tag`` of each bucket of one slide; a repeated post changes nothing."""
    slide_us = parse_duration(slide)
    bucket = (F.floor(_micros(F.col("ts")) / slide_us) * slide_us).alias("b")
    return posts.select(bucket, F.explode(hashtags(F.col("text"))).alias("tag")).distinct()


def distinct_tag_sums(buckets: DataFrame, values: DataFrame, length_us: int, slide_us: int) -> DataFrame:
    """``window_end`` and, for each column of ``values`` besides ``tag``, its sum over the window's distinct tags.

    ``buckets`` holds each tag of a bucket once (``b, tag``).  A bucket adds a tag only to
    those of its windows that no earlier bucket with the tag reaches, which are its last
    ones.  So the values are summed per bucket and number of such windows, and only these
    sums are fanned out: their number depends on the time covered, not on the tags.
    """
    span_us = length_us * SPAN
    names = [c for c in values.columns if c != "tag"]
    sums = [F.sum(c).alias(c) for c in names]
    # A bucket also goes to the next span if it shares windows with buckets there.
    own = F.floor(F.col("b") / span_us)
    spans = F.sequence(own, F.floor((F.col("b") + length_us - slide_us) / span_us))
    before = F.lag("b").over(Window.partitionBy("span", "tag").orderBy("b"))
    added = (buckets.select(F.explode(spans).alias("span"), "b", "tag")
             .withColumn("new_us", F.least(F.col("b") - before, F.lit(length_us).cast("bigint"))).filter(F.col("span") == own))
    per_bucket = added.join(values, "tag", "left").groupBy("b", "new_us").agg(*sums)
    last = F.col("b") + length_us
    ends = F.sequence(last - F.col("new_us") + slide_us, last, F.lit(slide_us).cast("bigint"))
    return (per_bucket.select(F.explode(ends).alias("end_us"), *names).groupBy("end_us").agg(*sums)
            .select(F.timestamp_micros("end_us").alias("window_end"), *names))


def _rank_spec() -> Window:
    return Window.partitionBy("window_end").orderBy(F.desc("n"), F.asc("tag"))


def window_totals(counts: DataFrame) -> DataFrame:
    """Distinct tags per window: ``window_end, total``.

    Counting ``n`` keeps that column in the plan, so that Spark reuses the
    shuffle of a ranking of the same counts.
    """
    return counts.groupBy("window_end").agg(F.count("n").alias("total"))


def top_tags(counts: DataFrame, k: int = 10, with_total: bool = True) -> DataFrame:
    """The ``k`` most frequent tags per window, ranked by ``n`` desc then tag.

    Adds ``rnk`` (1-based) and, when asked, ``total``: the window's number of
    distinct tags before the cut.  Every partition cuts its rows to ``k`` per
    window before they meet.  The total reads ``counts`` a second time, so
    counts that are costly and hold no shuffle to reuse should be persisted.
    """
    top = counts.withColumn("rnk", F.row_number().over(_rank_spec())).filter(F.col("rnk") <= k)
    return top.join(window_totals(counts), "window_end") if with_total else top


def sort_counts(counts: DataFrame, spread: bool = False) -> DataFrame:
    """Every tag of every window with its 1-based position in the ranking.

    Each window is sorted in one task, which suits the few tags of a stream's
    closed windows; ``spread`` sorts a window in as many tasks as its size needs.
    """
    if spread:
        return ranked(counts, "window_end", [F.desc("n"), F.asc("tag")], "pos")
    return counts.withColumn("pos", F.row_number().over(_rank_spec()))


def window_summary(tags: DataFrame, length: str | int = "60 seconds",
                   slide: str | int = "2 seconds") -> DataFrame:
    """Per window: distinct tags, tag occurrences and contributing posts.

    Distinct tags come from the ``(window, tag)`` counts.  A post falls in
    exactly one slide bucket, so a window's occurrences and distinct posts
    are plain sums of per-bucket figures fanned out over the covering
    windows; no per-window distinct over post ids is needed.
    """
    length_us, slide_us = parse_duration(length), parse_duration(slide)
    per_tag = window_counts(tags, length, slide, spread=True).groupBy("window_end").agg(
        F.count(F.lit(1)).alias("total"))
    bucket = (F.floor(_micros(F.col("ts")) / slide_us) * slide_us).alias("b")
    per_bucket = tags.groupBy(bucket).agg(F.count(F.lit(1)).alias("occ"),
                                          F.count_distinct("post_id").alias("posts"))
    per_window = (per_bucket.select(_covering_ends(F.col("b"), slide_us, length_us // slide_us),
                                    "occ", "posts")
                  .groupBy("end_us").agg(F.sum("occ").cast("bigint").alias("occurrences"),
                                         F.sum("posts").cast("bigint").alias("posts"))
                  .select(F.timestamp_micros("end_us").alias("window_end"), "occurrences", "posts"))
    return per_tag.join(per_window, "window_end").select("window_end", "total", "occurrences", "posts")


def _digest_lines(top: DataFrame, line: Column) -> DataFrame:
    return (top.groupBy("window_end")
            .agg(F.array_sort(F.collect_list(F.struct("rnk", line.alias("line")))).alias("lines"),
                 F.max("total").alias("total") if "total" in top.columns else F.lit(None).alias("total")))


def digest_report(top: DataFrame, length_seconds: int = 60) -> DataFrame:
    """Printed report per window: header with the total, then ``tag (n tweets)``."""
    grouped = _digest_lines(top, F.format_string("%s (%d tweets)", F.col("tag"), F.col("n")))
    header = F.format_string(f"Popular topics in last {length_seconds} seconds (%d total):",
                             F.col("total"))
    body = F.array_join(F.transform("lines", lambda x: x["line"]), "\n")
    return grouped.select("window_end", F.concat_ws("\n", header, body).alias("message"))


def digest_compact(top: DataFrame) -> DataFrame:
    """Compact digest per window: ``tags \\n`` then ``<n> : <tag>\\n`` per top tag."""
    grouped = _digest_lines(top, F.format_string("%d : %s\n", F.col("n"), F.col("tag")))
    body = F.array_join(F.transform("lines", lambda x: x["line"]), "")
    return grouped.select("window_end", F.concat(F.lit("tags \n"), body).alias("message"))


def tumbling_tag_counts(tags: DataFrame, length: str = "1 hour") -> DataFrame:
    """Per tumbling window and tag: occurrences, distinct posts, distinct users."""
    return (tags.groupBy(F.window("ts", length).alias("w"), "tag")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct("post_id").alias("posts"),
                 F.count_distinct("user_id").alias("users"))
            .select(F.col("w.start").alias("window_start"), "tag", "n", "posts", "users"))


def friend_tags(tags: DataFrame, friends: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` most frequent tags per UTC day among the posts of their friends.

    ``friends`` holds every friendship in both directions (``user_id, friend``).
    An author's tags are counted per day and travel to the author's friends as one
    list, which is taken apart where all lists for a user and day have met.
    Returns ``day, user_id, rnk, tag, n, n_friends``; equal counts are ranked by tag.
    """
    daily = (tags.groupBy(utc_day(F.col("ts")).alias("day"), F.col("user_id").alias("friend"), "tag")
             .agg(F.count(F.lit(1)).alias("n")))
    lists = daily.groupBy("friend", "day").agg(F.collect_list(F.struct("tag", "n")).alias("tags"))
    met = lists.join(friends, "friend").select("day", "user_id", "tags").repartition("day", "user_id")
    counts = (met.select("day", "user_id", F.inline("tags")).groupBy("day", "user_id", "tag")
              .agg(F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_friends")))
    rank = F.row_number().over(Window.partitionBy("day", "user_id").orderBy(F.desc("n"), "tag"))
    return (counts.withColumn("rnk", rank).filter(F.col("rnk") <= k)
            .select("day", "user_id", F.col("rnk").cast("int").alias("rnk"), "tag", "n", "n_friends"))


def approx_distinct_tags(tags: DataFrame, length: str | int = "60 seconds",
                         slide: str | int = "2 seconds", lg_k: int = 14) -> DataFrame:
    """Estimated distinct tags per sliding window from mergeable HLL sketches.

    One sketch is built per slide bucket (partial aggregation on the map
    side), then each window unions the sketches of the buckets it covers.
    Small windows stay in the sketch's exact list/set modes.
    """
    length_us, slide_us = parse_duration(length), parse_duration(slide)
    if length_us % slide_us:
        raise ValueError("window length must be a multiple of the slide")
    fan_out = length_us // slide_us
    sketches = (tags.select((F.floor(_micros(F.col("ts")) / slide_us) * slide_us).alias("b"), "tag")
                .groupBy("b").agg(F.hll_sketch_agg("tag", lg_k).alias("sk")))
    ends = sketches.select(_covering_ends(F.col("b"), slide_us, fan_out), "sk")
    return (ends.groupBy("end_us").agg(F.hll_union_agg("sk", True).alias("sk"))
            .select(F.timestamp_micros("end_us").alias("window_end"),
                    F.hll_sketch_estimate("sk").cast("bigint").alias("est")))


def heavy_tags(tags: DataFrame, length: str = "1 hour", share: float = 0.01) -> DataFrame:
    """Tags holding at least ``share`` of a tumbling window's tag occurrences.

    Counts are per ``(window, tag)`` with map-side partial aggregation, so a
    hot tag is combined before the shuffle; the window totals come from the
    same counts.  ``n`` is the exact count, which meets any error bound.
    """
    counts = (tags.groupBy(F.window("ts", length).alias("w"), "tag")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), "tag", "n"))
    totals = counts.groupBy("window_start").agg(F.sum("n").alias("occ"))
    return (counts.join(totals, "window_start")
            .filter(F.col("n") >= F.lit(share) * F.col("occ"))
            .select("window_start", "tag", "n"))


def with_newest_seen(rows: DataFrame, before: dt.datetime | None = None, chunk_rows: int = 1 << 20) -> DataFrame:
    """Add ``max_seen``: the greatest ``ts`` of all rows that arrived before this one.

    ``f`` and ``r`` are the name of a row's file and its place there, which together
    are the order of arrival; ``before`` is the newest ``ts`` of earlier input.  The running maximum
    is a two-level prefix scan: per chunk of ``chunk_rows`` rows a window function inside the chunk,
    plus the maximum of all earlier chunks from a small per-chunk table.
    """
    rows = rows.withColumn("chunk", F.floor(F.col("r") / chunk_rows))
    chunk_max = rows.groupBy("f", "chunk").agg(F.max("ts").alias("cmax"))
    earlier = chunk_max.select(
        "f", "chunk",
        F.max("cmax").over(Window.orderBy("f", "chunk")
                           .rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    inside = Window.partitionBy("f", "chunk").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("within", F.max("ts").over(inside)).join(earlier, ["f", "chunk"])
            .withColumn("max_seen", F.greatest("within", "before", F.lit(before).cast("timestamp")))
            .drop("chunk", "within", "before"))


def first_copies(rows: DataFrame, arrived: DataFrame | None = None) -> DataFrame:
    """The rows that were the first of their ``post_id``, by ``f`` and ``r``, among those ``arrived``."""
    first = (arrived or rows).groupBy("post_id").agg(F.min(F.struct("f", "r")).alias("first"))
    return (rows.join(first, "post_id")
            .filter((F.col("first.f") == F.col("f")) & (F.col("first.r") == F.col("r"))).drop("first"))


def is_late(delay: str | int) -> Column:
    """Whether a row of :func:`with_newest_seen` is more than ``delay`` behind."""
    return _micros(F.col("ts")) < _micros(F.col("max_seen")) - parse_duration(delay)


def late_posts(posts: DataFrame, delay: str | int = "10 seconds",
               chunk_rows: int = 1 << 20) -> DataFrame:
    """Posts arriving more than ``delay`` behind the newest post seen before them.

    Arrival order is file order, then row order inside a file
    (``_metadata.file_path``, ``_metadata.row_index``), so ``posts`` must be a
    direct Parquet scan.  Only the first copy of a ``post_id`` is judged.
    """
    rows = posts.select("post_id", "ts",
                        F.col("_metadata.file_path").alias("f"),
                        F.col("_metadata.row_index").alias("r"))
    judged = with_newest_seen(rows, chunk_rows=chunk_rows).filter(is_late(delay))
    return first_copies(judged, rows).select(
        "post_id", "ts", "max_seen", ((F.unix_micros("max_seen") - F.unix_micros("ts")) / 1e6).alias("lateness_s"))
