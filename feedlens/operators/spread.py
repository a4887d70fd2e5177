"""How hashtags relate to each other and how they travel along friendships."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import materialize


def related_tags(tags: DataFrame, k: int = 10) -> DataFrame:
    """For every tag the ``k`` others that share the largest part of its posts: ``tag, rnk, related, n_both, similarity``.

    ``tags`` has a row per ``post_id, tag``; repeats within a post count once.
    Similarity is the number of posts with both tags over those with either.
    A post has few tags, so pairs are made inside a post and counted before they
    are shuffled; each partition cuts a tag's candidates to ``k`` before they meet.
    """
    posts = materialize(tags.groupBy("post_id").agg(F.array_sort(F.collect_set("tag")).alias("tags")), "post-tags")
    uses = posts.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    later = posts.select("tags", F.posexplode("tags").alias("at", "a"))
    pairs = (later.select("a", F.explode(F.expr("slice(tags, at + 2, size(tags))")).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both")))
    sized = (pairs.join(uses.select(F.col("tag").alias("a"), F.col("n").alias("n_a")), "a")
             .join(uses.select(F.col("tag").alias("b"), F.col("n").alias("n_b")), "b")
             .withColumn("similarity", F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))))
    both = sized.select(F.explode(F.array(F.struct(F.col("a").alias("tag"), F.col("b").alias("related")),
                                          F.struct(F.col("b").alias("tag"), F.col("a").alias("related")))).alias("p"), "n_both", "similarity")
    best = Window.partitionBy("tag").orderBy(F.desc("similarity"), "related")
    return (both.select("p.*", "n_both", "similarity").withColumn("rnk", F.row_number().over(best)).where(F.col("rnk") <= k)
            .select("tag", "rnk", "related", "n_both", "similarity"))


def tag_spread(tags: DataFrame, friends: DataFrame) -> DataFrame:
    """Users per tag and generation: ``tag, generation, n_users, first_ts``.

    A user takes up a tag with their first post holding it.  They are generation 0
    if no friend took it up earlier, else one more than the lowest generation among
    the friends who did.  ``friends`` has a row ``user_a, user_b`` per friendship.

    For each friendship the tags of the user with fewer of them are looked up at
    the other, so that a busy account's tags aren't copied to all its friends.
    Then each generation is found from the one before and written as a table.
    """
    uses = materialize(tags.groupBy("tag", "user_id").agg(F.min("ts").alias("ts")), "tag-uses")
    sizes = uses.groupBy("user_id").agg(F.count(F.lit(1)).alias("size"))
    size = lambda end: sizes.select(F.col("user_id").alias(f"user_{end}"), F.col("size").alias(f"size_{end}"))
    a_first = F.col("size_a") <= F.col("size_b")
    ends = friends.join(size("a"), "user_a").join(size("b"), "user_b").select(
        F.when(a_first, F.col("user_a")).otherwise(F.col("user_b")).alias("user_id"),
        F.when(a_first, F.col("user_b")).otherwise(F.col("user_a")).alias("other"))
    met = (ends.join(uses, "user_id")
           .join(uses.select("tag", F.col("user_id").alias("other"), F.col("ts").alias("other_ts")), ["tag", "other"])
           .where("ts <> other_ts"))
    earlier = F.col("ts") < F.col("other_ts")
    steps = materialize(met.select("tag", F.when(earlier, F.col("user_id")).otherwise(F.col("other")).alias("user_id"),
                                   F.when(earlier, F.col("other")).otherwise(F.col("user_id")).alias("next")), "tag-steps")
    reached = steps.select("tag", F.col("next").alias("user_id"))
    found = [materialize(uses.select("tag", "user_id").join(reached, ["tag", "user_id"], "left_anti")
                         .withColumn("generation", F.lit(0)), "generation")]
    known = found[0]
    while not found[-1].isEmpty():
        following = (found[-1].join(steps, ["tag", "user_id"]).select("tag", F.col("next").alias("user_id")).distinct()
                     .join(known, ["tag", "user_id"], "left_anti"))
        found.append(materialize(following.withColumn("generation", F.lit(len(found))), "generation"))
        known = known.union(found[-1])
    return (known.join(uses, ["tag", "user_id"]).groupBy("tag", "generation")
            .agg(F.count(F.lit(1)).alias("n_users"), F.min("ts").alias("first_ts")))
