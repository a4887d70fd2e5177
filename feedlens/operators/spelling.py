"""Pairs of tags that differ by one character, found through an index of deletions.

Two tags of one length differ in one place exactly if they are the same without
the character there.  If one tag has a character more, it is the other once that
is deleted.  So tags meet only in groups whose members are all variants of each
other, whatever they have in common with the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import materialize


def _without(place):
    """The tag without the character at a 0-based place."""
    return F.concat(F.substring("tag", F.lit(1), place), F.substring("tag", place + 2, F.length("tag")))


def spelling_variants(counts: DataFrame) -> DataFrame:
    """``tag_a, tag_b, n_a, n_b`` for distinct tags ``tag, n`` that one inserted, deleted or replaced code point turns into each other.

    ``tag_a`` comes first in code-point order.  The index holds hashes; every pair found is compared again.
    """
    tags = materialize(counts.select("tag", "n").withColumn("id", F.monotonically_increasing_id()), "tags")
    places = F.sequence(F.lit(0), F.length("tag") - 1)
    cut = tags.where("tag <> ''")
    holes = cut.select("id", F.explode(F.transform(places, lambda i: F.xxhash64(i, _without(i)))).alias("key"))
    shorter = cut.select("id", F.explode(F.array_distinct(F.transform(places, lambda i: F.xxhash64(_without(i))))).alias("key"))
    whole = tags.select(F.col("id").alias("other"), F.xxhash64("tag").alias("key"))
    replaced = holes.join(holes.select(F.col("id").alias("other"), "key"), "key").where("id < other")
    pairs = replaced.select("id", "other").union(shorter.join(whole, "key").select("id", "other")).distinct()
    named = lambda key, x: tags.select(F.col("id").alias(key), F.struct("tag", "n").alias(x))
    found = pairs.join(named("id", "x"), "id").join(named("other", "y"), "other")
    found = found.where(F.levenshtein("x.tag", "y.tag", 1) == 1).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    return found.select(F.col("a.tag").alias("tag_a"), F.col("b.tag").alias("tag_b"), F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"))
