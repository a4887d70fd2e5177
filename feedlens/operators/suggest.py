"""Friend suggestions: users who share the most friends with someone they don't list yet.

Two users share a friend when both list it, so an account with ``d`` listings
would give ``d``² pairs.  The few most listed accounts are therefore taken out
and kept as bits of a number per user: how many of them two users share is the
number of bits both have.  Pairs come from the other accounts alone.  Users who
share nothing but popular accounts are found by class, as users with the same
bits are alike: each class needs only its best candidates, by bits shared and
then by id, as many as someone in it may have to pass over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.graph import listings
from feedlens.session import materialize

POPULAR = 12  # accounts kept as bits, so there are at most 2^12 classes


def _shared_bits(a: str, b: str):
    return F.col(a).bitwiseAND(F.col(b))


def friend_suggestions(adjacency: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rnk, suggested_id, n_mutual``: the ``k`` best suggestions for every user.

    Candidates share at least one id of both cleaned lists and aren't on the
    user's own.  They are ranked by the number of shared ids, then by id.
    """
    lists = materialize(listings(adjacency).distinct(), "listings")
    popular = [r.friend for r in lists.groupBy("friend").count().orderBy(F.desc("count"), "friend").limit(POPULAR).collect()]
    bit = F.coalesce(*[F.when(F.col("friend") == c, F.lit(1 << i)) for i, c in enumerate(popular)], F.lit(0)).cast("long")
    owners = materialize(lists.groupBy("owner").agg(F.sum(bit).alias("bits"), F.count("*").alias("size")), "owners")

    rest = lists.where(bit == 0)
    other = rest.select("friend", F.col("owner").alias("with"))
    pairs = (rest.join(other, "friend").where(F.col("owner") < F.col("with"))
             .groupBy("owner", "with").agg(F.count("*").alias("n")))
    both = pairs.select(F.inline(F.array(F.struct(F.col("owner").alias("user_id"), F.col("with").alias("suggested_id"), "n"),
                                         F.struct(F.col("with").alias("user_id"), F.col("owner").alias("suggested_id"), "n"))))
    bits = lambda name, of: owners.select(F.col("owner").alias(name), F.col("bits").alias(of))
    close = (both.join(bits("user_id", "own"), "user_id").join(bits("suggested_id", "theirs"), "suggested_id")
             .select("user_id", "suggested_id", (F.col("n") + F.bit_count(_shared_bits("own", "theirs"))).alias("n")))

    found = close.unionByName(_by_popular(owners, k))
    own = lists.select(F.col("owner").alias("user_id"), F.col("friend").alias("suggested_id"))
    found = found.join(own, ["user_id", "suggested_id"], "left_anti").groupBy("user_id", "suggested_id").agg(F.max("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("n"), "suggested_id"))
    return (found.withColumn("rnk", rank).where(F.col("rnk") <= k)
            .select("user_id", F.col("rnk").cast("int").alias("rnk"), "suggested_id", F.col("n").cast("int").alias("n_mutual")))


def _by_popular(owners: DataFrame, k: int) -> DataFrame:
    """Candidates by popular accounts alone; ``n`` is how many of those they share.

    A user passes over at most itself and its own list, so the first ``size + 1 + k``
    of its class hold ``k`` that remain, or all there are.
    """
    some = owners.where("bits <> 0")
    classes = some.groupBy("bits").agg((F.max("size") + 1 + k).alias("most"))
    longest = classes.agg(F.max("most")).first()[0] or 0
    place = F.row_number().over(Window.partitionBy("bits").orderBy("owner"))
    members = some.select("owner", "bits", place.alias("place")).where(F.col("place") <= longest)
    # Classes meet members once, at the lowest bit that both have.
    single = lambda t, *cols: t.select(*cols, F.explode(F.filter(F.array(*[F.lit(1 << i).cast("long") for i in range(POPULAR)]),
                                                                 lambda b: F.col("bits").bitwiseAND(b) != 0)).alias("bit"))
    left = single(classes, F.col("bits").alias("class"), "most", "bits")
    right = single(members, F.col("owner").alias("suggested_id"), F.col("bits").alias("theirs"), "place", "bits").drop("bits")
    shared = _shared_bits("class", "theirs")
    met = (left.join(right, "bit").where((F.col("place") <= F.col("most")) & (shared.bitwiseAND(F.negative(shared)) == F.col("bit")))
           .select("class", "most", "suggested_id", F.bit_count(shared).alias("n")))
    order = F.row_number().over(Window.partitionBy("class").orderBy(F.desc("n"), "suggested_id"))
    best = materialize(met.withColumn("order", order).where(F.col("order") <= F.col("most")), "candidates")
    return (some.join(best, (F.col("bits") == F.col("class")) & (F.col("order") <= F.col("size") + 1 + k))
            .where(F.col("owner") != F.col("suggested_id"))
            .select(F.col("owner").alias("user_id"), "suggested_id", F.col("n").cast("long").alias("n")))
