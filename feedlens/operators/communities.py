"""Communities of the friendship graph: groups with many friendships inside and few to the outside.

A split is as good as its modularity: the share of friendships inside communities,
less the share expected if everybody's friends were drawn at random.

Design for scale:

* All users look for a better community at the same time, each from the summed
  weights of their friends' communities.  Only half of them, drawn anew each time,
  may move, so that neighbours don't swap places for ever.
* Once moves no longer pay, each community becomes one node and the search goes on
  with the far smaller graph of communities.
* Each step is a written table.  Only its modularity and its number of possible
  moves reach the driver: tables of nodes are joined by shuffles, since broadcasts
  pass through the driver and the many steps would add them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import materialize

#: A level ends after this many steps in a row that raise the modularity by less than the least gain.
PATIENCE, LEAST_GAIN = 2, 1e-3


def friend_communities(users: DataFrame, friends: DataFrame) -> DataFrame:
    """``user_id, community_id`` for every distinct ``user_id``; a community is named by its smallest user.

    ``friends`` has a row ``user_a, user_b`` per friendship.  Users without friends are alone.
    """
    pairs = materialize(friends.select(F.col("user_a").alias("a"), F.col("user_b").alias("b"),
                                       F.lit(1).cast("bigint").alias("weight")), "friendships")
    total, inside, step = pairs.count(), 0, 0
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    nodes = materialize(ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree")), "degrees")
    members = nodes.select(F.col("node").alias("user_id"), F.col("node").alias("community"))
    while total:
        split, step = _best_split(pairs, nodes, total, inside, step)
        if split is None:
            break
        names = split.groupBy("community").agg(F.min("node").alias("name"), F.sum("degree").alias("degree"))
        named = materialize(split.drop("degree").join(names.hint("merge"), "community"), "communities")
        nodes = named.select(F.col("name").alias("node"), "degree").distinct()
        members = materialize(members.withColumnRenamed("community", "node").join(named.hint("merge"), "node")
                              .select("user_id", F.col("name").alias("community")), "members")
        end = lambda side: named.select(F.col("node").alias(side), F.col("name").alias(f"name_{side}"))
        pairs = materialize(pairs.join(end("a").hint("merge"), "a").join(end("b").hint("merge"), "b")
                            .groupBy(F.least("name_a", "name_b").alias("a"), F.greatest("name_a", "name_b").alias("b"))
                            .agg(F.sum("weight").alias("weight")), "community-links")
        inside += pairs.where("a = b").agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
        pairs = pairs.where("a <> b")
    return (users.select("user_id").distinct().join(members.hint("merge"), "user_id", "left")
            .select("user_id", F.coalesce("community", "user_id").alias("community_id")))


def _best_split(pairs: DataFrame, nodes: DataFrame, total: int, inside: int, step: int) -> tuple[DataFrame | None, int]:
    """The best split found by moving nodes, as ``node, degree, community``; None if none beats single nodes.

    ``inside`` counts the friendships within nodes; ``step`` numbers the draws of who may move.
    """
    links = pairs.select(F.col("a").alias("node"), F.col("b").alias("other"), "weight").union(pairs.select("b", "a", "weight"))
    links = materialize(links.join(nodes.hint("merge"), "node"), "links")
    state = nodes.withColumn("community", F.col("node"))
    best = single = kept = None
    idle = 0
    while idle < PATIENCE:
        moved = materialize(_moves(links, state, total, step), "moves")
        step += 1
        sums = moved.groupBy("community").agg(F.sum("degree").alias("degree"), F.sum("own").alias("own"), F.count_if("wants").alias("wants"))
        quality, wants = sums.agg(F.sum(F.col("own") / (2 * total) - (F.col("degree") / (2 * total)) ** 2) + inside / total, F.sum("wants")).first()
        single = quality if single is None else single
        idle = 0 if best is None or quality > best + LEAST_GAIN else idle + 1
        if best is None or quality > best:
            best, kept = quality, moved.select("node", "degree", "community")
        if not wants:
            break
        state = moved.select("node", "degree", F.col("next").alias("community"))
    return (kept if best > single + 1e-9 else None), step


def _moves(links: DataFrame, state: DataFrame, total: int, step: int) -> DataFrame:
    """Each node's community, its weight of links there (``own``), whether it ``wants`` another, and its ``next`` one."""
    totals = state.groupBy("community").agg(F.sum("degree").alias("total"))
    near = (links.join(state.select(F.col("node").alias("other"), "community").hint("merge"), "other")
            .select("node", "degree", "community", "weight", F.lit(False).alias("here"))
            .union(state.select("node", "degree", "community", F.lit(0).cast("bigint"), F.lit(True)))
            .groupBy("node", "degree", "community").agg(F.sum("weight").alias("weight"), F.max("here").alias("here")))
    others = F.col("total") - F.when(F.col("here"), F.col("degree")).otherwise(0)
    gain = F.col("weight") - F.col("degree") * others / (2.0 * total)
    choice = (near.join(totals.hint("merge"), "community").withColumn("gain", gain).groupBy("node", "degree")
              .agg(F.max(F.struct("gain", (-F.col("community")).alias("minus"))).alias("best"),
                   F.max(F.when(F.col("here"), F.struct("gain", "community", "weight"))).alias("now")))
    wants = F.col("best.gain") > F.col("now.gain") + 1e-9
    may = F.pmod(F.xxhash64("node", F.lit(step)), F.lit(2)) == 0
    return choice.select("node", "degree", F.col("now.community").alias("community"), F.col("now.weight").alias("own"), wants.alias("wants"),
                         F.when(wants & may, -F.col("best.minus")).otherwise(F.col("now.community")).alias("next"))


def modularity(communities: DataFrame, friends: DataFrame) -> float:
    """Modularity of a split ``user_id, community_id`` of the friendships ``user_a, user_b``; 0 without any."""
    end = lambda side: communities.select(F.col("user_id").alias(f"user_{side}"), F.col("community_id").alias(side))
    ends = friends.join(end("a").hint("merge"), "user_a").join(end("b").hint("merge"), "user_b")
    sums = (ends.select(F.explode(F.array("a", "b")).alias("community"), (F.col("a") == F.col("b")).cast("bigint").alias("inside"))
            .groupBy("community").agg(F.count(F.lit(1)).alias("degree"), F.sum("inside").alias("inside")))
    total, inside, squares = sums.agg(F.sum("degree"), F.sum("inside"), F.sum(F.col("degree").cast("double") ** 2)).first()
    return inside / total - squares / total ** 2 if total else 0.0
