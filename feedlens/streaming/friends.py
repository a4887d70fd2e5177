"""Mutual friends kept current from a stream of begun and ended friendships.

The store is a folder of tables.  ``pairs`` has every pair of users with who
lists whom and the change that decided it; ``base`` has the mutual friends at the
start; ``shared`` has, for pairs of friends, ids that came to both lists or left
them since.  Every batch adds its own rows under its number and the newest row of
a key counts, so a batch writes only what it changes and can be run again.

A changed pair ``x, y`` matters to the users ``z`` next to both: it decides
whether ``y`` is shared by ``x`` and ``z``, ``x`` by ``y`` and ``z``, and, when a friendship
begins, ``z`` by ``x`` and ``y``.  They are found among the neighbours of whichever of
``x`` and ``y`` has fewer, so popular accounts cost no more than their friends do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.operators import graph
from feedlens.session import is_written, materialize
from feedlens.streaming.runner import write_batch

START = -1  # batch number of what the store holds before the first change
PAIRS = T.StructType([T.StructField("lo", T.LongType()), T.StructField("hi", T.LongType()),
                      T.StructField("lo_lists_hi", T.BooleanType()), T.StructField("hi_lists_lo", T.BooleanType()),
                      T.StructField("ts", T.TimestampType()), T.StructField("change_id", T.LongType()),
                      T.StructField("since", T.LongType()), T.StructField("moved", T.BooleanType()),
                      T.StructField("batch_id", T.LongType())])
SHARED = T.StructType([T.StructField("user_a", T.LongType()), T.StructField("user_b", T.LongType()),
                       T.StructField("id", T.LongType()), T.StructField("present", T.BooleanType()),
                       T.StructField("batch_id", T.LongType())])
BASE = T.StructType([T.StructField("user_a", T.LongType()), T.StructField("user_b", T.LongType()),
                     T.StructField("mutual", T.ArrayType(T.LongType()))])


def create_store(spark: SparkSession, store: str, adjacency: DataFrame) -> None:
    """Fill a new store from friend lists; one that was filled before is left as it is."""
    if is_written(spark, f"{store}/pairs/batch_id={START}"):
        return
    graph.mutual_friends(adjacency).select(*BASE.fieldNames()).write.mode("overwrite").parquet(f"{store}/base")
    write_batch(spark.createDataFrame([], SHARED).drop("batch_id"), f"{store}/shared", START)
    friends = F.col("lo_lists_hi") & F.col("hi_lists_lo")
    rows = graph.pair_support(adjacency).select(
        "lo", "hi", "lo_lists_hi", "hi_lists_lo", F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("long").alias("change_id"), F.when(friends, F.lit(START)).cast("long").alias("since"),
        F.lit(False).alias("moved"))
    write_batch(rows, f"{store}/pairs", START)


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each key."""
    rest = [c for c in rows.columns if c not in {*keys, "batch_id"}]
    return rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *rest)).alias("n")).select(*keys, *[f"n.{c}" for c in rest])


def changes_sink(spark: SparkSession, store: str):
    """``foreachBatch`` callback that applies changes ``change_id, user_id, friend_id, ts, added``.

    Of all changes of a pair, in this batch and before, the one with the greatest
    ``(ts, change_id)`` counts, so neither copies nor their order matter.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        stored = spark.read.schema(PAIRS).parquet(f"{store}/pairs").filter(F.col("batch_id") < batch_id)
        last = (batch.filter("user_id <> friend_id")
                .groupBy(F.least("user_id", "friend_id").alias("lo"), F.greatest("user_id", "friend_id").alias("hi"))
                .agg(F.max(F.struct("ts", "change_id", "added")).alias("c")))
        last = materialize(last.select("lo", "hi", "c.*"), "changes")
        old = _newest(stored.join(last.select("lo", "hi"), ["lo", "hi"], "left_semi"), ["lo", "hi"])
        old = old.select("lo", "hi", *[F.col(c).alias(f"old_{c}") for c in ("lo_lists_hi", "hi_lists_lo", "ts", "change_id", "since")])
        newer = F.col("old_ts").isNull() | (F.struct("ts", "change_id") > F.struct("old_ts", "old_change_id"))
        before = [F.coalesce(c, F.lit(False)) for c in ("old_lo_lists_hi", "old_hi_lists_lo")]
        began = F.col("added") & ~(before[0] & before[1])
        write_batch(last.join(old, ["lo", "hi"], "left").filter(newer).select(
            "lo", "hi", F.col("added").alias("lo_lists_hi"), F.col("added").alias("hi_lists_lo"), "ts", "change_id",
            F.when(began, F.lit(batch_id)).when(F.col("added"), F.col("old_since")).cast("long").alias("since"),
            ((before[0] != F.col("added")) | (before[1] != F.col("added"))).alias("moved")), f"{store}/pairs", batch_id)
        write_batch(_shared_changes(spark, store, batch_id), f"{store}/shared", batch_id)
    return on_batch


def _shared_changes(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    """What the pairs that moved in a batch change in the mutual friends of all pairs."""
    pairs = spark.read.schema(PAIRS).parquet(f"{store}/pairs").filter(F.col("batch_id") <= batch_id)
    moved = pairs.filter((F.col("batch_id") == batch_id) & F.col("moved")).select("lo", "hi", "lo_lists_hi")
    touched = moved.select(F.explode(F.array("lo", "hi")).alias("user")).distinct()
    sides = (pairs.select(F.col("lo").alias("user"), F.col("hi").alias("z"), F.col("lo_lists_hi").alias("lists"),
                          F.col("hi_lists_lo").alias("listed"), "batch_id")
             .unionByName(pairs.select(F.col("hi").alias("user"), F.col("lo").alias("z"), F.col("hi_lists_lo").alias("lists"),
                                       F.col("lo_lists_hi").alias("listed"), "batch_id")))
    near = materialize(_newest(sides.join(touched, "user", "left_semi"), ["user", "z"]), "neighbours")
    sizes = near.groupBy("user").agg(F.count(F.lit(1)).alias("size"))
    fewer = F.col("lo_size") <= F.col("hi_size")
    turned = (moved.join(sizes.select(F.col("user").alias("lo"), F.col("size").alias("lo_size")), "lo")
              .join(sizes.select(F.col("user").alias("hi"), F.col("size").alias("hi_size")), "hi")
              .select(F.when(fewer, F.col("lo")).otherwise(F.col("hi")).alias("x"),
                      F.when(fewer, F.col("hi")).otherwise(F.col("lo")).alias("y"), F.col("lo_lists_hi").alias("xy")))
    of = lambda name: near.select(F.col("user").alias(name), "z", F.col("lists").alias(f"{name}z"), F.col("listed").alias(f"z{name}"))
    around = turned.join(of("x"), "x").join(of("y"), ["y", "z"])

    def shared(a: str, b: str, id: str, friends, present):
        return F.when(friends, F.struct(F.least(a, b).alias("user_a"), F.greatest(a, b).alias("user_b"),
                                        F.col(id).alias("id"), present.alias("present")))
    xy, xz, zx, yz, zy = (F.col(c) for c in ("xy", "xz", "zx", "yz", "zy"))
    found = F.array_compact(F.array(shared("x", "y", "z", xy, xz & yz), shared("x", "z", "y", xz & zx, xy & zy),
                                    shared("y", "z", "x", yz & zy, xy & zx)))
    return around.select(F.inline(found)).distinct()


def current_mutual_friends(spark: SparkSession, store: str) -> DataFrame:
    """``user_a, user_b, mutual, n_mutual`` of all pairs who list each other, after all batches so far.

    What was noted of a pair before its present friendship began doesn't count.
    """
    pairs = _newest(spark.read.schema(PAIRS).parquet(f"{store}/pairs"), ["lo", "hi"]).filter("lo_lists_hi and hi_lists_lo")
    pairs = pairs.select(F.col("lo").alias("user_a"), F.col("hi").alias("user_b"), "since")
    key = ["user_a", "user_b"]
    notes = spark.read.schema(SHARED).parquet(f"{store}/shared").join(pairs, key).filter(F.col("batch_id") >= F.col("since"))
    notes = (_newest(notes.drop("since"), [*key, "id"]).groupBy(*key)
             .agg(F.collect_list(F.when(F.col("present"), F.col("id"))).alias("came"),
                  F.collect_list(F.when(~F.col("present"), F.col("id"))).alias("left")))
    base = spark.read.schema(BASE).parquet(f"{store}/base").withColumn("since", F.lit(START).cast("long"))
    none = F.array().cast("array<bigint>")
    kept = F.array_except(F.coalesce("mutual", none), F.coalesce("left", none))
    return (pairs.join(base, [*key, "since"], "left").join(notes, key, "left")
            .select(*key, F.array_sort(F.array_union(kept, F.coalesce("came", none))).alias("mutual"))
            .withColumn("n_mutual", F.size("mutual")))
