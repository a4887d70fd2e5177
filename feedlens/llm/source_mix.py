"""Mixing sources to target weights along a time-varying curriculum.

Every source has a target number of words and a schedule: its weight at the
start and at the end of training, linear between.  The integral of the schedule,
scaled to the target, is the source's cumulative demand.  The source's documents
lie end to end in a fixed shuffled order, repeated as often as the target asks,
and inverting the demand at a document's first word gives the time at which
training reaches it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.running import running_total

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, max_repeats: int, weights: Sequence[float]) -> DataFrame:
    """Word target of each source: ``source``, ``source_size``, ``weight``, ``target``.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in
    code-point order, null last, get the weights in turn and share
    ``share * all words`` by them.  No target exceeds ``max_repeats`` times the
    source's size: what is above is shared out again among the others, which is
    the level at which capped and uncapped sources together use up the budget.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_cap = Window.orderBy((F.col("cap") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                    (turn % len(weights) + 1).cast("int")))
            .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("level", level)
            .withColumn("capped", F.col("cap") <= F.col("weight") * F.col("level"))
            .withColumn("level", F.max(F.when(~F.col("capped"), F.col("level"))).over(everything))
            .select("source", "source_size", "weight",
                    F.when(F.col("capped"), F.col("cap"))
                    .otherwise(F.col("weight") * F.col("level")).alias("target")))


def time_of(share: Column, start: Column, end: Column) -> Column:
    """The time in [0, 1] by which a linear schedule has given ``share`` of its demand."""
    slope = end - start
    area = (start + end) / 2 * share
    root = F.sqrt(F.greatest(start * start + 2 * slope * area, F.lit(0.0)))
    return F.when(start + root > 0, 2 * area / (start + root)).otherwise(F.lit(0.0))


def mix_sources(docs: DataFrame, share: float = 1.5, max_repeats: int = 2,
                weights: Sequence[float] = (5, 2, 1),
                schedules: Sequence[tuple[float, float]] = ((1.0, 1.0), (1.5, 0.5), (0.5, 1.5)),
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                size_col: str | None = None) -> DataFrame:
    """``docs`` with the mix's decision about each row.

    Added columns, which replace those of the same name in ``docs``: ``size`` in words,
    ``source_size``, ``target``, ``taken`` (words the mix takes from this row,
    repeats counted) and ``times`` (array of the times in [0, 1) at which the row
    is trained on).  A source's ``taken`` adds up to its target, rounded down to
    whole words: the one document in which the target ends is taken in part.
    Rows without words take part with size 0 and are never trained on.  Repeated
    rows are separate documents.  ``schedules`` go to the sources in the same
    turns as ``weights``.  ``size_col`` names a column that already has the size.
    """
    sized = (docs.withColumn("size", F.col(size_col) if size_col else word_count(F.col(text_col)))
             .drop("source_size", "target", "taken", "times"))
    sizes = sized.groupBy(F.col(source_col).alias("source")).agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules) + 1
    pick = lambda k: F.element_at(F.array(*[F.lit(float(s[k])) for s in schedules]), turn.cast("int"))
    targets = (source_targets(sizes, share, max_repeats, weights)
               .select(F.col("source").alias("_source"), "source_size", "target",
                       pick(0).alias("_first"), pick(1).alias("_last")))
    placed = (running_total(sized, source_col, "size", [id_col, "size"], "_at")
              .join(targets, F.col(source_col).eqNullSafe(F.col("_source"))))
    passes = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda p: F.struct(
        (F.col("_at") + p * F.col("source_size")).alias("at"),
        F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - F.col("_at") - p * F.col("source_size"))).alias("words")))
    return (placed.withColumn("_passes", F.filter(passes, lambda x: x["words"] > 0))
            .withColumn("taken", F.aggregate("_passes", F.lit(0).cast("long"), lambda total, x: total + x["words"]))
            .withColumn("times", F.transform("_passes", lambda x: time_of(
                x["at"] / F.col("target"), F.col("_first"), F.col("_last"))))
            .drop("_source", "_first", "_last", "_at", "_passes"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per time a document is trained on, range-sorted by that time."""
    return (mixed.withColumn("time", F.explode("times")).drop("times")
            .repartitionByRange("time").sortWithinPartitions("time"))
