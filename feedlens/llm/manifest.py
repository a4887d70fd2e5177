"""A Merkle manifest of a table: one hash for each group of rows, one for all, and a proof for every row.

Rows are the leaves of their group's tree, in the order of their keys.  A node
carries the interval of leaf ranks that it covers.  Every level is a table of such
nodes; a node finds its parent by a join on the level's bucket of ranks and the
interval that holds its own, and what the parent's interval has besides it are its
siblings.  The groups' roots are the leaves of one more tree.  No group is ever
sorted or gathered in one task: a run of siblings is the most that meets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.ordering import numbered
from feedlens.session import materialize

FAN_OUT = 3
PATH = "array<struct<left:string,right:string>>"


def record_hash(*values: Column | str) -> Column:
    """Hex SHA-256 of the values, each as its length in UTF-8 bytes, ``:`` and itself, or ``-`` if null."""
    fields = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in fields]), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda x: x["hash"]), "")


def _bucket(rank: str, width: int) -> Column:
    return F.floor(F.col(rank) / width)


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees, from the leaves up; ``size`` is the number of leaves of a node's tree."""
    levels, width = [leaves], 1
    most = leaves.agg(F.max("size")).first()[0] or 0
    while width < most:
        rest = levels[-1].where(F.col("size") > width)  # trees of up to ``width`` leaves have their root by now
        width *= FAN_OUT
        runs = (rest.groupBy("tree", "size", _bucket("lo", width).alias("_run"))
                .agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "hash"))).alias("inside")))
        levels.append(materialize(runs.select("tree", "size", F.col("inside")[0]["lo"].alias("lo"),
                                              F.element_at("inside", -1)["hi"].alias("hi"),
                                              F.sha2(_joined(F.col("inside")), 256).alias("hash"), "inside"), "manifest-level"))
    return levels


def _with_paths(leaves: DataFrame) -> DataFrame:
    """Add to every leaf its tree's ``top`` and the ``path`` of siblings that leads there."""
    levels = _levels(leaves)
    none = F.array().cast(PATH)
    found = levels[-1].withColumn("path", none).withColumn("top", F.col("hash"))
    for height in range(len(levels) - 1, 0, -1):
        width = FAN_OUT ** height
        above = found.select(*[F.col(c).alias(f"_{c}") for c in ("tree", "lo", "hi", "inside", "path", "top")])
        inside = ((F.col("tree") == F.col("_tree")) & (_bucket("lo", width) == _bucket("_lo", width))
                  & (F.col("lo") >= F.col("_lo")) & (F.col("hi") <= F.col("_hi")))
        left, right = (_joined(F.filter("_inside", f)) for f in (lambda x: x["hi"] <= F.col("lo"), lambda x: x["lo"] >= F.col("hi")))
        step = F.array(F.struct(left.alias("left"), right.alias("right")))
        found = (levels[height - 1].join(above, inside, "left")
                 .withColumn("path", F.when(F.col("_tree").isNull(), none).otherwise(F.concat(step, "_path")))
                 .withColumn("top", F.coalesce("_top", "hash"))
                 .drop(*above.columns))
    return found


def merkle_proofs(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows that hold their own hash in ``leaf``.

    The leaves of a group stand in the order of ``key``, rows alike in it by their
    hash; groups stand in the order of their values.  Nulls come first in both.
    Every three neighbours, or what is left of them at the end, become one node,
    until one node remains.  ``path`` has, from the leaf up, the joined hashes of the
    siblings to the left and to the right; repeated rows have places of their own.
    Columns named like the three results are replaced, others kept; pass only those
    needed, as rows are shuffled.  An empty table gives none.
    """
    place = F.struct(F.col(group).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("hash"))
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), place.alias("place"))
    ranked = materialize(numbered(packed, "place"), "manifest-places")
    groups = ranked.groupBy(F.col("place.group").alias("group")).agg(F.min("number").alias("tree"), F.count("*").alias("size"))
    leaves = materialize(ranked.join(groups, F.col("place.group").eqNullSafe(F.col("group")))
                         .select("tree", "size", (F.col("number") - F.col("tree")).alias("lo"),
                                 (F.col("number") - F.col("tree") + 1).alias("hi"), F.col("place.hash").alias("hash"), "row"),
                         "manifest-leaves")
    own = materialize(_with_paths(leaves).select("tree", "row", "path", F.col("top").alias("subroot")), "manifest-paths")
    subroots = numbered(own.select("tree", "subroot").distinct(), "tree")
    total = ranked.select("place.group").distinct().count()
    upper = _with_paths(materialize(subroots.select(
        F.lit(0).alias("tree"), F.lit(total).alias("size"), F.col("number").alias("lo"), (F.col("number") + 1).alias("hi"),
        F.col("subroot").alias("hash"), F.col("tree").alias("of")), "manifest-subroots"))
    upper = upper.select(F.col("of").alias("tree"), F.col("path").alias("rest"), F.col("top").alias("root"))
    kept = [c for c in rows.columns if c not in {"subroot", "root", "path"}]
    return own.join(upper, "tree").select(*[F.col(f"row.`{c}`") for c in kept], "subroot", "root",
                                          F.concat("path", "rest").alias("path"))


def path_hash(path: Column) -> Column:
    """Hex SHA-256 of all siblings of a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["left"], x["right"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's hash leads to with the siblings of its path."""
    return F.aggregate(path, leaf, lambda h, x: F.sha2(F.concat(x["left"], h, x["right"]), 256))
