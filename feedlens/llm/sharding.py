"""Placing documents on shards by a hierarchical weighted hash tree.

A tree has regions, regions have racks and racks have shards with weights.  A
document descends level by level: every child draws ``ln(u) / weight``, where
``u`` is a hash of the document's key and the child's name, and the greatest
draw wins.  A child's share of the documents is its share of the weight, and a
document's draws never depend on other children.  So when weights change, only
documents whose winner changed move, and those below a subtree whose weights
stayed keep their places.  A shard added as a region of its own takes documents
only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.running import running_total

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, per_rack: int = 2, per_region: int = 4) -> Tree:
    """A tree of equal shards, numbered from 0 and filled rack by rack."""
    tree: Tree = {}
    for shard in range(shards):
        region, rack = f"region{shard // per_region}", f"rack{shard // per_rack}"
        tree.setdefault(region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def with_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a new region."""
    return tree | {f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _winner(key: Column, children: Column) -> Column:
    """Name of the child with the greatest draw; children are structs of name and weight."""
    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11)
        return F.struct((F.log((bits + F.lit(1)) / F.lit(float(2 ** 53))) / child["weight"]).alias("draw"),
                        child["name"].alias("name"))
    return F.array_max(F.transform(children, draw))["name"]


def _children(nodes: dict[str, float]) -> Column:
    return F.array(*[F.struct(F.lit(str(name)).alias("name"), F.lit(float(weight)).alias("weight"))
                     for name, weight in nodes.items() if weight > 0])


def place(key: Column, tree: Tree) -> Column:
    """The shard of a key, an int.  A null key is placed like any other value."""
    key = F.coalesce(key.cast("string"), F.lit("null"))
    racks = {region: {rack: sum(shards.values()) for rack, shards in found.items()}
             for region, found in tree.items()}
    region = _winner(key, _children({name: sum(found.values()) for name, found in racks.items()}))
    rack_of = F.create_map(*[x for name, found in racks.items() for x in (F.lit(name), _children(found))])
    rack = _winner(key, F.element_at(rack_of, region))
    shard_of = F.create_map(*[x for found in tree.values() for name, shards in found.items()
                              for x in (F.lit(name), _children(shards))])
    return _winner(key, F.element_at(shard_of, rack)).cast("int")


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row with its shard and its slot there.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; 1 for a null
    text), ``text_crc32`` (0 for a null or empty text), ``shard``, ``slot``
    (0, 1, ... without gaps in each shard) and ``grown_shard``, the place in the
    tree ``grown`` or null.  The id alone decides the shard, so copies of a row
    stay together in neighbouring slots, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    later = place(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")
    rows = (docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
            .withColumn("shard", place(F.col("doc_id"), tree)).withColumn("grown_shard", later)
            .withColumn("_one", F.lit(1)))
    slots = running_total(rows, "shard", "_one", ["doc_id", "text_crc32", "size"], "slot")
    return slots.select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
