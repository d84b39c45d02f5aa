"""Place documents on the shards of a cluster by draws down a tree.

The tree has regions, their racks and the racks' shards; a node weighs as much
as all its shards. On each level every child gets a hash of the document and
its own name, turned into a waiting time that its weight shortens, and the
document goes to the child that comes first (weighted rendezvous hashing).

A draw depends on the document, the child's name and its weight alone. When
weights change, a document therefore leaves its old path only where some child
grew lighter or another one heavier: nothing moves within or between subtrees
that keep their weights. A new shard in a region of its own makes no other node
heavier, so it takes documents and no others move.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetlake.session import RoundStore

#: Weights by region, rack and shard.
Tree = dict[str, dict[str, dict[int, float]]]

#: Documents that are numbered in one go.
SLICE = 500_000


def even_tree(shards: int, racks: int = 4, shards_per_rack: int = 4, racks_per_region: int = 2) -> Tree:
    """Equal shards 0, 1, ... in full racks and regions; those beyond ``racks`` racks each form a region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        if rack < racks:
            tree.setdefault(f"region {rack // racks_per_region}", {}).setdefault(f"rack {rack}", {})[shard] = 1.0
        else:
            tree[f"region of {shard}"] = {f"rack of {shard}": {shard: 1.0}}
    return tree


def _first(key: Column, children: list[tuple[str, float]], seed: int) -> Column:
    """The position of the child that wins the draw; children of no weight never do."""
    times = []
    for i, (name, weight) in enumerate(children):
        if weight > 0:
            # 52 bits of the hash as a number above 0 and below 1, the same on every machine.
            share = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(name), key), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
            times.append(F.struct((-F.log(share) / F.lit(float(weight))).alias("time"), F.lit(i).alias("i")))
    return F.array_min(F.array(*times))["i"]


def shard_of(key: Column, tree: Tree, seed: int = 0) -> Column:
    """The shard of a key, drawn level by level. A null key has its own fixed shard.

    Keys differ if their values or types do. At least one shard needs a
    weight above 0; none may have one below or without end.
    """
    weights = [w for racks in tree.values() for shards in racks.values() for w in shards.values()]
    if not all(0 <= w < math.inf for w in weights) or not any(weights):
        raise ValueError("weights must be finite, at least 0, and not all 0")
    key = F.coalesce(F.xxhash64(key), F.lit(0))

    def descend(node: dict | float, path: str) -> tuple[float, Column | None]:
        if not isinstance(node, dict):
            return float(node), None
        below = {name: descend(child, f"{path}/{name}") for name, child in node.items()}
        drawn = [(name, total, inner) for name, (total, inner) in below.items() if total > 0]
        if not drawn:
            return 0.0, None
        at = _first(key, [(f"{path}/{name}", total) for name, total, _ in drawn], seed) if len(drawn) > 1 else F.lit(0)
        result = None
        for i, (name, _, inner) in enumerate(drawn):
            value = F.lit(name) if inner is None else inner
            result = F.when(at == i, value) if result is None else result.when(at == i, value)
        return math.fsum(total for _, total, _ in drawn), result

    return descend(tree, "")[1].cast("int")


def numbered(placed: DataFrame, store: RoundStore, group: str, order: list[str]) -> DataFrame:
    """``placed`` with ``slot``: rows numbered from 0 without gaps in each ``group``.

    Rows are dealt to slices by hash. Each slice numbers its own rows of a
    group, after those that the slices before it hold.
    """
    rows, stats = store.write(placed, "placed", [F.count(F.lit(1)).alias("n")])
    part = F.pmod(F.xxhash64(*order), F.lit(math.ceil(max(stats["n"], 1) / SLICE) * 8))
    sliced = rows.withColumn("slice", part)
    counts = sliced.groupBy(F.col(group).alias("of"), F.col("slice").alias("s")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("of").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("of", "s", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(group, "slice").orderBy(*order))
    return (sliced.withColumn("within", within)
            .join(starts, (F.col(group) == F.col("of")) & (F.col("slice") == F.col("s")))
            .select(*placed.columns, (F.col("before") + F.col("within") - 1).alias("slot")))


def place_documents(docs: DataFrame, tree: Tree, grown: Tree | None = None, seed: int = 0) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot, grown_shard)``: one row per document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The
    document's id alone decides its ``shard``; ids that are equal or null
    share one. ``size`` is the length of the text in bytes (null: 0) plus 1,
    ``text_crc32`` its checksum, and ``slot`` the document's place in the
    shard, from 0 without gaps; places of equal rows may be swapped by a
    rerun, which changes nothing. ``grown_shard`` is the shard in ``grown``,
    null without such a tree.
    """
    text = F.coalesce("text", F.lit(""))
    moved = shard_of(F.col("doc_id"), grown, seed) if grown else F.lit(None).cast("int")
    placed = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), shard_of(F.col("doc_id"), tree, seed).alias("shard"),
                         moved.alias("grown_shard"))
    return numbered(placed, RoundStore(docs.sparkSession, "sharding"), "shard", ["doc_id", "text_crc32", "size"])
