"""A tree of hashes over a table, by which any row can be checked on its own.

Each record is a leaf. Leaves stand in the order of their ids within their
group, and the groups' roots in the order of the groups. A leaf's place is not
found by sorting: the ids of a group form a bitmap whose words of 64 ids are
kept where any is set, with the number of ids before each word. A record's
place is that number plus the bits before its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.places import running_total
from orderlake.operators.joins import bounded_broadcast
from orderlake.sources.staging import stage

_LEVELS = 6  # levels that one task reduces at a time
_GROUPS_TO_SEND = 20_000  # groups whose start and size may be broadcast
_MADE = ["leaf", "subroot", "root", "proof"]


def record_hash(*values: Column | str) -> Column:
    """Hash of a record's values: each as text after its length in bytes, ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """Hash of all siblings of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _reduce_slots(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Blocks of a tree with their nodes by level and the siblings above them.

    ``nodes`` has ``tree``, ``slot`` (0 to ``size`` - 1), ``size`` and ``node``.
    Returns ``tree``, ``block``, ``levels``, ``above`` and ``top``, the tree's root.
    """
    width = fan_out**_LEVELS

    def reduce_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree, block, size = key
        level = np.empty(min(width, size - block * width), dtype=object)
        level[rows["slot"].to_numpy() % width] = rows["node"].to_numpy()
        levels = []
        while len(levels) < _LEVELS and (len(level) > 1 or size > width):
            levels.append(list(level))
            level = [sha256("".join(level[i : i + fan_out]).encode()).hexdigest() for i in range(0, len(level), fan_out)]
        return pd.DataFrame({"tree": [tree], "block": [block], "size": [-(-size // width)], "levels": [levels], "node": [level[0]]})

    blocks = stage(
        nodes.groupBy("tree", F.expr(f"slot div {width}").alias("block"), "size").applyInPandas(
            reduce_block, "tree string, block long, size long, levels array<array<string>>, node string"
        ),
        "blocks",
    )
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    if (blocks.agg(F.max("size")).first()[0] or 1) == 1:
        return blocks.select("tree", "block", "levels", no_steps.alias("above"), F.col("node").alias("top"))
    tops = blocks.select("tree", F.col("block").alias("slot"), "size", "node")
    above = _attach(tops, _reduce_slots(tops, fan_out), fan_out)
    higher = above.select("tree", F.col("slot").alias("block"), F.col("proof").alias("above"), "top")
    return blocks.select("tree", "block", "levels").join(higher, ["tree", "block"])


def _attach(rows: DataFrame, blocks: DataFrame, fan_out: int) -> DataFrame:
    """Add ``proof`` and ``top`` to rows with a ``tree`` and a ``slot``."""
    width = fan_out**_LEVELS

    def step(level: int) -> Column:
        place = F.expr(f"cast(slot % {width} div {fan_out**level} as int)")
        own, nodes = place % fan_out, F.get("levels", F.lit(level))
        sibling = [F.coalesce(F.get(nodes, place - own + i), F.lit("")) for i in range(fan_out)]
        before = F.concat(*[F.when(F.lit(i) < own, s).otherwise("") for i, s in enumerate(sibling)])
        after = F.concat(*[F.when(F.lit(i) > own, s).otherwise("") for i, s in enumerate(sibling)])
        return F.when(F.size("levels") > level, F.struct(before.alias("before"), after.alias("after")))

    steps = F.array_compact(F.array(*map(step, range(_LEVELS))))
    placed = rows.withColumn("block", F.expr(f"slot div {width}")).join(blocks, ["tree", "block"])
    return placed.withColumn("proof", F.concat(steps, "above")).drop("block", "levels", "above")


def _find_slots(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each record's ``slot`` in its tree, and the trees with their ``size`` and ``place``."""
    keys = ["tree", "turn", "named", "word"]
    words = records.groupBy(*keys).agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    directory = running_total(words.withColumn("n", F.bit_count("bits").cast("long")), [F.col(k) for k in keys], "n", "before")
    trees = directory.groupBy("tree").agg(F.min("before").alias("first"), F.sum("n").alias("size"), F.lit(1).alias("one"))
    trees = stage(running_total(trees, [F.col("tree")], "one", "place").drop("one"), "trees")
    lower = F.expr("~shiftleft(-1L, bit)")
    slot = F.col("before") - F.col("first") + F.bit_count(F.col("bits").bitwiseAND(lower))
    counted = directory.join(bounded_broadcast(trees.select("tree", "first", "size"), _GROUPS_TO_SEND), "tree")
    return records.join(counted, keys).select("row", "leaf", "tree", "size", slot.alias("slot")), trees


def build_manifest(records: DataFrame, leaf: str = "leaf", doc_id: str = "doc_id", group: str = "source", fan_out: int = 3) -> DataFrame:
    """Build the tree over ``records``, whose ``leaf`` holds each one's hash.

    Adds ``subroot`` (of the group), ``root`` and ``proof``, the siblings to the
    left and right on each level up to the root, by which ``fold`` leads from a
    leaf to the root. Every ``fan_out`` nodes become one; what is left over at the
    end of a level forms a smaller run. Columns of these names are replaced, all
    others stay.

    ``doc_id`` is an integer. Groups follow each other by their bytes, null first.
    Rows equal in group, id and leaf share one place. Where different records share an id, the
    smallest leaf takes its place and the others follow behind the group's last
    id. Records without an id come first, ordered by their leaves. No records
    give no rows.
    """
    own = [c for c in records.columns if c not in _MADE]
    number, hashed = F.col(doc_id).cast("long"), F.conv(F.substring(F.col(leaf), 1, 15), 16, 10).cast("long")
    keyed = records.select(
        F.struct(*own).alias("row"),
        F.col(leaf).alias("leaf"),
        F.when(F.col(group).isNull(), "0").otherwise(F.concat(F.lit("1"), F.col(group).cast("string"))).alias("tree"),
        number.isNotNull().alias("named"),
        F.coalesce(number, hashed).alias("number"),
    )
    again = F.dense_rank().over(Window.partitionBy("tree", "named", "number").orderBy("leaf"))
    keyed = keyed.withColumn("turn", again)
    word, bit = F.shiftright("number", 6), F.col("number").bitwiseAND(F.lit(63)).cast("int")
    placed, trees = _find_slots(stage(keyed.select("row", "leaf", "tree", "turn", "named", word.alias("word"), bit.alias("bit")), "records"))
    placed = stage(placed, "slots")

    nodes = placed.groupBy("tree", "slot", "size").agg(F.min("leaf").alias("node"))
    blocks = _reduce_slots(nodes, fan_out)
    tops = blocks.where("block = 0").join(trees, "tree")
    total = F.lit(trees.count()).cast("long")
    subroots = tops.select(F.lit("").alias("tree"), F.col("place").alias("slot"), total.alias("size"), F.col("top").alias("node"), F.col("tree").alias("of"))
    subroots = stage(subroots, "subroots")
    roots = _attach(subroots, _reduce_slots(subroots.drop("of"), fan_out), fan_out).select(
        F.col("of").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("over")
    )
    whole = blocks.join(bounded_broadcast(roots, _GROUPS_TO_SEND), "tree").withColumn("above", F.concat("above", "over")).drop("over")
    proven = _attach(placed, whole, fan_out)
    return proven.select("row.*", "leaf", F.col("top").alias("subroot"), "root", "proof")
