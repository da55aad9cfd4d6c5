"""Merkle manifest of a dataset: one digest per group of rows, one for all, and a proof per row.

Rows are leaves. Every three neighbouring nodes are hashed into a parent until one node remains
per group; the groups' nodes are then combined in the same way. Large trees are cut into blocks,
aligned subtrees of at most 3^6 leaves, and the roots of one layer of blocks are the leaves of the
next. Each block is one stored row whose nodes lie in van Emde Boas order: the upper half of its
levels first, then each subtree below, both laid out by the same rule. A path from leaf to root so
stays within few neighbouring stretches, whatever the size of a page or cache line.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from tablelens.operators.numbering import number_rows
from tablelens.session import materialize

#: Nodes that form one parent.
ARITY = 3
#: Levels of a full block besides its root. A block has ARITY ** HEIGHT leaves.
HEIGHT = 6
LEAVES = ARITY ** HEIGHT
#: The siblings to the left and to the right of a path at one level, put together.
STEP = T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row: every value as its length in UTF-8 bytes, a colon and the value; `-` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts)), 256)


def tree_size(levels: int) -> int:
    return (ARITY ** levels - 1) // (ARITY - 1)


@lru_cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Where a block with so many levels stores its nodes: one array per level, from the root down."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper = levels // 2
    lower = levels - upper
    starts = tree_size(upper) + np.arange(ARITY ** upper) * tree_size(lower)
    return addresses(upper) + tuple((starts[:, None] + below).ravel() for below in addresses(lower))


def build_block(leaves: list[str], full: bool) -> list[str | None]:
    """Nodes of a block in storage order, the root first; places without a node hold null.

    A block of a larger tree is always raised through all levels, even if it has few leaves.
    """
    height = HEIGHT if full else next(h for h in range(HEIGHT + 1) if ARITY ** h >= len(leaves))
    nodes: list[str | None] = [None] * tree_size(height + 1)
    level = leaves
    for places in reversed(addresses(height + 1)):
        for place, node in zip(places.tolist(), level):
            nodes[place] = node
        level = [hashlib.sha256("".join(level[i:i + ARITY]).encode()).hexdigest() for i in range(0, len(level), ARITY)]
    return nodes


def sibling_steps(nodes: list[str | None]) -> list[list[dict[str, str]]]:
    """For each leaf of a stored block, the siblings on either side at every level below the root."""
    levels = next(n for n in range(1, HEIGHT + 2) if tree_size(n) == len(nodes))
    above: list[list[dict[str, str]]] = [[]]
    for places in addresses(levels)[1:]:
        level = [nodes[p] for p in places.tolist()]
        level = level[:level.index(None)] if None in level else level
        steps = []
        for i in range(len(level)):
            run = i - i % ARITY
            step = {"before": "".join(level[run:i]), "after": "".join(level[i + 1:run + ARITY])}
            steps.append([step, *above[i // ARITY]])
        above = steps
    return above


@F.arrow_udf(T.ArrayType(T.StringType()))
def _built(leaves: pa.Array, full: pa.Array) -> pa.Array:
    return pa.array(map(build_block, leaves.to_pylist(), full.to_pylist()), pa.list_(pa.string()))


@F.arrow_udf(T.ArrayType(T.ArrayType(STEP)))
def _steps(nodes: pa.Array) -> pa.Array:
    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    return pa.array(map(sibling_steps, nodes.to_pylist()), pa.list_(pa.list_(step)))


def build_blocks(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of all trees, one table per layer, the lowest first.

    `leaves` has `tree`, `place` (from 0, without gaps), `place_of` (leaves in the tree), `hash` and
    `row`, a struct that the lowest layer keeps with each leaf. A layer has `tree`, `block`,
    `block_of`, `rows`, `nodes` and `root`; in the last one every tree is a single block.
    """
    layers = []
    while True:
        member = F.struct("place", "hash", "row")
        blocks = (leaves.groupBy("tree", F.expr(f"place div {LEAVES}").alias("block"))
                  .agg(F.max("place_of").alias("n"), F.sort_array(F.collect_list(member)).alias("m")))  # at most LEAVES
        blocks = blocks.select("tree", "block", F.expr(f"(n + {LEAVES - 1}) div {LEAVES}").alias("block_of"),
                               F.col("m.row").alias("rows"), _built(F.col("m.hash"), F.col("n") > LEAVES).alias("nodes"))
        layers.append(materialize(blocks.withColumn("root", F.col("nodes")[0])))
        if layers[-1].where("block_of > 1").isEmpty():
            return layers
        leaves = layers[-1].select("tree", F.col("block").alias("place"), F.col("block_of").alias("place_of"),
                                   F.col("root").alias("hash"), F.struct(F.col("block").alias("below")).alias("row"))


def _paths(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """`(tree, row, steps, ...)` per leaf; `tops` has for each tree the `steps` from its root on, and columns to pass down."""
    passed = [c for c in tops.columns if c not in ("tree", "steps")]
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for layer in reversed(layers):
        up = above.withColumnsRenamed({"tree": "of_tree", "block": "of_block"})
        found = layer.drop("root").join(up, F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("block") == F.col("of_block")))
        leaf = F.explode(F.arrays_zip(F.col("rows").alias("row"), _steps("nodes").alias("steps"))).alias("leaf")
        found = found.select("tree", "steps", *passed, leaf).select(
            "tree", F.col("leaf.row").alias("row"), F.concat("leaf.steps", "steps").alias("steps"), *passed)
        if layer is layers[0]:
            return found
        above = materialize(found.select("tree", F.col("row.below").alias("block"), "steps", *passed))


def with_proofs(rows: DataFrame, group_col: str, order_col: str, leaf_col: str) -> DataFrame:
    """`(row, steps, subroot, root)` for every row: the row, its proof, and the roots of its group and of all.

    Within a group leaves ascend by `order_col`, nulls first, then by their digest. Groups ascend by
    their bytes; a null group comes first. `steps` holds the siblings before and after the path at
    every level up to the root; a level without siblings has a step of two empty strings. Repeated
    rows are leaves of their own, and an empty table gives an empty result. Rows are kept in blocks
    of several hundred, so pass digests of long texts, not the texts.
    """
    leaves = materialize(rows.select(F.col(group_col).cast("string").alias("tree"), F.col(order_col).alias("of_order"),
                                     F.col(leaf_col).alias("hash"), F.struct("*").alias("row")))
    leaves = number_rows(leaves, ["tree"], [F.col("of_order"), F.col("hash")], "place").drop("of_order")
    groups = build_blocks(leaves)
    roots = groups[-1].select("tree", "root")
    whole = number_rows(roots, [], [F.col("tree")], "place").select(
        F.lit("").alias("tree"), "place", "place_of", F.col("root").alias("hash"), F.struct("tree", "root").alias("row"))
    top = build_blocks(whole)
    start = top[-1].select("tree", "root", F.array().cast(T.ArrayType(STEP)).alias("steps"))
    tops = materialize(_paths(top, start).select("row.tree", "steps", F.col("row.root").alias("subroot"), "root"))
    return _paths(groups, tops).select("row", "steps", "subroot", "root")


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's if the row is unchanged."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
