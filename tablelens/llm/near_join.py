"""Similarity join of documents on word shingles by vertical partitioning.

Each shingle set is cut along the global shingle order into fragments. Equal fragments propose
pairs, the overlap of a proposed pair is counted fragment by fragment, and the counts are summed
per pair. Pairs within a group of copies are never listed: each set is first compared with the
leader of every fragment group it is in, then with its neighbours in sorted order. Only sets that
are still in different components are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tablelens.llm.batches import few_rows
from tablelens.llm.components import connected_components
from tablelens.llm.fragments import SKETCH, candidate_keys, parity_sketch, set_digest, shingle_set
from tablelens.llm.words import as_bytes
from tablelens.session import materialize

#: Ranges of the shingle order whose overlaps are counted apart when a pair is verified.
OVERLAP_FRAGMENTS = 4
#: How many sets before and after it a set is compared with in sorted order.
NEIGHBOURS = 4


def shingle_signatures(docs: DataFrame, id_col: str, text_col: str, width: int, threshold: Fraction) -> DataFrame:
    """`(id, n_shingles, node, sketch, keys)` per row; `node` numbers the set, so equal sets share it."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            sizes, nodes, sketches, keys = [], [], [], []
            for text in batch.column(1):
                s = shingle_set(as_bytes(text.as_py()), width)
                sizes.append(len(s))
                nodes.append(set_digest(s) if len(s) else None)
                sketches.append(parity_sketch(s))
                keys.append(candidate_keys(s, threshold).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "node", "sketch", "keys"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        sign, f"id {id_type}, n_shingles long, node long, sketch array<long>, keys array<long>")


def _could_link(left: str, right: str, threshold: Fraction) -> str:
    """SQL for pairs that sizes and parity sketches do not rule out."""
    up, down = threshold.numerator, threshold.denominator
    bits = " + ".join(f"bit_count({left}.sketch[{i}] ^ {right}.sketch[{i}])" for i in range(SKETCH))
    sizes = f"({left}.n_shingles + {right}.n_shingles)"
    return f"({bits}) * {down + up} <= {down - up} * {sizes}"


def neighbour_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """`(a, b)`: sets that stand next to each other when sorted by their sketch and could be similar.

    Near copies have most longs of the sketch in common, so sorting by it brings them together. It
    is done once from each long on, so that a difference at the front does not part them. A group
    of any size gives a few pairs per set. Sketches of large sets differ in about half their bits if
    the sets have nothing in common; only pairs well below that are worth a comparison here.
    """
    up, down = threshold.numerator, threshold.denominator
    turned = F.concat(F.slice("sketch", F.col("turn") + 1, SKETCH), F.slice("sketch", F.lit(1), F.col("turn")))
    turns = sets.select("node", "n_shingles", "sketch", F.explode(F.sequence(F.lit(0), F.lit(SKETCH - 1))).alias("turn"))
    turns = turns.select("node", "n_shingles", "turn", turned.alias("sketch"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, size, turn = (batch.column(i).to_numpy() for i in range(3))
            sketch = batch.column(3).flatten().to_numpy().reshape(-1, SKETCH)
            for apart in range(1, NEIGHBOURS + 1):
                bits = np.bitwise_count(sketch[apart:] ^ sketch[:-apart]).sum(axis=1, dtype=np.int64)
                near = (turn[apart:] == turn[:-apart]) & (bits * (down + up) <= (down - up) * (size[apart:] + size[:-apart])) & (bits <= 64 * SKETCH // 3)
                ends = node[apart:][near], node[:-apart][near]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(*ends)), pa.array(np.maximum(*ends))], ["a", "b"])

    ranged = turns.repartitionByRange("turn", "sketch").sortWithinPartitions("turn", "sketch")
    return ranged.mapInArrow(compare, "a long, b long").distinct()


def verified_links(pairs: DataFrame, docs: DataFrame, signatures: DataFrame, id_col: str, text_col: str, width: int,
                   threshold: Fraction) -> DataFrame:
    """Those of `pairs(a, b)` whose sets are similar enough, with overlaps counted per fragment and summed."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # One document stands for all that have the same set.
    chosen = (signatures.select("id", "node", "n_shingles").join(ends, "node")
              .groupBy("node").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n")))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen.select("id"), "id", "left_semi")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            nodes, numbers, parts = [], [], []
            for text in batch.column(0):
                s = shingle_set(as_bytes(text.as_py()), width)
                if not len(s):
                    continue
                fragment = (s >> np.uint64(32)) * np.uint64(OVERLAP_FRAGMENTS) >> np.uint64(32)
                first = np.flatnonzero(np.diff(fragment, prepend=np.uint64(OVERLAP_FRAGMENTS)))
                nodes += [set_digest(s)] * len(first)
                numbers += fragment[first].tolist()
                parts += np.split(s.view(np.int64), first[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(numbers, pa.int32()), pa.array(parts, pa.list_(pa.int64()))],
                ["node", "fragment", "shingles"])

    cuts = materialize(texts.select("text").mapInArrow(cut, "node long, fragment int, shingles array<long>"))
    if not cuts.groupBy("node", "fragment").count().where("count > 1").isEmpty():
        cuts = cuts.dropDuplicates(["node", "fragment"])  # moves all shingles, so only where rows are repeated
    left = cuts.select(F.col("node").alias("a"), "fragment", F.col("shingles").alias("left"))
    right = cuts.select(F.col("node").alias("b"), "fragment", F.col("shingles").alias("right"))
    partial = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .select("a", "b", F.size(F.array_intersect("left", "right")).alias("overlap")))
    total = partial.groupBy("a", "b").agg(F.sum("overlap").alias("overlap"))
    sizes = chosen.select("node", "n")
    union = F.col("na") + F.col("nb") - F.col("overlap")
    return (total.join(sizes.toDF("a", "na"), "a").join(sizes.toDF("b", "nb"), "b")
            .where(F.col("overlap") * threshold.denominator >= union * threshold.numerator).select("a", "b"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                      threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """`(id_col, n_shingles, component_id)` per row: the smallest id that links of similar texts reach.

    Texts link when the Jaccard similarity of their sets of `width`-word shingles is at least
    `threshold`. Null, empty and blank texts have no shingle and link with nothing; a text with
    fewer words than `width` is one shingle. Repeated rows stay, each with the same answer. A row
    without an id gets the component of its text, null if no id is in it. Other columns are ignored.
    """
    signatures = materialize(shingle_signatures(docs, id_col, text_col, width, threshold))
    keyed = signatures.select("node", F.explode("keys").alias("key"))
    groups = (keyed.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
              .where("leader <> last").select("key", "leader"))
    # Written first, so that its size is known: while it is small, the many keys need not move again.
    members = materialize(keyed.join(materialize(groups), "key").distinct())
    facts = (signatures.join(members.select("node").distinct(), "node", "left_semi")
             .select("node", "n_shingles", "sketch").dropDuplicates(["node"]))
    facts = materialize(facts)

    def checked(pairs: DataFrame) -> DataFrame:
        return verified_links(materialize(pairs), docs, signatures, id_col, text_col, width, threshold)

    stars = members.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    stars = (stars.alias("s").join(facts.alias("x"), F.expr("s.a = x.node")).join(facts.alias("y"), F.expr("s.b = y.node"))
             .where(_could_link("x", "y", threshold)).select("a", "b"))
    links = materialize(checked(stars))

    def unsettled(links: DataFrame) -> DataFrame:
        """Members of the keys whose sets are in different components."""
        placed = (members.select("key", "node").join(connected_components(links), "node", "left")
                  .withColumn("component", F.coalesce("component", "node")))
        open_keys = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                     .where("low <> high").select("key"))
        return materialize(placed.join(open_keys, "key", "left_semi"))

    rest = unsettled(links)
    places = rest.select("node", "component").distinct()
    beside = neighbour_pairs(facts.join(places, "node", "left_semi"), threshold)
    beside = beside.join(places.toDF("a", "of_a"), "a").join(places.toDF("b", "of_b"), "b").where("of_a <> of_b").select("a", "b")
    links = materialize(links.union(checked(beside)))
    rest = unsettled(links)
    keys = rest.groupBy("node").agg(F.collect_set("key").alias("keys"))  # a bounded number per set
    rest = materialize(rest.join(facts, "node").join(keys, "node"))
    # Similar sets share many keys; a pair is proposed at the smallest of them alone.
    across = (rest.alias("x").join(rest.alias("y"), F.expr("x.key = y.key and x.node < y.node and x.component <> y.component"
                                                           f" and {_could_link('x', 'y', threshold)}"
                                                           " and x.key = array_min(array_intersect(x.keys, y.keys))"))
              .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    components = connected_components(links.union(checked(across)))

    named = signatures.select("id", "n_shingles", "node").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = named.where("node is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return (named.join(names, "component", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")))
