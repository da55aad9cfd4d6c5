"""The manifest against trees that are built in one list, without blocks."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.llm import merkle
from tablelens.llm.merkle import addresses, folded_root, leaf_digest, proof_digest, tree_size, with_proofs


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf its siblings from the leaf up."""
    siblings, below, level = [""] * len(leaves), [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    siblings[leaf] += "".join(level[n] for n in run if n != node)
        below = [[leaf for node in run for leaf in below[node]] for run in runs]
        level = [digest("".join(level[n] for n in run)) for run in runs]
    return level[0], siblings


@pytest.mark.parametrize("levels", range(1, 8))
def test_addresses_fill_a_block_and_keep_subtrees_together(levels):
    places = np.concatenate(addresses(levels))
    assert sorted(places) == list(range(tree_size(levels)))
    upper = levels // 2
    if upper:
        assert max(map(max, addresses(levels)[:upper])) == tree_size(upper) - 1


def test_proofs_of_groups_of_all_sizes(spark):
    sizes = {None: 1, "b": 3, "a": 4, "é": 800, "z": 2200}
    rows = [(i if i % 50 else None, s, f"{s}{i // 2}") for s, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, source string, text string, tree string")
    table = table.withColumn("leaf", leaf_digest(F.col("id"), F.col("source"), F.col("text")))
    proven = with_proofs(table, "source", "id", "leaf")
    got = proven.select("row.id", "row.leaf", "subroot", "root", proof_digest(F.col("steps")),
                        folded_root(F.col("row.leaf"), F.col("steps")), folded_root(F.lit("0"), F.col("steps")) == F.col("root"))

    def leaf(*values):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = [sorted((r[0] is not None, r[0] or 0, leaf(*r), r[0]) for r in rows if r[1] == s)
              for s in sorted(sizes, key=lambda s: (s or "").encode())]
    trees = [plain_tree([r[2] for r in g]) for g in groups]
    root, above = plain_tree([t[0] for t in trees])
    expected = Counter((r[3], r[2], subroot, root, digest(own + up), root, False)
                       for g, (subroot, siblings), up in zip(groups, trees, above) for r, own in zip(g, siblings))
    assert Counter(map(tuple, got.collect())) == expected


def test_manifest_of_nothing_and_of_one_row(spark):
    one = spark.createDataFrame([(1, "s", "leaf")], "id long, source string, leaf string")
    assert with_proofs(one, "source", "id", "leaf").select("subroot", "root", F.size("steps")).collect() == [("leaf", "leaf", 0)]
    assert with_proofs(one.limit(0), "source", "id", "leaf").count() == 0
    assert merkle.LEAVES == 729
