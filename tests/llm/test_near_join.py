import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tablelens.llm import near_join
from tablelens.llm.fragments import candidate_keys, parity_sketch
from tablelens.llm.jobs import keep_one_of_each
from tablelens.llm.near_join import similar_documents, verified_links
from tests.llm.odd_rows import SCHEMA, documents, sentence


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, threshold):
    sets = {r[0]: shingles(r[1], width) for r in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width,threshold", [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
def test_components_equal_brute_force(spark, width, threshold):
    rows = documents()
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), width=width, threshold=threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows, width, threshold)


def test_a_large_group_just_below_the_threshold_proposes_few_pairs(spark, monkeypatch):
    # Copies of one text with two changed words each: most are too far apart, and those that are similar form chains.
    rng = random.Random(9)
    base = sentence(rng, 150).split()
    rows = []
    for i in range(700):
        words = list(base)
        for at in rng.sample(range(150), 2):
            words[at] = f"new{rng.randint(0, 9**9)}"
        rows.append((i, " ".join(words)))
    compared = []

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified_links(pairs, *rest)

    monkeypatch.setattr(near_join, "verified_links", counted)
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), width=3, threshold=Fraction(9, 10)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows, 3, Fraction(9, 10))
    assert sum(compared) < 6 * len(rows), compared


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, "x y z"), (None, None)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == [
        ("3", 2, "3"), ("3", 2, "3"), ("None", 0, "None"), ("None", 1, "None"), ("None", 2, "3")]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("threshold", [Fraction(9, 10), Fraction(4, 5)])
def test_similar_sets_share_a_key(threshold):
    rng = np.random.default_rng(1)
    random.seed(1)
    for _ in range(1500):
        n = random.choice([1, 5, 9, 10, 11, 19, 30, 77, 200, 1500])
        base = rng.integers(0, 2**64, n, dtype=np.uint64)
        gone = random.randint(0, int((1 - threshold) * n))
        added = random.randint(0, int((n - gone) / threshold - n))
        other = np.unique(np.r_[base[gone:], rng.integers(0, 2**64, added, dtype=np.uint64)])
        base = np.unique(base)
        assert len(np.intersect1d(base, other)) >= threshold * len(np.union1d(base, other))
        assert len(np.intersect1d(candidate_keys(base, threshold), candidate_keys(other, threshold)))
        bits = sum(int(x).bit_count() for x in (parity_sketch(base) ^ parity_sketch(other)).view(np.uint64))
        assert bits <= gone + added


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(8)
    one, two, three, four = (sentence(rng, 60) for _ in range(4))
    rows = [(1, one), (1, one), (2, one + " end"), (None, one), (None, two), (None, two), (None, two + " end"),
            (3, three), (3, three), (4, ""), (4, ""), (5, None), (1, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    found = [tuple(r) for r in kept.collect()]
    assert sum(r in ((None, two), (None, two + " end")) for r in found) == 1
    named = [(1, one), (1, four), (3, three), (4, ""), (5, None)]
    assert sorted((r for r in found if r[0]), key=str) == sorted(named, key=str)
    assert len(found) == 6
