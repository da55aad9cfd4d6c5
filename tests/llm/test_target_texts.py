"""Resampling and benchmark passages against plain statements of what they compute."""

import hashlib
import math
import re
import string
from collections import Counter
from zlib import crc32

import pytest

from tablelens.llm import decontamination
from tablelens.llm.decontamination import benchmark_overlap
from tablelens.llm.resampling import resample
from tests.llm.odd_rows import SCHEMA, documents, sentence

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def features(text):
    w = words(text)
    return [crc32(f.encode()) % 10_000 for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = documents()
    lines = "\n".join(r[1] for r in rows[11:30:4])
    rows += [(9000, lines, *rows[0][2:]), (9001, f"\n\n{lines}\n-\nÉTÉ Éclair été\n", *rows[0][2:])]
    return spark.createDataFrame(rows, SCHEMA)


def test_resampling_weighs_draws_and_ranks(spark, docs):
    target = ["the river stone light", "garden\nwinter letter", None, ""]
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 25).collect()
    rows = docs.collect()
    corpus = Counter(f for r in rows for f in features(r.text))
    wanted = Counter(f for t in target for f in features(t))
    s, t = sum(corpus.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))

    expected, long_enough = Counter(), []
    for r in rows:
        f = features(r.text)
        weight = sum(map(gain, f)) // len(f) if f else 0
        key = "" if r.doc_id is None else r.doc_id
        draw = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        expected[r.doc_id, len(f), weight, score] += 1
        if len(words(r.text)) >= 20:
            long_enough.append((-score, r.doc_id is not None, r.doc_id or 0))
    assert Counter(tuple(g)[:4] for g in got) == expected
    drawn = sorted(long_enough)[:25 * len(long_enough) // 100]
    ranked = sorted((g for g in got if g["rank"]), key=lambda g: g["rank"])
    assert [(-g.score, g.doc_id is not None, g.doc_id or 0) for g in ranked] == drawn
    assert [g["rank"] for g in ranked] == list(range(1, len(drawn) + 1))


def test_resampling_of_nothing(spark, docs):
    texts = spark.createDataFrame([], "text string")
    assert resample(docs.limit(0), texts, 25).count() == 0
    assert resample(docs, texts, 25).where("rank is not null").count() > 0


def expected_overlap(text, items, width):
    w, places, found = words(text), set(), set()
    for name, item in items:
        i = words(item)
        for at in range(max(len(i) - width + 1, 1)) if i else ():
            window = i[at:at + width]
            for start in range(len(w) - len(window) + 1):
                if w[start:start + len(window)] == window:
                    places.add((start, len(window)))
                    found.add(name)
    covered = {p for start, length in places for p in range(start, start + length)}
    return len(w), len(covered), sorted(places), sorted(found - {None})


@pytest.mark.parametrize("at_once", [decontamination.WINDOWS_AT_ONCE, 20])
def test_benchmark_passages(spark, docs, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", at_once)
    texts = [r.text for r in docs.where("length(text) > 100").collect()]
    items = [("a", " ".join(texts[0].split()[3:25]).upper()), ("b", "one"), ("c", "ONE, two"), ("d", None), ("e", "--"),
             ("f", texts[3][:60] + " unseen " + texts[3][60:150]), (None, " ".join(texts[5].split()[-12:])), ("g", "été"),
             ("h", "the the the the the the the the the the the"), ("a", "x " * 12)]
    rows = [*docs.select("doc_id", "text").collect(), (50, "the " * 30), (50, "the " * 30), (50, "one two one one two")]
    table = spark.createDataFrame([(*r, "k", 1) for r in rows], "doc_id long, text string, key string, n_hit long")
    got = benchmark_overlap(table, spark.createDataFrame(items, "item_id string, text string"))
    expected = Counter(str((i, *expected_overlap(t, items, 10))) for i, t in rows)
    assert Counter(str((g.doc_id, g.n_words, g.n_hit, [tuple(p) for p in g.passages], g["items"])) for g in got.collect()) == expected


def test_passages_without_items_or_documents(spark, docs):
    items = spark.createDataFrame([("a", sentence(__import__("random").Random(1), 12))], "item_id string, text string")
    assert benchmark_overlap(docs, items.limit(0)).where("n_hit = 0 and size(passages) = 0").count() == docs.count()
    assert benchmark_overlap(docs.limit(0), items).count() == 0
