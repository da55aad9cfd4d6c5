import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.llm.language_id import codewords, language_of, learn_languages
from tablelens.llm.license_texts import APACHE_NOTICE, ISC, LICENSE_TEXTS, MIT
from tablelens.llm.licenses import find_licenses, license_digests
from tablelens.llm.order_minhash import edit_sensitivity, fingerprint, likeness
from tablelens.llm.quality_rules import learn_references, quality_verdict
from tablelens.llm.shards import interleaved_shards
from tablelens.llm.site_quality import learn_classifier, with_site_quality
from tests.llm.odd_rows import SCHEMA, documents, sentence


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_and_mixed(spark, nothing):
    rows = [(i, f"text {i % 50}", None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 7}") for i in range(2000)] + [(5, None, None)] * 3
    found = interleaved_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), 8).collect()
    assert len(found) == len(rows)
    sizes = Counter(r.shard for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(8))
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    per_source = Counter((r.source, r.shard) for r in found)
    for source, n in Counter(r.source for r in found).items():
        assert all(abs(per_source[source, s] - n / 8) < 2 for s in range(8))
    assert interleaved_shards(nothing, 8).count() == 0


def test_rule_counts_equal_plain_counts(docs, spark):
    rng = random.Random(1)
    extra = [(100, "a b c d e f g h " * 3 + sentence(rng, 40), None), (101, "# x\n$ y\n# x\n\n\n <|>é\n", "en")]
    both = docs.select("doc_id", "text", "lang").union(spark.createDataFrame(extra, "doc_id long, text string, lang string"))
    found = both.select("text", quality_verdict(F.col("text"), F.col("lang"), learn_references(both)).alias("v")).collect()
    for r in found:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.v.n_words, r.v.word_chars, r.v.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.v.n_symbols, r.v.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.v.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.v.base_failed and r.v.kept)


def test_quality_on_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = with_site_quality(docs, learn_classifier(docs, labels.where("doc_id % 2 = 0")), F.col("source"), F.col("lang"))
    rows = (judged.withColumn("rules", quality_verdict(F.col("text"), F.col("lang"), learn_references(docs)))
            .join(labels.where("doc_id % 2 = 1"), "doc_id").select("quality", "site_quality.kept", F.col("rules.kept").alias("by_rules"),
                                                                     F.col("rules.base_failed").alias("failed")).collect())
    good = [r for r in rows if r.quality == 1]
    assert sum(r.kept for r in good) >= 0.97 * len(good)
    assert sum(r.kept for r in rows if r.quality == 0) <= 0.2 * (len(rows) - len(good))
    assert sum(r.by_rules for r in good if not r.failed) >= 0.99 * sum(not r.failed for r in good)


def test_lists_without_common_words_are_rejected(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rng = random.Random(6)
    lists = [(" ".join("".join(rng.choices("abdegiklmnoprstu", k=rng.randint(3, 8))) for _ in range(n)) + ".", "en")
             for n in (150, 400, 3000)]  # made up for the test
    verdict = quality_verdict(F.col("text"), F.col("lang"), learn_references(docs))
    found = spark.createDataFrame(lists, "text string, lang string").select(verdict.alias("v")).collect()
    assert [(r.v.base_failed, r.v.class_distance <= 0.28, r.v.kept) for r in found] == [(False, True, False)] * 3


def test_small_languages_are_not_judged_by_others(spark):
    rng = random.Random(5)
    russian = "река камень свет под сад зима письмо бумага музыка рано семь окно и в на не".split()
    rows = [(i, sentence(rng, 500), "en") for i in range(1200)]
    rows += [(2000 + i, " ".join(rng.choice(russian) + rng.choice(russian) for _ in range(60)), "ru") for i in range(40)]
    rows += [(3000, " ".join(rng.choice(russian) for _ in range(60)), "bg")]
    both = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    references = learn_references(both)
    assert sorted(references.langs) == ["en", "ru"]
    verdict = quality_verdict(F.col("text"), F.col("lang"), references)
    found = both.where("lang <> 'en'").select(verdict.alias("v")).where("not v.base_failed").select("v.kept").collect()
    assert len(found) >= 40 and all(r.kept for r in found)


def test_quality_without_labels_or_rows(docs, nothing, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = learn_classifier(docs, none)
    assert with_site_quality(docs, model, F.col("source"), F.col("lang")).count() == len(documents())
    assert with_site_quality(nothing, model, F.col("source"), F.col("lang")).count() == 0
    assert nothing.select(quality_verdict(F.col("text"), F.col("lang"), learn_references(nothing))).count() == 0


def test_texts_are_scored_once(docs, spark):
    model = learn_classifier(docs, spark.createDataFrame([], "doc_id long, quality int"))
    kept = with_site_quality(docs, model, F.col("source"), F.col("lang")).where("site_quality.kept")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_licences(spark, nothing):
    rows = [(1, "Copyright (c) 2020 Someone\n\n" + MIT.replace("sublicense", "sub-licence").replace("\n", " \n ")),
            (2, "words\n* released under the MIT  licence\nmore"), (3, "MIT is a place"), (4, None), (5, ""), (2, "All Rights Reserved")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), license_digests(spark)).collect()
    assert sorted(map(tuple, found)) == [(1, "MIT", True, 0), (2, "MIT", False, 1), (2, "all-rights-reserved", True, 1)]
    assert find_licenses(nothing, license_digests(spark)).count() == 0


def licences_of(spark, *texts, known=None):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted(map(tuple, find_licenses(rows, known or license_digests(spark)).collect()))


def test_full_licence_texts(spark):
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"]
    texts = [textwrap.fill(LICENSE_TEXTS[name][0], 60) if name.startswith("BSD") else LICENSE_TEXTS[name][0] for name in names]
    found = licences_of(spark, *("Copyright (c) 2020, Someone\n\n" + text for text in texts))
    assert {(i, name) for i, name, whole, _ in found if whole} == set(enumerate(names))
    own = spark.createDataFrame([("house", "Ask the\nhouse first.")], "license string, wording string")
    assert licences_of(spark, "ask the house first", known=license_digests(spark, own)) == [(0, "house", True, 1)]
    assert licences_of(spark, "ask the house first", known=license_digests(spark, {})) == []


def test_only_owners_are_cut_from_licences(spark):
    isc = """ISC License

Copyright (c) 2020 Someone

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""" + ISC.split("copies.")[1]
    found = licences_of(spark, isc, "Copyright (c) 2024 Acme. All rights reserved.", "Copyright Acme Inc.\n" + ISC)
    assert [r[:3] for r in found] == [(0, "ISC", True), (1, "all-rights-reserved", True), (2, "ISC", True)]


def test_licences_within_longer_texts(spark):
    header = "\n".join("# " + line for line in textwrap.wrap(APACHE_NOTICE, 70))
    code = "\n\nimport os\nprint(os.name)\n"
    found = licences_of(spark, "#!/bin/python\n# Copyright 2020 Someone\n#\n" + header + code, "/*\n" + MIT + "\n*/" + code,
                        MIT + " More terms apply." + code, "All rights reserved.\n" * 3)
    assert found == [(0, "Apache-2.0", False, 1), (1, "MIT", False, 1), (3, "all-rights-reserved", False, 3)]


def test_languages_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = learn_languages(docs.where("doc_id % 4 <> 2"))
    rows = docs.where("doc_id % 4 = 2").select("lang", language_of(F.col("text"), model).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in rows) >= 0.95 * len(rows)
    odd = spark.createDataFrame([(None,), ("",), ("123 !?",)], "text string").select(language_of(F.col("text"), model).alias("p")).collect()
    assert [r.p.lang for r in odd] == ["und"] * 3


def test_codewords_differ():
    for n in (2, 3, 5, 6, 40):
        codes = codewords(n)
        assert len({tuple(c) for c in codes}) == n
        assert (np.abs(codes.sum(axis=0)) < n).all()


def test_no_languages(nothing, docs):
    model = learn_languages(nothing)
    assert {r.p.lang for r in docs.select(language_of(F.col("text"), model).alias("p")).collect()} == {"und"}


def test_fingerprints_follow_edits_and_order():
    rng = random.Random(3)
    words = [f"w{rng.randint(0, 10**6)}" for _ in range(400)]
    own = fingerprint(" ".join(words))
    near = likeness(own, fingerprint(" ".join(words[:390] + ["x"] * 10)))
    moved = likeness(own, fingerprint(" ".join(words[200:] + words[:200])))
    assert near > 0.8 > moved > 0.2
    assert likeness(own, fingerprint(sentence(rng, 400))) < 0.1
    assert likeness(fingerprint(None), fingerprint(" \n")) == 1


def test_each_document_meets_the_next(spark, docs, nothing):
    rows = sorted(documents())
    found = {r.doc_id: r for r in edit_sensitivity(docs).collect()}
    assert len(found) == len(rows)
    for (doc_id, text, *_), (_, following, *_) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        r = found[doc_id]
        assert r.n_chars == len(text)
        assert r.fingerprint == fingerprint(text).tobytes().hex()
        assert r.edited_fingerprint == fingerprint(edited).tobytes().hex()
        assert r.near_next == likeness(fingerprint(text), fingerprint(following))
    assert edit_sensitivity(nothing).count() == 0
