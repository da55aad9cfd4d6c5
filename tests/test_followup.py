"""Rows behind issues, cleaned rows, target drivers and erasure, on stored tables and against plain Python."""

import json
import math
import os
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablelens.operators.erasure import without_owner
from tablelens.plans import followup_jobs
from tablelens.plans.catalog_jobs import catalog_analysis
from tablelens.sources.stored import latest_stored_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def tables(spark, folder):
    """Stored rows, issues and profile of every dataset as plain Python values."""
    rows = latest_stored_rows(spark.read.parquet(f"{folder}/dataset_rows.parquet")).collect()
    a = catalog_analysis(spark, folder)
    stored = defaultdict(dict)
    for r in rows:
        stored[r.dataset_id][r.row_index] = json.loads(r.row_data)
    profile = defaultdict(list)
    for c in a.profile.orderBy("dataset_id", "col_pos").collect():
        profile[c.dataset_id].append(c)
    return stored, a.issues.collect(), profile


def test_each_issue_has_as_many_rows_as_it_affects(spark, folder, tables):
    stored, issues, _ = tables
    got = followup_jobs.rows_behind_issues(spark, folder).collect()
    counted = Counter((r.dataset_id, r.issue_type, r.column, r.severity) for r in got)
    kinds = ("missing_values", "numeric_outliers", "duplicate_rows")
    assert counted == {(i.dataset_id, i.issue_type, i.column, i.severity): i.affected for i in issues if i.issue_type in kinds}
    for r in got:
        cell = stored[r.dataset_id][r.row_index].get(r.column)
        assert r.value == (cell if r.issue_type == "numeric_outliers" else None)


def test_cleaning_fills_gaps_and_changes_nothing_else(spark, folder, tables):
    stored, _, profile = tables
    got = followup_jobs.clean_stored_datasets(spark, folder).collect()
    assert len(got) == sum(len(stored[d]) for d in profile)
    fills = {}
    for dataset, columns in profile.items():
        for c in columns:
            values = [v for r in stored[dataset].values() if (v := r.get(c.column)) is not None]
            fills[dataset, c.column] = (statistics.median(values) if c.smart_type == "numerical_feature" else
                                        "Unknown" if (c.smart_type, c.dtype) == ("categorical_feature", "string") else None)
    for r in got:
        before, after = stored[r.dataset_id][r.row_index], json.loads(r.row_data)
        assert after.keys() == {c.column for c in profile[r.dataset_id] if c.unique_count > 1}
        for name, value in after.items():
            expected = before.get(name)
            expected = fills[r.dataset_id, name] if expected is None else expected
            assert value == expected or math.isclose(value, expected, rel_tol=1e-9), name


def _pairs(stored, profile, dataset):
    target = next((c for c in profile[dataset] if c.smart_type == "target_variable"), None)
    for c in profile[dataset] if target else ():
        both = [(r.get(c.column), r.get(target.column)) for r in stored[dataset].values()]
        yield c, target, [(v, t) for v, t in both if v is not None and t is not None]


def test_target_drivers(spark, folder, tables):
    stored, _, profile = tables
    expected = {}
    for dataset in profile:
        for c, target, rows in _pairs(stored, profile, dataset):
            values, classes = Counter(v for v, _ in rows), Counter(t for _, t in rows)
            if min(len(values), len(classes)) < 2:
                continue
            n = len(rows)
            if c.smart_type == "categorical_feature":
                seen = Counter(rows)
                chi2 = sum((seen[v, t] - a * b / n) ** 2 / (a * b / n) for v, a in values.items() for t, b in classes.items())
                expected[dataset, c.column] = n, math.sqrt(chi2 / (n * (min(len(values), len(classes)) - 1)))
            elif c.smart_type == "numerical_feature":
                mean = sum(v for v, _ in rows) / n
                between = sum(k * (sum(v for v, u in rows if u == t) / k - mean) ** 2 for t, k in classes.items())
                expected[dataset, c.column] = n, math.sqrt(between / sum((v - mean) ** 2 for v, _ in rows))
    got = {(r.dataset_id, r.column): (r["rows"], r.strength) for r in followup_jobs.catalog_target_drivers(spark, folder).collect()}
    assert got.keys() == expected.keys() and expected
    for key, (n, strength) in expected.items():
        assert got[key][0] == n and abs(got[key][1] - strength) < 2e-6, key


def test_target_by_category(spark, folder, tables):
    stored, _, profile = tables
    got = defaultdict(dict)
    for r in followup_jobs.catalog_target_by_category(spark, folder).collect():
        got[r.dataset_id, r.category_column][r.category, r.target_class] = r["count"], r.target_rate
    seen = set()
    for dataset in profile:
        chosen = [p for p in _pairs(stored, profile, dataset) if p[0].smart_type == "categorical_feature"][:3]
        for c, _, rows in chosen:
            text = {v: v if isinstance(v, str) else json.dumps(int(v) if v == int(v) else v) for v, _ in rows}
            if {t for _, t in rows} == {0, 1}:
                expected = {(text[v], None): (k, sum(t for u, t in rows if u == v) / k) for v, k in Counter(v for v, _ in rows).items()}
            else:
                expected = {(text[v], str(t)): (k, None) for (v, t), k in Counter(rows).items()}
            found = got[dataset, c.column]
            assert found.keys() == expected.keys()
            for key, (k, rate) in expected.items():
                assert found[key][0] == k and (found[key][1] == rate or math.isclose(found[key][1], rate)), key
            seen.add((dataset, c.column))
    assert got.keys() == seen


def test_erased_owner_is_nowhere_left_and_a_second_run_erases_nothing(spark, folder):
    registry = spark.read.parquet(f"{folder}/datasets.parquet")
    owner, uploads = min(Counter(r.owner_id for r in registry.collect() if r.owner_id).items(), key=lambda c: (-c[1], c[0]))
    found = {r.table: (r.rows_before, r.rows_erased, r.rows_left) for r in followup_jobs.erase_owner(spark, folder).collect()}
    assert found["datasets"][1] == uploads and found["dataset_rows"][1] > 0
    theirs = {r.id for r in registry.where(F.col("owner_id") == owner).collect()}
    asked = {r.question_id for r in spark.read.parquet(f"{folder}/questions.parquet").collect() if r.dataset_id in theirs or r.asked_by == owner}
    replies = spark.read.parquet(f"{folder}/model_replies.parquet").collect()
    assert found["model_replies"] == (len(replies), n := sum(r.question_id in asked for r in replies), len(replies) - n)
    assert all(before == erased + left for before, erased, left in found.values())

    given = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in found}
    left = {name: marked.where("not _hit").drop("_hit") for name, marked in without_owner(given, owner).items()}
    assert {name: df.count() for name, df in left.items()} == {name: c[2] for name, c in found.items()}
    assert all(marked.where("_hit").isEmpty() for marked in without_owner(left, owner).values())
