"""One analysis of many typed tables, and analyses with corrected column types."""

import datetime
from pathlib import Path

import pytest
from tablelens.operators.rowsets import from_stored
from tablelens.plans import catalog_jobs
from tablelens.plans.workflow import Analysis, analyze_table, analyze_tables

ISSUE = ["position", "severity", "issue_type", "column", "affected", "rate"]


def tables(spark):
    day = datetime.datetime(2024, 1, 1)
    orders = [(i, i // 2, None if i % 4 else float(i % 9), "open" if i % 30 else "returned", day + datetime.timedelta(i)) for i in range(200)]
    people = [(f"n{i % 50}", i % 2 == 0, 1_000.0 if i == 7 else float(i % 12), "x") for i in range(120)]
    return {
        "orders": spark.createDataFrame(orders, "_ord long, code long, price double, status string, at timestamp"),
        "people": spark.createDataFrame([(str(1000 + i), *p) for i, p in enumerate(people)],
                                        "_ord string, name string, churn boolean, score double, source string"),
        "nothing": spark.createDataFrame([], "_ord long, a string, b int"),
        "clean": spark.createDataFrame([(1, "a"), (2, "b")], "_ord int, kind string"),
    }


def test_tables_analysed_together_equal_each_alone(spark):
    together = analyze_tables(tables(spark))
    found = {}
    for row in together.issues.select("dataset_id", *ISSUE).collect():
        found.setdefault(row[0], []).append(row[1:])
    for name, table in tables(spark).items():
        alone = [tuple(r) for r in analyze_table(table, name).issues.select(*ISSUE).collect()]
        assert sorted(found.get(name, [])) == sorted(alone), name
    assert found["orders"] and found["people"]
    summaries = {r.dataset_id: r.quality_issues for r in together.quality_summary.collect()}
    assert set(summaries) == {"orders", "people", "nothing", "clean"} and summaries["clean"] == 0


@pytest.mark.parametrize("kind,values", [("boolean", (True, False)), ("string", ("1", "0")), ("long", (1, 0))])
def test_targets_of_two_classes_give_a_rate(spark, kind, values):
    rows = [(i, "ab"[i % 2], values[i % 4 == 0]) for i in range(40)]
    a = analyze_table(spark.createDataFrame(rows, f"_ord long, plan string, churn {kind}"), "t")
    pair = spark.createDataFrame([("t", 1, 2)], "dataset_id string, cat_pos int, target_pos int")
    got = {(r.mode, r.category, r["count"], r.target_rate) for r in a.ex.target_by_category(pair).collect()}
    assert got == {("rate", "a", 20, 0.5), ("rate", "b", 20, 1.0)}


def test_stored_rows_are_typed_without_a_cache_and_equal_numbers_count_once(spark):
    # Stored rows made up for the test: one number in four spellings, and a column of mixed kinds.
    bodies = ['{"a": 5, "b": 5}', '{"a": 5.0, "b": "5"}', '{"a": 5e0, "b": 5}', '{"a": 5.00, "b": 6.5}', '{"a": 7.25, "b": null}']
    rows = spark.createDataFrame([(i, "d", i, body) for i, body in enumerate(bodies)], "id long, dataset_id string, row_index long, row_data string")
    registry = spark.createDataFrame([("d", ["a", "b"])], "id string, columns array<string>")
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    profile = {r.column: r for r in Analysis(from_stored(rows, registry)).profile.collect()}
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == held
    assert (profile["a"].dtype, profile["a"].unique_count, profile["a"].example_values) == ("double", 2, "5.0, 7.25")
    assert (profile["b"].dtype, profile["b"].unique_count, profile["b"].missing_count) == ("string", 3, 1)


def test_profiles_of_many_datasets_are_written_as_one_table(spark, scratch, monkeypatch):
    # Datasets made up for the test.
    spark.createDataFrame([(f"d{i}", [f"c{i}"], "a.csv") for i in range(6)], "id string, columns array<string>, filename string") \
        .write.parquet(f"{scratch}/datasets.parquet")
    spark.createDataFrame([(i, f"d{i % 6}", i // 6, f'{{"c{i % 6}": {i}}}') for i in range(24)],
                          "id long, dataset_id string, row_index long, row_data string").write.parquet(f"{scratch}/dataset_rows.parquet")
    monkeypatch.setattr(catalog_jobs, "new_work_dir", lambda spark, name: f"{scratch}/{name}")
    catalog_jobs.analyze_stored_catalog(spark, scratch)
    assert not list(Path(scratch, "catalog-analysis", "profile").glob("dataset_id=*"))
    written = spark.read.parquet(f"{scratch}/catalog-analysis/profile")
    assert {(r.dataset_id, r.column) for r in written.collect()} == {(f"d{i}", f"c{i}") for i in range(6)}
