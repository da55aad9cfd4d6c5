"""Plans for catalogues too large to be broadcast: how often stored text is exchanged, and how much one task sorts."""

import json

import pytest

from tablelens.operators.prompts import analysis_records
from tablelens.operators.rowsets import from_stored
from tablelens.plans.workflow import Analysis


@pytest.fixture()
def stored(spark):
    """Two stored tables, one in several blocks and with a row stored twice, in a session that broadcasts nothing."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(i, "a", at, json.dumps({"n": i, "t": f"x{i % 3}"})) for i, at in enumerate((0, 1, 9_999, 10_000, 25_000, 25_000))]
    rows += [(9, "b", 0, '{"n": 1.5}'), (10, "no header", 0, '{"n": 2}')]
    yield (spark.createDataFrame(rows, "id long, dataset_id string, row_index long, row_data string"),
           spark.createDataFrame([("a", ["n", "t"]), ("b", ["n"])], "id string, columns array<string>"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stored_text_is_exchanged_once(stored, capsys):
    rows = from_stored(*stored).rows
    found = {(r.dataset_id, r._ord): [v and v.text for v in r.vals] for r in rows.collect()}
    assert found == {("a", 0): ["0", "x0"], ("a", 1): ["1", "x1"], ("a", 9_999): ["2", "x2"], ("a", 10_000): ["3", "x0"],
                     ("a", 25_000): ["5", "x2"], ("b", 0): ["1.5"]}
    from_stored(*stored).rows.explain("formatted")
    details = capsys.readouterr().out.split("\n\n")
    assert sum(") Exchange\n" in d and "row_data" in d for d in details) == 1


def test_records_need_few_joins_in_one_task(spark, stored, capsys):
    names = spark.createDataFrame([("a", "first"), ("b", "second")], "dataset_id string, name string")
    records = analysis_records(Analysis(from_stored(*stored)), names)
    assert {r.dataset_id: r.markdown.splitlines()[0] for r in records.collect()} == {
        "a": "# Data analysis report: first", "b": "# Data analysis report: second"}
    capsys.readouterr()
    analysis_records(Analysis(from_stored(*stored)), names).explain()
    assert capsys.readouterr().out.count("SortMergeJoin") <= 8
