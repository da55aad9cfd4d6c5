import random

import pandas as pd

from tablelens.operators.rowsets import from_dataframe
from tablelens.plans.workflow import Analysis
from tests import rules_in_python as ref

SCHEMA = ("_ord long, customer_id bigint, signup_date string, gender string, age bigint, fee double, "
          "contract_type string, note string, churn bigint, empty_col string, source string, flag boolean")


def build_rows(n=240, seed=11):
    """A customer-like table with odd rows: nulls, NaN, repeats, outliers, a constant and an all-null column."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        age = None if i % 17 == 0 else rnd.choice([rnd.randint(18, 80), 999 if i % 50 == 3 else 40])
        fee = float("nan") if i % 23 == 0 else (None if i % 29 == 0 else round(rnd.uniform(20, 120), 2))
        date = rnd.choice(["2024-01-15", "2024/1/5", "15.01.2024", "unknown", "2024-13-45", None, "2023-06-30 10:00:00"])
        note = None if i % 5 == 0 else "Customer wrote a long message about the service and billing " + str(i % 31)
        rows.append((i, 1000 + i // 2, date, rnd.choice(["Female", "Male", " M", "female"]), age, fee,
                     rnd.choice(["Month-to-month", "One year", "Two year", "month-to-month "]), note,
                     None if i % 41 == 0 else (1 if rnd.random() < 0.15 else 0), None, "crm", rnd.random() < 0.5))
    rows += [rows[7], rows[8], rows[8]]                     # exact repeats
    return [(i,) + r[1:] for i, r in enumerate(rows)]


def test_profile_and_issues_match_the_rules(spark):
    rows = build_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    a = Analysis(from_dataframe(df, "t"))
    got = {r.column: r for r in a.profile.collect()}
    pdf = pd.DataFrame([r[1:] for r in rows], columns=[c.split()[0] for c in SCHEMA.split(", ")][1:], dtype=object)
    dtypes = {c.split()[0]: c.split()[1] for c in SCHEMA.split(", ")[1:]}
    exp = ref.profile(pdf, dtypes)
    for e in exp.itertuples():
        g = got[e.column]
        assert g.col_pos == e.position
        assert (g.missing_count, g.missing_rate, g.unique_count, g.unique_rate) == \
            (e.missing_count, e.missing_rate, e.unique_count, e.unique_rate), e.column
        assert g.smart_type == e.smart_type, e.column
        if dtypes[e.column] != "boolean":
            assert g.example_values == e.example_values, e.column
    got_issues = [(r.severity, r.issue_type, r.column, r.affected)
                  for r in a.issues.orderBy("position").collect()]
    assert got_issues == ref.issues(pdf, exp)
    positions = [r.position for r in a.issues.orderBy("position").collect()]
    assert positions == list(range(1, len(positions) + 1))
    qs = a.quality_summary.collect()[0]
    assert qs.quality_issues == len(got_issues)
    assert qs.high_severity == sum(1 for x in got_issues if x[0] == "high")


def test_results_do_not_depend_on_partitioning(spark):
    rows = build_rows(seed=5)
    one = Analysis(from_dataframe(spark.createDataFrame(rows, SCHEMA).coalesce(1), "t"))
    many = Analysis(from_dataframe(spark.createDataFrame(rows, SCHEMA).repartition(7), "t"))
    cols = ["position", "severity", "issue_type", "column", "affected", "rate"]
    assert sorted(one.issues.select(*cols).collect()) == sorted(many.issues.select(*cols).collect())
    assert sorted(one.profile.drop("reason").collect()) == sorted(many.profile.drop("reason").collect())


def test_empty_table_columns_and_plan_schema(spark):
    df = spark.createDataFrame([(0, None, 1.0), (1, None, 1.0)], "_ord long, a string, b double")
    a = Analysis(from_dataframe(df, "t"))
    types = {r.column: r.smart_type for r in a.profile.collect()}
    assert types == {"a": "empty_field", "b": "categorical_feature"} or types["a"] == "empty_field"
    kinds = {r.issue_type for r in a.issues.collect()}
    assert "empty_field" in kinds and "missing_values" in kinds
    assert "constant_field" in kinds                       # b has one value
    assert a.plan.columns[:5] == ["dataset_id", "step", "analysis_type", "chart_type", "columns"]


def test_odd_column_names(spark):
    from tablelens.sources.sinks import json_records
    import json
    # Column names made up for the test: a dot, spaces, a backtick and a non-ASCII name.
    df = spark.createDataFrame([(0, 1, "x", 2.5, "甲"), (1, 2, "y", None, "乙")],
                               "_ord long, `a.b` int, ` spaced name ` string, `odd``tick` double, `名称` string")
    a = Analysis(from_dataframe(df, "t"))
    names = [r.column for r in a.profile.orderBy("col_pos").collect()]
    assert names == ["a.b", " spaced name ", "odd`tick", "名称"]
    recs = [json.loads(r.json) for r in json_records(df).orderBy("_ord").collect()]
    assert recs[1] == {"a.b": 2, " spaced name ": "y", "odd`tick": None, "名称": "乙"}
