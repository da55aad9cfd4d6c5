"""The profile and issue rules, stated in plain Python, against the Spark results on the given tables."""

import json
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelens.plans import catalog_jobs, table_jobs
from tests import rules_in_python as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    f = os.path.join(data_dir, request.param)
    if not os.path.isdir(f):
        pytest.skip(f"{f} missing")
    return f


def test_subscribers_profile_and_issues(spark, folder):
    pdf = duckdb.sql(f"select * from read_parquet('{folder}/subscribers.parquet', file_row_number=true) "
                     "order by file_row_number").df().drop(columns=["file_row_number"])
    pdf = pdf.astype(object).where(pdf.notna(), None)
    dtypes = {f.name: f.dataType.simpleString() for f in spark.read.parquet(f"{folder}/subscribers.parquet").schema.fields}
    exp = ref.profile(pdf, dtypes)
    a = table_jobs.analysis(spark, folder)
    got = {r.column: r for r in a.profile.collect()}
    for e in exp.itertuples():
        g = got[e.column]
        assert (g.missing_count, g.missing_rate, g.unique_count, g.unique_rate, g.smart_type, g.example_values) == \
            (e.missing_count, e.missing_rate, e.unique_count, e.unique_rate, e.smart_type, e.example_values), e.column
    got_issues = [(r.severity, r.issue_type, r.column, r.affected) for r in a.issues.orderBy("position").collect()]
    assert got_issues == ref.issues(pdf, exp)
    steps = [(r.analysis_type, r.chart_type, list(r.columns)) for r in a.plan.orderBy("step").collect()]
    assert steps == ref.plan(exp)
    head = a.insights.where("position = 0").collect()[0]
    assert (head.rows, head.columns, head.analyses, head.issues) == (len(pdf), len(pdf.columns), len(steps), len(got_issues))
    assert head.targets == int((exp.smart_type == "target_variable").sum())


def _stored_frame(objs, cols):
    df = pd.DataFrame([[o.get(c) for c in cols] for o in objs], columns=list(cols), dtype=object)
    dt = {}
    for c in cols:
        vals = [v for v in df[c] if v is not None]
        if not vals:
            dt[c] = "string"
        elif all(isinstance(v, bool) for v in vals):
            dt[c] = "boolean"
        elif all(isinstance(v, int) and not isinstance(v, bool) for v in vals):
            dt[c] = "bigint"
        elif all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in vals):
            dt[c] = "double"
            df[c] = [None if v is None else float(v) for v in df[c]]
        else:
            dt[c] = "string"
    return df, dt


def test_catalog_profile_and_issues(spark, folder):
    rows = duckdb.sql(f"select * from '{folder}/dataset_rows.parquet'").df()
    reg = duckdb.sql(f"select id, columns from '{folder}/datasets.parquet'").df()
    latest = rows.sort_values("id").groupby(["dataset_id", "row_index"]).tail(1)
    cat = catalog_jobs.catalog_analysis(spark, folder)
    prof = {(r.dataset_id, r.column): r for r in cat.profile.collect()}
    issues = {}
    for r in cat.issues.orderBy("dataset_id", "position").collect():
        issues.setdefault(r.dataset_id, []).append((r.severity, r.issue_type, r.column, r.affected))
    plans = {}
    for r in cat.plan.orderBy("dataset_id", "step").collect():
        plans.setdefault(r.dataset_id, []).append((r.analysis_type, r.chart_type, list(r.columns)))
    for ds, cols in zip(reg["id"], reg["columns"]):
        sub = latest[latest.dataset_id == ds].sort_values("row_index")
        if len(sub) == 0:
            assert not any(k[0] == ds for k in prof)
            continue
        df, dt = _stored_frame([json.loads(x) for x in sub["row_data"]], cols)
        exp = ref.profile(df, dt)
        for e in exp.itertuples():
            g = prof[(ds, e.column)]
            assert (g.dtype, g.missing_count, g.unique_count, g.unique_rate, g.smart_type, g.example_values) == \
                (dt[e.column], e.missing_count, e.unique_count, e.unique_rate, e.smart_type, e.example_values)
        assert issues.get(ds, []) == ref.issues(df, exp), ds
        assert plans.get(ds, []) == ref.plan(exp), ds


def test_subscriber_monthly_trend(spark, folder):
    from datetime import datetime
    vals = [r[0] for r in duckdb.sql(f"select signup_date from '{folder}/subscribers.parquet'").fetchall()]
    layouts = ("%Y-%m-%d", "%Y/%m/%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%d.%m.%Y", "%m/%d/%Y")
    exp = {}
    for v in vals:
        if v is None:
            continue
        for f in layouts:
            try:
                d = datetime.strptime(v.strip(), f)
            except ValueError:
                continue
            key = d.date().replace(day=1)
            exp[key] = exp.get(key, 0) + 1
            break
    got = {r.month: r["count"] for r in table_jobs.time_trend(spark, folder).collect()}
    assert got == exp


def test_catalog_correlations_match_pandas(spark, folder):
    rows = duckdb.sql(f"select * from '{folder}/dataset_rows.parquet'").df()
    reg = dict(duckdb.sql(f"select id, columns from '{folder}/datasets.parquet'").fetchall())
    latest = rows.sort_values("id").groupby(["dataset_id", "row_index"]).tail(1)
    cat = catalog_jobs.catalog_analysis(spark, folder)
    nums = {}
    for r in cat.profile.where("smart_type = 'numerical_feature'").orderBy("col_pos").collect():
        nums.setdefault(r.dataset_id, []).append(r.column)
    sets = cat.profile.where("smart_type = 'numerical_feature'").groupBy("dataset_id").agg(
        F.collect_list("col_pos").alias("positions")).where(F.size("positions") >= 2)
    got = {(r.dataset_id, r.feature_x, r.feature_y): r.correlation for r in cat.ex.correlations(sets).collect()}
    exp = {}
    for ds, cols in nums.items():
        if len(cols) < 2:
            continue
        sub = latest[latest.dataset_id == ds]
        df, _ = _stored_frame([json.loads(x) for x in sub["row_data"]], reg[ds])
        c = df[cols].astype(float).corr()
        for fx in cols:
            for fy in cols:
                v = c.loc[fx, fy]
                if v == v:
                    exp[(ds, fx, fy)] = round(float(v), 3)
    assert got == exp
