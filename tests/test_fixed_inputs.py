"""Rules on small fixed inputs: exact values, tables without rows, long cells, folder tables."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from tablelens.functions.sqltext import reaches_outside
from tablelens.operators.localize import translate_metric
from tablelens.operators.tablequery import query_session, run_statement, statement_rows
from tablelens.plans.catalog_jobs import column_drift
from tablelens.plans.workflow import analyze_table
from tablelens.sources.sinks import write_csv_folder
from tablelens.sources.tables import ORD
from tablelens.streaming.common import table_stream


def test_table_without_rows_has_a_summary_and_a_profile(spark):
    a = analyze_table(spark.createDataFrame([], f"{ORD} long, a string, b double"), "empty")
    assert [(r.rows, r.columns, r.duplicate_rows) for r in a.tp.summary.collect()] == [(0, 2, 0)]
    assert {(r.column, r.smart_type) for r in a.profile.collect()} == {("a", "empty_field"), ("b", "empty_field")}


def test_large_whole_numbers_stay_distinct(spark):
    rows = [(i, v) for i, v in enumerate([2**53, 2**53 + 1, 7, 7])]
    a = analyze_table(spark.createDataFrame(rows, f"{ORD} long, n long"), "numbers")
    assert a.tp.summary.first().duplicate_rows == 1


def test_csv_keeps_spaces(spark, scratch):
    df = spark.createDataFrame([(" a ", "b "), ("", None), ('q"x', "l1\nl2")], "x string, y string")
    assert sorted(map(str, write_csv_folder(df, scratch + "/out").collect())) == sorted(map(str, df.collect()))


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_a_table_in_part_files(spark, scratch, parts):
    spark.range(30).repartition(parts).write.parquet(f"{scratch}/t.parquet")
    query = (table_stream(spark, scratch, "t").writeStream.format("memory").queryName(f"parts_{parts}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table(f"parts_{parts}").count() == 30


@pytest.mark.parametrize("call", ["reflect('a', 'b')", '"reflect"(1)', "`reflect`(1)", "reflect/**/(1)", "java_method -- x\n (1)"])
def test_calls_into_the_jvm_are_refused(call):
    assert reaches_outside(f"SELECT {call} FROM dataset")


def test_statement_outcomes(spark, scratch):
    spark.createDataFrame([(0, "reflect(1)"), (2, "b")], "n int, s string").write.parquet(scratch + "/d")
    session = query_session(spark, table_path=scratch + "/d")
    status, rows, truncated, error = run_statement(session, "SELECT s FROM dataset WHERE s = 'reflect(1)'")
    assert (status, [r.s for r in rows], truncated, error) == ("ok", ["reflect(1)"], False, None)
    assert run_statement(session, "SELECT n FROM dataset", max_rows=1)[0::2] == ("ok", True)
    assert run_statement(session, "SELECT 1 / n FROM dataset")[0] == "error"
    assert run_statement(session, "SELECT * FROM global_temp.x")[0] == "error"


def test_translated_metrics_keep_values(spark):
    texts = ["1 distinct value (old (2019) plan, 3 rows (x))", "12 missing (3.4%)", "smallest class 1%, largest 99%", "free text"]
    got = [r.m for r in spark.createDataFrame([(t,) for t in texts], "t string").select(translate_metric(F.col("t")).alias("m")).collect()]
    assert got == ["1 个唯一值（old (2019) plan, 3 rows (x)）", "12 缺失（3.4%）", "最小类别 1%，最大类别 99%", "free text"]


def test_result_rows_of_statements(spark, scratch):
    replies = spark.createDataFrame([(1, 1, "SELECT n, s FROM dataset"), (2, 1, "SELECT 1 / n AS x FROM dataset"), (3, 1, "DROP TABLE x"),
                                     (4, 1, "SELECT n, s FROM dataset")], "reply_id long, question_id long, text string")
    rows, failures = statement_rows(spark, replies, spark.createDataFrame([(0, "a"), (2, None)], "n int, s string"))
    assert sorted(r.row_data for r in rows.collect()) == ['{"n":0,"s":"a"}', '{"n":2,"s":null}']
    assert [r.sql for r in failures.collect()] == ["SELECT 1 / n AS x FROM dataset"]


def test_column_drift_adds_up(spark, scratch):
    rows = [(1, "d1", 0, '{"a": 1}'), (2, "d1", 1, '{"a": null}'), (3, "d2", 0, '{"a": 5}'), (4, "d2", 1, '{"a": 5}')]
    spark.createDataFrame(rows, "id long, dataset_id string, row_index long, row_data string").write.parquet(scratch + "/dataset_rows.parquet")
    (spark.createDataFrame([("d1", ["a"], "2024-01-09 00:00:00"), ("d2", ["a", "a"], "2024-03-01 00:00:00")],
                           "id string, columns array<string>, at string")
     .select("id", "columns", F.col("at").cast("timestamp").alias("created_at")).write.parquet(scratch + "/datasets.parquet"))
    got = [tuple(r)[2:] for r in column_drift(spark, scratch).orderBy("month").collect()]
    assert got == [(1, 2, 0.5, 0.5, None, None), (1, 2, 0.0, 0.5, -0.5, 0.0)]
