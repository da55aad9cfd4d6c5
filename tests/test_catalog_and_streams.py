import json
import os
from pathlib import Path

from pyspark.sql import functions as F

from tablelens.operators.rowsets import from_stored
from tablelens.plans.workflow import Analysis
from tablelens.sources.sinks import write_csv_folder, write_jsonl_folder
from tablelens.sources.stored import latest_stored_rows
from tablelens.streaming import jobs
from tablelens.streaming.common import dir_stream, read_batches, read_latest_version, start, table_stream


def stored(spark):
    # Stored rows made up for the test: a re-stored row, an exact replay, an absent key, mixed number spellings.
    rows = []
    rid = 0
    for i in range(40):
        rid += 1
        obj = {"rid": i, "score": float(i % 9) + 0.5, "kind": ["a", "b"][i % 2], "label": i % 2}
        if i == 5:
            obj.pop("score")
        if i == 6:
            obj["score"] = None
        rows.append((rid, "d1", i, json.dumps(obj)))
    rows.append((rid + 1, "d1", 3, json.dumps({"rid": 3, "score": 99.0, "kind": "b", "label": 1})))   # newer version
    rows.append(rows[0])                                                                            # exact replay
    rows.append((rid + 2, "d2", 0, json.dumps({"x": "1", "y": True})))
    rows.append((rid + 3, "orphan", 0, json.dumps({"x": 1})))
    reg = [("d1", ["rid", "score", "kind", "label", "never"]), ("d2", ["x", "y"]), ("d3", ["z"])]
    return (spark.createDataFrame(rows, "id long, dataset_id string, row_index long, row_data string"),
            spark.createDataFrame(reg, "id string, columns array<string>"))


def test_latest_rows_and_stored_profile(spark):
    rows, reg = stored(spark)
    latest = {(r.dataset_id, r.row_index): r for r in latest_stored_rows(rows).collect()}
    assert latest[("d1", 3)].versions == 2 and json.loads(latest[("d1", 3)].row_data)["score"] == 99.0
    assert latest[("d1", 0)].versions == 1
    a = Analysis(from_stored(rows, reg))
    prof = {(r.dataset_id, r.column): r for r in a.profile.collect()}
    assert set(d for d, _ in prof) == {"d1", "d2"}           # no rows -> nothing; unregistered -> nothing
    assert prof[("d1", "rid")].dtype == "bigint"
    assert prof[("d1", "score")].dtype == "double" and prof[("d1", "score")].missing_count == 2
    assert prof[("d1", "never")].smart_type == "empty_field"
    assert prof[("d1", "label")].smart_type == "target_variable"
    assert prof[("d2", "x")].dtype == "string" and prof[("d2", "y")].dtype == "boolean"
    assert prof[("d1", "rid")].n == 40


def test_row_count_stream_survives_restart(spark, scratch):
    rows, _ = stored(spark)
    src = os.path.join(scratch, "src")
    schema = rows.schema
    parts = [rows.where(F.col("id") <= 20), rows.where((F.col("id") > 20) & (F.col("id") <= 40)),
             rows.where(F.col("id") > 40)]
    work = os.path.join(scratch, "work")
    parts[0].coalesce(1).write.mode("append").parquet(src)
    jobs.stored_row_counts(spark, dir_stream(spark, src, schema, max_files=1), work).awaitTermination()
    for p in parts[1:]:
        p.coalesce(1).write.mode("append").parquet(src)
    # Restart from the same checkpoint: earlier files are not counted again.
    jobs.stored_row_counts(spark, dir_stream(spark, src, schema, max_files=1), work).awaitTermination()
    jobs.stored_row_counts(spark, dir_stream(spark, src, schema, max_files=1), work).awaitTermination()
    got = {r.dataset_id: (r.stored_rows, r.distinct_rows, r.replayed_rows, r.max_id)
           for r in read_latest_version(spark, f"{work}/counts").collect()}
    exp = {}
    all_rows = rows.collect()
    for d in {r.dataset_id for r in all_rows}:
        mine = [r for r in all_rows if r.dataset_id == d]
        ids = [r.id for r in mine]
        exp[d] = (len(mine), len({r.row_index for r in mine}), len(ids) - len(set(ids)), max(ids))
    assert got == exp


def test_a_table_is_streamed_from_one_file_or_many(spark, scratch):
    spark.range(100).repartition(5).write.parquet(f"{scratch}/many.parquet")
    part = next(Path(f"{scratch}/many.parquet").glob("part-*"))
    Path(f"{scratch}/one.parquet").write_bytes(part.read_bytes())
    for name, expected in (("many", 100), ("one", spark.read.parquet(f"{scratch}/one.parquet").count())):
        seen = []
        start(table_stream(spark, scratch, name), lambda batch, i, seen=seen: seen.append(batch.count()),
              f"{scratch}/progress-{name}").awaitTermination()
        assert sum(seen) == expected > 0


def test_reply_stream_gives_each_reply_once(spark, scratch):
    # Replies made up for the test.
    replies = spark.createDataFrame([(i, i, ["SELECT 1", "DROP TABLE t", "x; y"][i % 3]) for i in range(12)],
                                    "reply_id long, question_id long, text string")
    src = os.path.join(scratch, "replies")
    replies.where("reply_id < 6").coalesce(1).write.parquet(src)
    work = os.path.join(scratch, "w")
    jobs.screen_replies(spark, dir_stream(spark, src, replies.schema), work).awaitTermination()
    replies.where("reply_id >= 4").coalesce(1).write.mode("append").parquet(src)     # 4, 5 arrive again
    jobs.screen_replies(spark, dir_stream(spark, src, replies.schema), work).awaitTermination()
    out = read_batches(spark, f"{work}/verdicts", "reply_id long")
    ids = [r.reply_id for r in out.collect()]
    assert sorted(ids) == list(range(12))


def test_csv_and_jsonl_round_trips(spark, scratch):
    # Rows made up for the test: commas, quotes, newlines, empty strings, nulls, NaN and Chinese text.
    rows = [(1, 'a,"b"', 1.5, "x\ny"), (2, "", float("nan"), None), (2, "", float("nan"), None), (3, "中文", None, "z")]
    df = spark.createDataFrame(rows, "k long, s string, v double, t string")
    back = write_csv_folder(df, os.path.join(scratch, "csv"))
    got = sorted((r.k, r.s, None if r.v is None or r.v != r.v else r.v, r.t) for r in back.collect())
    exp = sorted((k, s, None if v is None or v != v else v, t) for k, s, v, t in rows)
    assert got == exp
    for f in os.listdir(os.path.join(scratch, "csv")):
        if f.endswith(".csv"):
            with open(os.path.join(scratch, "csv", f), encoding="utf-8") as fh:
                assert fh.readline().strip() == "k,s,v,t"
    j = spark.createDataFrame([(1, "问题 one", None), (2, "line\nbreak", "en")], "question_id long, question string, language string")
    back = write_jsonl_folder(j, os.path.join(scratch, "jsonl"))
    assert sorted(back.collect()) == sorted(j.collect())
    text = "".join(open(os.path.join(scratch, "jsonl", f), encoding="utf-8").read()
                   for f in os.listdir(os.path.join(scratch, "jsonl")) if f.endswith(".json"))
    assert "问题" in text and "\\u" not in text and len(text.strip().splitlines()) == 2


def test_catalogue_column_checks(spark):
    from tablelens.plans.catalog_jobs import column_type_conflicts, missing_by_column_name
    prof = spark.createDataFrame(
        [("d1", "age", "bigint", "numerical_feature", 10, 2, 0.2), ("d2", "age", "string", "categorical_feature", 5, 0, 0.0),
         ("d3", "age", "bigint", "numerical_feature", 5, 5, 1.0), ("d1", "name", "string", "categorical_feature", 10, 1, 0.1),
         ("d2", "name", "string", "categorical_feature", 5, 0, 0.0), ("d3", "gone", "string", "empty_field", 5, 5, 1.0)],
        "dataset_id string, column string, dtype string, smart_type string, n long, missing_count long, missing_rate double")
    c = {r.column: (r.dtypes, r.datasets) for r in column_type_conflicts(prof).collect()}
    assert c == {"age": (["bigint", "string"], 3)}
    m = {r.column: (r.datasets, r.rows, r.missing, r.missing_rate, r.worst_rate) for r in missing_by_column_name(prof).collect()}
    assert m["age"] == (3, 20, 7, 7 / 20, 1.0) and m["name"] == (2, 15, 1, 1 / 15, 0.1)
