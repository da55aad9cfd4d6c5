"""Instruction samples, model prompts and batched model calls, built from findings tables.

Embedded tables are JSON text built with ordered ``collect_list`` per dataset (bounded by
the number of columns, issues or plan steps, and cut to ``sample_table_rows``). Model
calls run on executors through ``mapInPandas`` with a caller-supplied function; each
row's failure is captured as a value, never raised.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.numbers import double_text
from tablelens.operators.reports import with_texts
from tablelens.plans.workflow import Analysis
from tablelens.session import materialize
from tablelens.settings import DEFAULT

JSON = {"ignoreNullFields": "false"}
SAMPLE_FORMAT = "tablelens-instruction-v1"


def _table_json(df: DataFrame, order: str, cols: list[str], alias: str, limit: int = DEFAULT.sample_table_rows,
                key: str = "dataset_id") -> DataFrame:
    """<key>, <alias>: the first ``limit`` rows of a per-key table as a JSON array."""
    rows = F.slice(F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), F.struct(*cols).alias("r")))), 1, limit)
    return df.groupBy(key).agg(F.to_json(F.transform(rows, lambda x: x["r"]), JSON).alias(alias))


def findings_json(a: Analysis) -> DataFrame:
    """dataset_id plus JSON text of summary, overview, profile, issues, plan and insights."""
    s = a.summary.select("dataset_id", F.to_json(F.struct("rows", "columns", "missing_cells", "duplicate_rows",
                                                          "estimated_size_mb"), JSON).alias("summary_json"))
    ov = _table_json(a.tp.overview, "col_pos", ["column", "dtype", "missing_count", "missing_rate", "unique_count",
                                                "unique_rate"], "overview_json")
    prof = _table_json(a.profile, "col_pos", ["column", "dtype", "smart_type", "analysis_role", "missing_rate",
                                              "unique_count", "reason", "example_values"], "profile_json")
    iss = _table_json(a.issues, "position", ["severity", "issue_type", "scope", "column", "metric", "details",
                                             "recommendation"], "issues_json")
    plan = _table_json(a.plan, "step", ["analysis_type", "chart_type", "columns", "title", "rationale"], "plan_json")
    ins = _table_json(a.insights.where(F.col("position") > 0), "position", ["priority", "rule", "insight"], "insights_json")
    summ_txt = a.insights.where(F.col("position") == 0).select("dataset_id", F.col("insight").alias("summary_text"))
    out = with_texts(s, [ov, prof, iss, plan, ins, summ_txt])
    empty = F.lit("[]")
    return out.select("dataset_id", "summary_json", F.coalesce("overview_json", empty).alias("overview_json"),
                      F.coalesce("profile_json", empty).alias("profile_json"),
                      F.coalesce("issues_json", empty).alias("issues_json"),
                      F.coalesce("plan_json", empty).alias("plan_json"),
                      F.coalesce("insights_json", empty).alias("insights_json"), "summary_text")


def _obj(*pairs: tuple[str, Column]) -> Column:
    """A JSON object text from (key, JSON text) pairs, keys in the given order."""
    parts = [F.concat(F.lit(F"\"{k}\": "), v) for k, v in pairs]
    return F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))


def _str(x: Column) -> Column:
    """JSON string literal of a text column."""
    return F.regexp_extract(F.to_json(F.array(x)), r"^\[(.*)\]$", 1)


def sft_samples(a: Analysis, names: DataFrame | None = None, language: str = "en") -> DataFrame:
    """dataset_id, task_type, instruction, input, output (JSON text), line (one JSON Lines record)."""
    en = language is not None and language.startswith("en")
    f = findings_json(a)
    rep = a.reports(names).select("dataset_id", "markdown")
    j = f.join(rep, "dataset_id", "left")
    if names is not None:
        j = j.join(names, "dataset_id", "left")
    else:
        j = j.withColumn("name", F.col("dataset_id"))
    tasks = [
        ("field_profiling", "Profile every column of the table: type, missing values, distinct values and semantic role."
         if en else "为数据表的每个字段生成画像：类型、缺失值、唯一值和语义角色。",
         _obj(("dataset_summary", F.col("summary_json")), ("column_overview", F.col("overview_json"))),
         F.col("profile_json")),
        ("data_quality_analysis", "List the data-quality issues of the table with severity and advice."
         if en else "列出数据表的数据质量问题、严重度和处理建议。",
         _obj(("dataset_summary", F.col("summary_json")), ("field_profile", F.col("profile_json"))),
         F.col("issues_json")),
        ("eda_planning", "Recommend exploratory analyses and charts for the table."
         if en else "为数据表推荐探索性分析和图表。",
         _obj(("field_profile", F.col("profile_json")), ("quality_issues", F.col("issues_json"))),
         F.col("plan_json")),
        ("insight_generation", "Summarise the key findings of the table as prioritised insights."
         if en else "将数据表的关键发现总结为按优先级排列的洞察。",
         _obj(("dataset_summary", F.col("summary_json")), ("field_profile", F.col("profile_json")),
              ("quality_issues", F.col("issues_json")), ("eda_recommendations", F.col("plan_json"))),
         _obj(("summary", _str(F.coalesce("summary_text", F.lit("")))), ("insights", F.col("insights_json")),
              ("llm_output", F.lit("null")))),
        ("report_generation", "Write a Markdown analysis report for the table."
         if en else "为数据表撰写 Markdown 分析报告。",
         _obj(("dataset_summary", F.col("summary_json")), ("field_profile", F.col("profile_json")),
              ("quality_issues", F.col("issues_json")), ("eda_recommendations", F.col("plan_json")),
              ("insights", F.col("insights_json"))),
         _str(F.coalesce("markdown", F.lit("")))),
    ]
    structs = [F.struct(F.lit(i + 1).alias("task_no"), F.lit(t).alias("task_type"), F.lit(ins).alias("instruction"),
                        inp.alias("input"), out.alias("output")) for i, (t, ins, inp, out) in enumerate(tasks)]
    s = j.select("dataset_id", "name", F.inline(F.array(*structs)))
    meta = _obj(("dataset_name", _str(F.coalesce("name", F.col("dataset_id")))), ("task_type", _str(F.col("task_type"))),
                ("language", _str(F.lit("en" if en else "zh"))), ("format", _str(F.lit(SAMPLE_FORMAT))))
    line = _obj(("instruction", _str(F.col("instruction"))), ("input", F.col("input")), ("output", F.col("output")),
                ("metadata", meta))
    return s.select("dataset_id", "task_no", "task_type", "instruction", "input", "output", line.alias("line"))


def insight_prompts(a: Analysis, language: str = "en") -> DataFrame:
    """dataset_id, system, user: one prompt per table with its findings as JSON and no raw rows."""
    en = language is not None and language.startswith("en")
    f = findings_json(a)
    ins = _table_json(a.insights.where(F.col("position") > 0), "position", ["priority", "rule", "insight"], "local")
    user = _obj(("shape", F.col("summary_json")), ("field_profile", F.col("profile5")),
                ("quality_issues", F.col("issues_json")), ("eda_recommendations", F.col("plan_json")),
                ("local_insights", F.coalesce(F.col("local"), F.lit("[]"))))
    prof5 = _table_json(a.profile, "col_pos", ["column", "dtype", "smart_type", "missing_rate", "unique_count"], "profile5")
    system = ("You are a data analyst. Using only the JSON findings, write prioritised insights with evidence and advice."
              if en else "你是一名数据分析师。请仅依据给出的 JSON 结果，写出带依据和建议的优先级洞察。")
    return f.join(prof5, "dataset_id").join(ins, "dataset_id", "left").select(
        "dataset_id", F.lit(system).alias("system"), user.alias("user"))


def qa_prompts(questions: DataFrame, a: Analysis, hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """question_id, system, user: the question with its dataset's findings and knowledge hits as JSON."""
    f = findings_json(a)
    prof6 = _table_json(a.profile, "col_pos", ["column", "dtype", "smart_type", "analysis_role", "missing_rate",
                                               "unique_count"], "profile6")
    h = hits.join(chunks.select("source", "chunk_no", "text"), ["source", "chunk_no"])
    hj = _table_json(h, "rank", ["rank", "source", "title", "score", "text"], "hits_json", key="question_id")
    q = questions.dropDuplicates(["question_id"]).select("question_id", "dataset_id", "question", "language")
    user = _obj(("question", _str(F.coalesce("question", F.lit("")))),
                ("dataset_summary", F.coalesce("summary_json", F.lit("null"))),
                ("field_profile", F.coalesce("profile6", F.lit("[]"))),
                ("quality_issues", F.coalesce("issues_json", F.lit("[]"))),
                ("eda_recommendations", F.coalesce("plan_json", F.lit("[]"))),
                ("knowledge_hits", F.coalesce("hits_json", F.lit("[]"))))
    system = F.when(F.coalesce(F.col("language").startswith("en"), F.lit(False)),
                    F.lit("Answer the question about the dataset using only the JSON facts and knowledge hits."))\
        .otherwise(F.lit("请仅依据 JSON 中的数据事实和知识片段回答关于数据集的问题。"))
    return (q.join(f, "dataset_id", "left").join(prof6, "dataset_id", "left").join(hj, "question_id", "left")
            .select("question_id", system.alias("system"), user.alias("user")))


def sql_prompt_rows(questions: DataFrame, a: Analysis, registry: DataFrame) -> DataFrame:
    """question_id, position, column, examples, smart_type, prompt.

    ``examples`` are the first three non-null values of the column in row order (JSON text,
    not distinct). The prompt lists every column of the question's dataset.
    """
    first3 = a.tp.sample.where(F.col("rn") <= 3).select(
        "dataset_id", "col_pos", "rn",
        F.when(F.col("kind") == "string", _str(F.col("text")))
        .when(F.col("kind") == "float", double_text(F.col("num"))).otherwise(F.col("text")).alias("j"))
    ex = first3.groupBy("dataset_id", "col_pos").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rn", "j"))), lambda x: x["j"]).alias("examples"))
    cols = a.tp.columns.join(a.profile.select("dataset_id", "col_pos", "smart_type"), ["dataset_id", "col_pos"], "left") \
        .join(ex, ["dataset_id", "col_pos"], "left")
    line = F.concat(F.lit("- "), F.col("column"), F.lit(" ("), F.coalesce(F.col("dtype"), F.lit("?")), F.lit(", "),
                    F.coalesce(F.col("smart_type"), F.lit("?")), F.lit("): "),
                    F.array_join(F.coalesce(F.col("examples"), F.array().cast("array<string>")), ", "))
    schema_text = cols.groupBy("dataset_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("col_pos", line.alias("l")))), lambda x: x["l"]),
                     "\n").alias("schema_text"))
    q = questions.dropDuplicates(["question_id"]).select("question_id", "dataset_id", "question")
    prompt = F.concat(
        F.lit("Write one read-only Spark SQL SELECT over the table named dataset. Quote names with double quotes.\n"
              "Columns:\n"), F.coalesce("schema_text", F.lit("")), F.lit("\nQuestion: "), F.coalesce("question", F.lit("")))
    return (q.join(cols, "dataset_id").join(schema_text, "dataset_id", "left")
            .select("question_id", F.col("col_pos").alias("position"), "column",
                    F.coalesce("examples", F.array().cast("array<string>")).alias("examples"), "smart_type",
                    prompt.alias("prompt")))


def analysis_records(a: Analysis, names: DataFrame) -> DataFrame:
    """One row per table to be kept: its findings as JSON text and both reports; ``names`` has (dataset_id, name)."""
    return findings_json(a).join(a.reports(names), "dataset_id", "left").select(
        F.sha2(F.concat(F.col("dataset_id"), F.lit("/analysis")), 256).substr(1, 32).alias("id"), "dataset_id",
        F.current_timestamp().alias("created_at"), F.col("summary_json").alias("summary"),
        F.col("profile_json").alias("profile"), F.col("issues_json").alias("issues"), F.col("plan_json").alias("plan"),
        F.col("insights_json").alias("insights"), "markdown", "html")


COMPLETION_SCHEMA = "prompt_id string, mode string, reply string, error string"


def complete_prompts(prompts: DataFrame, model: Callable[[str, str], str] | None,
                     allow_fallback: bool = True) -> DataFrame:
    """prompt_id, mode, reply, error for a table of (prompt_id, system, user, fallback).

    ``mode`` is 'local' when no model is given, 'llm' when the call succeeds and
    'local_fallback' (reply = fallback, error set) when it fails and a fallback is
    allowed; without fallback a failure gives mode 'error' and no reply. The replies are
    written before they are returned, so each prompt is sent once however often they are read;
    only a task that is run again after a failure repeats its prompts.
    """
    def run(batches):
        for pdf in batches:
            modes, replies, errors = [], [], []
            for system, user, fallback in zip(pdf["system"], pdf["user"], pdf["fallback"]):
                if model is None:
                    modes.append("local"); replies.append(fallback); errors.append(None)
                    continue
                try:
                    replies.append(model(system, user)); modes.append("llm"); errors.append(None)
                except Exception as e:  # per-row failure becomes data
                    errors.append(f"{type(e).__name__}: {e}")
                    if allow_fallback:
                        modes.append("local_fallback"); replies.append(fallback)
                    else:
                        modes.append("error"); replies.append(None)
            yield pd.DataFrame({"prompt_id": pdf["prompt_id"], "mode": modes, "reply": replies, "error": errors})

    src = prompts.select(F.col("prompt_id").cast("string"), "system", "user", "fallback")
    return materialize(src.mapInPandas(run, COMPLETION_SCHEMA))


def model_answers(local: DataFrame, prompts: DataFrame, model: Callable[[str, str], str] | None) -> DataFrame:
    """question_id, mode, answer, error: model text where the call succeeds, else the local answer.

    ``local`` has (question_id, answer); ``prompts`` has (question_id, system, user).
    """
    table = prompts.join(local.select("question_id", F.col("answer").alias("fallback")), "question_id").select(
        F.col("question_id").cast("string").alias("prompt_id"), "system", "user", "fallback")
    done = complete_prompts(table, model, allow_fallback=True)
    return done.select(F.col("prompt_id").cast("long").alias("question_id"), "mode", F.col("reply").alias("answer"),
                       "error")


def model_insight_text(a: Analysis, model: Callable[[str, str], str] | None, language: str = "en") -> DataFrame:
    """dataset_id, mode, text, error: model commentary per table from its insight prompt.

    Falls back to the local summary sentence; the result feeds ``Analysis.reports(model_text=...)``.
    """
    p = insight_prompts(a, language)
    local = a.insights.where(F.col("position") == 0).select("dataset_id", F.col("insight").alias("fallback"))
    table = p.join(local, "dataset_id").select(F.col("dataset_id").alias("prompt_id"), "system", "user", "fallback")
    done = complete_prompts(table, model, allow_fallback=True)
    return done.select(F.col("prompt_id").alias("dataset_id"), "mode", F.col("reply").alias("text"), "error")
