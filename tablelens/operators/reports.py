"""Markdown and HTML reports, one row per dataset, built straight from the findings tables.

Each section is an ordered aggregation of small per-dataset rows (columns, issues, plan
steps, insights), so a whole catalogue is reported in one job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.insights import Insights
from tablelens.operators.localize import localize_findings


def md_cell(x: Column) -> Column:
    """Markdown table cell: null as blank, pipes escaped, newlines flattened."""
    return F.regexp_replace(F.regexp_replace(F.coalesce(x.cast("string"), F.lit("")), r"\|", r"\\|"), r"[\r\n]+", " ")


def html_escape(x: Column) -> Column:
    x = F.coalesce(x.cast("string"), F.lit(""))
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        x = F.replace(x, F.lit(a), F.lit(b))
    return x


def _lines(df: DataFrame, order: Column, line: Column, alias: str) -> DataFrame:
    return df.groupBy("dataset_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order.alias("o"), line.alias("l")))),
                                 lambda x: x["l"]), "\n").alias(alias)
    )


def with_texts(tables: DataFrame, parts: Sequence[DataFrame]) -> DataFrame:
    """``tables`` with the text column of every part (``dataset_id`` and one text, one row per dataset).

    The parts are gathered by one aggregation: with a join for each, a single task would hold the sort
    buffers of all joins at once and run out of memory, however few rows there are.
    """
    names = [c for part in parts for c in part.columns if c != "dataset_id"]
    rows = [part.select("dataset_id", *[(F.col(c) if c in part.columns else F.lit(None).cast("string")).alias(c) for c in names])
            for part in parts]
    gathered = reduce(DataFrame.unionByName, rows).groupBy("dataset_id").agg(*[F.max(c).alias(c) for c in names])
    return tables.join(gathered, "dataset_id", "left")


def _md_row(*cells: Column) -> Column:
    return F.concat(F.lit("| "), F.concat_ws(" | ", *[md_cell(c) for c in cells]), F.lit(" |"))


def _html_row(tag: str, *cells: Column) -> Column:
    return F.concat(F.lit("<tr>"), *[F.concat(F.lit(f"<{tag}>"), html_escape(c), F.lit(f"</{tag}>")) for c in cells],
                    F.lit("</tr>"))


def build_reports(ins: Insights, names: DataFrame | None = None, model_text: DataFrame | None = None) -> DataFrame:
    """dataset_id, markdown, html.

    ``names`` (dataset_id, name) titles the reports; ``model_text`` (dataset_id, text)
    adds an optional commentary section.
    """
    tp, qc, ex = ins.tp, ins.qc, ins.ex
    en = ins.en
    L = (lambda e, z: e) if en else (lambda e, z: z)
    summ = tp.summary
    language = "en" if en else "zh"
    prof, iss, plan, ins_rows = (localize_findings(t, language, rename=False)
                                 for t in (tp.profile, qc.issues, ex.plan, ins.insights.where(F.col("position") > 0)))

    prof_md = _lines(prof, F.col("col_pos"), _md_row(F.col("column"), F.col("dtype"), F.col("smart_type"),
                     F.col("analysis_role"), F.col("missing_rate"), F.col("unique_count"), F.col("example_values")), "prof_md")
    iss_md = _lines(iss, F.col("position"), _md_row(F.col("severity"), F.col("issue_type"), F.col("column"),
                    F.col("metric"), F.col("recommendation")), "iss_md")
    plan_md = _lines(plan, F.col("step"), _md_row(F.col("step"), F.col("analysis_type"), F.col("chart_type"),
                     F.array_join("columns", ", "), F.col("title")), "plan_md")
    ins_md = _lines(ins_rows, F.col("position"), F.concat(F.lit("- ["), F.col("priority"), F.lit("] "),
                    md_cell(F.col("insight"))), "ins_md")
    prof_h = _lines(prof, F.col("col_pos"), _html_row("td", F.col("column"), F.col("dtype"), F.col("smart_type"),
                    F.col("analysis_role"), F.col("missing_rate"), F.col("unique_count"), F.col("example_values")), "prof_h")
    iss_h = _lines(iss, F.col("position"), _html_row("td", F.col("severity"), F.col("issue_type"), F.col("column"),
                   F.col("metric"), F.col("recommendation")), "iss_h")
    plan_h = _lines(plan, F.col("step"), _html_row("td", F.col("step"), F.col("analysis_type"), F.col("chart_type"),
                    F.array_join("columns", ", "), F.col("title")), "plan_h")
    ins_h = _lines(ins_rows, F.col("position"), F.concat(F.lit("<li>["), html_escape(F.col("priority")), F.lit("] "),
                   html_escape(F.col("insight")), F.lit("</li>")), "ins_h")

    j = with_texts(summ, [prof_md, iss_md, plan_md, ins_md, prof_h, iss_h, plan_h, ins_h])
    if names is not None:
        j = j.join(names, "dataset_id", "left")
    else:
        j = j.withColumn("name", F.lit(None).cast("string"))
    if model_text is not None:
        j = j.join(model_text.withColumnRenamed("text", "model_text"), "dataset_id", "left")
    else:
        j = j.withColumn("model_text", F.lit(None).cast("string"))
    title = F.coalesce(F.col("name"), F.col("dataset_id"))
    none_md = F.lit(L("_None._", "_无。_"))
    next_steps = L(
        ["Fix high-severity issues and rerun the analysis.",
         "Decide how to treat missing values column by column.",
         "Use the recommended charts to confirm the findings with domain experts."],
        ["修复高严重度问题后重新运行分析。", "逐个字段确定缺失值处理方式。", "结合推荐图表与业务专家确认结论。"],
    )
    md = F.concat_ws(
        "\n",
        F.concat(F.lit(L("# Data analysis report: ", "# 数据分析报告：")), title), F.lit(""),
        F.lit(L("## Overview", "## 概览")),
        F.concat(F.lit(L("- Rows: ", "- 行数：")), F.col("rows").cast("string")),
        F.concat(F.lit(L("- Columns: ", "- 列数：")), F.col("columns").cast("string")),
        F.concat(F.lit(L("- Missing cells: ", "- 缺失单元格：")), F.col("missing_cells").cast("string")),
        F.concat(F.lit(L("- Duplicate rows: ", "- 重复行：")), F.col("duplicate_rows").cast("string")), F.lit(""),
        F.lit(L("## Column profile", "## 字段画像")),
        F.lit(L("| column | type | semantic type | role | missing rate | distinct | examples |",
                "| 字段 | 类型 | 语义类型 | 角色 | 缺失率 | 唯一值 | 示例 |")),
        F.lit("| --- | --- | --- | --- | --- | --- | --- |"), F.coalesce(F.col("prof_md"), F.lit("")), F.lit(""),
        F.lit(L("## Quality issues", "## 数据质量问题")),
        F.when(F.col("iss_md").isNull(), none_md).otherwise(F.concat(
            F.lit(L("| severity | issue | column | metric | recommendation |\n", "| 严重度 | 问题 | 字段 | 指标 | 建议 |\n")),
            F.lit("| --- | --- | --- | --- | --- |\n"), F.col("iss_md"))), F.lit(""),
        F.lit(L("## Analysis plan", "## 分析计划")),
        F.when(F.col("plan_md").isNull(), none_md).otherwise(F.concat(
            F.lit(L("| step | analysis | chart | columns | title |\n", "| 步骤 | 分析 | 图表 | 字段 | 标题 |\n")),
            F.lit("| --- | --- | --- | --- | --- |\n"), F.col("plan_md"))), F.lit(""),
        F.lit(L("## Insights", "## 洞察")), F.coalesce(F.col("ins_md"), none_md), F.lit(""),
        F.when(F.col("model_text").isNotNull(), F.concat(F.lit(L("## Model commentary\n", "## 模型解读\n")), F.col("model_text"), F.lit("\n"))),
        F.lit(L("## Next steps", "## 后续建议")),
        *[F.lit(f"{i + 1}. {t}") for i, t in enumerate(next_steps)],
    )
    th = _html_row("th", *[F.lit(x) for x in L(
        ["column", "type", "semantic type", "role", "missing rate", "distinct", "examples"],
        ["字段", "类型", "语义类型", "角色", "缺失率", "唯一值", "示例"])])
    th_i = _html_row("th", *[F.lit(x) for x in L(["severity", "issue", "column", "metric", "recommendation"],
                                                 ["严重度", "问题", "字段", "指标", "建议"])])
    th_p = _html_row("th", *[F.lit(x) for x in L(["step", "analysis", "chart", "columns", "title"],
                                                 ["步骤", "分析", "图表", "字段", "标题"])])
    html = F.concat(
        F.lit("<!DOCTYPE html>\n<html><head><meta charset=\"utf-8\"><title>"), html_escape(title),
        F.lit("</title></head><body>\n<h1>"), F.lit(L("Data analysis report: ", "数据分析报告：")), html_escape(title),
        F.lit("</h1>\n<h2>"), F.lit(L("Overview", "概览")), F.lit("</h2>\n<ul>"),
        F.concat(F.lit("<li>"), F.lit(L("Rows: ", "行数：")), F.col("rows").cast("string"), F.lit("</li>")),
        F.concat(F.lit("<li>"), F.lit(L("Columns: ", "列数：")), F.col("columns").cast("string"), F.lit("</li>")),
        F.concat(F.lit("<li>"), F.lit(L("Missing cells: ", "缺失单元格：")), F.col("missing_cells").cast("string"), F.lit("</li>")),
        F.concat(F.lit("<li>"), F.lit(L("Duplicate rows: ", "重复行：")), F.col("duplicate_rows").cast("string"), F.lit("</li>")),
        F.lit("</ul>\n<h2>"), F.lit(L("Column profile", "字段画像")), F.lit("</h2>\n<table>"), th,
        F.coalesce(F.col("prof_h"), F.lit("")), F.lit("</table>\n<h2>"), F.lit(L("Quality issues", "数据质量问题")),
        F.lit("</h2>\n<table>"), th_i, F.coalesce(F.col("iss_h"), F.lit("")), F.lit("</table>\n<h2>"),
        F.lit(L("Analysis plan", "分析计划")), F.lit("</h2>\n<table>"), th_p, F.coalesce(F.col("plan_h"), F.lit("")),
        F.lit("</table>\n<h2>"), F.lit(L("Insights", "洞察")), F.lit("</h2>\n<ul>"), F.coalesce(F.col("ins_h"), F.lit("")),
        F.lit("</ul>\n"),
        F.coalesce(F.concat(F.lit("<h2>"), F.lit(L("Model commentary", "模型解读")), F.lit("</h2>\n<p>"),
                            html_escape(F.col("model_text")), F.lit("</p>\n")), F.lit("")),
        F.lit("<h2>"), F.lit(L("Next steps", "后续建议")), F.lit("</h2>\n<ol>"),
        *[F.lit(f"<li>{t}</li>") for t in next_steps],
        F.lit("</ol>\n</body></html>\n"),
    )
    return j.select("dataset_id", md.alias("markdown"), html.alias("html"))
