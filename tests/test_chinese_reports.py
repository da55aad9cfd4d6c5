"""Chinese reports: every fixed word is translated, and the user's own words stay."""

import re

from tablelens.operators.localize import localize_findings
from tablelens.plans.workflow import analyze_table


def test_table_cells_are_chinese_and_column_names_stay(spark):
    names = ["churn", "高 (high), 50%", "Distribution of x", "target", "at"]
    rows = [(i, int(i % 20 == 0), None if i % 3 == 0 else float(i * 37 % 101), "ab"[i % 2], None, f"2024-01-{i % 28 + 1:02}") for i in range(120)]
    table = spark.createDataFrame(rows, "_ord long, a long, b double, c string, d string, e string").toDF("_ord", *names)
    a = analyze_table(table, "t", language="zh")
    report = a.reports().first()
    cells = {c.strip() for line in report.markdown.splitlines() if line.startswith("|") for c in line.strip("|").split(" | ")}
    assert {"缺失值", "目标变量类别不平衡", "空字段", "时间特征", "柱状图", "高", "中", "Distribution of x 的常见取值",
            "churn 在 Distribution of x 各取值间的比较", "高 (high), 50%"} <= cells
    kept = {*names, "bigint", "double", "string"}
    english = {c for c in cells if re.search("[a-z]{4}", c) and not any(k in c for k in kept)}
    assert not english
    assert "<td>缺失值</td>" in report.html and "missing_values" not in report.html
    issues = localize_findings(a.issues, "zh", rename=False).select("column", "details", "recommendation").collect()
    assert {r.column for r in issues} <= {*names, ""}
    assert not [r for r in issues if re.search("[a-z]{4}", r.details + r.recommendation)]
