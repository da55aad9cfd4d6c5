"""Translate findings into Chinese: enum values, column labels and metric text.

English is the identity. Values not in the catalogue pass through unchanged. The
catalogue is a literal map inside the expression, so no join or shuffle is involved.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.text import quoted

# Chinese names of the enum values that appear in findings tables.
VALUE_ZH = {
    "high": "高", "medium": "中", "low": "低",
    "dataset": "数据集", "column": "字段",
    "duplicate_rows": "重复行", "missing_values": "缺失值", "empty_field": "空字段", "constant_field": "常量字段",
    "identifier_field": "ID 字段", "high_cardinality": "高基数字段", "numeric_outliers": "数值异常值",
    "target_imbalance": "目标变量类别不平衡",
    "target_variable": "目标变量", "id_field": "标识字段",
    "datetime_feature": "时间特征", "categorical_feature": "类别特征", "numerical_feature": "数值特征",
    "text_feature": "文本特征", "unknown_feature": "未知类型",
    "exclude": "排除", "target": "目标", "identifier": "标识", "time": "时间", "feature": "特征", "review": "待复核",
    "numeric_distribution": "数值分布", "category_distribution": "类别分布", "time_trend": "时间趋势",
    "target_distribution": "目标分布", "target_by_category": "分类目标对比", "correlation_heatmap": "相关性热力图",
    "histogram": "直方图", "bar_chart": "柱状图", "line_chart": "折线图", "grouped_bar_chart": "分组柱状图",
    "heatmap": "热力图",
}

# Chinese labels of findings columns.
LABEL_ZH = {
    "column": "字段", "dtype": "类型", "missing_count": "缺失数", "missing_rate": "缺失率",
    "unique_count": "唯一值数", "unique_rate": "唯一值比例", "smart_type": "语义类型",
    "analysis_role": "分析角色", "reason": "判断依据", "example_values": "示例值",
    "severity": "严重度", "issue_type": "问题类型", "scope": "范围", "metric": "指标", "details": "说明",
    "recommendation": "建议", "priority": "优先级", "topic": "主题", "insight": "洞察", "evidence": "依据",
    "analysis_type": "分析类型", "chart_type": "图表类型", "title": "标题", "rationale": "理由",
    "step": "步骤", "columns": "字段列表", "affected": "涉及数量", "rate": "比例", "position": "序号",
}

# Whole metric texts with their figures, and the Chinese form; a value from the data stays as it is.
METRIC_ZH = [
    (r"(?s)^1 distinct value \((.*)\)$", "1 个唯一值（$1）"),
    (r"^(\d+) rows \(([^()]*)\)$", "$1 行（$2）"),
    (r"^(\d+) missing \(([^()]*)\)$", "$1 缺失（$2）"),
    (r"^(\d+) distinct \(([^()]*)\)$", "$1 个唯一值（$2）"),
    (r"^(\d+) outliers \(([^()]*)\)$", "$1 个异常值（$2）"),
    (r"^smallest class (\S+), largest (\S+)$", "最小类别 $1，最大类别 $2"),
    (r"^(\S+)% missing$", "$1% 缺失"),
]

# Chinese forms of the fixed messages in findings (details, advice, reasons, rationales).
MESSAGE_ZH = {
    "No row has a value here.": "没有任何一行在此有值。",
    "Between two and a few classes, and an outcome word in the name.": "名称含结果类词语，且只有少数几个类别。",
    "Either the name has an identifier word, or almost no value repeats.": "名称含标识类词语，或几乎没有重复取值。",
    "The first values were tested as dates and passed.": "前若干取值按日期检验并通过。",
    "The same few values come up again and again.": "少数几个取值反复出现。",
    "Numbers with too many different values to count as groups.": "数值种类过多，不能视为分组。",
    "Values are long, or nearly every row has its own.": "取值较长，或几乎每行各不相同。",
    "This data type is outside all rules.": "该数据类型不在任何规则之内。",
    "Compare rows with and without a number before choosing a fill value.":
        "选择填充值之前，先比较有值与无值的行。",
    "Count the gap as a group of its own until its cause is known.": "在查明原因之前，把缺失单独算作一组。",
    "Train only on rows whose outcome is known; score the others later.": "只用结果已知的行训练，其余留待评分。",
    "Ask the source whether no date stands for an event still to come.":
        "向数据来源确认：没有日期是否表示事件尚未发生。",
    "Treat no text and empty text as one thing, then look at which sources leave it out.":
        "把无文本与空文本视为同一情况，再查看哪些来源漏填。",
    "Look up when the gaps began and which source they come from.": "查清缺失从何时开始、来自哪个来源。",
    "These rows equal an earlier row in every column.": "这些行与前面某一行的所有字段都相同。",
    "Trace one pair back to its source: a second load calls for removal, a second event for a key that tells them apart.":
        "先追溯其中一对的来源：重复导入则删除，确属两次事件则补充可区分的键。",
    "Some rows have no value here, so figures on this column leave them out.":
        "部分行在此没有取值，该字段的统计不包含这些行。",
    "Not one row has a value here.": "没有任何一行在此有取值。",
    "Find out if the export still fills this field; if not, remove it from the header.":
        "确认导出是否仍写入该字段；若否，请从表头移除。",
    "All rows with a value share the same one.": "所有有值的行取值相同。",
    "Note the value in the table's description and skip the column in comparisons.":
        "把该值写入表说明，比较时跳过该字段。",
    "Values here name single records.": "此处的取值用于标识单条记录。",
    "Use it as a join key, and hide it from charts.": "作为关联键使用，不放入图表。",
    "Most groups by this column would hold only a row or two.": "按该字段分组时，多数组只有一两行。",
    "Cut the values down to a shared part, such as a prefix or a region, before grouping.":
        "分组前先归并到共同部分，例如前缀或地区。",
    "Some numbers lie more than 1.5 quartile ranges beyond the middle half.":
        "部分数值超出中间一半之外 1.5 倍四分位距。",
    "The smallest class has less than 35% of the rows with a label.": "最小类别占有标签行的比例低于 35%。",
    "Report results per class, and keep the class shares equal in every split.":
        "按类别分别报告结果，并在每次划分中保持类别比例。",
    "Where the numbers cluster, and how far the rest reach.": "数值集中在哪里，其余延伸多远。",
    "Rows per value, largest first.": "每个取值的行数，从多到少。",
    "Rows per month; a missing month stands out.": "每月行数，缺失的月份一目了然。",
    "Each class's part of the labelled rows.": "各类别占有标签行的份额。",
    "Compares the target across the values of a category.": "比较目标变量在各类别取值之间的差异。",
    "Set by a person who knows the table.": "由了解该表的人设定。",
    "Pairs of numbers that rise and fall together.": "同升同降的数值字段对。",
}

# The outlier advice, whose bounds vary.
ADVICE_ZH = [(r"^Look first at rows below (\S+) or above (\S+); sort by this column to see whether they share a source\.$",
              "先查看低于 $1 或高于 $2 的行；按该字段排序，看它们是否来自同一来源。")]

# Titles of plan steps, as format strings over the first and second column of the step.
TITLE_ZH = {
    "numeric_distribution": "%1$s 的分布", "category_distribution": "%1$s 的常见取值", "time_trend": "按 %1$s 统计的每月行数",
    "target_distribution": "%1$s 的类别占比", "target_by_category": "%2$s 在 %1$s 各取值间的比较",
    "correlation_heatmap": "数值字段的相关性",
}

MESSAGE_COLUMNS = ("details", "recommendation", "reason", "rationale")

ENUM_COLUMNS = ("severity", "scope", "issue_type", "smart_type", "analysis_role", "analysis_type", "chart_type",
                "priority")


def _zh_map() -> Column:
    items = []
    for k, v in VALUE_ZH.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def translate_value(x: Column) -> Column:
    """Chinese form of an enum value, or the value itself."""
    return F.coalesce(F.element_at(_zh_map(), x), x)


def translate_message(x: Column) -> Column:
    """Chinese form of a fixed message, or the text itself."""
    items = []
    for k, v in MESSAGE_ZH.items():
        items += [F.lit(k), F.lit(v)]
    out = F.coalesce(F.element_at(F.create_map(*items), x), x)
    for pattern, chinese in ADVICE_ZH:
        out = F.regexp_replace(out, pattern, chinese)
    return out


def translate_metric(x: Column) -> Column:
    """Chinese form of a metric text: the first pattern that fits the whole text decides."""
    out = x
    for pattern, chinese in reversed(METRIC_ZH):
        out = F.when(x.rlike(pattern), F.regexp_replace(x, pattern, chinese)).otherwise(out)
    return out


def plan_title(analysis_type: Column, columns: Column) -> Column:
    """Chinese title of a plan step, built from its columns, whose names stay as they are."""
    out = F.lit(None).cast("string")
    for kind, title in TITLE_ZH.items():
        names = [F.get(columns, i) for i in range(2) if f"%{i + 1}$s" in title]
        out = F.when(analysis_type == kind, F.format_string(title, *names) if names else F.lit(title)).otherwise(out)
    return out


def localize_findings(df: DataFrame, language: str | None, enum_columns: Iterable[str] = ENUM_COLUMNS,
                      rename: bool = True) -> DataFrame:
    """Translate a findings table. ``language`` starting with 'en' returns it unchanged."""
    if language is not None and language.startswith("en"):
        return df
    cols = []
    for f in df.schema.fields:
        c = quoted(f.name)
        if f.name in enum_columns and f.dataType.simpleString() == "string":
            c = translate_value(c)
        elif f.name == "metric":
            c = translate_metric(c)
        elif f.name in MESSAGE_COLUMNS and f.dataType.simpleString() == "string":
            c = translate_message(c)
        elif f.name == "title" and {"analysis_type", "columns"} <= set(df.columns):
            c = F.coalesce(plan_title(F.col("analysis_type"), F.col("columns")), c)
        cols.append(c.alias(LABEL_ZH.get(f.name, f.name) if rename else f.name))
    return df.select(*cols)
