"""Insights: short findings built from the issues, the profile and the analysis plan.

Text comes in English or Chinese; a language value starting with ``en`` means English,
anything else (including null) Chinese.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.numbers import share_text
from tablelens.operators.eda import Exploration
from tablelens.operators.quality import QualityChecks, severity_rank
from tablelens.session import materialize
from tablelens.settings import DEFAULT, Settings

RULES = ("quality", "target", "feature_mix", "eda_path")


def rule_rank(x: Column) -> Column:
    out = F.lit(len(RULES))
    for i, r in reversed(list(enumerate(RULES))):
        out = F.when(x == r, i).otherwise(out)
    return out


def is_english(language: str | None) -> bool:
    return language is not None and language.startswith("en")


def english_col(language: Column) -> Column:
    """Boolean column: the language value starts with 'en' (case-sensitive)."""
    return F.coalesce(language.startswith("en"), F.lit(False))


def _t(en: bool, english: str, chinese: str) -> Column:
    return F.lit(english if en else chinese)


def _ordered_join(values: Column, order: Column, sep: str) -> Column:
    """Aggregate: join ``values`` in ``order`` with ``sep``."""
    return F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct(order.alias("o"), values.alias("v")))), lambda x: x["v"]),
        sep,
    )


class Insights:
    """Insight rows for every dataset of an analysis."""

    def __init__(self, qc: QualityChecks, ex: Exploration, language: str = "en", settings: Settings = DEFAULT):
        self.qc = qc
        self.ex = ex
        self.tp = qc.tp
        self.en = is_english(language)
        self.s = settings

    @cached_property
    def quality_insights(self) -> DataFrame:
        """dataset_id, kind, priority, items, insight, evidence, recommendation."""
        en = self.en
        iss = self.qc.issues
        w = Window.partitionBy("dataset_id").orderBy("position")
        high = (
            iss.where(F.col("severity") == "high")
            .withColumn("k", F.row_number().over(w))
            .where(F.col("k") <= 3)
            .groupBy("dataset_id")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct(
                "position",
                F.concat(F.col("issue_type"), F.lit("("),
                         F.when(F.col("column") == "", F.col("scope")).otherwise(F.col("column")), F.lit(")")).alias("item"),
            ))), lambda x: x["item"]).alias("items"))
            .select("dataset_id", F.lit("high_issues").alias("kind"), F.lit("high").alias("priority"), "items",
                    _t(en, "High-severity quality problems need attention before analysis.",
                       "存在需要优先处理的高严重度数据质量问题。").alias("insight"),
                    F.concat(_t(en, "Leading high issues: ", "主要高风险问题："), F.array_join("items", ", ")).alias("evidence"),
                    _t(en, "Fix these issues first, then rerun the profile and the charts.",
                       "先修复这些问题，再重新生成画像和图表。").alias("recommendation"))
        )
        miss = (
            iss.where(F.col("issue_type") == "missing_values")
            .withColumn("k", F.row_number().over(w))
            .where(F.col("k") <= 5)
            .groupBy("dataset_id")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("position", "column"))), lambda x: x["column"]).alias("items"))
            .select("dataset_id", F.lit("missing_columns").alias("kind"), F.lit("medium").alias("priority"), "items",
                    _t(en, "Several columns have missing values.", "多个字段存在缺失值。").alias("insight"),
                    F.concat(_t(en, "Columns with missing values: ", "存在缺失值的字段："), F.array_join("items", ", ")).alias("evidence"),
                    _t(en, "Choose an imputation or filtering rule per column before modelling.",
                       "建模前为每个字段确定填补或过滤策略。").alias("recommendation"))
        )
        return materialize(high.unionByName(miss))

    @cached_property
    def target_insights(self) -> DataFrame:
        """dataset_id, target, top_share, priority, shares, insight - one row per dataset."""
        en, s = self.en, self.s
        w = Window.partitionBy("dataset_id").orderBy("col_pos")
        first_t = (
            self.tp.profile.where(F.col("smart_type") == "target_variable")
            .withColumn("k", F.row_number().over(w)).where(F.col("k") == 1)
            .select("dataset_id", "col_pos", F.col("column").alias("target"))
        )
        shares = self.ex.class_shares(first_t).groupBy("dataset_id").agg(
            F.max("share").alias("top_share"),
            _ordered_join(F.concat(F.col("class"), F.lit(": "), F.format_string("%.3f", F.col("share"))),
                          F.col("rank"), ", ").alias("shares"),
        )
        ds = self.tp.counts.select("dataset_id")
        j = ds.join(first_t, "dataset_id", "left").join(shares, "dataset_id", "left")
        top = F.col("top_share")
        pr = (F.when(F.col("target").isNull(), "medium").when(top >= s.top_share_high, "high")
              .when(top >= s.top_share_medium, "medium").otherwise("low"))
        text = F.when(
            F.col("target").isNull(),
            _t(en, "No target column was recognised, so the analysis stays descriptive.",
               "未识别到目标字段，分析以描述性统计为主。"),
        ).otherwise(F.concat(
            _t(en, "The largest class of ", "目标字段 "), F.col("target"),
            _t(en, " holds ", " 的最大类别占比为 "), share_text(top), _t(en, " of labelled rows.", "。"),
        ))
        return materialize(j.select("dataset_id", "target", top.alias("top_share"), pr.alias("priority"), "shares",
                                    text.alias("insight")))

    @cached_property
    def feature_mix_insight(self) -> DataFrame:
        """dataset_id, priority, numerical, categorical, datetime, text, insight."""
        en = self.en
        c = self.tp.profile.groupBy("dataset_id").agg(
            F.count_if(F.col("smart_type") == "numerical_feature").alias("numerical"),
            F.count_if(F.col("smart_type") == "categorical_feature").alias("categorical"),
            F.count_if(F.col("smart_type") == "datetime_feature").alias("datetime"),
            F.count_if(F.col("smart_type") == "text_feature").alias("text"),
        )
        txt = F.format_string(
            "The table has %d numerical, %d categorical, %d datetime and %d text columns." if en
            else "该表包含 %d 个数值字段、%d 个类别字段、%d 个时间字段和 %d 个文本字段。",
            "numerical", "categorical", "datetime", "text")
        return c.select("dataset_id", F.lit("low").alias("priority"), "numerical", "categorical", "datetime", "text",
                        txt.alias("insight"))

    @cached_property
    def eda_path_counts(self) -> DataFrame:
        """dataset_id, rank, analysis_type, count, priority."""
        c = self.ex.plan.groupBy("dataset_id", "analysis_type").agg(F.count(F.lit(1)).alias("count"))
        w = Window.partitionBy("dataset_id").orderBy(F.desc("count"), F.asc("analysis_type"))
        return c.select("dataset_id", F.row_number().over(w).cast("int").alias("rank"), "analysis_type", "count",
                        F.lit("low").alias("priority"))

    @cached_property
    def eda_path_insight(self) -> DataFrame:
        en = self.en
        return self.eda_path_counts.groupBy("dataset_id").agg(
            _ordered_join(F.concat(F.col("analysis_type"), F.lit(" x"), F.col("count").cast("string")), F.col("rank"), ", ").alias("mix"),
        ).select("dataset_id", F.lit("low").alias("priority"),
                 F.concat(_t(en, "Recommended analyses: ", "推荐分析："), F.col("mix")).alias("insight"))

    @cached_property
    def insights(self) -> DataFrame:
        """dataset_id, position, rule, priority, rows, columns, targets, issues, high_issues, analyses, insight."""
        en = self.en
        nulls = [F.lit(None).cast(t).alias(n) for n, t in
                 [("rows", "long"), ("columns", "int"), ("targets", "int"), ("issues", "long"),
                  ("high_issues", "long"), ("analyses", "int")]]
        q = self.quality_insights.select("dataset_id", F.lit("quality").alias("rule"), "priority",
                                         F.when(F.col("kind") == "high_issues", 0).otherwise(1).alias("sub"), "insight")
        t = self.target_insights.select("dataset_id", F.lit("target").alias("rule"), "priority", F.lit(0).alias("sub"), "insight")
        f = self.feature_mix_insight.select("dataset_id", F.lit("feature_mix").alias("rule"), "priority", F.lit(0).alias("sub"), "insight")
        e = self.eda_path_insight.select("dataset_id", F.lit("eda_path").alias("rule"), "priority", F.lit(0).alias("sub"), "insight")
        u = q.unionByName(t).unionByName(f).unionByName(e)
        w = Window.partitionBy("dataset_id").orderBy(severity_rank(F.col("priority")), rule_rank(F.col("rule")), "sub")
        body = u.select("dataset_id", F.row_number().over(w).cast("int").alias("position"), "rule", "priority",
                        *nulls, "insight")
        summ = self.tp.summary.select("dataset_id", "rows", "columns")
        targets = self.tp.profile.groupBy("dataset_id").agg(F.count_if(F.col("smart_type") == "target_variable").cast("int").alias("targets"))
        qs = self.qc.quality_summary.select("dataset_id", F.col("quality_issues").alias("issues"), F.col("high_severity").alias("high_issues"))
        an = self.ex.plan.groupBy("dataset_id").agg(F.count(F.lit(1)).cast("int").alias("analyses"))
        s = (summ.join(targets, "dataset_id", "left").join(qs, "dataset_id", "left").join(an, "dataset_id", "left")
             .na.fill(0, ["targets", "issues", "high_issues", "analyses"]))
        sentence = F.format_string(
            "%d rows and %d columns; %d target column(s); %d quality issue(s), %d of them high; %d recommended analyses." if en
            else "共 %d 行、%d 列；目标字段 %d 个；数据质量问题 %d 个，其中高严重度 %d 个；推荐分析 %d 项。",
            "rows", "columns", "targets", "issues", "high_issues", "analyses")
        head = s.select("dataset_id", F.lit(0).alias("position"), F.lit("summary").alias("rule"),
                        F.lit(None).cast("string").alias("priority"),
                        F.col("rows").cast("long").alias("rows"), F.col("columns").cast("int").alias("columns"),
                        F.col("targets").cast("int").alias("targets"), F.col("issues").cast("long").alias("issues"),
                        F.col("high_issues").cast("long").alias("high_issues"), F.col("analyses").cast("int").alias("analyses"),
                        sentence.alias("insight"))
        return materialize(head.unionByName(body))
