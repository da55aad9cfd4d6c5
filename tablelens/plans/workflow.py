"""The whole analysis of one table or of a catalogue of stored tables.

``Analysis`` wires profile -> quality issues -> analysis plan -> insights -> reports over
a row set. Intermediate findings are small (one row per column, issue or plan step), are
persisted, and can be written out as tables keyed by ``dataset_id``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.eda import Exploration
from tablelens.operators.insights import Insights
from tablelens.operators.profiling import TableProfile
from tablelens.operators.quality import QualityChecks
from tablelens.operators.reports import build_reports
from tablelens.operators.rowsets import RowSet, from_dataframe, from_stored, union_row_sets
from tablelens.settings import DEFAULT, Settings
from tablelens.sources.tables import ORD


def _stage(no: int, agent: str, output) -> F.Column:
    return F.struct(F.lit(no).alias("stage"), F.lit(agent).alias("agent"), output.alias("output"))


class Analysis:
    """Every findings table for the datasets of a row set."""

    def __init__(self, rs: RowSet, language: str = "en", settings: Settings = DEFAULT,
                 approximate: bool = False, corrections: DataFrame | None = None):
        self.tp = TableProfile(rs, settings, corrections=corrections)
        self.qc = QualityChecks(self.tp, settings, approximate)
        self.ex = Exploration(self.tp, settings)
        self.ins = Insights(self.qc, self.ex, language, settings)
        self.language = language

    @property
    def summary(self) -> DataFrame:
        return self.tp.summary

    @property
    def profile(self) -> DataFrame:
        return self.tp.profile

    @property
    def issues(self) -> DataFrame:
        return self.qc.issues

    @property
    def quality_summary(self) -> DataFrame:
        return self.qc.quality_summary

    @property
    def plan(self) -> DataFrame:
        return self.ex.plan

    @property
    def insights(self) -> DataFrame:
        return self.ins.insights

    def reports(self, names: DataFrame | None = None, model_text: DataFrame | None = None) -> DataFrame:
        return build_reports(self.ins, names, model_text)

    @cached_property
    def stage_account(self) -> DataFrame:
        """dataset_id, stage, agent, status, output: what each stage produced."""
        s = self.tp.summary.select("dataset_id", "rows", "columns")
        prof = self.tp.profile.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("profiled"))
        q = self.qc.quality_summary.select("dataset_id", "quality_issues", "high_severity")
        p = self.ex.plan.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("steps"))
        i = self.ins.insights.groupBy("dataset_id").agg(F.count_if(F.col("position") > 0).alias("insights"))
        j = (s.join(prof, "dataset_id", "left").join(q, "dataset_id", "left").join(p, "dataset_id", "left")
             .join(i, "dataset_id", "left").na.fill(0, ["profiled", "steps", "insights"]))
        stages = F.array(
            _stage(1, "loader", F.format_string("%d rows x %d columns loaded", "rows", "columns")),
            _stage(2, "profiler", F.format_string("%d columns profiled", "profiled")),
            _stage(3, "quality", F.format_string("%d issues, %d high", "quality_issues", "high_severity")),
            _stage(4, "eda", F.format_string("%d analyses recommended", "steps")),
            _stage(5, "insight", F.format_string("%d insights (local rules)", "insights")),
            _stage(6, "report", F.lit("markdown and html report built")),
        )
        return j.select("dataset_id", F.inline(stages)).select(
            "dataset_id", "stage", "agent", F.lit("completed").alias("status"), "output")

    def write(self, folder: str, names: DataFrame | None = None) -> dict[str, str]:
        """Write every findings table as Parquet under ``folder``; returns the paths."""
        tables = {
            "summary": self.summary,
            "profile": self.profile,
            "issues": self.issues,
            "quality_summary": self.quality_summary,
            "plan": self.plan,
            "insights": self.insights,
            "reports": self.reports(names),
            "stage_account": self.stage_account,
        }
        out = {}
        for name, df in tables.items():
            path = f"{folder}/{name}"
            df.write.mode("errorifexists").parquet(path)
            out[name] = path
        return out

    def unpersist(self) -> None:
        self.tp.unpersist()


def analyze_table(df: DataFrame, name: str, order_col: str = ORD, **kw) -> Analysis:
    """Analysis of a single typed table named ``name``."""
    return Analysis(from_dataframe(df, name, order_col), **kw)


def analyze_tables(tables: dict[str, DataFrame], order_col: str = ORD, **kw) -> Analysis:
    """One analysis of many typed tables, each under its name; every table is scanned by the same job."""
    return Analysis(union_row_sets(*(from_dataframe(df, name, order_col) for name, df in tables.items())), **kw)


def analyze_catalog(dataset_rows: DataFrame, registry: DataFrame, **kw) -> Analysis:
    """Analysis of every stored dataset (newest row per row index, registry columns)."""
    return Analysis(from_stored(dataset_rows, registry), **kw)
