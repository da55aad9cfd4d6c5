"""Erasing one owner from all tables of the service, in new copies of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _listed(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``df`` with ``_hit``: whether ``column`` is one of the ids (a table of one column)."""
    marked = ids.toDF(column).where(F.col(column).isNotNull()).distinct().withColumn("_hit", F.lit(True))
    return df.join(marked, column, "left").select(*df.columns, F.coalesce("_hit", F.lit(False)).alias("_hit"))


def without_owner(tables: dict[str, DataFrame], owner: str) -> dict[str, DataFrame]:
    """Each table with ``_hit``, true for rows that belong to the owner.

    Theirs are their datasets, the rows, reports and questions of those, what else names them as
    owner or asker, and the model's replies to those questions.
    """
    def names(column: str) -> Column:
        return F.coalesce(F.col(column) == owner, F.lit(False))

    datasets = tables["datasets"].withColumn("_hit", names("owner_id"))
    ids = datasets.where("_hit").select("id")
    reports = _listed(tables["analysis_reports"], "dataset_id", ids)
    questions = _listed(tables["questions"], "dataset_id", ids)
    questions = questions.withColumn("_hit", F.col("_hit") | names("asked_by"))
    return {
        "datasets": datasets,
        "dataset_rows": _listed(tables["dataset_rows"], "dataset_id", ids),
        "analysis_reports": reports.withColumn("_hit", F.col("_hit") | names("owner_id")),
        "questions": questions,
        "model_replies": _listed(tables["model_replies"], "question_id", questions.where("_hit").select("question_id")),
    }
