"""Jobs that act on what the analysis of stored datasets found, each ``(spark, folder)`` to a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import followup
from tablelens.operators.erasure import without_owner
from tablelens.plans.catalog_jobs import catalog_analysis
from tablelens.session import new_work_dir
from tablelens.sources.stored import latest_stored_rows
from tablelens.sources.tables import load


def rows_behind_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows behind every issue on missing values, outliers and repeated rows, for the owner to inspect."""
    found = followup.rows_behind_issues(catalog_analysis(spark, folder).qc)
    return found.select("dataset_id", "issue_type", "column", F.col("row").alias("row_index"), "severity", "value")


def clean_stored_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored dataset without useless columns and with gaps filled.

    Writes the cleaned rows, and beside them which columns were left out and which were filled with what.
    """
    plan = followup.cleaning_plan(catalog_analysis(spark, folder).qc)
    out = new_work_dir(spark, "cleaned-datasets")
    plan.where("not keep").select("dataset_id", "column").write.parquet(f"{out}/left_out")
    plan.where("filled > 0").select("dataset_id", "column", "fill", "filled").write.parquet(f"{out}/filled")
    followup.cleaned_rows(latest_stored_rows(load(spark, folder, "dataset_rows")), plan).write.parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def catalog_target_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each column of every stored dataset separates the classes of its target."""
    return followup.target_drivers(catalog_analysis(spark, folder).tp)


def catalog_target_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Target rate or classes per value of the first three category columns of every stored dataset."""
    a = catalog_analysis(spark, folder)
    columns = followup.named_once(a.profile)
    first = columns.where("smart_type = 'target_variable'").groupBy("dataset_id").agg(F.min("col_pos").alias("target_pos"))
    leading = (columns.where("smart_type = 'categorical_feature'").groupBy("dataset_id")
               .agg(F.slice(F.sort_array(F.collect_list("col_pos")), 1, 3).alias("cats")).select("dataset_id", F.explode("cats").alias("cat_pos")))
    names = columns.select("dataset_id", "col_pos", "column")
    return (a.ex.target_by_category(leading.join(first, "dataset_id"))
            .join(names.toDF("dataset_id", "cat_pos", "category_column"), ["dataset_id", "cat_pos"])
            .join(names.toDF("dataset_id", "target_pos", "target_column"), ["dataset_id", "target_pos"])
            .select("dataset_id", "category_column", "category", "target_column", "target_class", "count", "target_rate"))


def erase_owner(spark: SparkSession, folder: str, owner: str | None = None) -> DataFrame:
    """Write all tables without one owner (unless named, the one with the most datasets) and count what went."""
    tables = {name: load(spark, folder, name) for name in ("datasets", "dataset_rows", "analysis_reports", "questions", "model_replies")}
    if owner is None:
        most = (tables["datasets"].where("owner_id is not null").groupBy("owner_id").count()
                .orderBy(F.desc("count"), "owner_id").first())
        owner = most["owner_id"] if most else ""
    out = new_work_dir(spark, "without-owner")
    counts = []
    for name, marked in without_owner(tables, owner).items():
        marked.where("not _hit").drop("_hit").write.parquet(f"{out}/{name}")
        left = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows_left"))
        before = tables[name].agg(F.count(F.lit(1)).alias("rows_before"))
        counts.append(before.join(left).select(F.lit(name).alias("table"), "rows_before",
                                               (F.col("rows_before") - F.col("rows_left")).alias("rows_erased"), "rows_left"))
    return reduce(DataFrame.unionByName, counts)
