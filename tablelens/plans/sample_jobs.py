"""Jobs that turn findings into instruction samples, model prompts and stored analysis rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import prompts
from tablelens.operators.retrieval import RetrievalIndex
from tablelens.plans import table_jobs
from tablelens.plans.catalog_jobs import catalog_analysis
from tablelens.plans.retrieval_jobs import corpus
from tablelens.session import new_work_dir
from tablelens.sources.sinks import write_jsonl_folder, write_lines
from tablelens.sources.tables import load


def _names(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "datasets").select(F.col("id").alias("dataset_id"), F.col("filename").alias("name"))


def sft_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The five instruction samples of the customer table."""
    a = table_jobs.analysis(spark, folder)
    names = spark.createDataFrame([(table_jobs.TABLE, table_jobs.TABLE)], "dataset_id string, name string")
    return prompts.sft_samples(a, names).drop("dataset_id")


def insight_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """The model prompt that asks for insights on the customer table, without raw rows."""
    return prompts.insight_prompts(table_jobs.analysis(spark, folder)).drop("dataset_id")


def qa_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """One model prompt per question with its dataset's findings and knowledge hits."""
    q = load(spark, folder, "questions")
    ix = RetrievalIndex(corpus(spark, folder))
    return prompts.qa_prompts(q, catalog_analysis(spark, folder), ix.search(q), ix.chunks)


def sql_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Per question and column: type, first values and semantic type, plus the SQL prompt."""
    q = load(spark, folder, "questions")
    return prompts.sql_prompt_rows(q, catalog_analysis(spark, folder), load(spark, folder, "datasets"))


def export_training_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five samples of every stored dataset as JSON Lines; return the lines read back."""
    s = prompts.sft_samples(catalog_analysis(spark, folder), _names(spark, folder))
    out = new_work_dir(spark, "training-samples")
    write_lines(s, "line", out)
    back = spark.read.text(out)
    return back.select(F.get_json_object("value", "$.metadata.dataset_name").alias("dataset_name"),
                       F.get_json_object("value", "$.metadata.task_type").alias("task_type"),
                       F.col("value").alias("line"))


def snapshot_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append one analysis row per stored dataset: findings as JSON text plus both reports."""
    row = prompts.analysis_records(catalog_analysis(spark, folder), _names(spark, folder))
    out = new_work_dir(spark, "analysis-snapshots")
    row.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def write_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Export the questions as JSON Lines and read them back."""
    q = load(spark, folder, "questions")
    return write_jsonl_folder(q, new_work_dir(spark, "questions-jsonl"))
