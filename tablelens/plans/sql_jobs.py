"""Jobs over model replies: extract SQL, screen it, summarise refusals and run it read-only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators import tablequery
from tablelens.session import new_work_dir
from tablelens.sources.tables import load, nan_to_null, table_path


def replies(spark: SparkSession, folder: str) -> DataFrame:
    """The stored model replies table."""
    return load(spark, folder, "model_replies")


def extract_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL statement pulled out of every model reply."""
    return tablequery.extracted(replies(spark, folder))


def screen_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Every extracted statement labelled allowed or refused with the first failing rule."""
    return tablequery.screened(replies(spark, folder)).select("reply_id", "sql", "verdict", "reason")


def sql_refusal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Replies and share per refusal reason ('allowed' for runnable ones)."""
    return tablequery.refusal_summary(tablequery.screened(replies(spark, folder)))


def table_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run every allowed statement read-only on the customer table; status, rows and truncation."""
    return tablequery.table_query(spark, replies(spark, folder), table_path(folder, "subscribers"))


def table_query_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows of every allowed model-written query on the customer table; failures are written beside them."""
    rows, failures = tablequery.statement_rows(spark, replies(spark, folder), nan_to_null(load(spark, folder, "subscribers")))
    failures.write.parquet(new_work_dir(spark, "failed-statements"))
    return rows
