"""Stored rows of every dataset cut into pages that can be opened one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablelens.operators.numbering import number_rows

#: Most rows that one request may ask for.
MOST_ROWS = 1_000


def write_pages(rows: DataFrame, registry: DataFrame, folder: str) -> DataFrame:
    """Number the rows of each registered dataset by row index, then id, and write them in that order.

    Returns ``owner_id, dataset_id, position, row_index, id, row_data``. Files hold a stretch of a
    few datasets each, so that a page is found by the files' statistics, and the largest dataset is
    spread over many. Rows of unregistered datasets are left out.
    """
    owned = rows.join(registry.select(F.col("id").alias("dataset_id"), "owner_id"), "dataset_id")
    numbered = number_rows(owned.select("owner_id", "dataset_id", "row_index", "id", "row_data"), ["dataset_id"],
                           [F.col("row_index"), F.col("id")])
    (numbered.drop("position_of").repartitionByRange("dataset_id", "position").sortWithinPartitions("dataset_id", "position")
     .write.parquet(folder))
    return rows.sparkSession.read.parquet(folder)


def page_overview(pages: DataFrame, page_size: int) -> DataFrame:
    """``owner_id, dataset_id, page, rows, first_row_index, last_row_index``, pages counted from 0."""
    page = F.expr(f"position div {page_size}").alias("page")
    return pages.groupBy("owner_id", "dataset_id", page).agg(
        F.count(F.lit(1)).alias("rows"), F.min_by("row_index", "position").alias("first_row_index"),
        F.max_by("row_index", "position").alias("last_row_index"))


def open_page(spark: SparkSession, folder: str, dataset_id: str, owner_id: str, offset: int = 0, limit: int = 100) -> DataFrame:
    """``limit`` rows of a dataset from ``offset`` on, in order; none if it belongs to someone else."""
    if offset < 0 or not 1 <= limit <= MOST_ROWS:
        raise ValueError(f"offset must not be negative, and limit must be 1 to {MOST_ROWS}")
    wanted = (F.col("dataset_id") == dataset_id) & F.col("position").between(offset, offset + limit - 1) & (F.col("owner_id") == owner_id)
    return spark.read.parquet(folder).where(wanted).orderBy("position")
