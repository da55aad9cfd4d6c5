"""Stored datasets: rows kept as JSON text under a dataset id, plus a registry.

A stored row may be written again under a newer ``id`` for the same
``(dataset_id, row_index)``, and some rows are replayed exactly. The current
table of a dataset is the newest row per row index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_stored_rows(rows: DataFrame) -> DataFrame:
    """One current row per (dataset_id, row_index): the greatest id, plus its version count.

    Rows are dealt out in ranges of (dataset_id, row_index): a huge dataset spreads over
    many tasks, and a small one stays together, so that later counts per dataset are
    nearly complete before they are exchanged.
    """
    return (
        rows.repartitionByRange("dataset_id", "row_index").groupBy("dataset_id", "row_index")
        .agg(
            F.max("id").alias("id"),
            F.max_by("row_data", "id").alias("row_data"),
            F.count_distinct("id").alias("versions"),
        )
        .select("dataset_id", "row_index", "id", "row_data", "versions")
    )


def registry_columns(registry: DataFrame) -> DataFrame:
    """(dataset_id, col_pos, column) for every registry column, 1-based positions."""
    return registry.select(
        F.col("id").alias("dataset_id"),
        F.posexplode("columns").alias("p", "column"),
    ).select("dataset_id", (F.col("p") + 1).cast("int").alias("col_pos"), "column")


def stored_row_count(rows: DataFrame) -> DataFrame:
    """All stored rows per dataset, replays included."""
    return rows.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("stored_row_count"))
