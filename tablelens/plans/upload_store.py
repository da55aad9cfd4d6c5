"""Uploads kept from run to run: a registry, stored rows, analyses and rejected files that only grow.

Every run writes its part of each table into a folder of its own and then one commit record that
names it. Readers see committed parts only, so a run that breaks off leaves nothing behind, and can
simply be started again. Files that a committed run has seen are known by path and content digest
and are not parsed again; a changed file is, but only tables that are not registered yet are added.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablelens.operators.prompts import analysis_records
from tablelens.operators.rowsets import from_stored
from tablelens.plans.ingest import TABLE_KEYS, Uploads, table_id
from tablelens.plans.workflow import Analysis


def _without(new: DataFrame, known: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows of `new` whose keys, nulls included, are not in `known`."""
    if known is None:
        return new
    old = known.select(*(F.col(k).alias(f"_{k}") for k in keys)).distinct()
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    return new.join(old, same, "left_anti")


class UploadStore:
    """The tables under ``folder``: ``registry``, ``stored_rows``, ``analyses``, ``rejected`` and ``files``.

    Runs on one store must not overlap. Nothing is ever changed or deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _parts(self) -> list[str]:
        """Folder names of the committed runs, in their order: one record per run."""
        try:
            commits = self.spark.read.schema("run int, part string").parquet(f"{self.folder}/commits")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [r.part for r in commits.orderBy("run").collect()]

    def table(self, name: str) -> DataFrame | None:
        """All committed rows of a table; None before the first run."""
        parts = self._parts()
        return self.spark.read.parquet(*(f"{self.folder}/{name}/{p}" for p in parts)) if parts else None

    def load(self, files: DataFrame) -> int:
        """Add the accepted tables of ``files`` (path, content) that are not registered yet; returns the run's number."""
        run, part = len(self._parts()) + 1, uuid.uuid4().hex

        def write(table: DataFrame, name: str) -> DataFrame:
            path = f"{self.folder}/{name}/{part}"
            table.write.parquet(path)
            return self.spark.read.parquet(path)

        found = files.select("path", F.sha2("content", 256).alias("digest"), "content")
        unseen = _without(found, self.table("files"), ["path", "digest"])
        uploads = Uploads(unseen)
        registry = _without(uploads.registry_rows(), self.table("registry"), TABLE_KEYS)
        registry = write(registry.select(table_id().alias("id"), F.lit(run).alias("run"), "*", F.current_timestamp().alias("created_at")),
                         "registry")
        rows = uploads.json_rows().select(table_id().alias("dataset_id"), "row_index", "row_data")
        rows = write(rows.join(registry.select(F.col("id").alias("dataset_id")), "dataset_id", "left_semi"), "stored_rows")
        write(uploads.statuses.where("status = 'rejected'").select(F.lit(run).alias("run"), "path", "sheet", "error"), "rejected")
        analysis = Analysis(from_stored(rows.withColumn("id", F.col("row_index")), registry.select("id", "columns")))
        write(analysis_records(analysis, registry.select(F.col("id").alias("dataset_id"), F.col("filename").alias("name"))), "analyses")
        analysis.unpersist()
        write(unseen.select("path", "digest"), "files")
        self.spark.createDataFrame([(run, part)], "run int, part string").coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return run
