"""Streaming jobs: running stored-row counts, reply screening, question retrieval, upload ingest.

Each job reads its table as a file stream, processes micro-batches with ``foreachBatch``
and keeps its progress in a checkpoint folder, so a stopped job resumes where it left
off and a replayed batch writes a new attempt that readers use instead of the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import tablequery
from tablelens.operators.retrieval import RetrievalIndex
from tablelens.plans.ingest import Uploads
from tablelens.streaming.common import attempt_id, batch_writer, read_batches, start, write_version

DELTA_SCHEMA = "dataset_id string, n bigint, max_id bigint, batch_id int"


class QueryGroup:
    """Several streaming queries fed by one source; ``awaitTermination`` waits for all, then runs ``after``."""

    def __init__(self, queries, after=None):
        self.queries = queries
        self.after = after

    def awaitTermination(self) -> None:
        for q in self.queries:
            q.awaitTermination()
        if self.after is not None:
            self.after()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def stored_row_counts(spark: SparkSession, rows: DataFrame, work: str, available_now: bool = True) -> QueryGroup:
    """Count stored rows per dataset as they arrive, incrementally.

    Three queries share the source. One counts raw rows and the largest id; two keep the
    first occurrence of each (dataset_id, row_index) and of each id with Spark's stateful
    ``dropDuplicates``, so a batch costs work proportional to the batch, not the history.
    Each writes per-dataset deltas under its own checkpoint; ``counts`` is rebuilt from
    the (small) delta tables.
    """
    def per_dataset(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("max_id"))

    q_all = start(rows, batch_writer(f"{work}/all", per_dataset), f"{work}/checkpoint/all", available_now)
    q_keys = start(rows.dropDuplicates(["dataset_id", "row_index"]), batch_writer(f"{work}/keys", per_dataset),
                   f"{work}/checkpoint/keys", available_now)
    q_ids = start(rows.dropDuplicates(["id"]), batch_writer(f"{work}/ids", per_dataset),
                  f"{work}/checkpoint/ids", available_now)

    def refresh() -> None:
        write_version(counts_from_deltas(spark, work), f"{work}/counts")

    return QueryGroup([q_all, q_keys, q_ids], refresh)


def counts_from_deltas(spark: SparkSession, work: str) -> DataFrame:
    """dataset_id, stored_rows, distinct_rows, replayed_rows, max_id from the per-batch deltas."""
    def total(name: str, alias: str) -> DataFrame:
        return read_batches(spark, f"{work}/{name}", DELTA_SCHEMA).groupBy("dataset_id").agg(
            F.sum("n").cast("long").alias(alias), F.max("max_id").alias(f"{alias}_max"))
    j = total("all", "stored_rows").join(total("keys", "distinct_rows"), "dataset_id", "left") \
        .join(total("ids", "distinct_ids"), "dataset_id", "left")
    return j.select(
        "dataset_id", "stored_rows",
        F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"),
        (F.col("stored_rows") - F.coalesce("distinct_ids", F.lit(0))).cast("long").alias("replayed_rows"),
        F.col("stored_rows_max").alias("max_id"))


def screen_replies(spark: SparkSession, replies: DataFrame, work: str, available_now: bool = True):
    """Write one verdict per arriving reply."""
    def build(batch: DataFrame, batch_id: int) -> DataFrame:
        return tablequery.screened(batch)
    return start(replies.dropDuplicates(["reply_id"]), batch_writer(f"{work}/verdicts", build),
                 f"{work}/checkpoint", available_now)


def retrieve_questions(spark: SparkSession, questions: DataFrame, index: RetrievalIndex, work: str,
                       available_now: bool = True):
    """Write the hits of every arriving question once, against a persisted index."""
    def build(batch: DataFrame, batch_id: int) -> DataFrame:
        return index.search(batch)
    # Streaming dropDuplicates keeps the seen ids in checkpointed state, so a question
    # arriving again later (or after a restart) is not answered twice.
    return start(questions.dropDuplicates(["question_id"]), batch_writer(f"{work}/hits", build),
                 f"{work}/checkpoint", available_now)


def ingest_files(spark: SparkSession, files: DataFrame, work: str, available_now: bool = True):
    """Ingest newly arrived upload files; each batch stores, registers and quarantines its own files."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        aid = attempt_id()
        out = f"{work}/batches/batch_id={batch_id}/attempt={aid}"
        Uploads(batch).ingest(out).write.parquet(f"{work}/status/batch_id={batch_id}/attempt={aid}")
    return start(files, handle, f"{work}/checkpoint", available_now)
