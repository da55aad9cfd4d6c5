"""Streaming jobs run to completion over a folder of tables (``availableNow`` trigger).

Run again with the same work folder and they resume from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.plans.retrieval_jobs import index
from tablelens.session import new_work_dir
from tablelens.streaming import jobs
from tablelens.streaming.common import read_batches, read_latest_version, table_stream


def stored_row_count_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Per-dataset stored-row counts kept by a restartable stream over dataset_rows."""
    work = work or new_work_dir(spark, "row-count-stream")
    jobs.stored_row_counts(spark, table_stream(spark, folder, "dataset_rows"), work).awaitTermination()
    return read_latest_version(spark, f"{work}/counts")


def reply_screening_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """A verdict for every model reply, from a restartable stream."""
    work = work or new_work_dir(spark, "reply-stream")
    jobs.screen_replies(spark, table_stream(spark, folder, "model_replies"), work).awaitTermination()
    out = read_batches(spark, f"{work}/verdicts",
                       "reply_id bigint, question_id bigint, sql string, verdict string, reason string, batch_id int")
    return out.dropDuplicates(["reply_id"]).select("reply_id", "question_id", "sql", "verdict", "reason")


def question_retrieval_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Knowledge hits for every question, from a restartable stream and a persisted index."""
    work = work or new_work_dir(spark, "question-stream")
    ix = index(spark, folder).persist_to(f"{work}/index")
    jobs.retrieve_questions(spark, table_stream(spark, folder, "questions"), ix, work).awaitTermination()
    out = read_batches(spark, f"{work}/hits",
                       "question_id bigint, rank int, source string, chunk_no int, title string, score double, batch_id int")
    return out.select("question_id", "rank", "source", "chunk_no", "title", "score")


def ingest_uploads_incremental(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Ingest upload files as they arrive; one status per file or sheet."""
    work = work or new_work_dir(spark, "upload-stream")
    jobs.ingest_files(spark, table_stream(spark, folder, "upload_files"), work).awaitTermination()
    out = read_batches(spark, f"{work}/status",
                       "path string, sheet string, status string, error string, rows bigint, columns int, batch_id int")
    return out.select("path", "sheet", "status", "error", "rows", "columns")
