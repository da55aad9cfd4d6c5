"""Shared pieces of the streaming jobs.

Every job writes each micro-batch into its own ``batch_id=<n>/attempt=<id>`` folder and
never deletes anything. A batch replayed after a failure or restart keeps its batch id
and writes a new attempt; readers keep only the latest attempt of each batch, so a
replay never counts twice. The checkpoint remembers which files were consumed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the table ``<name>.parquet`` of a folder of tables: one file, or a folder of part files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    # A stream takes a plain path for a folder and fails on a file; a pattern may match either.
    return dir_stream(spark, f"{path[:-1]}[t]", spark.read.parquet(path).schema, max_files)


def dir_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in the folder ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def attempt_id() -> str:
    """A sortable, unique name for one write attempt."""
    import time
    import uuid
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def batch_writer(out: str, build: Callable[[DataFrame, int], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing ``build(batch, id)`` to ``out/batch_id=<id>/attempt=<new>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch, batch_id).write.parquet(f"{out}/batch_id={batch_id}/attempt={attempt_id()}")
    return write


def write_version(df: DataFrame, path: str) -> None:
    """Add a new version of a small table under ``path``; readers see the newest one."""
    df.write.parquet(f"{path}/version={attempt_id()}")


def read_latest_version(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    newest = df.agg(F.max("version").alias("version"))
    return df.join(F.broadcast(newest), "version").drop("version")


def run_until_done(query: StreamingQuery) -> None:
    query.awaitTermination()


def start(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All batch outputs written so far, latest attempt of each batch (empty with ``schema`` before any)."""
    from pyspark.errors import AnalysisException
    try:
        df = spark.read.parquet(out)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    latest = df.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return df.join(F.broadcast(latest), ["batch_id", "attempt"]).drop("attempt")
