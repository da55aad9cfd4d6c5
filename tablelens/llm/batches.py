"""Work on Arrow batches a few rows at a time, so that a task's memory follows the texts, not Spark's batch size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, rows):
            yield whole.slice(at, rows)
