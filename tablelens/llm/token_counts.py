"""Tokens of each part of a document, from one encoding of the whole document.

Counting parts by encoding them one by one gives other totals than the document has, since tokens
can reach across a boundary. Here the document is encoded once. The bytes that each token covers
are then matched with the spans of the parts, and a token that crosses a boundary goes to one part
by a fixed rule, so that the parts always add up to the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tablelens.llm.batches import few_rows
from tablelens.llm.byte_bpe import byte_bpe

#: Who gets a token that crosses a boundary: the part with its first byte, the part with its last
#: byte, or the part with most of its bytes, the earlier one of two that have the same.
RULES = ("first", "last", "most")


def attribute(token_lengths: np.ndarray, part_lengths: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per part; both lengths are in bytes and have the same sum. Empty parts get none."""
    ends = np.cumsum(token_lengths)
    starts = ends - token_lengths
    part_ends = np.cumsum(part_lengths)
    first = np.searchsorted(part_ends, starts, "right")
    last = np.searchsorted(part_ends, ends - 1, "right")
    owner = last if rule == "last" else first
    if rule == "most":
        owner = owner.copy()
        for t in np.flatnonzero(first != last):
            parts = np.arange(first[t], last[t] + 1)
            covered = np.minimum(part_ends[parts], ends[t]) - np.maximum(part_ends[parts] - part_lengths[parts], starts[t])
            owner[t] = parts[np.argmax(covered)]
    return np.bincount(owner, minlength=len(part_lengths))


def part_token_counts(docs: DataFrame, parts: Column, rank_file: str, rule: str = "most", id_col: str = "doc_id") -> DataFrame:
    """`(id_col, part, start, n_bytes, n_tokens, doc_tokens)` per part of each document.

    `parts` is an array of strings that make up the document when put together: its fields, or its
    sections. `part` counts from 0 and `start` is the part's first byte. A null part counts as
    empty; a null or empty array gives no row, nor does an empty table. Repeated rows stay and
    other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks = Path(rank_file).read_bytes()
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks)
        token_bytes = np.zeros(max(bpe.tokens) + 1, np.int64)
        token_bytes[list(bpe.tokens)] = list(map(len, bpe.tokens.values()))
        for batch in few_rows(batches):
            rows, columns = [], []
            documents = [[p or "" for p in value.as_py() or []] for value in batch.column(1)]
            for row, (texts, ids) in enumerate(zip(documents, bpe.encode(["".join(d) for d in documents]))):
                if not texts:
                    continue
                sizes = np.array([len(t.encode("utf-8", "replace")) for t in texts], np.int64)
                tokens = attribute(token_bytes[ids], sizes, rule)
                rows += [row] * len(texts)
                columns.append(np.stack([np.arange(len(texts)), np.cumsum(sizes) - sizes, sizes, tokens,
                                         np.full(len(texts), len(ids))]))
            together = np.concatenate(columns, axis=1) if columns else np.zeros((5, 0), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, together)],
                ["id", "part", "start", "n_bytes", "n_tokens", "doc_tokens"])

    return docs.select(F.col(id_col), parts.alias("parts")).mapInArrow(
        count, f"id {id_type}, part long, start long, n_bytes long, n_tokens long, doc_tokens long"
    ).withColumnRenamed("id", id_col)
