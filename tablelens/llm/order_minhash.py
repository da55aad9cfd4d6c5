"""Order MinHash fingerprints, whose likeness follows edit distance.

Every word pair of a text is numbered by its occurrence, so that repeats count. Each of several
hash functions picks the pairs with the smallest values; these are put back into text order and
hashed together. Two texts agree in such a slot only if they share the pairs and their order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelens.llm.words import as_bytes, mix, window_hashes, word_hashes
from tablelens.session import materialize

_U = np.uint64
#: Slots of a fingerprint.
SLOTS = 64
#: Words in a k-mer.
WORDS = 2
#: K-mers chosen per slot.
CHOSEN = 2
_FACTORS = mix(np.arange(1, SLOTS + 1, dtype=np.uint64)) | _U(1)
#: K-mers that are hashed for all slots at once.
AT_ONCE = 8192


def _occurrence_numbers(values: np.ndarray) -> np.ndarray:
    """How often each value has come before its place."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    numbers = np.empty(len(values), np.int64)
    numbers[order] = np.arange(len(values)) - np.repeat(first, np.diff(np.r_[first, len(values)]))
    return numbers


@lru_cache(2)  # the next document's fingerprint is wanted again as its own
def fingerprint(text: str | None) -> np.ndarray:
    """SLOTS numbers of 16 bits. Null counts as empty; a text of one word is hashed by that word."""
    words = word_hashes(as_bytes(text))
    if not len(words):
        return np.zeros(SLOTS, np.uint16)
    grams = window_hashes(words, min(WORDS, len(words)))
    grams = mix(grams + _occurrence_numbers(grams).astype(np.uint64) * _U(0x9E3779B97F4A7C15))
    best = np.full((SLOTS, 0), 0, np.uint64)
    places = np.full((SLOTS, 0), 0, np.int64)
    slots = np.arange(SLOTS)
    for at in range(0, len(grams), AT_ONCE):
        block = grams[at:at + AT_ONCE] * _FACTORS[:, None]
        for _ in range(min(CHOSEN, block.shape[1])):
            place = block.argmin(axis=1)
            best = np.c_[best, block[slots, place]]
            places = np.c_[places, place + at]
            block[slots, place] = _U(2**64 - 1)
        keep = np.argsort(best, axis=1, kind="stable")[:, :CHOSEN]
        best, places = np.take_along_axis(best, keep, 1), np.take_along_axis(places, keep, 1)
    chosen = grams[np.sort(places, axis=1)]
    tuples = np.zeros(SLOTS, np.uint64)
    for i in range(chosen.shape[1]):
        tuples = mix(tuples * _U(31) + chosen[:, i])
    return (tuples >> _U(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of slots in which two fingerprints agree."""
    return float((a == b).mean())


def _compared(doc_id: object, text: str, next_text: str) -> tuple:
    """The result row of one document, given the document after it."""
    cut = len(text) // 4
    edited = text[:len(text) - cut] + next_text[:cut]
    changed, own, following = fingerprint(edited), fingerprint(text), fingerprint(next_text)
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), own.tobytes().hex(),
            changed.tobytes().hex(), likeness(own, changed), likeness(own, following))


_RESULT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_NAMES = [c.split()[0] for c in _RESULT.split(", ")]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def edit_sensitivity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and measure how it answers to an edit and to another text.

    The edited text has its last quarter replaced by the start of the next document's text, by
    ascending id; the last document is followed by the first. Returns the id, the length in code
    points, both fingerprints, the edited text's digest and how alike the document's fingerprint is
    to that of the edited text and of the next document. Null texts count as empty, rows with equal
    ids follow each other by text, other columns are ignored. A single row is its own successor.
    """
    result = f"id {docs.schema[id_col].dataType.simpleString()}, {_RESULT}"
    walked = f"{result}, part int, first_text string, text string"
    result_schema, walked_schema = (to_arrow_schema(StructType.fromDDL(s)) for s in (result, walked))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each row with the next; the partition's last row waits, with the texts at both its ends."""
        first = held = None
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if held is None:
                    first = text
                else:
                    out.append((*_compared(*held, text), None, None, None))
                held = doc_id, text
            yield _batch(out, walked_schema)
        if held is not None:
            yield _batch([(held[0], *[None] * len(_NAMES), TaskContext.get().partitionId(), first, held[1])], walked_schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([_compared(*row.values()) for row in batch.to_pylist()], result_schema)

    done = materialize(rows.mapInArrow(walk, walked))
    # One row per partition: its last document, followed by the first one of the next partition.
    order = Window.orderBy("part")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edges = done.where("part is not null").select(
        "id", "text", F.coalesce(F.lead("first_text").over(order), F.first("first_text").over(everything)).alias("next_text"))
    compared = done.where("part is null").select("id", *_NAMES).union(edges.mapInArrow(finish, result))
    return compared.withColumnRenamed("id", id_col)
