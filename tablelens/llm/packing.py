"""Pack tokenised documents into sequences of fixed length with little padding.

Documents longer than a sequence are cut; full pieces fill a sequence each. The other pieces are
dealt at random into groups, and each group is packed by itself, longest piece first, each into
the first sequence with room. A tournament tree over the sequences' free room finds it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tablelens.llm.batches import few_rows
from tablelens.llm.word_tokens import word_encoder
from tablelens.session import materialize

#: Pieces that are packed together, on average. The last sequence of a group is the only one with much room.
GROUP_PIECES = 10_000


def first_fit(lengths: list[int], room: int) -> tuple[list[int], list[int]]:
    """Bin number and offset for each length in turn: always the first bin that has room for it."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free = [room] * (2 * leaves)  # free[i] is the larger of free[2i] and free[2i + 1]; bins are the leaves
    bins, offsets = [], []
    for length in lengths:
        i = 1
        while i < leaves:
            i *= 2
            if free[i] < length:
                i += 1
        bins.append(i - leaves)
        offsets.append(room - free[i])
        free[i] -= length
        while i > 1:
            i //= 2
            free[i] = max(free[2 * i], free[2 * i + 1])
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer_file: str, room: int, id_col: str, text_col: str, end_id: int,
                 remembered: int) -> DataFrame:
    """`(id, start, length, ids_crc32, doc_tokens)` per piece of at most `room` ids; `end_id` closes each document."""
    definition = Path(tokenizer_file).read_bytes()
    id_type = docs.schema[id_col].dataType.simpleString()
    closing = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition, remembered)
        for batch in few_rows(batches, 500):
            rows, pieces = [], []
            for row, ids in enumerate(encoder.encode(batch.column(1))):
                ids += closing
                for start in range(0, len(ids), 4 * room):
                    part = ids[start:start + 4 * room]
                    rows.append(row)
                    pieces.append((start // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            columns = [pa.array(c, pa.int64()) for c in zip(*pieces)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns],
                                             ["id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        cut, f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long")


def packed_sequences(docs: DataFrame, tokenizer_file: str, room: int = 2048, id_col: str = "doc_id",
                     text_col: str = "text", end_id: int = 1, remembered: int = 100_000) -> DataFrame:
    """Where each piece of each document lies: `(id_col, start, length, ids_crc32, doc_tokens, sequence_id, offset)`.

    `start` counts the document's ids before the piece, `offset` the sequence's. Null and empty
    texts give one piece that holds `end_id` alone; repeated rows are packed each for itself; other
    columns are ignored and an empty table gives an empty result. Workers keep `remembered` words in
    memory to save time; the result does not depend on it.
    """
    pieces = token_pieces(docs, tokenizer_file, room, id_col, text_col, end_id, remembered)
    pieces = materialize(pieces.withColumn("row", F.monotonically_increasing_id()))
    groups = pieces.where(F.col("length") < room).count() // GROUP_PIECES + 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "row"], ascending=[False, True], ignore_index=True)
        bins, group["offset"] = first_fit(group["length"].tolist(), room)
        # A sequence is known by the first piece in it.
        group["sequence_id"] = group["row"].groupby(pd.Series(bins)).transform("first")
        return group.drop(columns="part")

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", offset long, sequence_id long"
    part = F.pmod(F.xxhash64("row"), F.lit(groups))
    packed = pieces.where(F.col("length") < room).withColumn("part", part).groupBy("part").applyInPandas(pack, schema)
    full = pieces.where(F.col("length") == room).withColumn("offset", F.lit(0).cast("long")).withColumn("sequence_id", F.col("row"))
    return packed.unionByName(full).select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
                                           "sequence_id", "offset")
