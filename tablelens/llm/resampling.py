"""Importance resampling: choose the documents of a corpus that look most like a target set.

Features are words and pairs of neighbouring words, hashed into buckets. A bucket gains by how much
more often it occurs in the target than in the corpus. A document's weight is the average gain of
its features; a weight plus random noise of the Gumbel distribution is drawn from the top, which
samples without replacement in proportion to the weights.

Line breaks separate words, so lines can be counted apart. Each distinct line of the corpus is read
once and its features count as often as the line occurs. Only the pairs that reach over a line
break are taken from the documents themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tablelens.llm.batches import few_rows
from tablelens.operators.numbering import number_rows
from tablelens.session import materialize

BUCKETS = 10_000
#: Words of a text in UTF-8 whose A-Z are in lower case; all characters beyond ASCII belong to words.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass(frozen=True)
class Line:
    """Buckets of a line's words and word pairs, with its first and last word for the pairs around it."""

    buckets: np.ndarray
    first: bytes
    last: bytes


def read_line(line: bytes) -> Line | None:
    """None for a line without a word."""
    words = _WORD.findall(line.lower())
    if not words:
        return None
    single = [crc32(w) for w in words]
    pairs = [crc32(b" " + b, a) for a, b in zip(single, words[1:])]
    return Line(np.array(single + pairs, np.int64) % BUCKETS, words[0], words[-1])


def joint_buckets(lines: list[Line]) -> list[int]:
    """Buckets of the pairs that reach from each line with words to the next."""
    return [crc32(a.last + b" " + b.first) % BUCKETS for a, b in zip(lines, lines[1:])]


def _ends(line: bytes) -> Line | None:
    """The first and last word alone, without reading the words between."""
    line = line.lower()
    first = _WORD.search(line)
    return first and Line(np.empty(0, np.int64), first.group(), _WORD.search(line[::-1]).group()[::-1])


def _counted(features: Iterator[tuple[np.ndarray, int]]) -> Iterator[pa.RecordBatch]:
    """One row per bucket of a task, whatever the number of texts; `features` are buckets and how often each counts."""
    total = np.zeros(BUCKETS, np.int64)
    for buckets, times in features:
        np.add.at(total, buckets, times)
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often features of the single column of `texts` fall into each bucket; null texts have none."""
    texts = texts.toDF("text").where("text is not null")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("n"))

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def features() -> Iterator[tuple[np.ndarray, int]]:
            for batch in batches:
                for line, times in zip(batch.column(0), batch.column(1).to_pylist()):
                    if found := read_line(line.as_py().encode("utf-8", "replace")):
                        yield found.buckets, times
        yield from _counted(features())

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def features() -> Iterator[tuple[np.ndarray, int]]:
            for batch in batches:
                for text in batch.column(0):
                    ends = [e for line in text.as_py().encode("utf-8", "replace").split(b"\n") if (e := _ends(line))]
                    yield np.array(joint_buckets(ends), np.int64), 1
        yield from _counted(features())

    schema = "bucket long, n long"
    both = lines.mapInArrow(within, schema).union(texts.mapInArrow(across, schema))
    found = both.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # at most BUCKETS rows
    total = np.zeros(BUCKETS, np.int64)
    total[found["bucket"].to_numpy(np.int64)] = found["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed share in the target to that in the corpus."""
    up = (target + 1.0) * (float(corpus.sum()) + BUCKETS)
    down = (corpus + 1.0) * (float(target.sum()) + BUCKETS)
    return np.floor(1000 * np.log(up / down)).astype(np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """`(id, n_features, weight)` per row; the lines that texts of a batch share are read once."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            known: dict[bytes, tuple[int, Line] | None] = {}
            sizes, weights = [], []
            for text in batch.column(1):
                lines = (text.as_py() or "").encode("utf-8", "replace").split(b"\n")
                for line in lines:
                    if line not in known:
                        found = read_line(line)
                        known[line] = found and (int(gains[found.buckets].sum()), found)
                read = [known[line] for line in lines if known[line]]
                joints = joint_buckets([line for _, line in read])
                n = sum(len(line.buckets) for _, line in read) + len(joints)
                gain = sum(g for g, _ in read) + int(gains[joints].sum() if joints else 0)
                sizes.append(n)
                weights.append(gain // n if n else 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())],
                                             ["id", "n_features", "weight"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(weigh, f"id {id_type}, n_features long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that seed and key decide; a null key counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draw = F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`(id_col, n_features, weight, score, rank)` per row; `rank` counts the drawn documents from 1, others have none.

    `target` holds the target texts in its column `text_col`. Of the documents with at least
    `least_words` words, `percent` of a hundred are drawn, rounded down: the highest scores, ties
    going to the smaller id. Null texts, and those without a word, have no features and a weight
    of 0. Repeated rows are drawn one by one. An empty table gives an empty result, and an empty
    target draws by how rare a text's features are. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs.select(text_col)), bucket_counts(target.select(text_col)))
    weighed = with_weights(docs, gains, id_col, text_col)
    scored = materialize(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)))
    enough = F.col("n_features") >= 2 * least_words - 1  # n words have n - 1 pairs
    drawn = number_rows(scored.where(enough), [], [F.col("score").desc(), F.col("id")], "place")
    rank = F.when(F.col("place") < F.expr(f"{percent} * place_of div 100"), F.col("place") + 1)
    both = drawn.select(*scored.columns, rank.alias("rank")).union(
        scored.where(~enough).select("*", F.lit(None).cast("long").alias("rank")))
    return both.withColumnRenamed("id", id_col)
