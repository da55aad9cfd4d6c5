"""TF-IDF retrieval over a Markdown knowledge base, for a whole table of questions at once.

Chunking happens inside each document row (no shuffle): paragraphs are split with a
Unicode-aware pattern and packed greedily by an ``aggregate`` fold. Chunk postings,
idf and norms are plain grouped aggregations; questions are scored in parts against blocks
of chunks, so that only the best chunks of each question leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.text import WS, collapse_ws, trim_ws
from tablelens.session import materialize
from tablelens.settings import DEFAULT, Settings

TOKEN_PATTERN = r"[A-Za-z0-9_]+|[\x{4E00}-\x{9FFF}]"
PARAGRAPH_BREAK = rf"(?U)\n{WS}*\n"

# Scores are rounded to this many places before they are ranked.
SCORE_DIGITS = 4
SCORE_STEP = 10.0 ** -SCORE_DIGITS

# How many chunks and questions are scored against each other in one task; they bound its memory.
CHUNKS_PER_BLOCK = 25_000
QUESTIONS_PER_PART = 10_000

# Words in at least one of so many chunks are kept as one weight per chunk: adding these up in order is fastest.
FREQUENT = 8


def tokens(text: Column) -> Column:
    """Retrieval tokens of a text: ASCII word runs and single CJK ideographs, lower-cased."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def read_corpus(files: DataFrame, folder: str = "kb/", suffix: str = ".md") -> DataFrame:
    """source, title, text for files directly inside ``folder`` whose name ends in ``suffix``.

    ``files`` has ``path`` and ``content``. The title is the first ``# `` heading, else the
    file stem with ``_`` as spaces and each word capitalised.
    """
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    pattern = "^" + folder.replace(".", r"\.") + r"[^/]+$"
    chosen = files.where(F.col("path").rlike(pattern) & F.col("path").endswith(suffix))
    heading = F.regexp_extract("content", r"(?m)^# (.*)$", 1)
    has_heading = F.col("content").rlike(r"(?m)^# ")
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    fallback = F.initcap(F.replace(stem, F.lit("_"), F.lit(" ")))
    return chosen.select(
        name.alias("source"),
        F.when(has_heading, trim_ws(heading)).otherwise(fallback).alias("title"),
        F.col("content").alias("text"),
    )


def chunk_documents(corpus: DataFrame, budget: int = DEFAULT.chunk_budget) -> DataFrame:
    """source, title, chunk_no, text: paragraphs packed greedily up to ``budget`` characters."""
    paras = F.filter(F.transform(F.split(F.col("text"), PARAGRAPH_BREAK), lambda p: trim_ws(p)), lambda p: p != "")
    docs = corpus.select("source", "title", paras.alias("paras"))
    init = F.struct(F.lit(-1).alias("cid"), F.lit(0).alias("len"), F.array().cast("array<int>").alias("ids"))

    def step(acc, p):
        n = F.length(p)
        new_chunk = (acc["cid"] < 0) | (acc["len"] + n > budget)
        cid = F.when(new_chunk, acc["cid"] + 1).otherwise(acc["cid"])
        ln = F.when(new_chunk, n).otherwise(acc["len"] + n)
        return F.struct(cid.alias("cid"), ln.alias("len"), F.array_append(acc["ids"], cid).alias("ids"))

    folded = docs.select("source", "title", "paras", F.aggregate("paras", init, step)["ids"].alias("ids"))
    zipped = F.arrays_zip(F.col("paras").alias("p"), F.col("ids").alias("c"))
    chunks = F.transform(
        F.sequence(F.lit(0), F.coalesce(F.array_max("ids"), F.lit(-1))),
        lambda c: F.array_join(F.transform(F.filter(zipped, lambda z: z["c"] == c), lambda z: z["p"]), "\n\n"),
    )
    return folded.where(F.size("paras") > 0).select(
        "source", "title", F.posexplode(chunks).alias("chunk_no", "text")
    ).select("source", "title", F.col("chunk_no").cast("int").alias("chunk_no"), "text")


def chunk_tokens(chunks: DataFrame) -> DataFrame:
    """source, chunk_no, token, count."""
    return (chunks.select("source", "chunk_no", F.explode(tokens(F.col("text"))).alias("token"))
            .groupBy("source", "chunk_no", "token").agg(F.count(F.lit(1)).alias("count")))


def idf_table(chunks: DataFrame, counts: DataFrame) -> DataFrame:
    """token, df, idf, n_chunks: smoothed idf over all chunks (token-free ones included)."""
    n = chunks.count()   # one number: the chunk count
    df = counts.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    return df.select("token", "df", (F.log(F.lit(float(n + 1)) / (F.col("df") + 1)) + 1).alias("idf"),
                     F.lit(n).cast("long").alias("n_chunks"))


def chunk_weights(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """source, chunk_no, token, weight, norm."""
    tot = Window.partitionBy("source", "chunk_no")
    w = (counts.join(idf.select("token", "idf"), "token")
         .withColumn("weight", F.col("count") / F.sum("count").over(tot) * F.col("idf")))
    return w.withColumn("norm", F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(tot))) \
        .select("source", "chunk_no", "token", "weight", "norm")


def unique_questions(questions: DataFrame) -> DataFrame:
    """One row per question_id (repeated submissions are exact copies)."""
    return questions.dropDuplicates(["question_id"])


def question_weights(questions: DataFrame, idf: DataFrame) -> DataFrame:
    """question_id, token, weight, norm; unseen tokens weigh with idf 1."""
    toks = (questions.select("question_id", F.explode(tokens(F.col("question"))).alias("token"))
            .groupBy("question_id", "token").agg(F.count(F.lit(1)).alias("count")))
    tot = Window.partitionBy("question_id")
    w = (toks.join(idf.select("token", "idf"), "token", "left")
         .withColumn("weight", F.col("count") / F.sum("count").over(tot) * F.coalesce(F.col("idf"), F.lit(1.0))))
    return w.withColumn("norm", F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(tot))) \
        .select("question_id", "token", "weight", "norm")


def _best(nos: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and rounded scores of the ``k`` best positive ``scores``; of equal rounded ones the smallest number."""
    least = np.partition(scores, -k)[-k] if len(scores) > k else 0.0
    near = np.flatnonzero((scores >= least - SCORE_STEP) & (scores > 0))   # whatever may round to the k-th best
    steps = scores[near] / SCORE_STEP
    rounded = np.rint(steps)
    for i in np.flatnonzero(np.abs(steps - np.floor(steps) - 0.5) < 1e-6):
        rounded[i] = round(round(float(scores[near[i]]), SCORE_DIGITS) / SCORE_STEP)
    first = np.lexsort((nos[near], -rounded))[:k]
    return nos[near[first]], rounded[first] / 10.0 ** SCORE_DIGITS


class _Block:
    """Chunks of one block by the words they hold; words in many of its chunks have a weight for every chunk."""

    def __init__(self, nos: list[np.ndarray], weights: list[np.ndarray]):
        self.every = np.arange(1 + max((int(no[-1]) for no in nos), default=-1))
        self.scores, self.spare = np.zeros(len(self.every)), np.zeros(len(self.every))
        self.lists = [(no, w) if len(no) * FREQUENT < len(self.every) else (None, np.bincount(no, w, len(self.every)))
                      for no, w in zip(nos, weights)]

    def sums(self, words: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chunk numbers, each once, and the products of ``asked`` and the chunks' weights, added up over ``words``."""
        known = [(*self.lists[i], a) for i, a in zip(words, asked)]
        if all(no is not None for no, _, _ in known) and FREQUENT * sum(len(no) for no, _, _ in known) < len(self.every):
            found, place = np.unique(np.concatenate([no for no, _, _ in known]), return_inverse=True)
            return found, np.bincount(place, np.concatenate([w * a for _, w, a in known]))
        self.scores[:] = 0.0
        for no, weight, a in known:
            if no is None:
                self.scores += np.multiply(weight, a, out=self.spare)
            else:
                self.scores[no] += weight * a
        return self.every, self.scores


def _score(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores some questions against one block of chunks, given as one list of chunk numbers and weights per token."""
    def run(asked: pa.Table, postings: pa.Table) -> pa.Table:
        block = _Block(*([x.values.to_numpy() for x in postings[c]] for c in ("no", "weight")))
        terms = asked["terms"].combine_chunks()
        ends = np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False))
        words = pc.fill_null(pc.index_in(terms.flatten().field("token"), postings["token"].combine_chunks()), -1).to_numpy()
        weights = terms.flatten().field("weight").to_numpy()
        questions, nos, found = [], [np.zeros(0, np.int64)], [np.zeros(0)]
        for i, (start, end) in enumerate(zip(np.append(0, ends), ends)):
            known = start + np.flatnonzero(words[start:end] >= 0)
            if len(known):
                best, rounded = _best(*block.sums(words[known], weights[known]), k)
                questions += [i] * len(best)
                nos.append(best)
                found.append(rounded)
        chosen = asked.select(["question_id", "block"]).take(pa.array(questions, pa.int64()))
        return chosen.append_column("no", pa.array(np.concatenate(nos), pa.int32())).append_column("score", pa.array(np.concatenate(found)))
    return run


def retrieve(qw: DataFrame, cw: DataFrame, chunks: DataFrame, k: int = DEFAULT.hits_per_question) -> DataFrame:
    """question_id, rank, source, chunk_no, title, score: the ``k`` most similar chunks.

    A join on tokens would make a row for every question and chunk that share a word. Instead
    questions and chunks are cut into parts of bounded size, and each pair of parts is scored in
    arrays, of which only the ``k`` best chunks per question leave the task.
    """
    key = ["source", "chunk_no"]
    n_blocks = max(1, math.ceil(chunks.count() / CHUNKS_PER_BLOCK))
    in_order = Window.partitionBy("block").orderBy(*key)
    numbered = materialize(cw.select(*key).distinct().withColumn("block", F.pmod(F.xxhash64(*key), F.lit(n_blocks)).cast("int"))
                           .withColumn("no", F.row_number().over(in_order) - 1))
    asked = materialize(qw.groupBy("question_id").agg(F.sort_array(F.collect_list(
        F.struct("token", (F.col("weight") / F.col("norm")).alias("weight")))).alias("terms")))
    n_parts = max(1, math.ceil(asked.count() / QUESTIONS_PER_PART))
    words = asked.select(F.explode("terms.token").alias("token")).distinct()
    postings = (cw.join(words, "token", "left_semi").join(numbered, key).groupBy("block", "token")
                .agg(F.sort_array(F.collect_list(F.struct("no", (F.col("weight") / F.col("norm")).alias("weight")))).alias("p"))
                .select("block", "token", F.col("p.no").alias("no"), F.col("p.weight").alias("weight")))

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = asked.select("question_id", "terms", F.pmod(F.xxhash64("question_id"), F.lit(n_parts)).cast("int").alias("part"),
                        all_of(n_blocks).alias("block"))
    right = postings.select("*", all_of(n_parts).alias("part"))
    best = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(
        _score(k), "question_id bigint, block int, no int, score double")
    w = Window.partitionBy("question_id").orderBy(F.desc("score"), F.asc("source"), F.asc("chunk_no"))
    top = best.join(numbered, ["block", "no"]).withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return materialize(top.join(chunks.select("source", "chunk_no", "title"), key).select(
        "question_id", "rank", "source", "chunk_no", "title", "score"))


def snippet(text: Column, limit: int = DEFAULT.snippet_limit) -> Column:
    """Whitespace-collapsed text, cut to ``limit - 3`` characters plus '...' when longer."""
    s = collapse_ws(text)
    cut = F.concat(F.regexp_replace(F.substring(s, 1, limit - 3), rf"(?U){WS}+$", ""), F.lit("..."))
    return F.when(F.length(s) > limit, cut).otherwise(s)


def retrieval_digest(hits: DataFrame, chunks: DataFrame, questions: DataFrame,
                     settings: Settings = DEFAULT) -> DataFrame:
    """question_id, rank, source, score, snippet; a rank-0 row of nulls for questions without hits."""
    short = materialize(chunks.select("source", "chunk_no", snippet(F.col("text"), settings.snippet_limit).alias("snippet")))
    with_text = hits.join(short, ["source", "chunk_no"]).select("question_id", "rank", "source", "score", "snippet")
    none = unique_questions(questions).select("question_id").join(hits.select("question_id"), "question_id", "left_anti") \
        .select("question_id", F.lit(0).alias("rank"), F.lit(None).cast("string").alias("source"),
                F.lit(None).cast("double").alias("score"), F.lit(None).cast("string").alias("snippet"))
    return with_text.unionByName(none)


class RetrievalIndex:
    """Chunks, postings, idf and norms of a knowledge base, built once and reused."""

    def __init__(self, corpus: DataFrame, settings: Settings = DEFAULT):
        self.s = settings
        self.chunks = materialize(chunk_documents(corpus, settings.chunk_budget))
        self.counts = materialize(chunk_tokens(self.chunks))
        self.idf = idf_table(self.chunks, self.counts)

    @cached_property
    def weights(self) -> DataFrame:
        """source, chunk_no, token, weight, norm of every chunk."""
        return materialize(chunk_weights(self.counts, self.idf))

    def persist_to(self, folder: str) -> "RetrievalIndex":
        """Write chunks, weights and idf under ``folder`` and read them back."""
        spark = self.chunks.sparkSession
        self.chunks.write.mode("errorifexists").parquet(f"{folder}/chunks")
        self.weights.write.mode("errorifexists").parquet(f"{folder}/weights")
        self.idf.write.mode("errorifexists").parquet(f"{folder}/idf")
        return RetrievalIndex.load(spark, folder, self.s)

    @classmethod
    def load(cls, spark, folder: str, settings: Settings = DEFAULT) -> "RetrievalIndex":
        self = cls.__new__(cls)
        self.s = settings
        self.chunks = spark.read.parquet(f"{folder}/chunks")
        self.weights = spark.read.parquet(f"{folder}/weights")
        self.idf = spark.read.parquet(f"{folder}/idf")
        self.counts = None
        return self

    def search(self, questions: DataFrame) -> DataFrame:
        qw = question_weights(unique_questions(questions), self.idf)
        return retrieve(qw, self.weights, self.chunks, self.s.hits_per_question)
