"""Knowledge-base retrieval and question-answering jobs over a folder of Parquet tables.

The knowledge base is the ``knowledge_files`` table (path, content); Markdown files
directly under ``kb/`` form the corpus. Questions come from ``questions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.text import trim_ws
from tablelens.operators import answers, retrieval
from tablelens.operators.insights import english_col
from tablelens.operators.retrieval import RetrievalIndex, unique_questions
from tablelens.plans.catalog_jobs import catalog_analysis
from tablelens.session import new_work_dir
from tablelens.sources.tables import load


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The knowledge base: Markdown files directly under kb/ with their titles."""
    return retrieval.read_corpus(load(spark, folder, "knowledge_files"))


def index(spark: SparkSession, folder: str) -> RetrievalIndex:
    """Chunks, idf and token weights of the knowledge base."""
    return RetrievalIndex(corpus(spark, folder))


def questions(spark: SparkSession, folder: str) -> DataFrame:
    """The stored questions table."""
    return load(spark, folder, "questions")


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Knowledge-base files with their titles and full text."""
    return corpus(spark, folder)


def chunk_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Knowledge files split into paragraphs and packed into chunks of at most 900 characters."""
    return retrieval.chunk_documents(corpus(spark, folder))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per chunk."""
    return retrieval.chunk_tokens(chunk_documents(spark, folder))


def idf(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed inverse document frequency of every token over all chunks."""
    ix = index(spark, folder)
    return ix.idf.select("token", "df", "idf")


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weights and norms of the tokens of every question."""
    ix = index(spark, folder)
    return retrieval.question_weights(unique_questions(questions(spark, folder)), ix.idf)


def retrieve(spark: SparkSession, folder: str) -> DataFrame:
    """The four most similar chunks for every question."""
    return index(spark, folder).search(questions(spark, folder))


def retrieval_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Shortened snippets of every question's hits, or one empty row when there are none."""
    ix = index(spark, folder)
    q = questions(spark, folder)
    return retrieval.retrieval_digest(ix.search(q), ix.chunks, q)


def build_retrieval_index(spark: SparkSession, folder: str) -> DataFrame:
    """Persist chunks, token weights with norms, and idf with the chunk count; return the weights."""
    ix = index(spark, folder).persist_to(new_work_dir(spark, "retrieval-index"))
    return ix.weights.select("source", "chunk_no", "token", "weight", "norm")


def knowledge_chunk_stats(spark: SparkSession, folder: str, budget: int = 900) -> DataFrame:
    """Per knowledge file: chunks, longest chunk, chunks over budget and token-free chunks."""
    chunks = chunk_documents(spark, folder)
    return chunks.groupBy("source").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.max(F.length("text")).cast("long").alias("longest"),
        F.count_if(F.length("text") > budget).alias("over_budget"),
        F.count_if(F.size(retrieval.tokens(F.col("text"))) == 0).alias("token_free"),
    )


def retrieval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per answer language: questions, questions with hits and mean top score."""
    q = unique_questions(questions(spark, folder))
    hits = index(spark, folder).search(q)
    top = hits.where(F.col("rank") == 1).select("question_id", "score")
    lang = F.when(english_col(F.col("language")), "en").otherwise("zh")
    return q.select("question_id", lang.alias("language")).join(top, "question_id", "left").groupBy("language").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count("score").alias("with_hits"),
        F.avg("score").alias("mean_top_score"),
    )


def question_language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: English, Chinese and blank questions."""
    q = unique_questions(questions(spark, folder))
    en = english_col(F.col("language"))
    blank = F.coalesce(trim_ws(F.col("question")) == "", F.lit(True))
    return q.groupBy("dataset_id").agg(
        F.count_if(en).alias("english"), F.count_if(~en).alias("chinese"), F.count_if(blank).alias("blank"))


def referenced_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the asked-about dataset named in each question."""
    return answers.referenced_columns(questions(spark, folder), load(spark, folder, "datasets"))


def relevant_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Quality issues each question refers to by column, issue type or risk words."""
    q = questions(spark, folder)
    refs = answers.referenced_columns(q, load(spark, folder, "datasets"))
    return answers.relevant_issues(q, refs, catalog_analysis(spark, folder).issues)


def _answer_parts(spark: SparkSession, folder: str):
    q = questions(spark, folder)
    a = catalog_analysis(spark, folder)
    refs = answers.referenced_columns(q, load(spark, folder, "datasets"))
    rel = answers.relevant_issues(q, refs, a.issues)
    ix = index(spark, folder)
    hits = ix.search(q)
    return q, a, refs, rel, ix, hits


def answer_advice_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Per question: the facts found and the kind of advice the answer gives."""
    q, a, refs, rel, ix, hits = _answer_parts(spark, folder)
    return answers.advice_kind(q, refs, rel, hits)


def answer_question_batch(spark: SparkSession, folder: str) -> DataFrame:
    """A local answer text for every stored question in its own language."""
    q, a, refs, rel, ix, hits = _answer_parts(spark, folder)
    kinds = answers.advice_kind(q, refs, rel, hits)
    return answers.compose_answers(q, kinds, refs, rel, hits, ix.chunks, a.summary)


# ---- reference SQL (DuckDB, tables as views) stating what some jobs return --------------

REFERENCED_COLUMNS_SQL = """
WITH q AS (SELECT DISTINCT question_id, dataset_id, lower(question) AS lq FROM questions),
c AS (SELECT id AS dataset_id, unnest(columns) AS column FROM datasets)
SELECT DISTINCT q.question_id, c.column FROM q JOIN c USING (dataset_id) WHERE contains(q.lq, lower(c.column))
"""

QUESTION_LANGUAGE_MIX_SQL = """
WITH q AS (SELECT DISTINCT ON (question_id) question_id, dataset_id, question, language FROM questions)
SELECT dataset_id,
       count(*) FILTER (WHERE starts_with(language, 'en')) AS english,
       count(*) FILTER (WHERE language IS NULL OR NOT starts_with(language, 'en')) AS chinese,
       count(*) FILTER (WHERE question IS NULL OR regexp_full_match(question, '[\\s\\p{Z}\\x{85}\\x{1c}-\\x{1f}]*')) AS blank
FROM q GROUP BY dataset_id
"""
