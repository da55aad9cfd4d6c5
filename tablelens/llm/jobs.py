"""Jobs over a folder of corpus tables, each `(spark, folder)` to a DataFrame."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablelens.llm.byte_bpe import round_trips
from tablelens.llm.decontamination import benchmark_overlap
from tablelens.llm.language_id import language_of, learn_languages
from tablelens.llm.licenses import find_licenses, license_digests
from tablelens.llm.near_join import similar_documents
from tablelens.llm.order_minhash import edit_sensitivity
from tablelens.llm.packing import packed_sequences
from tablelens.llm.quality_rules import learn_references, quality_verdict
from tablelens.llm.resampling import resample
from tablelens.llm.shards import interleaved_shards
from tablelens.llm.site_quality import learn_classifier, with_site_quality
from tablelens.llm.token_counts import part_token_counts
from tablelens.session import materialize


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(_documents(spark, folder), width=3, threshold=Fraction(9, 10))


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 training shards of equal row counts that all hold the same mixture of sources."""
    return interleaved_shards(_documents(spark, folder), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    return packed_sequences(_documents(spark, folder), _tokenizer("word_bpe_49k.json"), remembered=1_000_000)


def tokens_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of every document; a line includes its line break."""
    return part_token_counts(_documents(spark, folder), F.split("text", "(?<=\n)"), _tokenizer("byte_bpe_50k.tiktoken"))


def encoding_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    return round_trips(_documents(spark, folder), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are, or carry, a known licence text or notice."""
    return find_licenses(_documents(spark, folder), license_digests(spark))


def order_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order MinHash fingerprints of all documents, and how they answer to an edit."""
    return edit_sensitivity(_documents(spark, folder))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = _documents(spark, folder)
    verdict = quality_verdict(F.col("text"), F.col("lang"), learn_references(docs))
    return docs.select("doc_id", verdict.alias("v")).select("doc_id", "v.*")


def _site_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents know their source, taken for the host, and their language, taken for the section of it."""
    return with_site_quality(docs, learn_classifier(docs, labels), F.col("source"), F.col("lang"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text and its source."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _site_quality(_documents(spark, folder), labels).select("doc_id", "site_quality.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning to measure accuracy."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.ambiguous")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words and word pairs resemble the benchmark's."""
    return resample(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), percent=25)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in runs of ten words that a benchmark item also has, and which items."""
    found = benchmark_overlap(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    named = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(named, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "passages")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return docs.where(quality_verdict(F.col("text"), F.col("lang"), learn_references(docs))["kept"])


def keep_good_sites(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality is at least even, by their text and their source."""
    judged = _site_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.where("site_quality.kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles: that of the smallest id.

    Rows are numbered, so that one row stays however often it is stored, with or without an id.
    Texts without words are alike if their ids are.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("number"))
    rows = materialize(docs.withColumn("_row", row))  # written, so that the numbers stay the same
    same_id = F.struct("_row.unnamed", "_row.doc_id", F.lit(-1).cast("long").alias("number"))
    group = F.when(F.col("n_shingles") == 0, same_id).otherwise(F.col("component_id"))
    kept = similar_documents(rows, "_row").groupBy(group).agg(F.min("_row").alias("_row"))
    return rows.join(kept.select("_row"), "_row", "left_semi").select(*docs.columns)


def pack_for_training(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each remaining document lies in training sequences of 2048 tokens."""
    return packed_sequences(docs, _tokenizer("word_bpe_49k.json"))
