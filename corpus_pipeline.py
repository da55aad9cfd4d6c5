"""From raw documents to packed training sequences: filter, remove near copies, pack.

Each stage takes what the stage before it kept and returns documents with the same columns; the
last returns where their tokens lie in the sequences. Stage results are Parquet tables in the
shared folder named by `spark.checkpoint.dir`, so a lost executor never sets a later stage back.
"""

from pyspark.sql import DataFrame, SparkSession

from tablelens.llm.jobs import keep_good_sites, keep_good_texts, keep_one_of_each, pack_for_training
from tablelens.session import materialize

STAGES = [
    ("quality rules", keep_good_texts),
    ("quality classifier", keep_good_sites),
    ("near copies", keep_one_of_each),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
