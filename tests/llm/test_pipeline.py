import os

import pytest

import corpus_pipeline
from tests.llm.odd_rows import SCHEMA, documents


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_pass_on_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for docs in (spark.createDataFrame(documents(), SCHEMA), spark.createDataFrame([], SCHEMA)):
        before = docs.count()
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = corpus_pipeline.materialize(stage(spark, docs, folder))
            assert kept.columns == docs.columns
            assert kept.count() <= before
            docs, before = kept, kept.count()
        last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert last.select("doc_id").distinct().count() == before
