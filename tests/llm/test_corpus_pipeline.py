import os

import corpus_pipeline
from odd_documents import empty_documents, odd_documents

from tidemark.llm.staging import staged


def test_every_stage_keeps_the_columns_and_takes_odd_rows(spark):
    docs = odd_documents(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = staged(stage(spark, docs, ""), "left")
        assert left.columns == docs.columns and 0 < left.count() <= docs.count(), name


def test_whole_run(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = corpus_pipeline.run(spark, folder).collect()
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0.5 * n < len({r.doc_id for r in packed}) <= n


def test_every_stage_takes_an_empty_table(spark):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_documents(spark), "").count() == 0, name
