"""The corpus pipeline from documents to packed sequences."""

import corpus_pipeline
from conftest import data_dir


def test_pipeline_stages(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns, name
        docs = result.cache()
        assert 0 < docs.count() <= before, name
        before = docs.count()
    pieces = corpus_pipeline.packing(spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
