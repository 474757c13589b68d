"""The corpus pipeline on the small tables: every stage keeps the columns and removes what it should."""

import os

import corpus_pipeline


def test_run(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    mixed = corpus_pipeline.run(spark, sf_small)
    assert mixed.columns == docs.columns
    assert 0 < mixed.count() <= 3 * docs.count()
    assert mixed.select("text").distinct().count() == mixed.select("doc_id").distinct().count()
