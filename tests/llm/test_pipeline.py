"""The whole pipeline on the small tables: every stage keeps the columns of documents and does its work."""

import os

import corpus_pipeline


def test_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == columns, name
        assert 0 < out.select("doc_id").distinct().count() < rows, name
    placed = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "shard", "slot"} <= set(placed.columns)
    assert placed.select("shard").distinct().count() == 16
