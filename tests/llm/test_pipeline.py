"""The corpus pipeline from documents to token files."""

from __future__ import annotations

import corpus_pipeline
from footfall.llm.tables import DOCUMENTS, read_table
from footfall.plans.workspace import new_run_dir


def test_every_stage_keeps_the_columns_and_most_documents(spark, small):
    docs = read_table(spark, small, DOCUMENTS)
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, small).cache()
        assert docs.columns == columns and 0.7 * before < docs.count() <= before
        before = docs.count()
    assert corpus_pipeline.run(spark, small).select("doc_id").distinct().count() > 0


def test_token_files_keep_the_training_order(spark, small):
    docs, path = read_table(spark, small, DOCUMENTS), new_run_dir(spark, "mixed-test")
    mixed = corpus_pipeline.mix_sources(spark, docs, small)
    expected = [r["doc_id"] for r in mixed.select("doc_id").collect()]
    mixed.write.option("maxRecordsPerFile", 50).parquet(path)
    got = corpus_pipeline.write_tokens(spark, spark.read.parquet(path), small).orderBy("start").collect()
    assert expected != sorted(expected) and [r["doc_id"] for r in got] == expected
