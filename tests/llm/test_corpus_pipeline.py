"""The pipeline as a whole: every stage's decisions hold in its result."""

import os
from urllib.parse import urlparse

import corpus_pipeline
from factorframe.session import checkpoint_dir
from factorframe.sources.tables import read_table
from llm.quality_rules import measure


def test_run(spark, sf001):
    documents = read_table(spark, sf001, "documents")
    folder = urlparse(checkpoint_dir(spark)).path
    there = set(os.listdir(folder))
    result = corpus_pipeline.run(spark, sf001)
    assert [name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - there] == [corpus_pipeline.STAGES[-1][0]]
    ids = {r.doc_id for r in result.select("doc_id").collect()}
    good = {r.doc_id for r in measure(documents).where("kept").collect()}
    assert ids < good and len(ids) > 0.6 * len(good)
    assert result.where("not round_trip or n_tokens = 0").count() == 0


def test_stages_keep_the_columns(spark, odd):
    documents = read_table(spark, odd, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, odd).schema == documents.schema
        assert stage(spark, documents.limit(0), odd).count() == 0


def test_short_benchmark_items_drop_nothing(spark, scratch):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([("a", "the"), ("b", passage)], "item_id string, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    documents = spark.createDataFrame([(1, "The cat and the dog"), (2, f"so {passage}")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, documents, scratch).collect()] == [1]
