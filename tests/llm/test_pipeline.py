from pyspark.sql import functions as F

import corpus_pipeline
from newsrank.llm.queries import read
from newsrank.sources.scratch import write_scratch


def test_stages_keep_clean_documents_and_their_columns(spark, odd_dir):
    docs = read(spark, odd_dir, "documents").withColumn("id", F.lit("x")).withColumn("component_id", F.lit(1))
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = write_scratch(stage(spark, docs, odd_dir), "stage")
        sizes.append(docs.count())
        if name != "token ids":
            assert docs.columns == columns
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] == sizes[5]
    assert sizes[-1] > 0.6 * sizes[0]


def test_run_on_documents_and_on_none(spark, small_dir):
    assert {"doc_id", "ids", "n_tokens"} <= set(corpus_pipeline.run(spark, small_dir).columns)
    docs = read(spark, small_dir, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = write_scratch(stage(spark, docs, small_dir), "stage")
    assert docs.count() == 0
