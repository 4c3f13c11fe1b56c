"""The operators on the tables of a folder."""

import pytest

from newsrank.llm import queries
from newsrank.session import scratch_folder

PER_DOCUMENT = [
    "token_shards", "repeated_passages", "document_language", "personal_data", "piece_ids", "document_shards", "near_duplicates",
    "document_quality", "middle_texts", "dataset_manifest",
]


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_returns_one_row_per_document(spark, small_dir, name):
    found = [r.doc_id for r in getattr(queries, name)(spark, small_dir).select("doc_id").collect()]
    assert sorted(found) == sorted(r.doc_id for r in queries.read(spark, small_dir, "documents").select("doc_id").collect())


def test_every_50th_vector_gets_its_five_nearest(spark, small_dir):
    asked = queries.read(spark, small_dir, "embeddings").where("vec_id % 50 = 0").count()
    assert queries.nearest_vectors(spark, small_dir).count() == 5 * asked > 0


def test_benchmark_passages_name_documents(spark, small_dir):
    assert queries.benchmark_passages(spark, small_dir).count() > 0


def test_pages_keep_their_ids(spark):
    folder = scratch_folder(spark, "pages-test")
    html = "<p>" + "long page " * 300  # made up for the test
    pages = spark.createDataFrame([(-3, "u", html), (-30, "u", html), (7, "u", "x")], "page_id long, url string, html string")
    pages.write.parquet(f"{folder}/pages.parquet")
    got = {(r.page_id, r.record_type, r.refers_to) for r in queries.page_archive(spark, folder).collect()}
    assert got == {(-3, "response", None), (-30, "revisit", -3), (7, "response", None)}
