"""Every job with a DuckDB statement returns the same rows as the statement."""

import pytest

from compare import diff, duckdb_rows
from newsrank import jobs, reference_sql

CHECKED = [n for n in reference_sql.names() if hasattr(jobs, n)]


def run(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    spark_rows = [tuple(r) for r in df.collect()]
    columns, duck_rows = duckdb_rows(folder, name)
    assert df.columns == columns
    problem = diff(spark_rows, duck_rows)
    assert not problem, problem


@pytest.mark.parametrize("name", CHECKED)
def test_small_tables(spark, small_dir, name):
    run(spark, small_dir, name)


ODD = [
    "clean_companies", "clean_articles", "clean_links", "orphan_links", "pair_counts", "categorized_pairs",
    "ranked_pairs", "recommendation_deliverable", "raw_input_validation", "editor_label_consensus",
    "clean_feedback", "duplicate_article_versions", "bad_article_dates", "stream_article_upserts",
    "stream_feedback_sessions", "article_version_history", "stream_pair_labels_consensus", "lexicon_candidate_terms",
]


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, odd_dir, name):
    run(spark, odd_dir, name)
