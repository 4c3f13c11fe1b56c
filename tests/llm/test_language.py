from pyspark.sql import functions as F

from llm.corpus import odd_rows, table
from newsrank.llm.language import FIRST, automaton, identify, learn


def test_automaton_knows_exactly_the_runs_of_its_sample():
    import numpy as np

    sample = [FIRST + int(c) for c in "0110100110010110"]
    moves = automaton(np.array(sample), FIRST + 2)
    for n in range(1, 7):
        for bits in range(1 << n):
            run = [FIRST + (bits >> k & 1) for k in range(n)]
            state = 1
            for c in run:
                state = moves[state, c] if state > 0 else state
            assert (state > 0) == any(sample[i : i + n] == run for i in range(len(sample)))


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify(docs, learn(docs.where(~held))).join(docs, "doc_id").where(held)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).head()[0] > 0.98


def test_a_label_with_two_letters_wins_no_other_language(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null").select("doc_id", "text", "lang")
    stray = spark.createDataFrame([(-1, "ok", "xx")], docs.schema)
    found = identify(docs, learn(docs.union(stray))).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).head()[0] > 0.98


def test_texts_without_letters_are_undetermined(spark):
    known = spark.createDataFrame([("hello there", "en"), (None, "en"), ("123", "xx"), ("hola", None)], "text string, lang string")
    model = learn(known)
    assert model.languages == ["en"]
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify(table(spark, odd_rows() + [(99, "12 :-) 3"), (98, "жук")]), model).collect()}
    assert len(got) == len(odd_rows()) + 2
    assert all(got[i] == ("und", 0.0) for i in (1, 2, 3, 17, 99)) and got[98][0] == got[6][0] == "en"
    nothing = learn(known.where("false"))
    assert {r.lang_pred for r in identify(table(spark, odd_rows()), nothing).collect()} == {"und"}
    assert identify(table(spark, []), model).count() == 0


def test_texts_that_open_with_digits_teach_their_language(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null").select("doc_id", "text", "lang")
    opened = docs.withColumn("text", F.when(F.col("lang") == "en", F.concat(F.lit("7 " * 550), "text")).otherwise(F.col("text")))
    found = identify(docs, learn(opened)).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).head()[0] > 0.98
