"""From raw documents to token ids for training a language model.

``run`` applies ``STAGES`` in order. Each stage takes (spark, docs, folder),
works on all that the stage before kept, and is written before the next one
reads it. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.llm import decontaminate, language, pii, prefix_bpe, simhash
from newsrank.llm.queries import held_out, read, tokenizer
from newsrank.sources.scratch import write_scratch


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a recognisable language."""
    return language.in_known_language(docs, language.learn(docs.where(~held_out(F.col("doc_id")))))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group whose SimHashes differ in at most two bits."""
    return simhash.one_of_each_group(docs, shingle_words=3, max_bits=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a passage of the benchmark."""
    return decontaminate.clean_documents(docs, read(spark, folder, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    clean = pii.redact_documents(docs, pii.learn(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return prefix_bpe.encode_documents(docs, tokenizer("piece_bpe_32k.model")).drop("decoded")


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark),
    ("personal data", without_personal_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the clean documents in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_scratch(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
