"""The operators on the tables of a folder: functions of (spark, folder).

Each returns its operator's rows, with digests in place of long values.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.llm import (
    decontaminate,
    fill_middle,
    hash_tree,
    language,
    merkle,
    pii,
    prefix_bpe,
    quality_rules,
    repeats,
    simhash,
    token_files,
    top_vectors,
    warc,
)
from newsrank.session import scratch_folder
from newsrank.sources.scratch import write_scratch


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, which no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in the written token files."""
    docs = read(spark, folder, "documents")
    files = token_files.write_tokens(docs, tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.read_tokens(files).drop("path")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages, written to WARC archives and read back.

    Payloads are read, measured and digested for responses alone; revisits
    are told by their headers.
    """
    archive = scratch_folder(spark, "pages.warc")
    warc.write_warc(warc.page_records(read(spark, folder, "pages")), archive)
    page_id = lambda c: F.regexp_extract(c, "page:(-?[0-9]+)", 1).cast("long")
    responses = warc.read_warc(spark, archive).where(F.col("record_type") == "response")
    revisits = warc.read_warc(spark, archive, payload=False).where(F.col("record_type") == "revisit")
    digested = responses.select(
        page_id("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to"),
    )
    return digested.union(
        revisits.select(page_id("record_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to"))
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 20 words from before, and a digest of the rest."""
    return repeats.remove_repeats(read(spark, folder, "documents"), kept_text=False)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read(spark, folder, "documents")
    model = language.learn(docs.where(~held_out(F.col("doc_id"))))
    return language.identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = read(spark, folder, "documents")
    return pii.find_pii(docs, pii.learn(docs), redact=False)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of the benchmark."""
    return decontaminate.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return prefix_bpe.encode_documents(read(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"), values=False)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards for all documents, and each one's shard when a 25th is added."""
    tree = hash_tree.even_tree(24)
    placed = hash_tree.shards(read(spark, folder, "documents"), tree, hash_tree.with_new_region(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and its group of near duplicates."""
    groups = simhash.near_duplicate_groups(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    return quality_rules.judge(read(spark, folder, "documents"))


def middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and rearranged for filling in its middle."""
    return fill_middle.fill_in_middle(read(spark, folder, "documents"), texts=False)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle manifest of all documents, and what it says of changed copies.

    A fifth of the rows are shown to it with their text in lower case; those
    whose text has capitals must fail.
    """
    docs = read(spark, folder, "documents")
    row = lambda text: merkle.leaf([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select(
        F.col("source").alias("group"), F.col("doc_id").alias("id"), row(F.col("text")).alias("digest"),
        row(F.when(changed, lowered).otherwise(F.col("text"))).alias("shown"),
    )
    proven = merkle.manifest(write_scratch(leaves, "leaves")).withColumn("folded_root", merkle.fold(F.col("path"), F.col("shown")))
    return proven.select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every 50th vector."""
    return top_vectors.top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
