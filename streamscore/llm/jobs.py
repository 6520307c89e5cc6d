"""Corpus jobs by name: each takes a session and the folder of its tables and returns the result of one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.llm import (context_tree, decontamination, hard_negatives, lexical_search, line_dedup, mixing, quality,
                             sharding, simhash, token_store, url_filter, web_archive)
from streamscore.llm.digest_index import DigestIndex
from streamscore.operators.indexing import literal_frame
from streamscore.session import new_work_dir
from streamscore.sources.tables import read_table

# Host with all its subdomains, start of the path, and what to do with such pages.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def deduplicate_exactly(spark: SparkSession, folder: str) -> DataFrame:
    """Load all documents into a new digest index and tell which copy of each text stays."""
    return DigestIndex(spark, new_work_dir(spark, "digest-index")).add(read_table(spark, folder, "documents"))


def store_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize all documents into ORC files and return each document's span of the stored stream."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file)
    return token_store.token_spans(token_store.read_tokens(spark, path))


def archive_web_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files, repeated payloads as revisits, and return the records read back."""
    return web_archive.archive_pages(read_table(spark, folder, "pages"), new_work_dir(spark, "web-archives"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix and each of its shards take from each document, sources weighted 5, 2, 1 in turn."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark phrases found in each document."""
    return decontamination.decontaminate(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 16 shards of nearly equal bytes."""
    sharded = sharding.shard_documents(read_table(spark, folder, "documents"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents under a context tree learned from nine tenths of them."""
    return context_tree.score_documents(read_table(spark, folder, "documents"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the runs of lines that occur earlier in the corpus."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address, its redirects and its canonical links."""
    rules = literal_frame(spark, URL_RULES, "host string, path string, action string")
    return url_filter.judge_urls(read_table(spark, folder, "pages"), rules)


def mine_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, from all vectors.

    The label of every seventh vector is moved to the next of ten, so that labels disagree with the vectors in places, as
    those of real training pairs do.
    """
    vectors = read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
