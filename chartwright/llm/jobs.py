"""Runnable corpus queries, each ``fn(spark, data_dir) -> DataFrame`` over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwright.llm import decontamination as contamination
from chartwright.llm import (
    language_id, line_dedup, near_duplicates, packing, quality_rules, ranked_search, repeated_passages, secret_scan,
    signature_join, token_counts, warc, whitening)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the boilerplate lines that many sites share."""
    return line_dedup.drop_widespread_lines(read(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; the documents of one hash remainder in four take no part in training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language_id.train(docs.filter(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once passages that occur earlier are cut."""
    return repeated_passages.removal_report(read(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of each document, with its numbers of copies and links."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document; the vocabulary lies in ``tokenizer_dir``, by default $TOKENIZER_DIR."""
    return token_counts.token_report(read(spark, data_dir, "documents"), token_counts.vocabulary_file(tokenizer_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of each document and whether the quality rules keep it."""
    return quality_rules.quality_report(read(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The web pages written to archives and read back."""
    return warc.archive_round_trip(read(spark, data_dir, "pages"))


def packed_batches(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents as sequences of tokens in padded batches; the vocabulary lies in ``tokenizer_dir``, by default $TOKENIZER_DIR."""
    return packing.pack_tokens(read(spark, data_dir, "documents"), token_counts.vocabulary_file(tokenizer_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document."""
    return secret_scan.secret_report(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold passages of the benchmark."""
    return contamination.benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of each embedding."""
    return whitening.whitening_report(read(spark, data_dir, "embeddings"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group to keep."""
    return signature_join.similar_texts(read(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return ranked_search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
