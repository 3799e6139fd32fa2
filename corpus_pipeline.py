"""Cleans a corpus of documents and packs it for training.

Each stage takes the documents that the stage before it kept. Stages hand over
Parquet tables in the shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwright.llm import decontamination, line_dedup, near_duplicates, packing, quality_rules, token_counts
from chartwright.sources.scratch import new_folder, temporary_tables


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def origins(docs: DataFrame) -> DataFrame:
    """For each near copy, the site of the first document that it is a copy of, as (doc_id, source)."""
    classes = near_duplicates.near_duplicates(docs.select("doc_id", "text")).groupBy("doc_id").agg(F.min("class_id").alias("first"))
    sites = docs.groupBy(F.col("doc_id").alias("first")).agg(F.min("source").alias("source"))
    return classes.filter("doc_id <> first").join(sites, "first").select("doc_id", "source")


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that many sites share; the first document that holds a line keeps it.

    Near copies count for one site together. Otherwise a text copied to many
    sites would make boilerplate of its own lines, and what is left of each
    copy would no longer resemble the others.
    """
    edited = line_dedup.drop_widespread_lines(docs, origins=origins(docs))
    if "n_chars" in docs.columns:
        edited = edited.withColumn("n_chars", F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return edited.select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def in_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as sequences of tokens in padded batches; $TOKENIZER_DIR names the vocabulary's folder."""
    return packing.pack_tokens(docs, token_counts.vocabulary_file())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("packing", in_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; what a stage stored goes once the next one has ended."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with temporary_tables(spark) as clear:
        for _, stage in STAGES:
            path = new_folder(spark, "corpus")
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
            clear(path)
    return docs
