"""The operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm import (contamination, credentials, language, mixing, near_duplicates, packing, personal_data, quality,
                         repeats, sharding)
from stratus.session import read_table

SHARDS = 24
#: Of the sources in the order of their names, again from the first after the last.
SOURCE_WEIGHTS = (5, 2, 1)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_report(read_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training shard of every document, its place there, and its shard if one is added."""
    return sharding.document_shards(read_table(spark, data_dir, "documents"), SHARDS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return contamination.find_contamination(read_table(spark, data_dir, "documents"),
                                            read_table(spark, data_dir, "benchmark"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    return language.document_languages(read_table(spark, data_dir, "documents"))


def locate_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document names mail addresses, hosts, cards, phones or accounts."""
    return personal_data.personal_data_report(read_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"), digest=True)


def locate_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys or other random strings."""
    return credentials.secret_report(read_table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    return quality.judge(read_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, as large as all of them."""
    documents = read_table(spark, data_dir, "documents")
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))) - 1
    weights = documents.select("source").distinct().select(
        "source", F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), place % len(SOURCE_WEIGHTS)).alias("weight"))
    return mixing.mix_sources(documents, weights).select("doc_id", "size", "source_size", "target", "taken")
