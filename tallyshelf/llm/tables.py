"""Readers for corpus tables, each stored as a file or directory at ``data_dir/NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars`` and extra columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of annotated documents: ``doc_id`` and ``toxic`` (0 or 1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chat messages: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")
