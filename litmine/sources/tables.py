"""Load the stored tables of a mining workload from one folder of Parquet files.

A folder holds ``article_files.parquet``, ``descriptors.parquet`` and so on;
each is read with its fixed schema, so Catalyst prunes columns (the article
``content`` column is only read by jobs that parse it) and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litmine.sources import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(folder, name))


def article_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "article_files")


def descriptors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "descriptors")


def vocab_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vocab_files")


def word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_vectors")


def pos_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pos_lexicon")


def wiki_dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wiki_dump")


def tagged_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tagged_tokens")
