"""From raw documents to training shards, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. All but the last return
the columns of ``docs``. ``run`` writes each stage's result to the shared work folder, and the
next stage reads it from there, so a lost executor never costs more than one stage.

No stage crashes on odd rows. An empty table stays empty. Columns of any other name stay as they
are. Each stage says what becomes of null texts and repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litmine.llm.decontamination import drop_contaminated
from litmine.llm.line_cleaning import keep_clean_documents
from litmine.llm.mixing import replicate
from litmine.llm.near_copies import keep_one_of_each
from litmine.llm.sharding import shard_documents
from litmine.session import materialize


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that are not prose, and documents that lose too much by it.

    Null and empty texts are too short and go. Repeated rows are judged alike.
    """
    return keep_clean_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies, repeated rows included. Texts without a word stay."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold a benchmark item. Texts without a word hold none and stay."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until their sources have the target weights.

    Rows without a source form a source of their own. Repeated rows are drawn alike.
    """
    return replicate(docs, numbered=False)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each row its shard. A null text counts as empty, and repeated rows are rows of their own."""
    return shard_documents(docs)


STAGES = [
    ("quality rules", clean),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), "pipeline")
    return STAGES[-1][1](spark, docs, folder)
