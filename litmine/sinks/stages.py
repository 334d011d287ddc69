"""Stored stages: write once, reuse on rerun.

A stage lives in a folder named by a digest of its inputs and parameters, so
a changed input never reuses an old result.  A stage is written to a fresh
temporary folder and renamed into place when complete, so a stage folder is
always whole and is never overwritten.  Reading the stored stage back also cuts the lineage, so a lost
executor never recomputes the chain before it.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from litmine.session import is_complete, publish


def stored(spark: SparkSession, path: str, build: Callable[[], DataFrame],
           partition_by: list[str] | None = None) -> DataFrame:
    """Return the stage at ``path``, building and writing it first if unfinished."""
    if not is_complete(spark, path):
        df = build()

        def write(target):
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(target)
        publish(spark, write, path)
    return spark.read.parquet(path)