"""Streaming encyclopedia job: current text of each article page.

Each micro-batch reduces every page row to its newest revision with text
(inside the row, no shuffle), keeps those newer than what earlier batches
stored for the page, and appends them to a batch-keyed log.  Readers take the
newest stored revision per page, so a page arriving again with an older
revision set never replaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.operators.wiki import latest_wiki_revisions
from litmine.sources import schemas
from litmine.streaming.logs import read_log, read_lookup, run_to_end, stream_source, write_batch


def stream_latest_wiki(spark: SparkSession, source: str, base: str,
                       max_files: int | None = None, available_now: bool = True):
    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_wiki_revisions(batch).persist()
        prior = read_lookup(spark, base + "/pages", latest.select("page_id"), "page_id", batch_id)
        if prior is not None:
            best = prior.groupBy("page_id").agg(
                F.max(F.struct("timestamp", "rev_id")).alias("stored"))
            latest = (latest.join(best, "page_id", "left")
                      .where(F.col("stored").isNull()
                             | (F.struct("timestamp", "rev_id") > F.col("stored")))
                      .drop("stored"))
        write_batch(latest, base + "/pages", batch_id, "page_id")
        latest.unpersist()
    stream = stream_source(spark, source, schemas.WIKI_DUMP, max_files)
    return run_to_end(stream, handle, base + "/_checkpoint", available_now)


def current_pages(spark: SparkSession, base: str) -> DataFrame:
    pages = read_log(spark, base + "/pages",
                     "page_id long, title string, rev_id long, timestamp timestamp, text string")
    best = pages.groupBy("page_id").agg(
        F.max(F.struct("timestamp", "rev_id", "title", "text")).alias("b"))
    return best.select("page_id", F.col("b.title").alias("title"), F.col("b.rev_id").alias("rev_id"),
                       F.col("b.timestamp").alias("timestamp"), F.col("b.text").alias("text"))
