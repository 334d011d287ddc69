"""Streaming article jobs: paragraphs, triples, daily mentions, journal counts.

Each job reads the article listing as a stream of file versions (any batch
division, any arrival order) and keeps, per micro-batch:

- ``versions``: every admitted version ``(doc_id, modification_time, readable)``;
- job output rows tagged with their version.

A version is admitted only if it is newer than every version of its path
stored by earlier batches (for per-version counts: only if never seen
before), and within a batch only the newest version of a path survives.
Readers take, per path, the newest admitted version, which merges all
batches by path: a newer version replaces the rows of an older one (also
when it has none), and an older version arriving late changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.operators import articles as A
from litmine.operators import matching as M
from litmine.operators.text import split_sentences, tokenize
from litmine.session import materialize
from litmine.sources import schemas
from litmine.streaming.logs import (read_log, read_lookup, run_to_end, stream_source,
                                    write_batch)


def _newer_versions(spark: SparkSession, batch: DataFrame, base: str, batch_id: int) -> DataFrame:
    """``(doc_id, modification_time)`` of each path whose newest version arrives with this batch."""
    newest = A.newest_versions(batch)
    seen = read_lookup(spark, base + "/versions", newest, "doc_id", batch_id)
    if seen is None:
        return newest
    stored = seen.groupBy("doc_id").agg(F.max("modification_time").alias("stored_time"))
    return (newest.join(stored, "doc_id", "left")
            .where(F.col("stored_time").isNull()
                   | (F.col("modification_time") > F.col("stored_time")))
            .drop("stored_time"))


def _unseen_versions(spark: SparkSession, batch: DataFrame, base: str, batch_id: int) -> DataFrame:
    """``(doc_id, modification_time)`` of the batch's versions that no earlier batch stored."""
    versions = batch.select(F.col("path").alias("doc_id"), "modification_time").distinct()
    seen = read_lookup(spark, base + "/versions", versions, "doc_id", batch_id)
    if seen is None:
        return versions
    return versions.join(seen, ["doc_id", "modification_time"], "left_anti")


def _parse_once(batch: DataFrame, versions: DataFrame) -> DataFrame:
    """Parsed files of the given versions. Other files are not parsed, and their content is never shuffled."""
    files = A.files_of(batch, materialize(versions, "new_versions"))
    return A.parse_articles(files).dropDuplicates(["doc_id", "modification_time"])


def _version_rows(admitted: DataFrame) -> DataFrame:
    return admitted.select("doc_id", "modification_time",
                           F.col("error").isNull().alias("readable"))


VERSION = "doc_id string, modification_time timestamp"


def current_rows(spark: SparkSession, base: str, name: str, columns: str) -> DataFrame:
    """Rows of ``name`` belonging to each path's newest admitted version.

    ``columns`` declares what the rows hold beside their version.
    """
    versions = read_log(spark, base + "/versions", VERSION)
    rows = read_log(spark, base + "/" + name, f"{VERSION}, {columns}")
    latest = versions.groupBy("doc_id").agg(F.max("modification_time").alias("latest_time"))
    return (rows.join(latest, "doc_id")
            .where(F.col("modification_time") == F.col("latest_time"))
            .drop("latest_time", "batch_id"))


def _versioned_handler(spark, base: str, outputs):
    """foreachBatch handler: parse, admit newer versions, write each output log.

    ``outputs`` maps a log name to a function of the admitted parsed versions.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        admitted = _parse_once(batch, _newer_versions(spark, batch, base, batch_id)).persist()
        try:
            for name, build in outputs.items():
                write_batch(build(admitted), f"{base}/{name}", batch_id)
            write_batch(_version_rows(admitted), f"{base}/versions", batch_id, "doc_id")
        finally:
            admitted.unpersist()
    return handle


def article_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    return stream_source(spark, source, schemas.ARTICLE_FILES, max_files)


def _paragraph_log(admitted):
    return (A.paragraph_rows(admitted.where(F.col("error").isNull()))
            .select("doc_id", "modification_time", "para_idx", "text"))


def _quarantine_log(admitted):
    return admitted.where(F.col("error").isNotNull()).select("doc_id", "modification_time", "error")


def stream_paragraphs(spark: SparkSession, source: str, base: str,
                      max_files: int | None = None, available_now: bool = True):
    """Keep the paragraphs table under ``base`` current; quarantine unreadable versions."""
    handler = _versioned_handler(spark, base, {"paragraphs": _paragraph_log,
                                               "quarantine": _quarantine_log})
    return run_to_end(article_stream(spark, source, max_files), handler, base + "/_checkpoint",
                      available_now)


def current_paragraphs(spark: SparkSession, base: str) -> DataFrame:
    rows = current_rows(spark, base, "paragraphs", "para_idx int, text string")
    return rows.select("doc_id", "para_idx", "text")


def stream_triples(spark: SparkSession, source: str, vocab: DataFrame, base: str,
                   max_files: int | None = None, available_now: bool = True):
    """Keep the triples table under ``base`` current with a fixed vocabulary."""
    def triples(admitted):
        toks = tokenize(split_sentences(_paragraph_log(admitted)))
        return M.find_triples(M.match_terms(toks, vocab),
                              keys=("doc_id", "modification_time", "para_idx"), vocab=vocab)
    handler = _versioned_handler(spark, base, {"triples": triples,
                                               "quarantine": _quarantine_log})
    return run_to_end(article_stream(spark, source, max_files), handler, base + "/_checkpoint",
                      available_now)


def current_triples(spark: SparkSession, base: str) -> DataFrame:
    rows = current_rows(spark, base, "triples",
                        "para_idx int, chemical string, protein string, disease string")
    return rows.select("doc_id", "para_idx", "chemical", "protein", "disease")


# ---------------------------------------------------------------- per-version counts
def utc_day(ts) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def stream_daily_mentions(spark: SparkSession, source: str, vocab: DataFrame, base: str,
                          max_files: int | None = None, available_now: bool = True):
    """Per-batch partial counts of mentions by UTC day and kind, every version once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parse_once(batch, _unseen_versions(spark, batch, base, batch_id)).persist()
        try:
            toks = tokenize(split_sentences(_paragraph_log(parsed)))
            matches = M.match_terms(toks, vocab)
            per_file = (matches.groupBy("doc_id", "modification_time", "kind")
                        .agg(F.count("*").alias("n")))
            counts = (per_file.groupBy(utc_day(F.col("modification_time")).alias("day"), "kind")
                      .agg(F.sum("n").alias("n_mentions"), F.count("*").alias("n_files")))
            write_batch(counts, base + "/counts", batch_id)
            write_batch(_version_rows(parsed), base + "/versions", batch_id, "doc_id")
        finally:
            parsed.unpersist()
    return run_to_end(article_stream(spark, source, max_files), handle, base + "/_checkpoint",
                      available_now)


def daily_mentions(spark: SparkSession, base: str) -> DataFrame:
    counts = read_log(spark, base + "/counts", "day date, kind string, n_mentions long, n_files long")
    return (counts.groupBy("day", "kind")
            .agg(F.sum("n_mentions").cast("long").alias("n_mentions"),
                 F.sum("n_files").cast("long").alias("n_files")))


def stream_journal_counts(spark: SparkSession, source: str, base: str,
                          max_files: int | None = None, available_now: bool = True):
    """Log every new version with its readability; counts are read per journal."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parse_once(batch, _unseen_versions(spark, batch, base, batch_id))
        write_batch(_version_rows(parsed), base + "/versions", batch_id, "doc_id")
    return run_to_end(article_stream(spark, source, max_files), handle, base + "/_checkpoint",
                      available_now)


def journal_counts(spark: SparkSession, base: str) -> DataFrame:
    versions = read_log(spark, base + "/versions", f"{VERSION}, readable boolean")
    per_path = versions.groupBy("doc_id").agg(
        F.count("*").alias("n_versions"),
        F.max(F.struct("modification_time", "readable")).alias("latest"))
    return (per_path.groupBy(A.journal_of(F.col("doc_id")).alias("journal"))
            .agg(F.count("*").alias("n_files"), F.sum("n_versions").cast("long").alias("n_versions"),
                 F.sum(F.when(~F.col("latest.readable"), 1).otherwise(0)).cast("long")
                 .alias("n_unreadable")))
