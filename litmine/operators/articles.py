"""Article files: versions, parsing, paragraphs, quarantine and metadata.

A listing holds one row per file version (``path``, ``modification_time``,
``length``, ``content``), with identical repeats and later revisions under the
same path.  The current version of a path is the one with the greatest
modification time.

Parsing is narrow (no shuffle): every listed row is parsed where it lies, and
the current-version filter is applied afterwards as a join against the small
``(path, latest time)`` table.  The raw XML is therefore never shuffled, and
only the far smaller derived rows cross the network.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.functions.batches import pieces
from litmine.functions.xmlparse import parse_article
from litmine.session import small_side

PARSED_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("error", T.StringType()),
    T.StructField("paragraphs", T.ArrayType(T.StringType())),
    T.StructField("sections", T.ArrayType(T.StringType())),
    T.StructField("pmcid", T.LongType()),
    T.StructField("journal_title", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("pub_year", T.IntegerType()),
    T.StructField("pub_month", T.IntegerType()),
    T.StructField("pub_day", T.IntegerType()),
])

_ARROW_FIELDS = [
    ("error", pa.string()), ("paragraphs", pa.list_(pa.string())),
    ("sections", pa.list_(pa.string())), ("pmcid", pa.int64()),
    ("journal_title", pa.string()), ("title", pa.string()), ("pub_year", pa.int32()),
    ("pub_month", pa.int32()), ("pub_day", pa.int32()),
]


def journal_of(path: Column) -> Column:
    """Name of the directory that directly holds the file."""
    return F.regexp_extract(path, r"([^/]+)/[^/]*$", 1)


def _parse_batches(batches):
    for batch in pieces(batches):
        contents = batch.column("content").to_pylist()
        parsed = [parse_article(c) for c in contents]
        arrays = [batch.column("path"), batch.column("modification_time")]
        for name, typ in _ARROW_FIELDS:
            arrays.append(pa.array([p[name] for p in parsed], type=typ))
        yield pa.RecordBatch.from_arrays(
            arrays, names=["doc_id", "modification_time"] + [n for n, _ in _ARROW_FIELDS])


def spread(files: DataFrame) -> DataFrame:
    """Spread a listing over the cluster when its scan gives too few splits.

    A large listing is read in many splits and is left as it is.  A listing
    stored as a few big row groups would otherwise parse, segment and
    tokenise every file in a handful of tasks.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        return files.repartition(parallelism)
    return files


def parse_articles(files: DataFrame) -> DataFrame:
    """Parse every listed file version, where it lies.

    One row per input row: ``doc_id`` (the path), ``modification_time``,
    ``error`` (null when readable), ``paragraphs`` (string value of each ``p``
    element in start-tag order) and the bibliographic fields.
    """
    return spread(files.select("path", "modification_time", "content")).mapInArrow(
        _parse_batches, PARSED_SCHEMA)


def latest_versions(files: DataFrame) -> DataFrame:
    """``(doc_id, latest_time, copies)``: each path's newest modification time
    and how many identical listing rows hold that version.

    Reads only the path and time columns; partial aggregation runs before the
    shuffle.  ``copies`` lets counts taken per listed row be corrected for
    identical repeats without ever shuffling the content.
    """
    per_version = files.groupBy("path", "modification_time").agg(F.count("*").alias("copies"))
    return (per_version.groupBy(F.col("path").alias("doc_id"))
            .agg(F.max("modification_time").alias("latest_time"),
                 F.max_by("copies", "modification_time").alias("copies")))


def newest_versions(files: DataFrame) -> DataFrame:
    """Newest (doc_id, modification_time) of each path in a listing. Contents are not read."""
    return latest_versions(files).select("doc_id", F.col("latest_time").alias("modification_time"))


def files_of(files: DataFrame, versions: DataFrame) -> DataFrame:
    """Listing rows of the given versions. Repeated rows stay; what is made of them is told apart later."""
    keys, _ = small_side(versions.select(F.col("doc_id").alias("path"), "modification_time"))
    return files.join(keys, ["path", "modification_time"], "left_semi")


def keep_current(rows: DataFrame, latest: DataFrame | None, keys: list[str]) -> DataFrame:
    """Keep rows of each path's newest version, once each.

    ``latest`` None means the rows already come from current versions only,
    one parse per path (a stored article stage), and are returned as they are.

    ``rows`` carries ``doc_id`` and ``modification_time``.  Rows of older
    versions are dropped, and rows repeated by identical listings collapse to
    one per ``keys``.  The join on ``doc_id`` leaves the result hash
    partitioned by path, so the de-duplication and any later grouping by path
    need no further shuffle.
    """
    if latest is None:
        return rows
    return (rows.join(latest.select("doc_id", "latest_time"), "doc_id")
            .where(F.col("modification_time") == F.col("latest_time"))
            .drop("latest_time")
            .dropDuplicates(keys))


def only_current(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows of each path's newest version, repeats kept (for idempotent consumers
    such as max-picks, which need no de-duplication shuffle)."""
    if latest is None:
        return rows
    return (rows.join(latest.select("doc_id", "latest_time"), "doc_id")
            .where(F.col("modification_time") == F.col("latest_time"))
            .drop("latest_time"))


def current_counts(counts: DataFrame, latest: DataFrame, count_cols: list[str]) -> DataFrame:
    """Restrict per-version counts to current versions, undoing repeats.

    ``counts`` holds ``doc_id``, ``modification_time`` and counts summed over
    listed rows; identical repeated rows of a version inflate them by the
    number of copies, which is divided out here.  This lets jobs aggregate
    tokens per file before any shuffle.
    """
    if latest is None:
        return counts
    joined = (counts.join(latest, "doc_id")
              .where(F.col("modification_time") == F.col("latest_time")))
    fixed = [(F.col(c) / F.col("copies")).cast("long").alias(c) for c in count_cols]
    rest = [c for c in counts.columns if c not in count_cols]
    return joined.select(*rest, *fixed)


def current_articles(files: DataFrame) -> DataFrame:
    """Parsed current version of each path, one row per path."""
    return keep_current(parse_articles(files), latest_versions(files), ["doc_id"])


def paragraph_rows(parsed: DataFrame) -> DataFrame:
    """One row per paragraph element: doc_id, modification_time, para_idx, text."""
    return parsed.select(
        "doc_id", "modification_time",
        F.posexplode("paragraphs").alias("para_idx", "text"))


def extract_paragraphs(files: DataFrame) -> DataFrame:
    """Paragraphs of the current readable version of every path.

    Rows are exploded where they were parsed and filtered to current versions
    afterwards, so only paragraph text, not raw XML, is shuffled.
    """
    paras = paragraph_rows(parse_articles(files))
    return (keep_current(paras, latest_versions(files), ["doc_id", "para_idx"])
            .select("doc_id", "para_idx", "text"))


def quarantine_articles(files: DataFrame) -> DataFrame:
    """Unreadable current versions with the reason: doc_id, modification_time, error."""
    bad = parse_articles(files).where(F.col("error").isNotNull()).select(
        "doc_id", "modification_time", "error")
    return keep_current(bad, latest_versions(files), ["doc_id"])


METADATA = ["pmcid", "journal_title", "title", "pub_year", "pub_month", "pub_day"]


def version_metadata(parsed: DataFrame) -> DataFrame:
    """Small per-version columns of parsed files (paragraph text left behind)."""
    return parsed.select("doc_id", "modification_time", "error", *METADATA,
                         F.size("paragraphs").cast("int").alias("n_paragraphs"))


def article_metadata(files: DataFrame) -> DataFrame:
    """Bibliographic fields and paragraph count of each readable current article.

    Only the small metadata columns are shuffled by the current-version filter.
    """
    meta = version_metadata(parse_articles(files))
    return (keep_current(meta, latest_versions(files), ["doc_id"])
            .where(F.col("error").isNull())
            .select("doc_id", *METADATA, "n_paragraphs"))


def scan_articles(files: DataFrame) -> DataFrame:
    """One row per distinct path: journal, latest time and length, versions seen.

    Content is never read: the projection prunes it at the scan.
    """
    versions = files.select("path", "modification_time", "length").dropDuplicates(
        ["path", "modification_time"])
    return (versions.groupBy("path")
            .agg(F.max_by("length", "modification_time").alias("length"),
                 F.max("modification_time").alias("modification_time"),
                 F.count("*").cast("int").alias("n_versions"))
            .select(F.col("path").alias("doc_id"), journal_of(F.col("path")).alias("journal"),
                    "modification_time", "length", "n_versions"))


def manifest(files: DataFrame) -> DataFrame:
    """``path, length`` of each path's latest version."""
    return files.groupBy("path").agg(F.max_by("length", "modification_time").alias("length"))


def sample_paths(paths: Column, fraction: float, seed: int) -> Column:
    """Keep-or-drop draw for a path: depends only on the seed and the path.

    The path and seed are hashed with xxhash64; the hash is mapped to [0, 1)
    and compared with ``fraction``.  Repeats and versions of a path share its
    fate, the draw is the same under any partitioning, and a larger fraction
    keeps a superset.
    """
    h = F.xxhash64(F.lit(int(seed)), paths)
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
    return u < F.lit(float(fraction))


def sample_articles(files: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Distinct paths kept by a seeded, keyed Bernoulli draw."""
    return (files.select(F.col("path").alias("doc_id"))
            .where(sample_paths(F.col("doc_id"), fraction, seed))
            .distinct())


_CHAR_REF = re.compile(r"&#[xX]?[0-9a-fA-F]+;")


def strip_char_refs(files: DataFrame) -> DataFrame:
    """Delete numeric character references from the raw text of current versions.

    Content is decoded as UTF-8 with invalid sequences dropped (a valid U+FFFD
    stays); every ``&#[xX]?hex+;`` is removed and counted.  Files are cleaned
    where they lie, and only the cleaned text meets the version filter.
    """
    def clean(batches):
        for batch in pieces(batches):
            texts = [(c or b"").decode("utf-8", "ignore") for c in batch.column("content").to_pylist()]
            cleaned = [_CHAR_REF.subn("", text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), batch.column("modification_time"),
                 pa.array([c[0] for c in cleaned], pa.string()), pa.array([c[1] for c in cleaned], pa.int32())],
                names=["doc_id", "modification_time", "cleaned", "n_removed"])

    rows = spread(files.select("path", "modification_time", "content")).mapInArrow(
        clean, "doc_id string, modification_time timestamp, cleaned string, n_removed int")
    return keep_current(rows, latest_versions(files), ["doc_id"]).select("doc_id", "cleaned", "n_removed")
