"""Batch-keyed logs: the storage behind the streaming and incremental jobs.

Every micro-batch writes its output into its own folder ``batch_id=<n>``
with mode overwrite.  Structured Streaming replays an unfinished batch with
the same id after a restart, so a replay rewrites exactly the same folder:
no loss and no duplicates.  Lookups of what earlier batches stored read only
folders with a smaller id, so a half-written folder of the replayed batch
never influences its own replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.session import path_exists


LOOKUP_BUCKETS = 64


def bucket_of(key) -> F.Column:
    """Hash bucket of a key, the partition column of lookup logs."""
    return F.pmod(F.xxhash64(key), F.lit(LOOKUP_BUCKETS)).cast("int")


def write_batch(df: DataFrame, table: str, batch_id: int, bucket_key: str | None = None) -> None:
    """Write one batch's rows; with ``bucket_key`` they are split by its hash bucket,
    so later lookups read only the buckets they need."""
    writer = df
    if bucket_key is not None:
        writer = df.withColumn("bucket", bucket_of(F.col(bucket_key)))
        writer.write.mode("overwrite").partitionBy("bucket").parquet(
            f"{table}/batch_id={int(batch_id)}")
        return
    writer.write.mode("overwrite").parquet(f"{table}/batch_id={int(batch_id)}")


def read_lookup(spark: SparkSession, table: str, keys: DataFrame, key: str, before: int):
    """Rows of earlier batches in the buckets of ``keys`` (a small batch-side frame).

    Partition pruning on ``batch_id`` and ``bucket`` keeps a lookup from
    scanning the whole history.
    """
    log = read_log(spark, table, before=before)
    if log is None:
        return None
    buckets = [r[0] for r in keys.select(bucket_of(F.col(key))).distinct().collect()]
    if not buckets:
        return None
    return log.where(F.col("bucket").isin(buckets)).drop("bucket")


def read_log(spark: SparkSession, table: str, schema=None, before: int | None = None):
    """Rows of all batches (or of batches before ``before``).

    A log without rows gives an empty frame of ``schema``, or None without one.
    """
    nothing = None if schema is None else spark.createDataFrame([], schema)
    if not path_exists(spark, table):
        return nothing
    try:
        df = spark.read.parquet(table)
    except Exception as exc:  # no batch folder written yet
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
            return nothing
        raise
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def stream_source(spark: SparkSession, path: str, schema, max_files: int | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """A file stream with a fixed schema; ``max_files`` bounds each micro-batch.

    Spark skips new files that are a week older than the newest one. Late files count here, however old.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.load(path)


def run_to_end(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    """Run ``handler(batch_df, batch_id)`` over the stream with a checkpoint.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and the caller owns the returned query.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()
