"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import functools
import hashlib
import importlib.resources
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest small side we are willing to replicate to every executor, in rows and in bytes.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 << 20


# Largest Arrow batch that a Python worker gets, unless the session sets a smaller one.
PYTHON_BATCH_BYTES = 4 << 20


def limit_python_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in small batches, so that their memory does not grow with the tables.

    By default a batch may hold 64 MB, and a worker keeps several times that.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name))
    if now > PYTHON_BATCH_BYTES:
        spark.conf.set(name, str(PYTHON_BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stored stages.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs that store stages or run streams need it; it must be on storage that
    every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example hdfs:///tmp/checkpoints) before running stored jobs")
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root, for stored stages."""
    return "/".join([checkpoint_root(spark), "litmine", *parts])


@functools.cache
def _code_digest() -> str:
    """Digest of this library's source, so that stages of another build are never reused.

    Nothing under ``llm`` writes keyed stages, so it does not count.
    """
    digest = hashlib.sha256()

    def read(folder, name):
        for entry in sorted(folder.iterdir(), key=lambda x: x.name):
            if entry.is_dir() and entry.name not in ("llm", "__pycache__"):
                read(entry, f"{name}/{entry.name}")
            elif entry.name.endswith(".py"):
                digest.update(f"{name}/{entry.name}\n".encode() + entry.read_bytes())

    read(importlib.resources.files("litmine"), "")
    return digest.hexdigest()


def stage_key(*inputs) -> str:
    """Short stable digest of a stage's inputs and parameters, and of the code that made it."""
    text = json.dumps([_code_digest(), *inputs], sort_keys=True, default=str)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def input_signature(spark: SparkSession, path: str) -> list:
    """Identity of an input path: each file's name, size and modification time.

    Used to key stored stages, so a changed input never reuses an old stage.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return [path, None]
    sig = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        sig.append([st.getPath().toString(), st.getLen(), st.getModificationTime()])
    sig.sort()
    return sig


def listing_signature(files: DataFrame) -> list:
    """Identity of an article listing: how many files it has, and a digest of their names, sizes and times.

    Executors read the listing, so a tree of many millions of files never passes through the driver.
    """
    digest = F.xxhash64("path", "length", "modification_time").cast("decimal(38,0)")
    return [str(value) for value in files.agg(F.count(F.lit(1)), F.sum(digest)).first()]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a stored stage finished: its ``_SUCCESS`` marker exists."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only when its rows and bytes are proven below their limits.

    Returns the frame (hinted or not) and whether it was hinted.  The check is
    one cheap job over a side table; past a limit the join falls back to a
    shuffle join chosen by Catalyst and AQE.
    """
    width = F.lit(8 * len(df.columns))
    for field in df.schema.fields:
        if field.dataType.simpleString().startswith(("string", "binary", "array", "map", "struct")):
            width = width + F.coalesce(F.octet_length(F.col(f"`{field.name}`").cast("string")), F.lit(0))
    n, size = df.select(width.alias("width")).agg(F.count(F.lit(1)), F.sum("width")).first()
    if n <= limit and (size or 0) <= BROADCAST_BYTE_LIMIT:
        return F.broadcast(df), True
    return df, False


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python-side file access."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def materialize(df: DataFrame, *name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    Cuts the lineage of iterative jobs (each step reads the stored result of
    the previous one), so a lost executor never replays earlier steps.
    """
    import uuid
    spark = df.sparkSession
    path = work_dir(spark, "steps", *name, uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def publish(spark: SparkSession, write, path: str) -> None:
    """Write a folder through a fresh temporary sibling, then rename it into place.

    ``write(tmp_path)`` writes the content.  Readers never see a half-written
    folder, nothing at ``path`` is ever overwritten, and if another writer
    published first, only the temporary folder this call made is removed.
    """
    import uuid
    jvm = spark.sparkContext._jvm
    fs, final = _fs(spark, path)
    tmp_path = f"{path.rstrip('/')}.tmp-{uuid.uuid4().hex}"
    write(tmp_path)
    tmp = jvm.org.apache.hadoop.fs.Path(tmp_path)
    if fs.exists(final) or not fs.rename(tmp, final):
        fs.delete(tmp, True)
