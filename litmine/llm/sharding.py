"""Shards that are equal in bytes, tokens and rows at once, by vector bin packing.

Rows with equal texts form a group, which stays together. A group is a vector of its
bytes, tokens and rows. Groups are placed one by one, largest first, each into the shard
where the dot product of the group with what the shard has left is highest.

Placing billions of groups one by one would need one machine. So small groups are first
gathered into cells by a hash of their text. A few hundred cells a shard, and the large
groups on their own, are all that the packing sees: their number depends on the number of
shards, not of rows. A group larger than a shard is split by row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litmine.llm.expressions import WORD_GAP
from litmine.session import materialize, small_side

SHARDS = 40
#: Cells of small groups per shard. A group as large as a cell is placed on its own.
CELLS_PER_SHARD = 256
#: Bytes that a row needs beside its text.
ROW_BYTES = 16
MEASURES = ("bytes", "tokens", "rows")
#: Bytes decide how long a shard takes to read, so they count most.
IMPORTANCE = np.array([4.0, 1.0, 1.0])


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, given as a row of its measures; all shards are equally large."""
    shares = items / np.maximum(items.sum(axis=0), 1)
    left = np.full((shards, items.shape[1]), 1 / shards)
    placed = np.zeros(len(items), np.int64)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        best = int(np.argmax(left @ (shares[i] * IMPORTANCE)))
        placed[i] = best
        left[best] -= shares[i]
    return placed


def row_measures(id_col: str, text_col: str) -> list[Column]:
    """``id, size, text_crc32, tokens, text_hash`` of a row; tokens are taken to be its words."""
    text = F.col(text_col)
    return [
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.coalesce(F.regexp_count(text, F.lit(WORD_GAP)) + 1, F.lit(0)).cast("long").alias("tokens"),
        # Rows without a text have nothing in common: they spread by id.
        F.when(text.isNull(), F.xxhash64(id_col)).otherwise(F.xxhash64(text)).alias("text_hash")]


def plan_shards(rows: DataFrame, shards: int = SHARDS) -> tuple[DataFrame, DataFrame, int]:
    """Where the groups of ``rows`` go: large groups, items with their shards, number of cells."""
    spark, cells = rows.sparkSession, shards * CELLS_PER_SHARD
    sums = {"bytes": F.sum("size"), "tokens": F.sum("tokens"), "rows": F.count(F.lit(1))}
    totals = rows.agg(*[F.coalesce(sums[m], F.lit(0)).alias(m) for m in MEASURES]).first()
    group = ["text_hash", "text_crc32", "size"]
    # At most one group per cell and measure can be this large, so this list is short.
    large = (rows.groupBy(*group).agg(*[sums[m].alias(m) for m in MEASURES])
             .where(" or ".join(f"{m} >= {max(totals[m] / cells, 1)}" for m in MEASURES)
                    if totals["rows"] > cells else "true").orderBy(*group).collect())
    split, item = [], cells
    for g in large:
        share = max(g[m] / max(totals[m], 1) for m in MEASURES) * shards
        pieces = 1 if share <= 1 or g["rows"] == 1 else min(g["rows"], int(np.ceil(4 * share)))
        split.append((g["text_hash"], g["text_crc32"], g["size"], item, pieces))
        item += pieces
    groups = spark.createDataFrame(split, "g_hash long, g_crc32 long, g_size long, first_item int, pieces int")
    items = (with_items(rows, groups, cells).groupBy("item")
             .agg(*[sums[m].cast("double").alias(m) for m in MEASURES]).orderBy("item").collect())
    placed = pack(np.array([[i[m] for m in MEASURES] for i in items]), shards) if items else []
    shard_of = spark.createDataFrame([(i["item"], int(s)) for i, s in zip(items, placed, strict=True)],
                                     "placed_item int, shard int")
    return groups, shard_of, cells


def with_items(rows: DataFrame, groups: DataFrame, cells: int) -> DataFrame:
    """``rows`` with the item that each belongs to: a cell, a large group or a piece of one."""
    same = ((F.col("text_hash") == F.col("g_hash")) & (F.col("text_crc32") == F.col("g_crc32"))
            & (F.col("size") == F.col("g_size")))
    piece: Column = F.pmod(F.xxhash64("id", "text_crc32"), F.col("pieces").cast("long"))
    item = F.coalesce(F.col("first_item") + piece, F.pmod("text_hash", F.lit(cells)))
    return rows.join(F.broadcast(groups), same, "left").select(*rows.columns, item.cast("int").alias("item"))


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id, size, text_crc32, shard, slot`` of every row.

    Shards count from 0, and so do the slots in each, without gaps. Equal texts share a
    shard unless they fill more than one. A null text has no bytes and the CRC of none.
    Repeated rows are separate rows with slots of their own; other input columns are ignored.
    """
    rows = materialize(docs.select(*row_measures(id_col, text_col)), "sharding")
    groups, shard_of, cells = plan_shards(rows, shards)
    placed = (with_items(rows, groups, cells)
              .join(F.broadcast(shard_of), F.col("item") == F.col("placed_item"))
              .select("id", "size", "text_crc32", "shard"))
    # Written in order of shard, so a row's slot follows from its place in its file.
    stored = materialize(placed.sortWithinPartitions("shard"), "sharding").select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    runs = stored.groupBy("file", "shard").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(
        Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select(F.col("file").alias("in_file"), F.col("shard").alias("in_shard"),
                         (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    starts, _ = small_side(materialize(starts, "sharding"))
    return (stored.join(starts, (F.col("file") == F.col("in_file")) & (F.col("shard") == F.col("in_shard")))
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("place") + F.col("shift")).alias("slot")))


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``docs`` with a ``shard`` column after its own; rows stay where they are.

    An input column named ``shard`` is left out.
    """
    rows = materialize(docs.select(*row_measures(id_col, text_col)), "sharding")
    groups, shard_of, cells = plan_shards(rows, shards)
    kept = [c for c in docs.columns if c != "shard"]
    measured = docs.select(F.struct(*kept).alias("row"), *row_measures(id_col, text_col))
    return (with_items(measured, groups, cells)
            .join(F.broadcast(shard_of), F.col("item") == F.col("placed_item")).select("row.*", "shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a table folder in ``SHARDS`` shards of near equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
