"""Work inside groups of any size: running totals and digests.

One key may hold a large share of all rows. So no function here needs a whole group in one
task's memory, and all but the digests spread a large group over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmine.session import materialize


def sliced(rows: DataFrame, key: str, *order: Column | str) -> DataFrame:
    """``rows``, stored, with a ``slice`` number that never falls in the order of a key's rows."""
    ranged = rows.repartitionByRange(key, *order).withColumn("slice", F.spark_partition_id())
    return materialize(ranged, "slices")


def running(rows: DataFrame, key: str, order: list[Column | str], totals: dict[str, Column | str],
            total: Callable = F.sum, join: Callable = Column.__add__) -> DataFrame:
    """``rows`` with running totals in ``order`` within each ``key``, the row's own value included.

    ``rows`` have a ``slice``, as from ``sliced``. Slices are totalled apart. Only keys with more than
    one slice then need what their earlier slices come to.
    """
    inside = Window.partitionBy(key, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    values = rows.select("*", *[F.expr(v).alias(f"_{n}") if isinstance(v, str) else v.alias(f"_{n}")
                                for n, v in totals.items()])
    slices = values.groupBy(key, "slice").agg(*[total(f"_{n}").alias(f"_{n}") for n in totals])
    before = (slices.select(key, "slice", *[total(f"_{n}").over(earlier).alias(f"_{n}_before") for n in totals])
              .where(" or ".join(f"_{n}_before is not null" for n in totals)))
    summed = values.select("*", *[total(f"_{n}").over(inside).alias(f"_{n}_inside") for n in totals])
    return summed.join(before, [key, "slice"], "left").select(
        *[F.col(c) for c in rows.columns],
        *[join(F.col(f"_{n}_inside"), F.coalesce(f"_{n}_before", F.lit(0))).alias(n) for n in totals])


def ordered_sha256(rows: DataFrame, key: str, order: str, text: str, joint: str) -> DataFrame:
    """``key, sha256``: the digest of each key's texts in ``order``, joined by ``joint`` (UTF-8).

    A digest has to be taken in sequence, so a key's texts pass through one task, sorted by
    Spark. The task holds one batch of them at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = current = kind = None
        for batch in batches:
            keys, digests, kind = [], [], batch.schema.field(0).type
            for value, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if state is None or value != current:
                    if state is not None:
                        keys.append(current)
                        digests.append(state.hexdigest())
                    current, state = value, hashlib.sha256()
                else:
                    state.update(joint.encode())
                state.update((part or "").encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests, pa.string())],
                                             names=[key, "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()])],
                                             names=[key, "sha256"])

    placed = rows.repartition(key).sortWithinPartitions(key, order).select(key, text)
    return placed.mapInArrow(digest, f"{key} {rows.schema[key].dataType.simpleString()}, sha256 string")
