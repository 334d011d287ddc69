"""Joins that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmine.session import materialize, small_side

#: A key counts as frequent from this share of the rows on, so at most 1,000 keys do.
FREQUENT = 0.001


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined with ``table``, which has one row for a key, however often ``rows`` has it.

    A small table is broadcast. Of a larger one, only what belongs to frequent keys is: at most
    1,000 rows. The others meet by shuffle. Columns keep the order of ``rows``, then ``table``.
    """
    columns = [*rows.columns, *[c for c in table.columns if c != key]]
    table, small = small_side(table)
    if small:
        return rows.join(table, key, "left").select(*columns)
    share = rows.select(F.count(F.lit(1)) * FREQUENT).first()[0]
    frequent = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max(share, 1)).select(key)
    known = materialize(table.join(F.broadcast(frequent), key, "left_semi").withColumn("_frequent", F.lit(True)),
                        "frequent")
    found = rows.join(F.broadcast(known), key, "left")
    rare = found.where("_frequent is null").select(*rows.columns).join(table, key, "left")
    return found.where("_frequent").select(*columns).unionByName(rare.select(*columns))
