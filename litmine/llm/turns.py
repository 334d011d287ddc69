"""The turns of conversations in order, without their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine.llm.grouping import running, sliced

#: Characters of a text that order turns which share their number and role.
ORDERING_CHARACTERS = 64


def said(turns: DataFrame) -> DataFrame:
    """``turns`` with an id, with nulls in ``role`` and ``text`` made empty, and ``a, b``: digests of both."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"))


def numbered_turns(turns: DataFrame, **columns: Column) -> DataFrame:
    """``conv_id, turn, a, b, slice, depth`` and ``columns`` of each turn; ``depth`` numbers them from 1.

    Turns are ordered by ``turn``, nulls first, then by role, by how their texts begin, and by
    digest. So the order is the same in every run, and only repeated rows are interchangeable.
    """
    rows = said(turns).select("conv_id", "turn", "a", "b", "role", F.left("text", F.lit(ORDERING_CHARACTERS)).alias("begins"),
                              *[column.alias(name) for name, column in columns.items()])
    order = [F.col("turn").asc_nulls_first(), "role", "begins", "a", "b"]
    return running(sliced(rows, "conv_id", *order), "conv_id", order, {"depth": F.lit(1)}).drop("role", "begins")
