"""A prefix trie of conversations, built from digests of blocks of turns.

A node is a distinct sequence of first turns. Its members are the conversations that start with
it. Comparing all conversations turn by turn would shuffle a row for each turn. Here,

1. each run of ``BLOCK`` turns gets one digest, and conversations are grouped by successive
   blocks;
2. where only one block follows a prefix, its turns all have the group's members, and nothing
   more is compared;
3. only where different blocks follow the same prefix are single turns compared, and then once
   for each distinct block, not for each conversation.

Totals over subtrees need no walk through the tree. Each node belongs to its smallest member's
chain. A subtree's total is what its members' chains hold, less what the first chain holds
above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine.llm.expressions import words_of
from litmine.llm.grouping import running
from litmine.llm.turns import numbered_turns
from litmine.operators.joins import look_up
from litmine.session import materialize

#: Turns of a block.
BLOCK = 4
#: Blocks or turns of one conversation that a task totals at once.
SLICE = 4096

_KEY = "struct<depth:int,a:bigint,b:bigint>"


def _root() -> Column:
    return F.struct(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).cast(_KEY)


def _after(start: Column, turns: Column) -> Column:
    """The node that ``turns`` lead to from the node ``start``. Two 64-bit digests tell nodes apart."""
    return F.struct((start["depth"] + F.size(turns)).alias("depth"),
                    start["a"].bitwiseXOR(F.xxhash64(F.lit(1), turns)).alias("a"),
                    start["b"].bitwiseXOR(F.xxhash64(F.lit(2), turns)).alias("b")).cast(_KEY)


def _blocks(turns: DataFrame) -> DataFrame:
    """``conv_id, block, slice, start, end, turns``: each conversation's blocks and the nodes around them."""
    placed = numbered_turns(turns, words=F.size(words_of(F.col("text"))))
    blocks = (placed.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK).cast("int").alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("depth", "a", "b", "words"))).alias("turns"))
              .withColumn("slice", F.floor(F.col("block") / SLICE)))
    # The digests of successive blocks add up by exclusive or. Their turns hold the depth, so order counts.
    ends = running(blocks, "conv_id", ["block"], {"a": F.xxhash64(F.lit(1), "turns"), "b": F.xxhash64(F.lit(2), "turns")},
                   F.bit_xor, Column.bitwiseXOR)
    start = F.struct((F.col("block") * BLOCK).alias("depth"), F.col("a").bitwiseXOR(F.xxhash64(F.lit(1), "turns")).alias("a"),
                     F.col("b").bitwiseXOR(F.xxhash64(F.lit(2), "turns")).alias("b")).cast(_KEY)
    return ends.select("conv_id", "turns", start.alias("start")).withColumn("end", _after(F.col("start"), F.col("turns")))


def _by_node(blocks: DataFrame, totals: dict) -> DataFrame:
    """``node, parent, words`` of each node below the root, with ``totals`` (name: aggregate) over its members."""
    def total() -> list[Column]:
        return [aggregate(name).alias(name) for name, aggregate in totals.items()]

    groups = materialize(blocks.groupBy("start", "end").agg(F.first("turns").alias("turns"), *total()), "prefix_trie")
    alone = (groups.groupBy("start").agg(F.count(F.lit(1)).alias("siblings"), F.min("end").alias("end"))
             .where("siblings = 1").select("end", F.lit(True).alias("alone")))

    def step(place: Column) -> Column:
        start, turns = F.col("start"), F.col("turns")
        parent = F.when(place == 1, start).otherwise(_after(start, F.slice(turns, 1, F.greatest(place - 1, F.lit(1)))))
        return F.struct(_after(start, F.slice(turns, 1, place)).alias("node"), parent.alias("parent"),
                        F.element_at(turns, place)["words"].alias("words"))

    steps = F.explode(F.transform(F.sequence(F.lit(1), F.size("turns")), step)).alias("step")
    turns = groups.join(alone, "end", "left").select("alone", *totals, steps).select("alone", *totals, "step.*")
    apart = turns.where("alone is null").groupBy("node").agg(F.first("parent").alias("parent"),
                                                             F.first("words").alias("words"), *total())
    return apart.unionByName(turns.where("alone").drop("alone"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends in it.

    ``turns`` have ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; other columns are
    ignored. ``numbered_turns`` says how they are ordered. Repeated rows are turns of their own. A null
    role or text is empty, and rows without a ``conv_id`` are left out. ``conversations`` may name ids (``conv_id``) that have no turn. They are
    members of the root alone. Without any conversation, both results are empty.

    Nodes: ``node`` (its key), ``conv_id`` (its smallest member; the node's text is that
    conversation's turn number ``depth``), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (in its subtree), and ``saved_tokens``: words that are not stored again when the
    subtree's conversations share their openings.

    Ends: ``conv_id, node``, one row for each conversation.
    """
    blocks = materialize(_blocks(turns), "prefix_trie")
    ends = blocks.groupBy("conv_id").agg(F.max("end").alias("node"))
    if conversations is not None:
        named = conversations.select("conv_id").where("conv_id is not null").distinct()
        ends = ends.unionByName(named.join(ends, "conv_id", "left_anti").select("conv_id", _root().alias("node")))
    ends = materialize(ends, "prefix_trie")

    members = {"conv_id": F.min, "n_convs": F.sum}
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    nodes = materialize(_by_node(blocks.withColumn("n_convs", F.lit(1)), members).unionByName(
        root.select("*", _root().alias("node"), F.lit(None).cast(_KEY).alias("parent"), F.lit(0).alias("words"))),
        "prefix_trie")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").select(
        "node", "parent", "conv_id", F.col("node.depth").cast("long").alias("depth"), "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        F.floor(F.col("node.depth") / SLICE).alias("slice")), "prefix_trie")

    chains = materialize(nodes.groupBy("conv_id").agg(
        F.sum("saved").alias("saved_below"), F.count_if(F.col("n_children") == 0).alias("n_leaves")), "prefix_trie")
    below = {"saved_below": F.sum, "n_leaves": F.sum}
    valued = look_up(blocks, chains, "conv_id").fillna(0, list(below))
    sums = _by_node(valued, below).select("node", *below).unionByName(
        chains.agg(*[F.sum(name).alias(name) for name in below]).select(_root().alias("node"), *below))
    placed = running(nodes, "conv_id", ["depth"], {"saved_down_to": "saved"})
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return look_up(placed.join(sums, "node"), parents, "parent").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("saved_below") - F.col("saved_down_to") + F.col("saved")).alias("saved_tokens")), ends
