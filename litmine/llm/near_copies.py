"""Near copies of documents: an exact n-gram Jaccard join by vertical partitioning.

A document is the set of its five-word shingles. A fixed order of all shingles (by hash) is
cut into fragments. Each fragment holds a segment of every document, and does its part of
both steps:

* look-alikes: a document goes on only if its segments in several neighbouring fragments
  begin with the same shingles as those of some other document. With 15 such orders, a
  document with a partner at the threshold fails this with a probability of about 1e-10;
* overlap: shared shingles are counted in each fragment alone and summed per pair. The exact
  sum decides, so no false link passes.

In between, look-alikes with too many shingles of their own to link are set aside. The others are
laid into blocks of bounded size. Each pair of blocks whose nodes meet is compared in a task of its own.

Groups of copies may be huge, so pairs within a group are not listed. Equal sets become one
node. In large crowds, each node is first compared with one leader. Only nodes that are still
apart after that are compared in blocks, and a task returns one row for each linked node.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmine.operators.joins import look_up
from litmine.session import materialize, small_side

SHINGLE = 5
#: Documents link when they share this share of their shingles, in percent.
THRESHOLD = 75
#: Orders of the shingles, fragments of each, and neighbouring fragments that must agree.
ORDERS, FRAGMENTS, AGREEING = 15, 16, 4
#: Fragments in which overlaps are counted.
SEGMENTS = 8
#: A block holds so many shingles, each node counting as ``NODE_WEIGHT`` more, so at most 1,024 nodes.
BLOCK_WEIGHT, NODE_WEIGHT = 1 << 17, 128
#: A crowd joins the rim of a neighbour that is so many times as large.
RIM = 4
#: Crowds get new leaders until their mean size is this, or few nodes link with their leader.
CROWD, LEADERS_PAY = 256, 0.05

_RNG = np.random.default_rng(7)
_PLACES = _RNG.integers(1 << 62, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_FACTORS = _RNG.integers(1 << 62, 1 << 63, ORDERS, dtype=np.uint64) | np.uint64(1)
_EDGES = (np.arange(FRAGMENTS, dtype=np.uint64) << np.uint64(60)) if FRAGMENTS == 16 else None


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, without words none."""
    words = text.encode("utf-8").lower().split() if text else []  # bytes: A-Z and ASCII gaps only
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), 1)] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE + 1
    total = hashes[:n] * _PLACES[0]
    for place in range(1, SHINGLE):
        total += hashes[place:place + n] * _PLACES[place]
    return np.unique(_mix(total))


def meeting_keys(found: np.ndarray) -> np.ndarray:
    """Keys under which a document meets others, one for each run of fragments with a shingle."""
    keys = []
    for order, factor in enumerate(_FACTORS):
        placed = np.sort(_mix(found * factor))
        at = np.searchsorted(placed, _EDGES)
        first = np.where(at < len(placed), placed[np.minimum(at, len(placed) - 1)], np.uint64(0))
        # Without a shingle of its own, a fragment would show the next one's first.
        first[np.append(at[1:], len(placed)) == at] = 0
        for run, firsts in enumerate(first.reshape(-1, AGREEING)):
            if firsts.any():
                keys.append(xxhash.xxh64_intdigest(firsts.tobytes(), order * FRAGMENTS + run))
    return np.array(keys, np.uint64).view(np.int64)


def _read_sets(docs: DataFrame) -> DataFrame:
    """``id, text_key, n_shingles, set_key, keys`` of every row of ``docs(id, text_key, text)``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, keys = [], [], []
            for text in batch.column(2).to_pylist():
                found = shingles(text)
                sizes.append(len(found))
                sets.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                keys.append(meeting_keys(found) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "text_key", "n_shingles", "set_key", "keys"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(
        read, f"id {id_type}, text_key long, n_shingles long, set_key binary, keys array<long>")


def _segments(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, size, fragment, part`` of the nodes' sets, read again from one text of each."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = shingles(text)
                bounds = np.searchsorted(found, np.arange(1, SEGMENTS, dtype=np.uint64) << np.uint64(61))
                rows += [(node, len(found), i, part.view(np.int64))
                         for i, part in enumerate(np.split(found, bounds)) if len(part)]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["node", "size", "fragment", "part"])

    wanted, _ = small_side(nodes.select("node", F.col("id").alias("node_id"), F.col("text_key").alias("node_text")))
    texts = docs.join(wanted, (F.col("text_key") == F.col("node_text")) & F.col("id").eqNullSafe(F.col("node_id")))
    return (texts.select("node", "text")
            .mapInArrow(cut, "node long, size long, fragment int, part array<long>")
            .dropDuplicates(["node", "fragment"]))


def _linked(pairs: DataFrame, segments: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``(a, b)`` that link: overlaps are counted per fragment and summed."""
    left = segments.select(F.col("node").alias("a"), "fragment", F.col("size").alias("a_size"),
                           F.col("part").alias("a_part"))
    right = segments.select(F.col("node").alias("b"), "fragment", F.col("size").alias("b_size"),
                            F.col("part").alias("b_part"))
    partial = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .where(F.least("a_size", "b_size") * 100 >= threshold * F.greatest("a_size", "b_size"))
               .select("a", "b", (F.col("a_size") + F.col("b_size")).alias("sizes"),
                       F.size(F.array_intersect("a_part", "b_part")).alias("shared")))
    summed = partial.groupBy("a", "b").agg(F.max("sizes").alias("sizes"), F.sum("shared").alias("shared"))
    return summed.where(100 * F.col("shared") >= threshold * (F.col("sizes") - F.col("shared"))).select("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each node of ``edges(a, b)`` reaches.

    Alternates between linking a node's larger neighbours, and its smaller ones, to the
    smallest of them, until only stars are left. The number of rounds grows with the
    logarithm of the number of nodes, and no round gathers a node's neighbours in one place.
    """
    def hook(edges: DataFrame) -> DataFrame:
        smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        return edges.join(smallest, "a")

    edges = materialize(edges.where("a != b").distinct(), "near_copies")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = hook(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
        hooked = hook(down)
        smaller = hooked.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            hooked.select("a", F.col("root").alias("b")))
        edges = materialize(smaller.where("a != b").distinct(), "near_copies")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _group(docs: DataFrame, threshold: int) -> tuple[DataFrame, DataFrame]:
    """Sets of all rows of ``docs(id, text_key, text)``, and groups of those that have a shingle.

    Groups: ``set_key, root``, the ``component_id``, and ``one``: the id and text of the row that
    stands for the set.
    """
    sets = materialize(_read_sets(docs), "near_copies")
    nodes = materialize(
        sets.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("one"),
             F.min("id").alias("smallest_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
        .select("set_key", "one.id", "one.text_key", "smallest_id", "n_shingles", "keys",
                F.monotonically_increasing_id().alias("node")), "near_copies")
    roots = _node_roots(docs, nodes, threshold)
    one = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key").alias("one")
    named = nodes.select("node", "set_key", "smallest_id", one) \
        .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("smallest_id").alias("component_id"))
    return sets, named.join(smallest, "root").select("set_key", "root", "component_id", "one")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      threshold: int = THRESHOLD) -> DataFrame:
    """``id, n_shingles, component_id`` of every row.

    ``component_id`` is the smallest id that links lead to, the row's own included. Texts that
    are null or have no word have no shingle and link with nothing. Rows without an id can link
    others; their component has no id if no row in it has one. Other columns are ignored.
    """
    sets, groups = _group(_texts(docs, id_col, text_col), threshold)
    joined = sets.select("id", "n_shingles", "set_key").join(groups.select("set_key", "component_id"), "set_key", "left")
    return joined.select(F.col("id").alias(id_col), "n_shingles",
                         F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
                         .alias("component_id"))


def _node_roots(texts: DataFrame, nodes: DataFrame, threshold: int) -> DataFrame:
    """``node, root`` of the nodes that link with another."""
    meetings = nodes.select("node", F.col("n_shingles").alias("size"), F.explode("keys").alias("key"))
    shared = meetings.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")) \
        .where("low != high").select("key")
    shared, _ = small_side(materialize(shared, "near_copies"))
    met = materialize(meetings.join(shared, "key"), "near_copies")
    segments = materialize(_segments(texts, nodes.join(met.select("node").distinct(), "node")), "near_copies")
    # Groups only ever merge. So keys whose nodes are all in one group stay so, and only the others
    # go on to the next round, with the group that each node is in.
    left = met.withColumn("root", F.col("node"))
    merged: list[DataFrame] = []

    for attempt in itertools.count():
        rows, pairs = left.groupBy("key").count().agg(F.sum("count"), F.sum(F.col("count").cast("double") ** 2)).first()
        if (pairs or 0) <= CROWD * (rows or 0):
            break
        tried = materialize(_leader_pairs(left, attempt), "near_copies")
        links = materialize(tried.join(_linked(tried.select("a", "b"), segments, threshold), ["a", "b"]), "near_copies")
        found = links.count()
        if found:
            moves = components(links.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")))
            merged.append(moves)
            moved = look_up(left, moves.select(F.col("node").alias("root"), F.col("root").alias("new_root")), "root")
            left = materialize(_still_apart(moved.withColumn("root", F.coalesce("new_root", "root")).drop("new_root")),
                               "near_copies")
        if found <= LEADERS_PAY * tried.count():
            break
    left = materialize(_still_apart(_without_loners(left, segments, threshold)), "near_copies")
    links = materialize(_block_links(left, segments, threshold), "near_copies")
    if not links.isEmpty():
        merged.append(components(links))
    if not merged:
        return nodes.select("node", F.col("node").alias("root")).limit(0)
    if len(merged) == 1:
        return merged[0]
    # Each group that joined another has a row in one round, so these are at most as many as the nodes.
    return components(functools.reduce(DataFrame.unionByName, merged).select(F.col("node").alias("a"), F.col("root").alias("b")))


def _without_loners(left: DataFrame, segments: DataFrame, threshold: int) -> DataFrame:
    """``left`` without nodes that can link with no other, as too few of their shingles occur elsewhere.

    Linked nodes share at least ``threshold`` percent of either one's shingles. Documents that have only a
    common passage in common meet in crowds, but each has too much text of its own.
    """
    parts = segments.join(left.select("node").distinct(), "node")
    own = (parts.select("node", "size", F.explode("part").alias("shingle")).groupBy("shingle")
           .agg(F.min("node").alias("node"), F.max("node").alias("last"), F.first("size").alias("size"))
           .where("node = last"))
    loners = own.groupBy("node").agg(F.count(F.lit(1)).alias("own"), F.first("size").alias("size")) \
        .where(100 * (F.col("size") - F.col("own")) < threshold * F.col("size"))
    return left.join(loners.select("node"), "node", "left_anti")


def _blocks(left: DataFrame) -> DataFrame:
    """``node, root, block``: nodes that meet often share a block, and no block is larger than a task can hold.

    A node goes to the largest crowd that it meets. Small crowds around a large one form its rim, so that
    the large one is compared with a few blocks and not with each of them.
    """
    crowds = left.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    homes = look_up(left, crowds, "key").groupBy("node").agg(
        F.max(F.struct("n", "key")).alias("most"), F.first("size").alias("size"), F.first("root").alias("root")) \
        .select("node", "root", "size", F.col("most.key").alias("home"))
    homes = materialize(homes, "near_copies")
    sizes = homes.groupBy("home").agg(F.count(F.lit(1)).alias("n"))
    seats = look_up(left.select("key", "node").join(homes.select("node", "home"), "node")
                    .select("key", "home").distinct(), sizes, "home")
    largest = seats.groupBy("key").agg(F.max(F.struct("n", "home")).alias("largest"))
    rims = (look_up(seats, largest, "key").groupBy("home").agg(F.max("largest").alias("largest"), F.first("n").alias("n"))
            .select("home", F.when(F.col("n") * RIM <= F.col("largest.n"), F.xxhash64("largest.home"))
                    .otherwise(F.col("home")).alias("crowd")))
    placed = look_up(homes, rims, "home")
    parts = placed.groupBy("crowd").agg(
        F.ceil(F.sum(F.col("size") + NODE_WEIGHT) / BLOCK_WEIGHT).alias("parts"))
    return look_up(placed, parts, "crowd").select(
        "node", "root", F.xxhash64("crowd", F.pmod(F.xxhash64("node"), "parts")).alias("block"))


def _block_links(left: DataFrame, segments: DataFrame, threshold: int) -> DataFrame:
    """``a, b``: groups that link, enough of them to connect all that do.

    ``left`` has ``key, node, size, root``. Blocks are compared if nodes of both meet under a key.
    """
    def compare(rows: pa.Table) -> pa.Table:
        return _compare_blocks(rows, threshold)

    blocks = materialize(_blocks(left), "near_copies")
    seats = left.select("key", "node").join(blocks.select("node", "block"), "node").select("key", "block").distinct()
    pairs = (seats.join(seats.select("key", F.col("block").alias("other")), "key").where("block <= other")
             .select("block", "other").distinct())
    visits = pairs.select(F.explode(F.array_distinct(F.array("block", "other"))).alias("home"), "block", "other")
    visits, _ = small_side(materialize(visits, "near_copies"))
    sets = (segments.join(blocks.select("node", "root", F.col("block").alias("home")), "node")
            .groupBy("home", "node", "root", "size").agg(F.flatten(F.collect_list("part")).alias("shingles")))
    return (sets.join(visits, "home")
            .select("block", "other", "home", "root", "size", "shingles")
            .groupBy("block", "other").applyInArrow(compare, "a long, b long"))


def _compare_blocks(rows: pa.Table, threshold: int) -> pa.Table:
    """Links between the groups of two blocks, or within one: each linked group with one that it reaches."""
    home, root, size = (rows[name].to_numpy() for name in ("home", "root", "size"))
    in_block, in_other = home == rows["block"][0].as_py(), home == rows["other"][0].as_py()
    shared = np.zeros((in_block.sum(), in_other.sum()), np.float32)
    sets = rows["shingles"].combine_chunks()
    owner = np.repeat(np.arange(len(root)), sets.value_lengths().to_numpy())
    _, column, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    common = times > 1
    kept = common[column]
    column, owner = (np.cumsum(common) - 1)[column[kept]], owner[kept]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, common.sum(), 4096):
        some = slice(*np.searchsorted(column, [start, start + 4096]))
        has = np.zeros((len(root), 4096), np.float32)
        has[owner[some], column[some] - start] = 1
        shared += has[in_block] @ has[in_other].T
    left, right, shared = np.flatnonzero(in_block), np.flatnonzero(in_other), shared.astype(np.int64)
    links = 100 * shared >= threshold * (size[left][:, None] + size[right] - shared)
    rows_linked, columns_linked = np.nonzero(links & (root[left][:, None] != root[right]))
    # Each node takes the smallest group that its links lead to, until nothing changes.
    reached = root.copy()
    i, j = left[rows_linked], right[columns_linked]
    while True:
        before = reached.copy()
        np.minimum.at(reached, i, before[j])
        np.minimum.at(reached, j, before[i])
        if (reached == before).all():
            break
    moved = reached != root
    return pa.table({"a": root[moved], "b": reached[moved]})


def _still_apart(met: DataFrame) -> DataFrame:
    """``met`` for the keys under which groups could still link."""
    apart = met.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return met.join(apart.select("key"), "key")


def _leader_pairs(apart: DataFrame, attempt: int) -> DataFrame:
    """``a, b, a_root, b_root``: each node with one leader of another group, the one that it meets most often.

    Every key has one leader, picked anew by hash in each attempt.
    """
    rank = F.struct(F.xxhash64("node", F.lit(attempt)).alias("rank"), "node", "root")
    leaders = apart.groupBy("key").agg(F.min(rank).alias("leader")) \
        .select("key", F.col("leader.node").alias("leader"), F.col("leader.root").alias("leader_root"))
    counted = apart.join(leaders, "key").where("root != leader_root").groupBy("node", "root", "leader", "leader_root").count()
    return counted.groupBy("node", "root").agg(F.max(F.struct("count", "leader", "leader_root")).alias("best")) \
        .select(F.col("best.leader").alias("a"), F.col("node").alias("b"), F.col("best.leader_root").alias("a_root"),
                F.col("root").alias("b_root"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     threshold: int = THRESHOLD) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id. Rows without an id come last.

    If that row is repeated, one of its repeats stays. Rows whose text is null or has no word are in no
    group, and all stay. ``docs`` may have any other columns, and they stay as they are.
    """
    columns = [f"c{i}" for i in range(len(docs.columns))]  # any names may occur in the documents
    plain = docs.toDF(*columns)
    doc, text = columns[docs.columns.index(id_col)], F.col(columns[docs.columns.index(text_col)])
    sets, groups = _group(_texts(docs, id_col, text_col), threshold)
    chosen = groups.groupBy("root").agg(F.min("one").alias("one")).select("one.*")
    rows = sets.where("n_shingles > 0").groupBy("id", "text_key").agg(F.count(F.lit(1)).alias("repeats"))
    same = F.col("id").eqNullSafe(F.col("kept")) & (F.col("text_key") == F.col("kept_text"))
    kept = materialize(rows.join(chosen.select(F.col("id").alias("kept"), F.col("text_key").alias("kept_text")), same)
                       .select("kept", "kept_text", "repeats"), "near_copies")
    kept, _ = small_side(kept)
    found = plain.withColumn("key", F.xxhash64(text)).join(
        kept, F.col(doc).eqNullSafe(F.col("kept")) & (F.col("key") == F.col("kept_text")), "left")
    without_words = ~F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    once = found.where(without_words | (F.col("repeats") == 1)).select(*columns)
    repeated = found.where(~without_words & (F.col("repeats") > 1)).dropDuplicates([doc, "key"]).select(*columns)
    return once.unionByName(repeated).toDF(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents of a table folder."""
    return group_near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
